"""Insert-only batches, which are applied in batch id order and never overwrite a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.operators.conflicts import resolve_key_conflicts
from earnlens.operators.constraints import ValidationResult, split_by_validity
from earnlens.operators.lookup import Lookup
from earnlens.session import materialize
from earnlens.sources.schemas import VALUATION_KEY

EXISTING_KEY = "existing_key"


def validate_inserts(checked: DataFrame, target: DataFrame) -> ValidationResult:
    """Reject each batch in `checked` that violates a constraint or inserts an existing key.

    A key already exists if it is in `target` or in an earlier accepted batch.
    """
    existing = target.join(
        checked.select(VALUATION_KEY).distinct(), VALUATION_KEY, "left_semi"
    )
    checked = _flag_existing_keys(
        checked, existing.select(*VALUATION_KEY, F.lit(None).cast("bigint"))
    )
    candidate_keys = split_by_validity(checked, "batch_id").accepted.select(
        *VALUATION_KEY, "batch_id"
    )
    candidate_keys = materialize(candidate_keys)
    accepted_batches = Lookup(
        resolve_key_conflicts(candidate_keys, VALUATION_KEY, "batch_id")
    )
    accepted_keys = accepted_batches.join(
        candidate_keys, "batch_id", "left_semi"
    ).select(candidate_keys.columns)
    return split_by_validity(_flag_existing_keys(checked, accepted_keys), "batch_id")


def _flag_existing_keys(checked: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Flag key conflicts. `existing_keys` maps keys to their inserting batch, or null if stored."""
    existing_keys = existing_keys.toDF(*VALUATION_KEY, "holder").withColumn(
        "held", F.lit(True)
    )
    has_conflict = F.coalesce(F.col("holder") < F.col("batch_id"), "held")
    violations = F.when(has_conflict, F.array_append("broken_rules", EXISTING_KEY))
    flagged = Lookup(existing_keys).join(checked, VALUATION_KEY, "left")
    flagged = flagged.withColumn(
        "broken_rules", violations.otherwise(F.col("broken_rules"))
    )
    return flagged.select(checked.columns)
