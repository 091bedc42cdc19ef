"""Jobs that update the valuation table from other loaders' batches or from published earnings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from earnlens.operators import inserts, upserts, valuations
from earnlens.operators.constraints import (
    ValidationResult,
    check_batches,
    split_by_validity,
)
from earnlens.operators.selection import sent_wins
from earnlens.session import materialize, run_concurrently
from earnlens.sources.keyed_table import KeyedTable
from earnlens.sources.layout import TableLayout
from earnlens.sources.reports import Reports
from earnlens.sources.valuation_table import ValuationTable

REVISIONS_LAYOUT = TableLayout(
    "ticker string, date date, version int, close decimal(12,2), pe_ratio decimal(8,2), "
    "pe_source string, from_batch bigint, to_batch bigint",
    key=["ticker", "date", "version"],
)
_BATCH_WATERMARK_KEY = "recorded_through_batch"


def upsert_valuations(
    staged: DataFrame,
    table: ValuationTable,
    preserve_known: bool = False,
    run_time: datetime | None = None,
    audit: Callable[[DataFrame], None] | None = None,
) -> Reports:
    """Upsert staged batches in batch id order, rejecting any batch that contains an invalid row.

    With `preserve_known`, a null ratio does not overwrite an existing one. Returns the reports,
    where `refused_rows` lists the rejected batches and the constraints each row violates.

    `audit` is called with the resulting table after the new files are written but before they are
    published. If it raises, the job aborts and readers never see the new files.
    """
    validation = validate_batches(staged, run_time)
    merge_rule = upserts.preserve_known_ratio if preserve_known else sent_wins
    net_changes = upserts.net_of_batches(validation.accepted, preserve_known)
    reports, draft = run_concurrently(
        table.spark,
        lambda: _report_rejected_batches(table, "upsert", validation),
        lambda: table.draft_by_key(
            net_changes, merge_rule, table.cells_of(validation.accepted)
        ),
    )
    if audit:
        audit(draft.read())
    draft.publish()
    return reports


def insert_valuations(
    staged: DataFrame, table: ValuationTable, run_time: datetime | None = None
) -> Reports:
    """Like `upsert_valuations`, but also reject any batch with a key that is already in the table.

    Existing rows are never overwritten, so replaying the same batches is idempotent.
    """
    checked = materialize(check_batches(staged, run_time))
    validation = inserts.validate_inserts(checked, table.read(table.cells_of(checked)))
    reports = _report_rejected_batches(table, "insert", validation)
    table.draft_by_key(validation.accepted).publish()
    return reports


def record_revisions(
    staged: DataFrame, existing: DataFrame, path: str, run_time: datetime | None = None
) -> KeyedTable:
    """Add to the history at `path` the versions produced by applying `staged` to `existing`.

    Batch ids must increase between calls, because batches at or below the watermark are skipped.
    Changes that other jobs make to a key that already has a history are not captured.
    """
    revisions = KeyedTable(existing.sparkSession, path, REVISIONS_LAYOUT)
    if (watermark := revisions.notes().get(_BATCH_WATERMARK_KEY)) is not None:
        staged = staged.filter(F.col("batch_id") > watermark)
    accepted = validate_batches(staged, run_time).accepted
    new_watermark = accepted.agg(
        F.coalesce(F.max("batch_id"), F.lit(watermark))
    ).first()[0]
    changes = materialize(upserts.next_revisions(revisions.read(), existing, accepted))
    revisions.upsert(changes, notes={_BATCH_WATERMARK_KEY: new_watermark})
    return revisions


def apply_published_eps(published: DataFrame, table: ValuationTable) -> None:
    """Replace implied EPS with published EPS wherever the table has a row for a release."""
    releases = materialize(valuations.latest_releases(published))
    table.draft_by_key(releases, valuations.apply_published_eps).publish()


def validate_batches(
    staged: DataFrame, run_time: datetime | None = None
) -> ValidationResult:
    """Split staged rows into accepted and rejected. One invalid row rejects its entire batch."""
    return split_by_validity(materialize(check_batches(staged, run_time)), "batch_id")


def _report_rejected_batches(
    table: ValuationTable, job: str, validation: ValidationResult
) -> Reports:
    observation = Observation()
    rejected = validation.refused.observe(observation, F.count("*").alias("rows"))
    reports = table.reports(job).publish({"refused_rows": rejected})
    reports.warn_of(
        "refused_rows", "rows were refused with their batches", observation.get["rows"]
    )
    return reports
