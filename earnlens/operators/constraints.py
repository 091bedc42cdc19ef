"""Valuation table types and constraints, validated before writing since Parquet enforces none."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.functions.numbers import nan_to_null, whole_part
from earnlens.operators.lookup import Lookup
from earnlens.settings import DEFAULT_TICKER
from earnlens.sources.schemas import (
    DECIMAL_COLUMNS,
    REQUIRED_COLUMNS,
    VALUATION_KEY,
    VALUATION_TYPES,
)

OVERFLOW_PREFIX = "overflow_"
DUPLICATE_KEY = "repeated_key"

# Any number with a smaller absolute value fits every stored numeric type.
_MAX_SAFE_MAGNITUDE = 999_999


class ValidationResult(NamedTuple):
    """The result of validating groups of rows.

    `accepted` rows are cast to the stored types. `refused` rows keep their original values, so the
    offending ones can be inspected, and include their `broken_rules`.
    """

    accepted: DataFrame
    refused: DataFrame


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_cols})


def sanitize_for_sink(df: DataFrame) -> DataFrame:
    """Replace NaN with null, and a null or unparseable volume with 0."""
    df, dtypes = without_nan(df), dict(df.dtypes)
    if "volume" not in dtypes:
        return df
    volume = (
        whole_part(F.col("volume")) if dtypes["volume"] == "string" else F.col("volume")
    )
    return df.withColumn("volume", F.coalesce(volume, F.lit(0).cast(dtypes["volume"])))


def with_defaults(
    df: DataFrame,
    run_time: datetime | None = None,
    default_ticker: str = DEFAULT_TICKER,
) -> DataFrame:
    """Add missing table columns with their defaults: the ticker, the run time (or now), else null.

    Explicit nulls in existing columns are not replaced.
    """
    defaults = {
        "ticker": F.lit(default_ticker),
        "updated_at": F.lit(run_time) if run_time else F.current_timestamp(),
    }
    return df.withColumns(
        {
            name: defaults.get(name, F.lit(None).cast(dtype))
            for name, dtype in VALUATION_TYPES.items()
            if name not in df.columns
        }
    )


def conform_to_schema(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Cast rows to the stored types and list each row's constraint violations in `broken_rules`.

    Decimals are rounded half away from zero, and a value that does not fit becomes null. Missing
    columns take their defaults, and extra columns pass through.
    """
    cast_cols = {
        name: F.col(name).try_cast(dtype) for name, dtype in VALUATION_TYPES.items()
    }
    numeric_cols = [*DECIMAL_COLUMNS, "volume"]
    null_checks = {
        f"null_{name}": F.isnull(name if name in numeric_cols else cast_cols[name])
        for name in REQUIRED_COLUMNS
    }
    rules = null_checks | {
        f"{OVERFLOW_PREFIX}{name}": _overflows(F.col(name), cast_cols[name])
        for name in numeric_cols
    }
    violations = F.concat_ws(
        ",", *(F.when(condition, rule) for rule, condition in rules.items())
    )
    violation_cols = {"broken_rules": F.array_remove(F.split(violations, ","), "")}
    return with_defaults(df, run_time).withColumns(cast_cols | violation_cols)


def prepare_for_storage(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Sanitize incoming rows, cast them to the table schema and add their `broken_rules`."""
    return conform_to_schema(sanitize_for_sink(df), run_time)


def flag_violations(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the `broken_rules` from `prepare_for_storage` while keeping the original values."""
    validated = prepare_for_storage(
        with_defaults(df, run_time).withColumn("sent", F.struct("*"))
    )
    return validated.select("sent.*", "broken_rules")


def is_storable() -> Column:
    """Return whether a validated row has no constraint violations."""
    return F.size("broken_rules") == 0


def has_overflowed() -> Column:
    """Return whether a validated row had a value too large for its stored type."""
    return F.exists("broken_rules", lambda rule: rule.startswith(OVERFLOW_PREFIX))


def flag_duplicate_keys(validated: DataFrame, within: list[str]) -> DataFrame:
    """Append `repeated_key` to `broken_rules` for rows with a duplicate key `within` their group.

    Keys are counted by aggregation rather than with a window, to handle heavily skewed keys.
    """
    key_cols = [*within, *VALUATION_KEY]
    duplicate_keys = Lookup(validated.groupBy(key_cols).count().filter("count > 1"))
    flagged = duplicate_keys.join(validated, key_cols, "left")
    violations = F.nvl2(
        "count", F.array_append("broken_rules", DUPLICATE_KEY), "broken_rules"
    )
    return flagged.withColumn("broken_rules", violations).select(validated.columns)


def check_batches(staged: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Flag violations in staged rows, including duplicate keys per batch, keeping original values."""
    return flag_duplicate_keys(flag_violations(staged, run_time), ["batch_id"])


def constraint_violations(validated: DataFrame) -> DataFrame:
    """Explode the output of `check_batches` into one row per input row and violated rule."""
    rule = F.explode("broken_rules").alias("rule")
    return validated.select("row_id", rule, "batch_id", "ticker", "date")


def split_by_validity(
    validated: DataFrame, group_col: str, invalid_groups: Lookup | None = None
) -> ValidationResult:
    """Accept or reject rows by `group_col`: one invalid row rejects its entire group.

    Pass `invalid_groups` if they have already been computed.
    """
    invalid_groups = invalid_groups or Lookup(
        validated.filter(~is_storable()).select(group_col).distinct()
    )
    accepted, rejected = (
        invalid_groups.join(validated, group_col, how).select(validated.columns)
        for how in ("left_anti", "left_semi")
    )
    return ValidationResult(
        prepare_for_storage(accepted).drop("broken_rules"), rejected
    )


def _overflows(raw_value: Column, cast_value: Column) -> Column:
    # Casting to decimal is slow, so only evaluate it for values large enough to overflow.
    in_safe_range = F.abs(raw_value.try_cast("double")) < _MAX_SAFE_MAGNITUDE
    return F.when(raw_value.isNull() | in_safe_range, False).otherwise(
        cast_value.isNull()
    )
