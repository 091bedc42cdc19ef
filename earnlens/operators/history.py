"""Build P/E history from each ticker's manually maintained seed file, or the backup if invalid."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.functions.csv_text import parse_header, split_fields, split_lines, unquote
from earnlens.functions.dates import parse_day
from earnlens.functions.numbers import is_finite, parse_number
from earnlens.operators.lookup import Lookup
from earnlens.operators.selection import keep_last
from earnlens.settings import SEED
from earnlens.sources.schemas import VALUATION_KEY

SEED_COLUMNS = ("date", "pe_ratio", "pe_source")

# A file of this size or less is a placeholder.
MIN_BYTES = 100

# Line outcomes that invalidate the whole file, most severe first.
_FATAL_OUTCOMES = ("too_many_fields", "bad_date")


def scan_ratio_csv(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Parse each non-empty data line of the readable seed files into a typed row with an `outcome`.

    Column positions come from each file's own header. Files that are too small or lack a required
    column produce no rows.
    """
    content = F.col("content")
    header = F.col("header")
    readable = files.withColumn("header", parse_header(content)).filter(
        _file_rejection_reason(min_bytes).isNull()
    )
    with_positions = readable.withColumns(
        {name: F.array_position(header, name).cast("int") - 1 for name in SEED_COLUMNS}
        | {"width": F.size(header)}
    )
    lines = with_positions.select(
        "*", F.posexplode(split_lines(content)).alias("index", "line")
    )
    records = lines.filter("index > 0 AND line != ''").withColumn(
        "fields", split_fields(lines.line)
    )
    raw_records = records.select(
        "ticker",
        (F.col("index") + 1).alias("line_no"),
        *(unquote(F.get("fields", name)).alias(name) for name in SEED_COLUMNS),
        (F.size("fields") > F.col("width")).alias("overlong"),
    )
    return clean_ratio_history(raw_records)


def clean_ratio_history(raw_records: DataFrame) -> DataFrame:
    """Parse seed fields and set `outcome` to each line's first validation failure, or `kept`.

    Zero and negative ratios are kept, and dates are not truncated to the start of the month.
    """
    fits_header = ~F.col("overlong")
    typed = raw_records.withColumns(
        {
            "dated": F.trim("date") != "",
            "date": F.when(fits_header, parse_day(F.trim("date"))),
            "pe_ratio": F.when(fits_header, parse_number(F.col("pe_ratio"))),
            "pe_source": F.when(
                fits_header & (F.col("pe_source") != ""), F.col("pe_source")
            ),
        }
    )
    date_error = F.when(F.col("dated"), "bad_date").otherwise("no_date")
    outcome = (
        F.when(~fits_header, "too_many_fields")
        .when(F.isnull("date"), date_error)
        .when(F.isnull("pe_ratio"), "no_ratio")
        .otherwise("kept")
    )
    return typed.withColumn("outcome", outcome).drop("overlong", "dated")


def validate_seed_files(
    files: DataFrame, lines: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Validate each seed file as a whole, given its parsed `lines`. Only `ok` files are used."""
    return (
        _describe_files(files, min_bytes)
        .join(_aggregate_line_outcomes(lines), "ticker", "left")
        .select(
            "ticker",
            F.coalesce("verdict", "otherwise").alias("verdict"),
            "size_bytes",
            F.zeroifnull("kept_lines").alias("kept_lines"),
            F.zeroifnull("dropped_lines").alias("dropped_lines"),
        )
    )


def file_statuses_from_lines(lines: DataFrame) -> Lookup:
    """Derive each seed file's `verdict` from its lines alone, which is enough to find `ok` files."""
    return Lookup(_aggregate_line_outcomes(lines).select("ticker", "verdict"))


def fallback_tickers(
    files: DataFrame, backup: DataFrame, file_statuses: Lookup
) -> DataFrame:
    """Return the tickers whose history must come from the backup, with the reason as `verdict`."""
    sources = (
        file_statuses.table,
        _describe_files(files, MIN_BYTES),
        backup.select("ticker"),
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    status = F.coalesce(F.max("verdict"), F.max("otherwise"), F.lit("missing")).alias(
        "verdict"
    )
    return combined.groupBy("ticker").agg(status).filter("verdict != 'ok'")


def seeded_tickers(lines: DataFrame) -> Lookup:
    """Return the tickers that have a valid seed file."""
    return Lookup(
        _aggregate_line_outcomes(lines).filter("verdict = 'ok'").select("ticker")
    )


def seed_ratio_table(lines: DataFrame) -> DataFrame:
    """Convert valid lines to history rows. Dates may repeat; the highest `sequence` is the latest."""
    return lines.filter("outcome = 'kept'").select(
        "ticker",
        *SEED_COLUMNS,
        F.lit("csv").alias("origin"),
        F.col("line_no").cast("bigint").alias("sequence"),
    )


def backup_ratio_table(backup: DataFrame, label: str = SEED) -> DataFrame:
    """Return backup rows with a valid date and a finite ratio, in the `seed_ratio_table` schema."""
    typed = backup.filter(is_finite(F.col("pe_ratio"))).select(
        "ticker",
        parse_day(F.col("date")).alias("date"),
        "pe_ratio",
        F.lit(label).alias("pe_source"),
        F.lit("backup").alias("origin"),
        F.col("pair_id").alias("sequence"),
    )
    return typed.filter(F.isnotnull("date"))


def history_with_fallback(
    lines: DataFrame, backup: DataFrame, file_statuses: Lookup | None = None
) -> DataFrame:
    """Return one ratio per ticker and date, using either the ticker's seed file or the backup.

    A valid file is never backfilled from the longer backup, and an invalid one contributes no rows.
    Pass the result of `file_statuses_from_lines`, if available, to avoid recomputing it.
    """
    file_statuses = file_statuses or file_statuses_from_lines(lines)
    combined = seed_ratio_table(lines).unionByName(backup_ratio_table(backup))
    preferred_origin = F.when(F.col("verdict") == "ok", "csv").otherwise("backup")
    selected = file_statuses.join(combined, "ticker", "left").filter(
        F.col("origin") == preferred_origin
    )
    return keep_last(
        selected.select(combined.columns), VALUATION_KEY, ["sequence"]
    ).drop("sequence")


def _describe_files(files: DataFrame, min_bytes: int) -> DataFrame:
    """Return each file's size and default status (`otherwise`), used if its lines yield none."""
    return files.withColumn("header", parse_header(F.col("content"))).select(
        "ticker",
        F.coalesce(_file_rejection_reason(min_bytes), F.lit("no_valid_row")).alias(
            "otherwise"
        ),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
    )


def _file_rejection_reason(min_bytes: int) -> Column:
    """Return the reason a file is rejected before its lines are parsed, or null if there is none."""
    missing_columns = F.array_except(F.lit(list(SEED_COLUMNS)), "header")
    return (
        F.when(F.isnull("content"), "unreadable")
        .when(F.octet_length("content") <= min_bytes, "too_small")
        .when(F.size(missing_columns) > 0, "missing_column")
    )


def _aggregate_line_outcomes(lines: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    fatal_errors = (
        F.when(F.bool_or(outcome == name), name) for name in _FATAL_OUTCOMES
    )
    return lines.groupBy("ticker").agg(
        F.coalesce(*fatal_errors, F.when(F.bool_or(outcome == "kept"), "ok")).alias(
            "verdict"
        ),
        F.count_if(outcome == "kept").alias("kept_lines"),
        F.count_if(outcome != "kept").alias("dropped_lines"),
    )
