"""Reconciliation and data quality checks across input sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.functions.numbers import is_finite, is_positive
from earnlens.operators import history, prices
from earnlens.operators.lookup import Lookup
from earnlens.operators.medians import exact_median
from earnlens.operators.valuations import latest_releases
from earnlens.session import materialize
from earnlens.sources.schemas import VALUATION_KEY

# An estimate within this percentage of the actual value counts towards `close_pairs`.
_TOLERANCE_PCT = 5


def ratio_file_audit(
    seed_files: DataFrame, seed_lines: DataFrame, backup_pairs: DataFrame
) -> DataFrame:
    """For each ticker with a seed file or backup, report whether the file is used and, if not, why."""
    file_statuses = history.validate_seed_files(seed_files, seed_lines)
    backup_counts = backup_pairs.groupBy("ticker").agg(
        F.count("*").alias("backup_rows")
    )
    return file_statuses.join(backup_counts, "ticker", "full").fillna(
        {"verdict": "missing", "kept_lines": 0, "dropped_lines": 0, "backup_rows": 0}
    )


def seed_backup_reconciliation(
    seed_lines: DataFrame, backup_pairs: DataFrame
) -> DataFrame:
    """Compare each seed file in use with the backup, date by date."""
    combined = history.seed_ratio_table(seed_lines).unionByName(
        history.backup_ratio_table(backup_pairs)
    )
    seeded = history.seeded_tickers(seed_lines).join(combined, "ticker", "left_semi")
    by_date = seeded.groupBy(VALUATION_KEY).agg(
        *(
            F.max_by(
                "pe_ratio", F.when(F.col("origin") == origin, F.col("sequence"))
            ).alias(origin)
            for origin in ("csv", "backup")
        )
    )
    seed, backup = F.col("csv"), F.col("backup")
    return by_date.groupBy("ticker").agg(
        F.count_if(seed == backup).alias("equal_dates"),
        F.count_if(seed != backup).alias("differing_dates"),
        F.count_if(backup.isNull()).alias("seed_only"),
        F.count_if(seed.isNull()).alias("backup_only"),
        F.max(F.abs(seed - backup)).alias("max_abs_diff"),
    )


def scaled_ratio_error(scaled: DataFrame, recorded: DataFrame) -> DataFrame:
    """Compute the yearly error of ratios scaled from current earnings against recorded ratios."""
    estimate = F.col("estimate")
    actual = F.col("truth")
    estimates = scaled.select(*VALUATION_KEY, F.col("pe_ratio").alias("estimate"))
    actuals = recorded.select(*VALUATION_KEY, F.col("pe_ratio").alias("truth"))
    pairs = estimates.join(actuals, VALUATION_KEY).filter(
        is_positive(estimate) & is_positive(actual)
    )
    return pairs.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("pairs"),
        F.count_distinct("ticker").alias("tickers"),
        F.avg(estimate).alias("mean_scaled_pe"),
        F.avg(actual).alias("mean_recorded_pe"),
        F.avg(100 * F.abs(estimate - actual) / actual).alias("mean_abs_error_pct"),
    )


def ticks_outside_bar_range(ticks: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Return trades that have no bar or fall outside the unadjusted range of their month's bar.

    Deduplication runs on the findings rather than on the whole archive.
    """
    monthly_bars = prices.align_to_month(
        prices.normalize_bars(raw_bars), "bar_ts", "tz_name"
    )
    bar_ranges = Lookup(
        prices.keep_latest_fetch(monthly_bars).select(
            *VALUATION_KEY, "bar_id", "low", "high"
        )
    )
    below_low = F.col("price") < F.col("low")
    above_high = F.col("price") > F.col("high")
    no_bar = F.isnull("bar_id")
    finding = (
        F.when(no_bar, "no_bar")
        .when(below_low, "below_low")
        .when(above_high, "above_high")
    )
    crossed_bound = F.when(below_low, F.col("low")).when(above_high, F.col("high"))
    return (
        bar_ranges.join(prices.filter_valid_ticks(ticks), VALUATION_KEY, "left")
        .select(
            "tick_id",
            "ticker",
            "date",
            "price",
            finding.alias("finding"),
            crossed_bound.alias("crossed"),
        )
        .filter(F.isnotnull("finding"))
        .distinct()
    )


def untracked_trade_tickers(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return untracked tickers that have trades, for which a backfill would write orphan rows.

    `probably_means` is the tracked ticker that differs only in case and surrounding spaces, if any.
    """
    normalized_ticker = F.upper(F.trim("ticker")).alias("spelling")
    suggestions = symbols.groupBy(normalized_ticker).agg(
        F.min("ticker").alias("probably_means")
    )
    untracked = (
        Lookup(symbols.select("ticker"))
        .join(prices.filter_valid_ticks(ticks), "ticker", "left_anti")
        .groupBy("ticker")
        .agg(
            F.count_distinct("tick_id").alias("trades"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return (
        untracked.select("*", normalized_ticker)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def implied_eps_error(valuations: DataFrame, published: DataFrame) -> DataFrame:
    """Compute the yearly error of stored implied EPS against the latest published EPS, if positive.

    Closes are adjusted for later dividends and ratios are not, so earlier years are biased low.
    """
    releases = latest_releases(published).withColumnRenamed("eps_ttm", "truth")
    pairs = valuations.join(releases, VALUATION_KEY).withColumn("year", F.year("date"))
    return _error_summary(pairs, "year", F.col("eps_ttm"), F.col("truth"))


def live_ratio_error(closing_quotes: DataFrame, recorded: DataFrame) -> DataFrame:
    """Compute the error of each month's last live quotes against its recorded historical ratios.

    This measures how good a proxy those quotes are when they are rolled into the seed.
    """
    actuals = recorded.select(*VALUATION_KEY, F.col("pe_ratio").alias("truth"))
    pairs = closing_quotes.join(actuals, VALUATION_KEY)
    return _error_summary(pairs, "date", F.col("pe_ratio"), F.col("truth"))


def _error_summary(
    pairs: DataFrame, group_col: str, estimate: Column, actual: Column
) -> DataFrame:
    """Aggregate pairs of positive values into a count, a count within tolerance and a median error."""
    error_pct = 100 * (estimate.cast("double") / actual.cast("double") - 1)
    errors = materialize(
        pairs.filter((estimate > 0) & (actual > 0)).select(
            group_col, error_pct.alias("error")
        )
    )
    totals = errors.groupBy(group_col).agg(
        F.count("*").alias("pairs"),
        F.count_if(F.abs("error") <= _TOLERANCE_PCT).alias("close_pairs"),
    )
    medians = exact_median(errors.filter(is_finite(errors.error)), [group_col], "error")
    return totals.join(
        medians.withColumnRenamed("median", "median_error_pct"), group_col, "left"
    )
