"""SQL views and common queries on the valuation table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.analytics.percentiles import percent_rank
from earnlens.operators.selection import latest_n_rows
from earnlens.sources.schemas import VALUATION_TYPES

LATEST_VIEW = """
SELECT date, ticker, open, high, low, close, volume, pe_ratio, eps_ttm, pe_source, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age FROM {table})
WHERE age = 1
"""

_PE_CHANGE_PCT_SQL = (
    "CAST(try_divide(100 * (pe_current - pe_1y_ago), pe_1y_ago) AS DECIMAL(14, 2))"
)

# With dates encoded as yyyymmdd integers, the same day a year earlier is at offset -10000. A leap
# day maps to 28 February at offset -10001. A range window needs one shuffle; a self-join needs two.
YEAR_OVER_YEAR_VIEW = f"""
SELECT *, {_PE_CHANGE_PCT_SQL} AS pe_change_pct
FROM (
    SELECT ticker, date, close AS price, pe_ratio AS pe_current,
        CASE WHEN day_no % 10000 = 229
            THEN first(pe_ratio) OVER (PARTITION BY ticker ORDER BY day_no
                RANGE BETWEEN 10001 PRECEDING AND 10001 PRECEDING)
            ELSE first(pe_ratio) OVER (PARTITION BY ticker ORDER BY day_no
                RANGE BETWEEN 10000 PRECEDING AND 10000 PRECEDING)
        END AS pe_1y_ago
    FROM (SELECT *, year(date) * 10000 + month(date) * 100 + day(date) AS day_no FROM {{table}})
)
"""

# Equivalent view for tables that support pruning by date. A `date` predicate cannot be pushed down
# through the window above, but it can be pushed through a GROUP BY on date to each scan. Each ratio
# is therefore shifted forward a year and grouped with the row on that date: 28 February also maps
# to a leap day, and a leap day maps to no date.
# Without a date predicate, this needs three scans where the window version needs one.
YEAR_OVER_YEAR_BY_DATE_VIEW = f"""
WITH held AS (SELECT ticker, date, close, pe_ratio FROM {{table}}), meeting AS (
    SELECT ticker, date, true AS is_held, close, pe_ratio, NULL AS earlier FROM held
    UNION ALL
    SELECT ticker, add_months(date, 12), false, NULL, NULL, pe_ratio FROM held
    WHERE day(add_months(date, 12)) = day(date)
    UNION ALL
    SELECT ticker, add_months(date, 12) + 1, false, NULL, NULL, pe_ratio FROM held
    WHERE month(date) = 2 AND day(add_months(date, 12) + 1) = 29
)
SELECT *, {_PE_CHANGE_PCT_SQL} AS pe_change_pct
FROM (
    SELECT ticker, date, max(close) AS price, max(pe_ratio) AS pe_current, max(earlier) AS pe_1y_ago
    FROM meeting
    GROUP BY ticker, date
    HAVING bool_or(is_held)
)
"""

NEWEST_VIEW = """
SELECT date, ticker, open, high, low, close, volume, pe_ratio, eps_ttm, pe_source, updated_at
FROM {table}
ORDER BY date DESC, ticker
LIMIT 1
"""

RECENT_YOY_VIEW = f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS position
    FROM ({YEAR_OVER_YEAR_VIEW})
)
WHERE position <= 24
"""

# View definitions, keyed by the suffix appended to the table name.
SQL_VIEWS = {
    "latest": LATEST_VIEW,
    "newest": NEWEST_VIEW,
    "yoy": YEAR_OVER_YEAR_VIEW,
    "recent_yoy": RECENT_YOY_VIEW,
}


def latest_snapshot(
    valuations: DataFrame, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the latest row per group (overall if `by` is empty), even if its ratio is null."""
    return latest_n_rows(valuations, 1, by).select(*VALUATION_TYPES)


def year_over_year(valuations: DataFrame) -> DataFrame:
    """Compare each row's ratio with the same ticker's ratio exactly one calendar year earlier."""
    return valuations.sparkSession.sql(YEAR_OVER_YEAR_VIEW, table=valuations)


def last_n_months(
    valuations: DataFrame, n: int = 12, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the close and ratio of the latest `n` rows per group (overall if `by` is empty)."""
    return latest_n_rows(
        valuations.select("ticker", "date", "close", "pe_ratio"), n, by
    )


def recent_yoy(
    valuations: DataFrame, n: int = 24, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the latest `n` year-over-year comparisons per group."""
    return latest_n_rows(year_over_year(valuations), n, by)


def yearly_ratio_stats(valuations: DataFrame) -> DataFrame:
    """Compute the yearly mean, minimum and maximum ratio, per ticker and across all tickers."""
    with_year = valuations.withColumn("year", F.year("date"))
    stats = with_year.groupingSets(
        [["ticker", "year"], ["year"]], "ticker", "year"
    ).agg(
        F.when(F.grouping("ticker") == 1, "all").otherwise("ticker").alias("scope"),
        *_ratio_summary_aggs(F.col("pe_ratio")),
    )
    return stats.fillna({"ticker": "*"}).select(
        "scope", "ticker", "year", "avg_pe", "min_pe", "max_pe"
    )


def valuation_dashboard(valuations: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per ticker with its latest ratio, YoY change, percentile, range and coverage.

    Every step is partitioned by ticker, so the table is scanned and shuffled only once.
    """
    snapshot_cols = ("date", "price", "pe_current", "pe_change_pct")
    ticker_window = Window.partitionBy("ticker")
    ratio = F.col("pe_current")
    latest_ratio = F.col("newest_ratio")
    latest_exprs = {
        "newest_date": F.max("date").over(ticker_window),
        "newest_ratio": F.max_by(ratio, "date").over(ticker_window),
    }
    percentile = percent_rank(F.count_if(ratio < latest_ratio), F.count("*"))
    ticker_summary = (
        year_over_year(valuations)
        .withColumns(latest_exprs)
        .groupBy("ticker")
        .agg(
            *(F.max_by(name, "date").alias(name) for name in snapshot_cols),
            F.when(F.count(latest_ratio) > 0, percentile).alias("pe_percentile"),
            *_ratio_summary_aggs(
                F.when(F.year("date") == F.year("newest_date"), ratio)
            ),
            F.count("*").alias("total_rows"),
            F.count(ratio).alias("covered_rows"),
        )
    )
    with_sector = ticker_summary.join(
        symbols.select("ticker", "sector"), "ticker", "left"
    )
    return with_sector.select("ticker", "sector", *ticker_summary.columns[1:])


def _ratio_summary_aggs(ratio: Column) -> list[Column]:
    # Avoid double rounding: `avg` rounds to six decimal places, which can change the final result.
    mean = F.try_divide(F.sum(ratio), F.count(ratio)).cast(VALUATION_TYPES["pe_ratio"])
    return [
        mean.alias("avg_pe"),
        F.min(ratio).alias("min_pe"),
        F.max(ratio).alias("max_pe"),
    ]
