"""Analytical queries over the stored valuations and the trade archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnlens.analytics import (
    daily,
    market,
    percentiles,
    portfolios,
    savings,
    sketches,
    trends,
    views,
)
from earnlens.sources.landing import Inputs, Landing


def latest_snapshot(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Return the latest valuation row for each ticker."""
    return views.latest_snapshot(_read_stored_valuations(spark, folder))


def year_over_year(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compare each month's P/E with the same ticker's P/E one calendar year earlier."""
    return views.year_over_year(_read_stored_valuations(spark, folder))


def last_12_months(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Return the 12 most recent closes and P/E ratios for each ticker."""
    return views.last_n_months(_read_stored_valuations(spark, folder))


def newest_rows_pooled(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Return the 12 most recent rows across all tickers as a quick freshness check."""
    return views.last_n_months(_read_stored_valuations(spark, folder), by=())


def recent_yoy(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Return the 24 most recent year-over-year comparisons for each ticker."""
    return views.recent_yoy(_read_stored_valuations(spark, folder))


def yearly_ratio_stats(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute the yearly mean, minimum and maximum P/E, per ticker and overall."""
    return views.yearly_ratio_stats(_read_stored_valuations(spark, folder))


def valuation_dashboard(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Summarise each ticker's latest P/E, year-over-year change, percentile, range and coverage."""
    return views.valuation_dashboard(
        _read_stored_valuations(spark, folder), _read_symbols(spark, folder)
    )


def ratio_percentile(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute each month's P/E percentile within its ticker's full history."""
    return percentiles.ratio_percentile(_read_stored_valuations(spark, folder))


def ratio_percentile_pooled(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute the exact rank of every stored P/E across all tickers and months."""
    return percentiles.ratio_percentile_pooled(_read_stored_valuations(spark, folder))


def point_in_time_percentile(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute each month's point-in-time P/E percentile against its ticker's earlier months."""
    return percentiles.point_in_time_percentile(_read_stored_valuations(spark, folder))


def valuation_regime_spans(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find the periods when each ticker was cheap, fair or expensive relative to its history."""
    return percentiles.valuation_regime_spans(_read_stored_valuations(spark, folder))


def forward_return_by_percentile(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Aggregate forward returns by point-in-time P/E decile to test whether low P/E outperforms."""
    return percentiles.forward_return_by_percentile(
        _read_stored_valuations(spark, folder)
    )


def value_portfolio_backtest(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Backtest P/E quintile portfolios, rebalanced monthly, with turnover and compounded value."""
    return portfolios.value_portfolio_backtest(_read_stored_valuations(spark, folder))


def savings_plan_backtest(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Backtest monthly savings per ticker, with and without deferring purchases at a high P/E."""
    return savings.savings_plan_backtest(_read_stored_valuations(spark, folder))


def rolling_valuation_bands(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute each ticker's rolling five-year P/E mean and spread, and each month's deviation."""
    return trends.rolling_valuation_bands(_read_stored_valuations(spark, folder))


def cyclically_adjusted_ratio(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute the cyclically adjusted P/E: price divided by ten-year average earnings."""
    return trends.cyclically_adjusted_ratio(_read_stored_valuations(spark, folder))


def return_decomposition(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Decompose each one-year price change into earnings growth and change in the P/E multiple."""
    return trends.return_decomposition(_read_stored_valuations(spark, folder))


def valuation_drawdowns(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find drawdowns of at least 20% from a peak close, with the P/E at their start and end."""
    return trends.valuation_drawdowns(_read_stored_valuations(spark, folder))


def fill_ratio_from_last_eps(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Impute missing P/E ratios from the month's close and the last known EPS."""
    return trends.fill_ratio_from_last_eps(_read_stored_valuations(spark, folder))


def history_gaps(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find the ranges of months that need a backfill."""
    return trends.history_gaps(_read_stored_valuations(spark, folder))


def sector_valuation_rollup(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Roll up monthly P/E level and coverage by sector and for the whole market."""
    return market.sector_valuation_rollup(
        _read_stored_valuations(spark, folder), _read_symbols(spark, folder)
    )


def cheapest_in_sector(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Screen for the five lowest P/E ratios per sector and month."""
    return market.cheapest_in_sector(
        _read_stored_valuations(spark, folder), _read_symbols(spark, folder)
    )


def earnings_basis_breaks(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Detect months in which implied earnings jump for many tickers at once."""
    return market.earnings_basis_breaks(_read_stored_valuations(spark, folder))


def rebase_ratio_history(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Rebase each ticker's P/E history to its latest earnings basis and re-rank it."""
    return market.rebase_ratio_history(_read_stored_valuations(spark, folder))


def daily_ratio_as_known(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute point-in-time daily P/E from each day's last trade and the EPS published by then."""
    landing = Landing.at(spark, folder)
    return daily.daily_ratio_as_known(
        landing.read("ticks"), landing.read("published_eps")
    )


def approx_yearly_ratio_quantiles(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Estimate yearly P/E quantiles, which are more robust to typos than the min and max."""
    return sketches.approx_yearly_ratio_quantiles(
        _read_stored_valuations(spark, folder)
    )


def approx_pooled_percentile(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Estimate the percentile of each ticker's latest non-null P/E among all stored ratios."""
    return sketches.approx_pooled_percentile(_read_stored_valuations(spark, folder))


def approx_traded_tickers(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Estimate distinct traded tickers per day, month and year to reveal gaps in the archive."""
    return sketches.approx_traded_tickers(Landing.at(spark, folder).read("ticks"))


def _read_stored_valuations(spark: SparkSession, folder: Inputs) -> DataFrame:
    return Landing.at(spark, folder).read("stored_valuations")


def _read_symbols(spark: SparkSession, folder: Inputs) -> DataFrame:
    return Landing.at(spark, folder).read("symbols")
