"""Queries over a run's inputs and the valuations built from them, before anything is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnlens.jobs.inputs import RunInputs
from earnlens.operators import coverage, history, prices, quotes, valuations
from earnlens.session import materialize, new_scratch_path
from earnlens.settings import DEFAULT_RUN, Run
from earnlens.sources.landing import Inputs, Landing
from earnlens.sources.reports import Reports


def load_monthly_prices(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load adjusted monthly prices for the run's window, dated at the local start of the month."""
    return RunInputs(Landing.at(spark, folder), run).prices()


def rebuild_adjusted_prices(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Adjust prices for reported splits and dividends, alongside the provider's adjustment."""
    return prices.adjust_for_actions(Landing.at(spark, folder).read("raw_bars"))


def monthly_ohlcv(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Aggregate the full trade archive into monthly OHLCV bars."""
    return prices.monthly_ohlcv(Landing.at(spark, folder).read("ticks"))


def scan_ratio_csv(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Parse every seed file line into typed columns, with its validity and any rejection reason."""
    return history.scan_ratio_csv(Landing.at(spark, folder).read("ratio_files"))


def load_ratio_history(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load each ticker's P/E history from its seed file or the backup, and report fallbacks."""
    inputs = RunInputs(Landing.at(spark, folder), run)
    reports = Reports(spark, new_scratch_path(spark, "history"))
    reports.publish({"fallback_tickers": inputs.fallback_tickers()})
    reports.warn_of("fallback_tickers", "tickers fell back to the backup")
    return inputs.history()


def extract_live_ratios(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Extract each tracked ticker's P/E from every valid quote response."""
    landing = Landing.at(spark, folder)
    return quotes.extract_live_ratio(
        landing.read("quote_responses"), landing.read("symbols")
    )


def current_live_ratio(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each ticker's live P/E for the run month."""
    return RunInputs(Landing.at(spark, folder), run).live()


def build_valuations(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Enrich monthly prices with P/E, its source and implied EPS. Report months with no P/E."""
    valuations_df = materialize(_build_run_valuations(spark, folder, run))
    reports = Reports(spark, new_scratch_path(spark, "build"))
    reports.publish({"missing_ratios": coverage.missing_ratio_months(valuations_df)})
    reports.warn_of("missing_ratios", "priced months have no ratio")
    return valuations_df


def run_coverage_report(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count each ticker's priced months that have a P/E, broken down by source."""
    return coverage.source_counts(_build_run_valuations(spark, folder, run))


def missing_ratio_months(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the run's months that have a price but no P/E."""
    return coverage.missing_ratio_months(_build_run_valuations(spark, folder, run))


def tail_sample(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Preview each ticker's five most recent valuation rows before they are written."""
    return coverage.tail_sample(_build_run_valuations(spark, folder, run))


def series_extent(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return per-ticker row counts and date ranges of prices, history and history plus live P/E."""
    inputs = RunInputs(Landing.at(spark, folder), run)
    return coverage.input_extents(inputs.prices(), inputs.history(), inputs.live())


def scaled_ratio(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Approximate P/E history, for tickers with none, as close divided by current implied EPS."""
    inputs = RunInputs(Landing.at(spark, folder), run)
    return valuations.scaled_ratio(inputs.prices(), inputs.live())


def _build_run_valuations(spark: SparkSession, folder: Inputs, run: Run) -> DataFrame:
    return RunInputs(Landing.at(spark, folder), run).valuations()
