"""Data quality queries over the inputs and the stored valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.analytics import trends
from earnlens.jobs import refresh, triage
from earnlens.jobs.inputs import RunInputs
from earnlens.operators import (
    audits,
    constraints,
    coverage,
    feeds,
    history,
    quotes,
    revisions,
)
from earnlens.plans import loading
from earnlens.session import materialize, new_scratch_path
from earnlens.settings import DEFAULT_RUN, Run
from earnlens.sources.landing import Inputs, Landing
from earnlens.sources.reports import Reports
from earnlens.sources.schemas import VALUATION_COLUMNS


def ratio_file_audit(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Report whether each ticker's seed file is used, or why it falls back to the backup."""
    landing = Landing.at(spark, folder)
    files_df = landing.read("ratio_files")
    backup_df = landing.read("backup_pairs")
    return audits.ratio_file_audit(
        files_df, history.scan_ratio_csv(files_df), backup_df
    )


def seed_backup_reconciliation(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Reconcile each seed file in use against its backup."""
    landing = Landing.at(spark, folder)
    lines_df = materialize(history.scan_ratio_csv(landing.read("ratio_files")))
    return audits.seed_backup_reconciliation(lines_df, landing.read("backup_pairs"))


def scaled_ratio_error(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure the yearly error of P/E scaled from current EPS against the recorded history."""
    history_df = RunInputs(Landing.at(spark, folder), run).history()
    return audits.scaled_ratio_error(
        loading.scaled_ratio(spark, folder, run), history_df
    )


def ticks_outside_bar_range(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find trades that are inconsistent with the provider's monthly bars."""
    landing = Landing.at(spark, folder)
    return audits.ticks_outside_bar_range(
        landing.read("ticks"), landing.read("raw_bars")
    )


def untracked_trade_tickers(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find untracked tickers in the trade archive and suggest the likely intended symbol."""
    landing = Landing.at(spark, folder)
    return audits.untracked_trade_tickers(
        landing.read("ticks"), landing.read("symbols")
    )


def implied_eps_error(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Measure the yearly error of the EPS implied by close and P/E against published EPS."""
    landing = Landing.at(spark, folder)
    stored_df = landing.read("stored_valuations")
    published_eps_df = landing.read("published_eps")
    return audits.implied_eps_error(stored_df, published_eps_df)


def live_ratio_error(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure the error of each completed month's last live quotes against the recorded history."""
    inputs = RunInputs(Landing.at(spark, folder), run)
    return audits.live_ratio_error(inputs.closing_quotes(), inputs.history())


def triage_quote_responses(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Classify every quote response by outcome and quarantine rejected responses in a report."""
    reports = Reports(spark, new_scratch_path(spark, "triage"))
    return triage.triage(Landing.at(spark, folder).read("quote_responses"), reports)


def feed_outages(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find each feed's outages (consecutive failed fetches), with start, length and recovery."""
    responses_df = Landing.at(spark, folder).read("quote_responses")
    return feeds.feed_outages(quotes.triage_responses(responses_df))


def feed_key_drift(spark: SparkSession, folder: Inputs) -> DataFrame:
    """List the keys and value types per feed and month to detect schema drift."""
    return feeds.feed_key_drift(Landing.at(spark, folder).read("quote_responses"))


def unmapped_feed_names(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find names in the feeds that do not map to a tracked symbol."""
    landing = Landing.at(spark, folder)
    return feeds.unmapped_feed_names(
        landing.read("quote_responses"), landing.read("symbols")
    )


def conform_staged_rows(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Cast staged rows to the table schema and flag rows with a value that overflows its type."""
    staged_df = Landing.at(spark, folder).read_as_sent("staged_rows")
    overflow_flag = constraints.has_overflowed().alias("overflowed")
    conformed_df = constraints.prepare_for_storage(staged_df, run.time)
    return conformed_df.select("row_id", "batch_id", *VALUATION_COLUMNS, overflow_flag)


def constraint_violations(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return staged rows the valuation table would reject, with each constraint they violate."""
    staged_df = Landing.at(spark, folder).read_as_sent("staged_rows")
    return constraints.constraint_violations(
        constraints.check_batches(staged_df, run.time)
    )


def bar_revisions(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find monthly bars that the price provider resent with different values."""
    return revisions.find_bar_revisions(Landing.at(spark, folder).read("raw_bars"))


def eps_restatements(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find periods whose published EPS was restated, with the size and lag of the restatement."""
    return revisions.find_eps_restatements(
        Landing.at(spark, folder).read("published_eps")
    )


def feed_disagreement(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find feeds that deviate from the others, since the latest quote for a name takes priority."""
    responses_df = Landing.at(spark, folder).read("quote_responses")
    return feeds.feed_disagreement(quotes.extract_symbol_quotes(responses_df))


def frozen_ratio_runs(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Find periods in which a stored P/E stayed constant while the price changed."""
    return trends.frozen_ratio_runs(Landing.at(spark, folder).read("stored_valuations"))


def source_counts(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Report the stored table's yearly P/E coverage, broken down by source."""
    stored_df = Landing.at(spark, folder).read("stored_valuations")
    return coverage.source_counts(
        stored_df.withColumn("year", F.year("date")), by=["year"]
    )


def stale_tickers(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find tracked tickers whose stored P/E is stale, with the action needed to update each."""
    landing = Landing.at(spark, folder)
    valuations_df = materialize(RunInputs(landing, run).valuations())
    rejected_df = refresh.validate(valuations_df).refused
    stored_df = landing.read("stored_valuations")
    symbols_df = run.restrict(landing.read("symbols"))
    return coverage.stale_tickers(
        stored_df, valuations_df, rejected_df, symbols_df, run.month
    )
