"""Extract live P/E ratios from landed quote feed responses.

Each body is parsed once, in the task that reads it. Only symbols and numbers are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.functions import json_values
from earnlens.functions.dates import utc_midnight, utc_month
from earnlens.functions.numbers import nan_to_null, parse_number
from earnlens.operators.lookup import Lookup
from earnlens.operators.selection import keep_last
from earnlens.settings import LIVE, Run

# JSON keys that feeds use for an entry's name and ratio, in order of preference.
NAME_KEYS = ("indexSymbol", "index")
RATIO_KEYS = ("pe", "trailingPE", "PE")

OUTCOMES = ("ok", "no_response", "http_error", "not_json", "bad_body", "no_data")
FETCH_ORDER = ["fetched_at", "snapshot_id"]
EVIDENCE_COLUMNS = ["status", "content_type", "body"]


def scan_quote_snapshots(responses: DataFrame) -> DataFrame:
    """Parse each response, adding its `outcome` and, if that is `ok`, its `data` entries."""
    status = F.col("status")
    content_type = F.col("content_type")
    body = F.col("body")
    is_json_type = content_type.contains("json") | content_type.contains("javascript")
    rejection_reason = (
        F.when(status.isNull(), "no_response")
        .when(status.between(400, 599), "http_error")
        .when(content_type.isNull() | ~is_json_type, "not_json")
    )
    document = F.col("document")
    parsed = responses.withColumn(
        "document", F.when(rejection_reason.isNull(), json_values.parse_document(body))
    )
    is_well_formed = json_values.is_single_object(body, document)
    validated = parsed.withColumns(
        {
            "refusal": F.coalesce(
                rejection_reason, F.when(~is_well_formed, "bad_body")
            ),
            "data": F.when(
                is_well_formed, json_values.get_array_field(document, "data")
            ),
        }
    )
    outcome = F.coalesce(
        "refusal", F.when(F.size("data") > 0, "ok").otherwise("no_data")
    )
    return validated.select(*responses.columns, outcome.alias("outcome"), "data")


def triage_responses(responses: DataFrame, keep_refused: bool = False) -> DataFrame:
    """Return one row per snapshot, with its outcome and entry count.

    With `keep_refused`, rejected responses retain their `EVIDENCE_COLUMNS`. The bodies of valid
    responses are never shuffled.
    """
    is_rejected = F.col("outcome") != "ok"
    evidence = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in EVIDENCE_COLUMNS
        if keep_refused
    ]
    entry_count = F.zeroifnull(F.array_size("data")).alias("entry_count")
    return (
        scan_quote_snapshots(responses)
        .select(
            "snapshot_id", "feed_id", "fetched_at", "outcome", entry_count, *evidence
        )
        .distinct()
    )


def explode_entries(responses: DataFrame) -> DataFrame:
    """Return one row per entry, with its position, upper-cased name (`symbol`) and ratio `text`.

    `symbol` is empty if the entry has no name, and `text` is null if no ratio key has a value.
    Duplicate responses are not deduplicated.
    """
    entries = scan_quote_snapshots(responses).select(
        "feed_id", *FETCH_ORDER, F.posexplode_outer("data").alias("position", "entry")
    )
    entry, name = F.col("entry"), F.col("name")
    symbol = F.when(json_values.is_string(name), F.upper(name.cast("string")))
    return entries.withColumn(
        "name", json_values.first_truthy(entry, NAME_KEYS)
    ).select(
        "feed_id",
        *FETCH_ORDER,
        "position",
        F.coalesce(symbol, F.lit("")).alias("symbol"),
        json_values.first_truthy(entry, RATIO_KEYS, "string").alias("text"),
    )


def extract_symbol_quotes(responses: DataFrame) -> DataFrame:
    """Return the ratio for each snapshot and symbol.

    Only the first entry with a value is used: if that value is not numeric, the symbol has no quote
    in this snapshot. `"NaN"` produces a quote with a null ratio.
    """
    text = F.col("text")
    ratio = F.when(text == "NaN", math.nan).otherwise(parse_number(text))
    # `min_by` skips rows with a null position. A filter would evaluate `symbol` and `text` twice.
    position = F.when((F.col("symbol") != "") & text.isNotNull(), F.col("position"))
    return (
        explode_entries(responses)
        .groupBy("feed_id", "snapshot_id", "symbol", "fetched_at")
        .agg(F.min_by(ratio, position).alias("pe_ratio"))
        .filter(F.isnotnull("pe_ratio"))
        .withColumn("pe_ratio", nan_to_null(F.col("pe_ratio")))
    )


def drop_zero_ratios(quotes: DataFrame) -> DataFrame:
    """Drop zero ratios, which feeds send for a missing value. Negative and null ratios are kept."""
    return quotes.filter(~F.col("pe_ratio").eqNullSafe(0.0))


def extract_live_ratio(responses: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row for each tracked ticker quoted in each snapshot."""
    symbol_lookup = Lookup(symbols.select("symbol", "ticker"))
    quotes = symbol_lookup.join(extract_symbol_quotes(responses), "symbol")
    return quotes.select("snapshot_id", "ticker", "fetched_at", "pe_ratio")


def live_month_rows(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the latest quote per ticker and UTC month as a history row labelled live.

    Deduplicating before the join reduces even a symbol listed by every feed to one row per month.
    """
    with_month = quotes.drop("feed_id").withColumn("date", utc_month("fetched_at"))
    latest = keep_last(with_month, ["symbol", "date"], FETCH_ORDER)
    return latest.join(symbols.select("symbol", "ticker"), "symbol").select(
        "ticker",
        "date",
        "pe_ratio",
        F.lit(LIVE).alias("pe_source"),
        "snapshot_id",
        "fetched_at",
    )


def current_live_ratio(responses: DataFrame, symbols: DataFrame, run: Run) -> DataFrame:
    """Return each ticker's latest quote in the run's month as of the run time, if it has one."""
    current_month = responses.filter(
        F.col("fetched_at").between(utc_midnight(run.month), run.time)
    )
    return live_month_rows(
        drop_zero_ratios(extract_symbol_quotes(current_month)), run.restrict(symbols)
    )


def closing_ratios(responses: DataFrame, symbols: DataFrame, run: Run) -> DataFrame:
    """Return each ticker's last non-null, non-zero ratio for every month ended before the run."""
    past_months = responses.filter(F.col("fetched_at") < utc_midnight(run.month))
    return live_month_rows(
        extract_symbol_quotes(past_months).filter("pe_ratio != 0"),
        run.restrict(symbols),
    )
