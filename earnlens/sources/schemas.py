"""Declared schemas. Any extra columns in a source file are ignored."""

from __future__ import annotations

# The valuation table's columns and their storage types, in schema order.
VALUATION_TYPES = {
    "date": "date",
    "ticker": "string",
    "open": "decimal(12,2)",
    "high": "decimal(12,2)",
    "low": "decimal(12,2)",
    "close": "decimal(12,2)",
    "volume": "bigint",
    "pe_ratio": "decimal(8,2)",
    "eps_ttm": "decimal(10,4)",
    "pe_source": "string",
    "updated_at": "timestamp",
}
VALUATION_COLUMNS = list(VALUATION_TYPES)
VALUATION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in VALUATION_TYPES.items()
)
VALUATION_KEY = ["ticker", "date"]
REQUIRED_COLUMNS = ["date", "ticker", "close", "updated_at"]
DECIMAL_COLUMNS = ["open", "high", "low", "close", "pe_ratio", "eps_ttm"]

INPUT_SCHEMAS = {
    "symbols": "ticker string, symbol string, feed_id bigint, sector string",
    "ticks": "tick_id bigint, ticker string, ts timestamp_ntz, price double, qty bigint",
    "raw_bars": (
        "bar_id bigint, ticker string, bar_ts timestamp, tz_name string, open double, "
        "high double, low double, close double, adj_close double, volume bigint, "
        "dividends double, stock_splits double"
    ),
    "ratio_files": "ticker string, content string",
    "backup_pairs": "pair_id bigint, ticker string, date string, pe_ratio double",
    "quote_responses": (
        "snapshot_id bigint, feed_id bigint, fetched_at timestamp, status int, "
        "content_type string, body string"
    ),
    "published_eps": (
        "release_id bigint, ticker string, date date, eps_ttm decimal(10,4), published_on date"
    ),
    "stored_valuations": VALUATION_SCHEMA,
    "staged_rows": (
        "row_id bigint, batch_id bigint, date date, ticker string, open double, high double, "
        "low double, close double, volume string, pe_ratio double, eps_ttm double, "
        "pe_source string, updated_at timestamp"
    ),
}
