"""Tests for reconciliation checks between inputs. All data errors here are synthetic."""

import pytest

from earnlens.operators import (
    audits,
    feeds,
    history,
    quotes,
    revisions,
    valuations,
)
from tests.support import (
    make_bar,
    day,
    make_df,
    make_quote_response,
    rows,
    make_valuation_row,
    parse_utc,
)

MAY, JUNE = "2025-05-01", "2025-06-01"


def make_dated_df(spark, column, *values):
    records = [dict(zip(("ticker", "date", column), value)) for value in values]
    return make_df(spark, f"ticker string, date date, {column} double", records)


def make_published_eps_df(spark, *releases):
    columns = ("ticker", "date", "eps_ttm", "published_on")
    records = [
        dict(zip(columns, release), release_id=n) for n, release in enumerate(releases)
    ]
    return make_df(spark, "published_eps", records)


def test_suggests_tracked_ticker_for_misspelled_ticker(spark):
    trades = [
        (1, "AB", 5),
        (2, "ab ", 5),
        (2, "ab ", 5),
        (3, "ab ", 5),
        (4, "NEW", 5),
        (5, "X", 0),
    ]
    ticks = [
        {"tick_id": n, "ticker": t, "ts": "2025-01-02", "price": p}
        for n, t, p in trades
    ]
    untracked_df = audits.untracked_trade_tickers(
        make_df(spark, "ticks", ticks), make_df(spark, "symbols", [{"ticker": "AB"}])
    )
    actual = rows(untracked_df, "ticker", "trades", "probably_means")
    assert actual == [("NEW", 1, None), ("ab ", 2, "AB")]


def test_implied_eps_is_compared_with_latest_positive_release(spark):
    implied_eps = {"A": 8, "B": 10.2, "loss": 1, "unpublished": 1}
    records = [
        make_valuation_row(ticker, "2024-01-01", eps_ttm=eps)
        for ticker, eps in implied_eps.items()
    ]
    published_df = make_published_eps_df(
        spark,
        ("A", "2024-01-01", 10, "2024-06-01"),
        ("A", "2024-01-01", 8, "2024-02-01"),
        ("B", "2024-01-01", 10, "2024-02-01"),
        ("loss", "2024-01-01", 0, "2024-02-01"),
    )
    errors_df = audits.implied_eps_error(
        make_df(spark, "stored_valuations", records), published_df
    )
    assert rows(errors_df) == [(2024, 2, 1, pytest.approx(-9))]


def test_reverted_restatement_is_not_reported(spark):
    published_df = make_published_eps_df(
        spark,
        ("A", "2024-01-01", -4, "2024-02-01"),
        ("A", "2024-01-01", -2, "2024-02-11"),
        ("A", "2024-01-01", None, "2024-03-01"),
        *(("B", "2024-01-01", eps, "2024-02-01") for eps in (1, 2, 1)),
    )
    restatements = rows(
        revisions.find_eps_restatements(published_df),
        "ticker",
        "change_pct",
        "days_later",
    )
    assert restatements == [("A", 50, 10)]


def test_only_changed_bars_are_reported_as_revisions(spark):
    bars = [make_bar(n, ticker, "2024-01-01") for n, ticker in enumerate("AAB")]
    bars.append(make_bar(3, "B", "2024-01-20", adj_close=90.0, volume=None))
    assert rows(revisions.find_bar_revisions(make_df(spark, "raw_bars", bars))) == [
        ("B", day("2024-01-01"), 2, "adj_close,volume", 100, 90, -10)
    ]


def compute_feed_disagreement(spark, *feed_quotes):
    responses = [
        make_quote_response(
            n, "2025-01-02", {"index": symbol, "pe": ratio}, feed_id=feed_id
        )
        for n, (feed_id, symbol, ratio) in enumerate(feed_quotes)
    ]
    return feeds.feed_disagreement(
        quotes.extract_symbol_quotes(make_df(spark, "quote_responses", responses))
    )


def test_feed_disagreement_uses_latest_quote_per_day(spark):
    feed_quotes = [
        (1, "X", 99),
        (1, "X", 20),
        (2, "X", 20),
        (3, "X", 200),
        (3, "ALONE", 5),
        (4, "X", 20),
    ]
    actual = rows(
        compute_feed_disagreement(spark, *feed_quotes),
        "feed_id",
        "comparisons",
        "outliers",
    )
    assert actual == [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 1, 0)]


def test_feed_disagreement_uses_leave_one_out_median(spark):
    disagreement_df = compute_feed_disagreement(
        spark, (1, "X", 20), (2, "X", 20), (3, "X", 22), (4, "X", 22)
    )
    low = (1, pytest.approx(100 * 2 / 22))
    high = (1, pytest.approx(10))
    assert rows(disagreement_df, "outliers", "worst_gap_pct") == [low, low, high, high]


def test_outage_spans_first_failure_to_next_success(spark):
    entry = {"index": "X", "pe": 1}
    statuses = [200, None, 503, 200, 200, 404]
    responses = [
        make_quote_response(n, f"2025-01-0{n + 1}", entry, status=s)
        for n, s in enumerate(statuses)
    ]
    responses += [
        responses[1],
        make_quote_response(9, "2025-01-02T12:00", entry, feed_id=2),
    ]
    outages_df = feeds.feed_outages(
        quotes.triage_responses(make_df(spark, "quote_responses", responses))
    )
    assert rows(outages_df) == [
        (
            1,
            1,
            parse_utc("2025-01-02"),
            parse_utc("2025-01-03"),
            parse_utc("2025-01-04"),
            2,
            "no_response",
        ),
        (5, 1, parse_utc("2025-01-06"), parse_utc("2025-01-06"), None, 1, "http_error"),
    ]


def test_scaled_ratios_and_their_error_against_history(spark):
    closes = [("A", "2024-06-01", 50.0), ("A", MAY, None), ("A", JUNE, 100.0)]
    closes += [
        ("loss", JUNE, 100.0),
        ("unquoted", JUNE, 100.0),
        ("unpriced", MAY, 100.0),
    ]
    live_df = make_dated_df(
        spark,
        "pe_ratio",
        ("A", JUNE, 20.0),
        ("loss", JUNE, -4.0),
        ("unpriced", JUNE, 5.0),
    )
    scaled_df = valuations.scaled_ratio(make_dated_df(spark, "close", *closes), live_df)
    assert rows(scaled_df) == [
        ("A", day("2024-06-01"), 50, 5, 10, "scaled"),
        ("A", day(MAY), None, 5, None, "scaled"),
        ("A", day(JUNE), 100, 5, 20, "scaled"),
    ]
    history_df = make_dated_df(
        spark, "pe_ratio", ("A", "2024-06-01", 8.0), ("A", MAY, 9.0), ("A", JUNE, 25.0)
    )
    errors_df = audits.scaled_ratio_error(scaled_df, history_df)
    assert rows(errors_df) == [(2024, 1, 1, 10, 8, 25), (2025, 1, 1, 20, 25, 20)]


def test_live_quotes_are_compared_with_positive_historical_ratios(spark):
    closing_df = make_dated_df(
        spark, "pe_ratio", ("A", MAY, 20.8), ("B", MAY, 30.0), ("C", MAY, 10.0)
    )
    history_df = make_dated_df(
        spark, "pe_ratio", ("A", MAY, 20.0), ("B", MAY, 20.0), ("C", MAY, -1.0)
    )
    assert rows(audits.live_ratio_error(closing_df, history_df)) == [
        (day(MAY), 2, 1, pytest.approx(27))
    ]


def test_seed_file_is_reconciled_with_corrected_backup(spark):
    lines = "".join(f"2024-0{n}-01,{10 * n},kept by hand\n" for n in range(1, 5))
    files = [{"ticker": "A", "content": f"date,pe_ratio,pe_source\n{lines}"}]
    backup = [
        ("A", 1, 99.0),
        ("A", 1, 10.0),
        ("A", 2, 22.5),
        ("A", 3, None),
        ("A", 5, 1.0),
        ("B", 1, 1.0),
    ]
    pairs = [
        {"pair_id": n, "ticker": ticker, "date": f"2024-0{month}-01", "pe_ratio": ratio}
        for n, (ticker, month, ratio) in enumerate(backup)
    ]
    reconciliation_df = audits.seed_backup_reconciliation(
        history.scan_ratio_csv(make_df(spark, "ratio_files", files)),
        make_df(spark, "backup_pairs", pairs),
    )
    assert rows(reconciliation_df) == [("A", 1, 1, 2, 1, 2.5)]
