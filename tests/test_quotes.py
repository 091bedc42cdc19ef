"""Tests for quote response processing. All bodies, including malformed ones, are synthetic."""

from earnlens.jobs.triage import triage
from earnlens.operators import feeds, quotes
from earnlens.settings import DEFAULT_RUN
from earnlens.sources.reports import Reports
from tests.support import day, make_df, make_quote_response, rows

FETCHED_AT = "2025-06-02T10:00"
NO_ROW = "no row"


def make_alpha_entry(**fields):
    return {"indexSymbol": "ALPHA 10"} | fields


def symbols(spark, **symbol_by_ticker):
    symbol_by_ticker = symbol_by_ticker or {"A": "ALPHA 10"}
    return make_df(
        spark,
        "symbols",
        [{"ticker": t, "symbol": s} for t, s in symbol_by_ticker.items()],
    )


def make_responses_df(spark, *records):
    return make_df(spark, "quote_responses", list(records))


def test_triage_reports_first_failed_check(spark):
    cases = [
        ({}, "ok", 1),
        ({"status": 302, "content_type": "text/javascript"}, "ok", 1),
        ({"body": ' \n{"data": [null, 1, "x", []]} '}, "ok", 4),
        ({"status": None}, "no_response", 0),
        ({"status": 400}, "http_error", 0),
        ({"status": 599, "content_type": "text/html"}, "http_error", 0),
        ({"content_type": "APPLICATION/JSON"}, "not_json", 0),
        ({"content_type": None}, "not_json", 0),
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"data": [1',
        '[{"data": [1]}]',
        "null",
        "{'data': [1]}",
    ]
    malformed_bodies += [
        '{"data": [1]} junk',
        '{"data": [1]},{}',
        '{"data": [1]}]',
        '{"data": [NaN]}',
    ]
    malformed_bodies += ['{"data":[1]},"end of document"] junk']
    cases += [({"body": body}, "bad_body", 0) for body in malformed_bodies]
    no_data_bodies = [
        "{}",
        '{"data": []}',
        '{"data": null}',
        '{"data": "[1]"}',
        '{"Data": [1]}',
    ]
    cases += [({"body": body}, "no_data", 0) for body in no_data_bodies]

    responses = [
        make_quote_response(n, FETCHED_AT, make_alpha_entry(), **overrides)
        for n, (overrides, *_) in enumerate(cases)
    ]
    triaged_df = quotes.triage_responses(
        make_responses_df(spark, *responses, responses[0])
    )
    assert rows(triaged_df, "snapshot_id", "outcome", "entry_count") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_rejected_responses_are_deduplicated_and_stored_in_full(spark, tmp_path):
    failed_response = make_quote_response(2, FETCHED_AT, status=503, body="try later")
    reports = Reports(spark, str(tmp_path))
    outcomes_df = triage(
        make_responses_df(
            spark,
            make_quote_response(1, FETCHED_AT, make_alpha_entry()),
            failed_response,
            failed_response,
        ),
        reports,
    )
    assert rows(outcomes_df, "snapshot_id", "outcome") == [(1, "ok"), (2, "http_error")]
    rejected_rows = rows(
        reports.read("refused_responses"), "snapshot_id", "outcome", "status", "body"
    )
    assert rejected_rows == [(2, "http_error", 503, "try later")]


def test_ratio_uses_first_truthy_value_across_matching_entries(spark):
    cases = [
        ([make_alpha_entry(pe=18.5)], 18.5),
        ([make_alpha_entry(pe=" 18.5 ")], 18.5),
        ([make_alpha_entry(pe=-3)], -3.0),
        ([make_alpha_entry(pe=1e-20)], 1e-20),
        ([make_alpha_entry(pe="NaN")], None),
        ([make_alpha_entry(pe="0", trailingPE=19)], 0.0),
        *(
            ([make_alpha_entry(pe=falsy, PE=19)], 19.0)
            for falsy in (0, 0.0, -0.0, "", None, False, [], {})
        ),
        *(
            ([make_alpha_entry(pe=non_numeric, PE=19)], NO_ROW)
            for non_numeric in ("-", "7d", "false", "[]", True, [1], " ")
        ),
        ([make_alpha_entry(PE=17, trailingPE=19)], 19.0),
        ([make_alpha_entry(Pe=17)], NO_ROW),
        (
            [
                make_alpha_entry(pe=None),
                make_alpha_entry(pe=20),
                make_alpha_entry(pe=10),
            ],
            20.0,
        ),
        ([make_alpha_entry(pe="-"), make_alpha_entry(pe=20)], NO_ROW),
        (
            ["end of list", None, [make_alpha_entry(pe=1)], make_alpha_entry(pe=20)],
            20.0,
        ),
        ([{"indexSymbol": "", "index": "alpha 10", "PE": 17}], 17.0),
        ([{"indexSymbol": 0, "index": "ALPHA 10", "pe": 17}], 17.0),
        ([{"indexSymbol": None, "index": "ALPHA 10", "pe": 17}], 17.0),
        ([{"indexSymbol": "OTHER", "index": "ALPHA 10", "pe": 17}], NO_ROW),
        ([{"indexSymbol": 7, "index": "ALPHA 10", "pe": 17}], NO_ROW),
        ([{"index": "ALPHA 10 ", "pe": 17}], NO_ROW),
    ]
    responses = [
        make_quote_response(n, FETCHED_AT, *entries)
        for n, (entries, _) in enumerate(cases)
    ]
    ratios_df = quotes.extract_live_ratio(
        make_responses_df(spark, *responses, responses[0]), symbols(spark)
    )
    assert rows(ratios_df, "snapshot_id", "pe_ratio") == [
        (n, ratio) for n, (_, ratio) in enumerate(cases) if ratio != NO_ROW
    ]


def test_feed_name_matches_all_tickers_with_that_symbol(spark):
    response = make_quote_response(
        1, FETCHED_AT, {"index": "élan straße", "pe": 5}, {"index": 500, "pe": 6}
    )
    symbols_df = symbols(
        spark, A="ÉLAN STRASSE", B="ÉLAN STRASSE", C="500", D=None, E=""
    )
    ratios_df = quotes.extract_live_ratio(
        make_responses_df(spark, response), symbols_df
    )
    assert rows(ratios_df, "ticker", "pe_ratio") == [("A", 5.0), ("B", 5.0)]


def test_live_ratio_is_latest_valid_quote_as_of_run_time(spark):
    responses_df = make_responses_df(
        spark,
        make_quote_response(1, "2025-05-31T23:59:59.999999", {"index": "OLD", "pe": 1}),
        make_quote_response(
            9, "2025-06-01T00:00", make_alpha_entry(pe=10), {"index": "EARLY", "pe": 2}
        ),
        make_quote_response(3, "2025-06-16T06:00", make_alpha_entry(pe=11)),
        make_quote_response(4, "2025-06-16T06:00", make_alpha_entry(pe=12)),
        make_quote_response(5, "2025-06-16T06:00", make_alpha_entry(pe="0")),
        make_quote_response(6, "2025-06-16T06:00", make_alpha_entry(pe="-0.0")),
        make_quote_response(7, "2025-06-16T06:00", make_alpha_entry(pe=13), status=503),
        make_quote_response(8, "2025-06-16T06:00:00.000001", make_alpha_entry(pe=14)),
    )
    symbols_df = symbols(spark, A="ALPHA 10", B="OLD", C="EARLY")
    live_ratios_df = quotes.current_live_ratio(responses_df, symbols_df, DEFAULT_RUN)
    assert rows(live_ratios_df, "ticker", "date", "pe_ratio", "snapshot_id") == [
        ("A", day("2025-06-01"), 12.0, 4),
        ("C", day("2025-06-01"), 2.0, 9),
    ]


def test_key_profile_counts_duplicate_responses_once(spark):
    entries = [{"pe": 1, "PE": "1"}, {"pe": 1e300}, {"pe": None}]
    entries += [{"x": {"pe": 1}, "y": [], "z": True}]
    response = make_quote_response(1, FETCHED_AT, *entries, "not an object", {})
    profile_df = feeds.feed_key_drift(make_responses_df(spark, response, response))
    assert rows(profile_df, "key_name", "json_type", "entries") == [
        ("PE", "string", 1),
        ("pe", "null", 1),
        ("pe", "number", 2),
        ("x", "object", 1),
        ("y", "array", 1),
        ("z", "boolean", 1),
    ]


def test_unmapped_names_are_not_hidden_by_null_symbols(spark):
    response = make_quote_response(
        1,
        FETCHED_AT,
        make_alpha_entry(),
        {"index": "alpha 10 "},
        {"index": "new"},
        {"index": "NEW"},
    )
    symbols_df = symbols(spark, A="ALPHA 10", B=None)
    unmapped_df = feeds.unmapped_feed_names(
        make_responses_df(spark, response, response), symbols_df
    )
    assert rows(unmapped_df, "feed_name", "snapshots", "matches_when_trimmed") == [
        ("ALPHA 10 ", 1, True),
        ("NEW", 1, False),
    ]
