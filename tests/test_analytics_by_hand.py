"""Tests for the analytics queries on short series with hand-computed expected values."""

import math

import pytest
from pytest import approx

from earnlens.analytics import market, percentiles, portfolios, savings, trends, views
from earnlens.models import peers, ticker_fits
from tests.support import make_df, month, rows, make_valuation_row


@pytest.fixture
def series(spark):
    """Factory for monthly rows from ratios or (ratio, close[, EPS]) tuples. `...` skips a month."""

    def make_row(ticker, month_offset, value):
        ratio, *extras = value if isinstance(value, tuple) else [value]
        return make_valuation_row(
            ticker,
            month(month_offset),
            ratio,
            **dict(zip(("close", "eps_ttm"), extras)),
        )

    def build_df(**values):
        records = [
            make_row(t, n, v)
            for t in values
            for n, v in enumerate(values[t])
            if v is not ...
        ]
        return make_df(spark, "stored_valuations", records)

    return build_df


@pytest.fixture
def banks(spark):
    return make_df(
        spark,
        "symbols",
        [{"ticker": t, "sector": "banks", "feed_id": 1} for t in "ABC"],
    )


def test_latest_rows_are_limited_by_row_count_not_calendar_months(series):
    df = series(A=[*range(10, 38), ..., 39], B=[None])
    latest = rows(views.last_n_months(df), "ticker", "position", "pe_ratio")
    assert latest == [
        ("A", 1, 39),
        *(("A", n, 39 - n) for n in range(2, 13)),
        ("B", 1, None),
    ]
    assert rows(views.latest_snapshot(df, by=()), "ticker", "date") == [
        ("A", month(29))
    ]

    recent = views.recent_yoy(df).filter("ticker = 'A'")
    recent = rows(recent, "position", "pe_current", "pe_1y_ago", "pe_change_pct")
    assert recent[0] == (1, 39, 27, 44.44) and recent[16] == (17, 22, 10, 120)
    assert recent[-1] == (24, 15, None, None)


def test_per_ticker_pooled_and_point_in_time_percentiles(series):
    df = series(A=[20, 10, 20, None, 30], B=[10])

    def collect_ranks(rank_fn):
        return [
            rank for *_, rank in rows(rank_fn(df), "ticker", "date", "pe_percentile")
        ]

    assert collect_ranks(percentiles.ratio_percentile) == [25, 0, 25, 100, 75, 0]
    assert collect_ranks(percentiles.ratio_percentile_pooled) == [40, 0, 40, 100, 80, 0]
    assert collect_ranks(percentiles.point_in_time_percentile) == [
        None,
        0,
        50,
        100,
        None,
    ]


def test_yearly_mean_rounds_half_away_from_zero(series):
    assert rows(views.yearly_ratio_stats(series(A=[10, 10.01, None], B=[-5]))) == [
        ("all", "*", 2003, 5, -5, 10.01),
        ("ticker", "A", 2003, 10.01, 10, 10.01),
        ("ticker", "B", 2003, -5, -5, -5),
    ]


def test_dashboard_range_covers_only_latest_year(series, banks):
    assert rows(
        views.valuation_dashboard(series(A=[None, *[10] * 11, 30, 15]), banks)
    ) == [
        (
            "A",
            "banks",
            month(13),
            100,
            15,
            50,
            approx(100 * 11 / 13),
            22.5,
            15,
            30,
            14,
            13,
        )
    ]


def test_trailing_windows_span_calendar_months(series):
    bands_df = trends.rolling_valuation_bands(
        series(A=[10, 20, 30, ..., 30]), months=3, min_rows=2
    )
    assert rows(bands_df.drop("ticker", "pe_ratio")) == [
        (month(0), 1, None, None, None),
        (month(1), 2, 15, approx(50**0.5), approx(0.5**0.5)),
        (month(2), 3, 20, 10, 1),
        (month(4), 2, 30, 0, None),
    ]
    earnings_df = series(A=[(None, 100, eps) for eps in (2, None, 8, -20)])
    adjusted = rows(
        trends.cyclically_adjusted_ratio(earnings_df, months=3, min_months=2)
    )
    assert [row[2:] for row in adjusted[1:]] == [
        (1, None, None),
        (2, 5, 20),
        (2, -6, None),
    ]


def test_return_decomposes_into_multiple_and_earnings_growth(series):
    decomposition_df = trends.return_decomposition(
        series(A=[10, *[...] * 11, (12, 150), 12])
    )
    assert rows(decomposition_df) == [("A", month(12), 1.5, 1.2, 1.25)]


def test_missing_ratio_is_imputed_from_eps_up_to_one_year_old(series):
    df = series(A=[(20, 100, 5), *[...] * 11, (None, 110), None])
    imputed = rows(trends.fill_ratio_from_last_eps(df).drop("ticker"))
    assert imputed == [(month(12), month(0), 5, 22), (month(13), None, None, None)]


def test_zero_ratio_is_not_a_gap(series):
    assert rows(trends.history_gaps(series(A=[10, None, None, ..., ..., 0, None]))) == [
        ("A", month(1), month(2), "no_ratio", 2),
        ("A", month(3), month(4), "no_row", 2),
        ("A", month(6), month(6), "no_ratio", 1),
    ]


def test_constant_ratio_is_stale_only_if_price_changed(series):
    df = series(A=[(5, 1), (7, 2), (7, 3), (7, 4), 8, 8, 8])
    assert rows(trends.frozen_ratio_runs(df)) == [("A", 7, month(1), month(3), 3, 2, 4)]


def test_sector_rollup_averages_exclude_negative_ratios(series, banks):
    rollup_df = market.sector_valuation_rollup(
        series(A=[10], B=[40], C=[-1], D=[20]), banks
    )
    assert rows(rollup_df.drop("date")) == [
        ("all", "*", 4, 3, 20, approx(3 / 0.175)),
        ("sector", "banks", 3, 2, 25, 16),
        ("sector", "unknown", 1, 1, 20, 20),
    ]


def test_ticker_that_ties_for_cheapest_is_flagged_as_new_entrant(series, banks):
    df = series(A=[10, 10], B=[20, 10], C=[30, 30], unlisted=[1, 1])
    assert rows(market.cheapest_in_sector(df, banks, count=1).drop("sector")) == [
        (month(0), "A", 10, 1, 3, True),
        (month(1), "A", 10, 1, 3, False),
        (month(1), "B", 10, 1, 3, True),
    ]


def test_basis_break_is_flagged_when_implied_eps_drops_for_one_in_five_tickers(series):
    df = series(on_the_limit=[23, 20], fell=[16, 20], A=[20, 20], B=[5, 5], C=[9, 9])
    assert rows(market.earnings_basis_breaks(df)) == [(month(1), 5, 0, 1, 1, True)]


def test_missing_month_ends_regime_span(series):
    spans_df = percentiles.valuation_regime_spans(
        series(A=[*range(1, 37), 40, 41, 18, 1, ..., 1])
    )
    assert rows(spans_df.drop("ticker")) == [
        (month(36), month(37), "dear", 2, 40, 41, "fair"),
        (month(38), month(38), "fair", 1, 18, 18, "cheap"),
        (month(39), month(39), "cheap", 1, 1, 1, None),
        (month(41), month(41), "cheap", 1, 1, 1, None),
    ]


def test_forward_returns_require_future_close_but_not_future_ratio(series):
    df = series(A=[*range(1, 38), *[...] * 11, (None, 75), *[...] * 23, (None, 150)])
    returns = rows(percentiles.forward_return_by_percentile(df))
    assert returns == [(10, 12, 1, 1, -25, -25), (10, 36, 1, 0, 50, 50)]


def test_half_life_is_one_month_when_ratio_switches_level_every_four_months(series):
    fit_df = ticker_fits.mean_reversion_fit(series(A=([10] * 4 + [40] * 4) * 5 + [10]))
    assert rows(fit_df.drop("ticker")) == [approx((40, math.log(20) / 2, 0.5, 20, 1))]


def test_peer_comovement_correlates_ratio_changes(series, banks):
    df = series(A=[10, 20] * 19, B=[30, 60] * 19, C=[20, 10] * 19)
    assert rows(peers.peer_comovement(df, banks).drop("feed_id")) == [
        ("A", "B", 37, approx(1)),
        ("A", "C", 37, approx(-1)),
        ("B", "C", 37, approx(-1)),
    ]


def test_portfolio_backtest_groups_ties_and_carries_unpriced_holdings_at_last_value(
    series,
):
    df = series(A=[10, (40, 110), (None, 220)], B=[10], C=[30, (5, 50), (5, 100)])
    assert rows(portfolios.value_portfolio_backtest(df)) == [
        (month(0), 1, 2, 2, 1, 1.05, 1.05),
        (month(0), 4, 1, 1, 0, 0.5, 0.5),
        (month(1), 1, 1, 1, 0, 2, 2.1),
        (month(1), 3, 1, 1, 0, 2, 2),
    ]


def test_ratios_are_rebased_only_at_plausible_market_wide_jumps(series):
    flat_series = {f"F{n}": [10, 10, 10, 10] for n in range(4)}
    df = series(
        A=[40, 20, 20, 16],
        B=[41, 20, 10, 8],
        C=[23, 20, 20, (20, 0)],
        D=[..., 5, None],
        **flat_series,
    )
    rebased_df = market.rebase_ratio_history(df).filter("ticker < 'F'")
    columns = ("ticker", "date", "basis_factor", "rebased_pe", "rebased_percentile")
    # B's first jump is a data error and its second is ticker-specific. C's is exactly at the threshold.
    assert [(ticker, *rest) for ticker, _, *rest in rows(rebased_df, *columns)] == [
        *(("A", factor, 16, 0) for factor in (2.5, 1.25, 1.25, 1)),
        ("B", 1.25, 32.8, 100),
        ("B", 1.25, 16, approx(200 / 3)),
        *(("B", factor, 8, 0) for factor in (1.25, 1)),
        ("C", 1, 23, 100),
        *[("C", 1, 20, 0)] * 2,
        ("D", 1, 5, 0),
    ]


def test_savings_plan_defers_in_expensive_months_and_buys_when_regime_is_unknown(
    series,
):
    df = series(A=[(10, 100)] * 36 + [(30, 200), (40, 0), (None, 50), (50, 100)])
    steady_plan, timed_plan = rows(savings.savings_plan_backtest(df))
    assert steady_plan[1:6] == ("steady", 39, 39, 0, 36 + 0.5 + 2 + 1)
    assert timed_plan[1:6] == ("wait_when_dear", 39, 37, 1, 36 + 2 + 2 + 1)
    for *_, value, factor in (steady_plan, timed_plan):
        assert sum(factor ** (age / 12) for age in range(40) if age != 2) == approx(
            value, 1e-12
        )


def test_annual_growth_factor_converges_at_min_and_max_stored_prices(series):
    low = (None, 0.01)
    high = (None, 9e9)
    year_gap = [...] * 11
    df = series(
        A=[(None, 10), *year_gap, (None, 30)],
        B=[low, high],
        C=[high, low],
        D=[5],
        E=[low, *year_gap, low],
    )
    factors_df = savings.savings_plan_backtest(df).filter("plan = 'steady'")
    expected = [3, 9e11**12, 9e11**-12, None, 1]
    assert rows(factors_df, "ticker", "yearly_factor") == [
        (ticker, factor and approx(factor, 1e-9, 0))
        for ticker, factor in zip("ABCDE", expected)
    ]
