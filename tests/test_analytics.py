"""Tests for the analytics queries on a small table of edge cases."""

import math
import random

import pytest

from earnlens.analytics import daily, trends, views
from earnlens.plans import analysis, sql
from earnlens.plans.catalog import NAMED_QUERIES
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    get_data_folder,
    day,
    make_df,
    write_landing_file,
    month,
    rows,
    run_sql,
    make_valuation_row,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Edge cases: ties, gaps, mid-month and leap days, stale and extreme ratios, one-row tickers."""
    rng, records = random.Random(5), []
    for ticker in ("A", "a", "A ", "É", "*", "B", "C", "D"):
        for month_offset in range(130):
            ratio = rng.choices(
                [None, 0, -5, 10, 11.5, 20, 8.5], [2, 1, 1, 6, 6, 6, 6]
            )[0]
            close = rng.choice([0, 85, 100, 100, 115])
            eps = rng.choice([-1, 1, 0.5])
            for row_date in (month(month_offset).replace(day=n) for n in (1, 15, 28)):
                if rng.random() < (0.92 if row_date.day == 1 else 0.15):
                    records.append(
                        make_valuation_row(
                            ticker, row_date, ratio, close=close, eps_ttm=eps
                        )
                    )
    records += [
        make_valuation_row("frozen", month(n), 33.33, close=100 + n, eps_ttm=0)
        for n in range(130)
    ]
    records += [
        make_valuation_row("extreme", month(n), 999999.99 if n % 7 else 0.01)
        for n in range(70)
    ]
    february_dates = ["2023-02-28", "2024-02-28", "2024-02-29", "2025-02-28"]
    records += [
        make_valuation_row("leap", row_date, 10 + n)
        for n, row_date in enumerate(february_dates)
    ]
    records += [
        make_valuation_row("lone", "2020-05-31", 5),
        make_valuation_row("blank", "2019-01-01"),
    ]

    folder = tmp_path_factory.mktemp("awkward")
    peers = ("A", "a", "A ", "É", "B", "C", "frozen")
    non_peers = [
        {"ticker": "D"},
        {"ticker": "extreme", "sector": "unknown", "feed_id": 2},
    ]
    write_landing_file(
        folder,
        "symbols",
        [{"ticker": t, "sector": "*", "feed_id": 1} for t in peers] + non_peers,
    )
    timestamps = [
        "2023-12-31T23:59:59.999999",
        "2024-01-01",
        "2024-01-02",
        "2024-02-29T12:00",
    ]
    ticks = [
        {
            "tick_id": tick_id,
            "ticker": rng.choice(["T", "t", "T "]) + str(rng.randrange(40)),
            "ts": rng.choice(timestamps),
            "price": rng.choice([1.0, 2.0, 3.0, 0.0, -1.0, None, math.nan, math.inf]),
        }
        for tick_id in range(900)
    ]
    write_landing_file(folder, "ticks", ticks + ticks[:100])
    table = make_arrow_table("stored_valuations", records)
    write_landing_file(
        folder, "stored_valuations", table.add_column(0, "id", [range(table.num_rows)])
    )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "cheapest_in_sector",
        "cyclically_adjusted_ratio",
        "earnings_basis_breaks",
        "fill_ratio_from_last_eps",
        "forward_return_by_percentile",
        "frozen_ratio_runs",
        "history_gaps",
        "mean_reversion_fit",
        "newest_rows_pooled",
        "peer_comovement",
        "point_in_time_percentile",
        "ratio_percentile",
        "ratio_percentile_pooled",
        "return_decomposition",
        "rolling_valuation_bands",
        "sector_valuation_rollup",
        "valuation_dashboard",
        "valuation_drawdowns",
        "valuation_regime_spans",
        "year_over_year",
        "yearly_ratio_stats",
    ],
)
def test_query_matches_reference_sql(spark, awkward, name):
    assert_results_equal(
        NAMED_QUERIES[name](spark, awkward), run_sql(awkward, sql.statement(name))
    )


def test_year_over_year_compares_leap_day_with_end_of_february(spark, awkward):
    df = spark.read.parquet(f"{awkward}/stored_valuations.parquet").where(
        "ticker = 'leap'"
    )
    assert rows(views.year_over_year(df), "pe_current", "pe_1y_ago") == [
        (10, None),
        (11, 10),
        (12, 10),
        (13, 11),
    ]


def test_daily_pe_has_no_lookahead_bias(spark):
    releases = [
        ("2024-01-01", 10, "2024-02-10"),
        ("2024-04-01", 20, "2024-05-10"),
        ("2024-01-01", 50, "2024-05-20"),
        ("2024-04-01", None, "2024-05-20"),
        ("2024-04-01", -1, "2024-06-01"),
    ]
    published_eps = [
        {
            "release_id": n,
            "ticker": "A",
            "date": period,
            "eps_ttm": eps,
            "published_on": published_on,
        }
        for n, (period, eps, published_on) in enumerate(releases)
    ]
    days = [
        day(f"2024-{month_day}")
        for month_day in ("02-10", "02-11", "05-10", "05-25", "06-02")
    ]
    ticks = [
        {"tick_id": n, "ticker": "A", "ts": str(d), "price": 100}
        for n, d in enumerate(days)
    ]
    ratios_df = daily.daily_ratio_as_known(
        make_df(spark, "ticks", ticks), make_df(spark, "published_eps", published_eps)
    )
    assert rows(ratios_df, "trade_day", "pe_ratio") == list(
        zip(days, [None, 10, 10, 5, None])
    )


def test_drawdown_runs_from_last_peak_to_first_trough(spark):
    closes = [100, 100, 80, 0, 80, 100, 81, 120, 60]
    records = [
        make_valuation_row("A", month(n), 10 + n, close=close)
        for n, close in enumerate(closes)
    ]
    assert rows(
        trends.valuation_drawdowns(make_df(spark, "stored_valuations", records))
    ) == [
        ("A", month(1), month(2), month(5), 20, 11, 12),
        ("A", month(7), month(8), None, 50, 17, 18),
    ]


@pytest.fixture(scope="module", params=["awkward", "large"])
def folder(request, awkward):
    """Sketches are exact on small inputs, so also test them on a large dataset."""
    return awkward if request.param == "awkward" else get_data_folder("sf0.1")


@pytest.fixture(scope="module")
def known_ratios(folder):
    columns = "ticker, date, year(date) AS year, pe_ratio::DOUBLE AS ratio"
    return (
        run_sql(folder, f"SELECT {columns} FROM stored_valuations").to_pandas().dropna()
    )


def test_approx_yearly_quantiles_have_rank_error_within_half_a_percent(
    spark, folder, known_ratios
):
    actual = rows(analysis.approx_yearly_ratio_quantiles(spark, folder))
    assert len(actual) == 5 * known_ratios.year.nunique()
    for year, percent, count, quantile in actual:
        values = known_ratios.ratio[known_ratios.year == year]
        assert count == len(values)
        assert (values < quantile).sum() <= count * (percent + 0.5) / 100 + 1
        assert (values <= quantile).sum() >= count * (percent - 0.5) / 100 - 1


def test_approx_pooled_percentile_is_within_one_point(spark, folder, known_ratios):
    actual = rows(analysis.approx_pooled_percentile(spark, folder))
    latest = (
        known_ratios.sort_values("date").groupby("ticker")[["date", "ratio"]].last()
    )
    assert [row[:3] for row in actual] == list(latest.itertuples(name=None))
    all_ratios = known_ratios.ratio.to_numpy()
    for *_, ratio, percentile in actual:
        pct_below = 100 * (all_ratios < ratio).mean()
        pct_at_or_below = 100 * (all_ratios <= ratio).mean()
        assert pct_below - 1 <= percentile <= pct_at_or_below + 1
    percentiles_by_ratio = [row[3] for row in sorted(actual, key=lambda row: row[2])]
    assert percentiles_by_ratio == sorted(percentiles_by_ratio)


def test_approx_traded_ticker_count_is_within_five_percent(spark, folder):
    expected = run_sql(
        folder,
        """
        SELECT grain, date_trunc(grain, ts)::DATE AS start, count(DISTINCT ticker), min(ts), max(ts)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM ticks)
        WHERE isfinite(price) AND price > 0
        GROUP BY ALL ORDER BY ALL
        """,
    ).to_pylist()
    actual = rows(analysis.approx_traded_tickers(spark, folder))
    for (grain, start, estimate, first, last), expected_row in zip(
        actual, expected, strict=True
    ):
        *period, count, earliest, latest = expected_row.values()
        assert [grain, start, first, last] == [*period, earliest, latest]
        assert abs(estimate - count) <= max(2, 0.05 * count)
