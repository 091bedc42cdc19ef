"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest

from earnlens.plans.catalog import NAMED_QUERIES
from tests.support import get_data_folder, get_executed_plan


@pytest.fixture
def plan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(
        NAMED_QUERIES[name](spark, get_data_folder("sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "cyclically_adjusted_ratio",
        "fill_ratio_from_last_eps",
        "frozen_ratio_runs",
        "history_gaps",
        "last_12_months",
        "latest_snapshot",
        "load_monthly_prices",
        "mean_reversion_fit",
        "point_in_time_percentile",
        "ratio_percentile",
        "recent_yoy",
        "return_decomposition",
        "rolling_valuation_bands",
        "savings_plan_backtest",
        "valuation_drawdowns",
        "valuation_regime_spans",
        "year_over_year",
        "yearly_ratio_stats",
    ],
)
def test_single_shuffle_without_python_udfs_or_cross_joins(plan, name):
    plan_text = plan(name)
    assert re.findall(r"\bExchange (\w+)", plan_text) == ["hashpartitioning"]
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_dashboard_shuffles_valuations_and_symbols_once_each(plan):
    plan_text = plan("valuation_dashboard")
    assert re.findall(r"\bExchange (\w+)", plan_text) == ["hashpartitioning"] * 2
    assert plan_text.count("FileScan") == 2 and not re.search(
        "Python|Cartesian|NestedLoop", plan_text
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("load_monthly_prices", "GreaterThanOrEqual(bar_ts"),
        ("current_live_ratio", "LessThanOrEqual(fetched_at"),
        ("monthly_ohlcv", "GreaterThan(price"),
        ("point_in_time_percentile", "GreaterThan(pe_ratio"),
    ],
)
def test_predicates_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


def test_unused_columns_are_pruned(plan):
    expected_schema = "struct<date:date,ticker:string,pe_ratio:decimal(8,2)>"
    assert f"ReadSchema: {expected_schema}" in plan("history_gaps")


@pytest.mark.parametrize(
    "name", ["extract_live_ratios", "feed_key_drift", "unmapped_feed_names"]
)
def test_json_bodies_are_parsed_once(plan, name):
    assert plan(name).count("parseJson") == 1


def test_newest_rows_pooled_uses_top_k_without_shuffle(plan):
    plan_text = plan("newest_rows_pooled")
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


def test_rebase_scans_once_and_reuses_exchange(plan):
    plan_text = plan("rebase_ratio_history")
    assert plan_text.count("FileScan") == 1 and "ReusedExchange" in plan_text
