"""Tests for data skew handling, with hot-key splitting forced on small inputs."""

import random
import statistics
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earnlens.operators import audits, lookup
from earnlens.operators.medians import exact_median
from earnlens.operators.sequences import with_ordered_analytics
from earnlens.plans import sql
from earnlens.plans.catalog import NAMED_QUERIES
from earnlens.sources.keyed_table import KeyedTable
from earnlens.sources.layout import TableLayout
from earnlens.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_results_equal,
    make_bar,
    get_data_folder,
    get_executed_plan,
    make_df,
    write_landing_file,
    month,
    rows,
    run_sql,
)


def test_ordered_analytics_carry_values_across_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    group_sizes = {"hot": 400, "warm": 60, "one": 1, "two": 2}
    groups = {
        key: [rng.choice([None, 1, 2, 5]) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    records = [
        {"key": k, "at": position, "value": v}
        for k in groups
        for position, v in enumerate(groups[k])
    ]
    rng.shuffle(records)

    value_col = F.col("value")
    result_df = with_ordered_analytics(
        make_df(spark, "key string, at int, value int", records),
        ["key"],
        ["at"],
        previous=value_col,
        following=value_col,
        sum_before=value_col,
    )
    expected = []
    for key, values in sorted(groups.items()):
        prefix_sums = accumulate((v or 0 for v in values), initial=0)
        window_rows = zip(values, [None, *values], [*values[1:], None], prefix_sums)
        expected += [(key, position, *row) for position, row in enumerate(window_rows)]
    assert rows(result_df) == expected


@pytest.mark.parametrize("sortable_rows", [2, 10_000])
def test_median_is_exact_regardless_of_sort_threshold(spark, sortable_rows):
    rng = random.Random(2)
    groups = {
        "single": [3.5],
        "far apart": [-1e9, 1e9],
        "equal": [7.0] * 50,
        "tied middle": [1.0] * 20 + [2.0] * 20,
        "odd": [rng.gauss(0, 50) for _ in range(501)],
        "even": [rng.lognormvariate(0, 3) for _ in range(500)],
        "dense": [1 + rng.random() * 10.0 ** -rng.randrange(3, 14) for _ in range(600)],
    }
    records = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    values_df = make_df(spark, "key string, x double", [*records, {"key": "only null"}])
    medians_df = exact_median(values_df, ["key"], "x", sortable_rows)
    assert dict(rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    spark, many_partitions, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(key_expr, "id")
    lookup_rows = [
        {"key": key, "value": n}
        for n, key in enumerate(["hot", "hot", "7", "absent", None])
    ]
    lookup_df = make_df(spark, "key string, value int", lookup_rows)

    joined_df = lookup.salted_join(skewed_df, lookup_df, ["key"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_moderately_frequent_key_is_not_salted_across_all_partitions(
    spark, many_partitions
):
    input_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id % 100 AS key", "id"
    )
    joined_df = lookup.salted_join(
        input_df, spark.range(100).toDF("key"), ["key"], "inner"
    )
    key_partitions_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .select("key", "task")
        .distinct()
    )
    assert 100 < key_partitions_df.count() < 400


def test_lookup_too_large_to_broadcast_uses_aqe_skew_join(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    # With salting disabled, the join must still be eligible for AQE skew join optimization.
    monkeypatch.setattr(lookup, "_HOT_KEYS", 0)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    ticks_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id AS tick_id",
        "if(id < 9, string(id), 'HOT') AS ticker",
        "make_timestamp_ntz(2024, 1, 1 + id % 28, 0, 0, 0) AS ts",
        "double(100 + id % 2) AS price",
    )
    bars_df = make_df(spark, "raw_bars", [make_bar(1, "HOT", "2024-01-01")])
    result_df = audits.ticks_outside_bar_range(ticks_df, bars_df)
    assert "skew=true" in get_executed_plan(result_df)
    assert result_df.count() == 10_005


@pytest.mark.parametrize(
    "name", ["feed_outages", "ratio_percentile_pooled", "cheapest_in_sector"]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, name, many_partitions, configure, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = get_data_folder("sf0.01")
    assert_results_equal(
        NAMED_QUERIES[name](spark, folder), run_sql(folder, sql.statement(name))
    )


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    table = KeyedTable(
        spark, str(tmp_path), TableLayout("id bigint, date date", ["date", "id"])
    )
    table.upsert(
        spark.range(0, 20_000, numPartitions=4).withColumn("date", F.lit(month(0)))
    )
    assert len(table.cells()) == 1 and len(table.read().inputFiles()) == 4


def test_string_length_counts_toward_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1_000)
    for length, expected_join in ((10, "BroadcastHashJoin"), (1_000, "SortMergeJoin")):
        lookup_table = lookup.Lookup(
            spark.range(2).withColumn("text", F.lit("x" * length))
        )
        assert expected_join in get_executed_plan(
            lookup_table.join(spark.range(5), "id")
        )


# ID columns that vary across the hot-key rows added to each input. With none, the rows are duplicates.
SKEWED_INPUT_ID_COLUMNS = {
    "ticks": [],
    "quote_responses": ["snapshot_id"],
    "raw_bars": ["bar_id"],
    "backup_pairs": ["pair_id"],
    "published_eps": ["release_id"],
    "staged_rows": ["row_id", "batch_id"],
}


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Build a landing folder where one hot key holds a third of each input that can be skewed."""
    folder = tmp_path_factory.mktemp("lopsided")
    for name in INPUT_SCHEMAS:
        source_table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        write_landing_file(folder, name, source_table)
        if name in SKEWED_INPUT_ID_COLUMNS:
            hot_key_rows = source_table.take(
                [len(source_table) // 2] * (len(source_table) // 2)
            )
            for column in SKEWED_INPUT_ID_COLUMNS[name]:
                column_index = hot_key_rows.schema.get_field_index(column)
                hot_key_rows = hot_key_rows.set_column(
                    column_index, column, pa.array(range(len(hot_key_rows)))
                )
            write_landing_file(folder, name, hot_key_rows)
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "daily_ratio_as_known",
        "extract_live_ratios",
        "feed_key_drift",
        "feed_outages",
        "monthly_ohlcv",
        "monthly_refresh",
        "ticks_outside_bar_range",
        "unmapped_feed_names",
        "upsert_preserve_known",
        "valuation_revision_history",
    ],
)
def test_skewed_results_match_sql_with_broadcast_aqe_and_ansi_disabled(
    spark, lopsided, name, configure, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_results_equal(
        NAMED_QUERIES[name](spark, lopsided), run_sql(lopsided, sql.statement(name))
    )
