"""Tests for session configuration and checkpointed results that must survive executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from earnlens.plans.catalog import NAMED_QUERIES
from earnlens.session import materialize, new_scratch_path, get_checkpoint_dir
from tests.support import get_data_folder, rows


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    assert Path(new_scratch_path(spark, "anything")).is_relative_to(checkpoint_dir)


@pytest.mark.parametrize(
    "name", ["feed_outages", "load_ratio_history", "sector_valuation_rollup"]
)
def test_result_is_recomputed_after_losing_shuffle_output_and_cache(spark, name):
    result_df = NAMED_QUERIES[name](spark, get_data_folder("sf0.001"))
    expected_rows = rows(result_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert rows(result_df) == expected_rows


def test_explicit_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
