import random

import pyarrow as pa
import pytest

from earnlens.llm.batches import rebatch_by_group
from earnlens.llm.components import EDGE_SCHEMA, connected_components
from earnlens.llm.frames import deduplicate_by_id
from tests.llm import corpus
from tests.support import rows


def test_deduplicate_by_id_drops_and_logs_null_and_duplicate_ids(spark, caplog):
    df = corpus.documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    )
    assert rows(deduplicate_by_id(df, "doc_id")) == [(1, "a"), (2, None)]
    assert "doc_id is null or repeated" in caplog.text


@pytest.mark.parametrize("size", [1, 100, 10**6])
def test_rebatch_does_not_split_groups(size):
    keys = sorted(random.Random(1).choices(range(40), k=300))
    batches = pa.table({"key": keys}).to_batches(7)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], size)
    ]
    assert sum(rebatched, []) == keys
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(rebatched, rebatched[1:])
    )


def test_connected_components_of_chains_and_stars_across_partitions(
    spark, many_partitions
):
    shuffled_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [*zip(range(40), range(1, 41)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(200, n) for n in range(201, 900)] + [
        (n, 1999) for n in range(1000, 1300)
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected_components = corpus.components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(connected_components(edges_df)) == sorted(
        p for p in expected_components.items() if p[0] != p[1]
    )
