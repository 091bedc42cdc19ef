import re

import pytest
from pyspark.sql import functions as F

from earnlens.llm import exact_dedup, queries
from earnlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from earnlens.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm import corpus
from tests.support import assert_results_equal, get_data_folder, get_executed_plan, rows


def expected_dedup_rows(texts, choose):
    ids_by_text = {}
    for doc_id, text in texts.items():
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return sorted(
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            corpus.sha256(text.encode()),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark):
    actual = queries.exact_duplicates(spark, get_data_folder("sf0.01"))
    assert_results_equal(actual, corpus.query_documents(EXACT_DUPLICATES_SQL, "sf0.01"))


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_deduplicates_skewed_text_across_partitions(
    spark, many_partitions, keep, choose
):
    prefix = "the same long opening for every one of them "
    texts = {n: prefix + ("hot" if n % 3 == 0 else str(n % 200)) for n in range(900)}
    df = corpus.documents(spark, texts)
    expected = expected_dedup_rows(texts, choose)
    assert rows(find_exact_duplicates(df, keep=keep)) == expected
    expected_deduplicated = [
        (doc_id, texts[doc_id]) for doc_id, keep_id, *_ in expected if doc_id == keep_id
    ]
    assert rows(drop_exact_duplicates(df, keep=keep)) == expected_deduplicated


def test_texts_are_range_partitioned_once_without_skew_or_python_udfs(
    spark, many_partitions, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        exact_dedup, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
    )
    find_exact_duplicates(
        spark.range(3000).selectExpr("id doc_id", "string(if(id % 3 = 0, 0, id)) text")
    )
    plan = get_executed_plan(checkpointed_dfs[0])
    assert re.findall(r"\bExchange (\w+)\((\w+)", plan)[0] == (
        "rangepartitioning",
        "opening",
    )
    assert len(re.findall(r"\bExchange ", plan)) == 2 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    partition_sizes = rows(checkpointed_dfs[0].groupBy(F.spark_partition_id()).count())
    assert max(size for _, size in partition_sizes) < 400


def test_drop_duplicates_uses_single_shuffle(spark, many_partitions):
    df = spark.range(3000).selectExpr("id doc_id", "string(id % 1000) text")
    plan = get_executed_plan(drop_exact_duplicates(df))
    assert re.findall(r"\bExchange (\w+)", plan) == ["rangepartitioning"]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column).cast("long") * 0)
    texts = {n: "x" * 40 + "ab"[n % 2] for n in range(6)}
    assert rows(
        find_exact_duplicates(corpus.documents(spark, texts))
    ) == expected_dedup_rows(texts, min)


def test_normalizer_is_applied_before_comparison(spark):
    df = corpus.documents(spark, {1: " Ünï  code\n", 2: "ünï code", 3: "ünïcode"})
    actual = find_exact_duplicates(df, normalize=exact_dedup.fold_case_and_space)
    assert rows(actual, "doc_id", "keep_id") == [(1, 1), (2, 1), (3, 3)]


def test_handles_edge_case_rows(spark):
    df = corpus.make_dirty_documents(spark, corpus.make_edge_case_texts())
    assert rows(find_exact_duplicates(df)) == expected_dedup_rows(
        corpus.make_edge_case_texts(), min
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert rows(deduplicated_df, "doc_id", "content") == [
        (n, "content") for n in (-5, 1, 2, 3, 5, 6)
    ]


def test_handles_empty_input(spark):
    df = corpus.documents(spark, {})
    assert find_exact_duplicates(df).isEmpty() and drop_exact_duplicates(df).isEmpty()
