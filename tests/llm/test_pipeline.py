"""End-to-end tests for the corpus pipeline. The toxic term is a made-up placeholder."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import rows

SHARED_PASSAGE = corpus.generate_prose(999, 100)
SHORT_WORDS = [f"x{n}" for n in range(55)]
CLEAN_DOCS = {n: corpus.generate_prose(n, 60) for n in range(200)}
TOXIC_DOCS = {n: f"{corpus.generate_prose(n, 60)} zorblat" for n in range(200, 230)}
SEEDED_CASES = {
    300: CLEAN_DOCS[0],
    301: CLEAN_DOCS[1].replace(" ", "\n"),
    302: f"first<{SHARED_PASSAGE}>{corpus.generate_prose(302, 200)}",
    303: f"second({SHARED_PASSAGE}){corpus.generate_prose(303, 900)}",
    304: None,
    305: "",
    306: " ".join([corpus.generate_prose(306, 300), *SHORT_WORDS, "this"]),
    307: "\n".join([corpus.generate_prose(307, 150_000), *SHORT_WORDS, "that"]),
}


def write_inputs(data_dir, docs):
    base_fields = {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    schema = pa.schema(
        base_fields | dict.fromkeys(corpus.CONFLICTING_COLUMNS, pa.string())
    )
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "documents.parquet"
    )
    labels = {
        "doc_id": [*CLEAN_DOCS, *TOXIC_DOCS],
        "toxic": [0] * len(CLEAN_DOCS) + [1] * len(TOXIC_DOCS),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    docs = [
        *(CLEAN_DOCS | TOXIC_DOCS | SEEDED_CASES).items(),
        (5, CLEAN_DOCS[5]),
        (None, "no id"),
    ]
    data_dir = write_inputs(tmp_path_factory.mktemp("corpus"), docs)
    results = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, [*results.values()][-1], data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        results[name] = spark.read.parquet(f"{data_dir}/{name}")
    return results


def test_each_stage_drops_expected_documents_and_preserves_schema(after):
    *stage_dfs, _ = after.values()
    ids = [{doc_id for (doc_id,) in rows(df, "doc_id")} for df in stage_dfs]
    dropped = [input_ids - output_ids for input_ids, output_ids in zip(ids, ids[1:])]
    assert dropped == [set(TOXIC_DOCS), {None, 0, 304}, {301}, set()]
    assert all(df.dtypes == after["input"].dtypes for df in stage_dfs)


def test_removes_only_shared_passages(after):
    before = expected = rows(after["simhash_dedup"], "doc_id", "text")
    for passage in (SHARED_PASSAGE, " ".join(SHORT_WORDS), "\n".join(SHORT_WORDS)):
        expected = [(doc_id, text.replace(passage, "")) for doc_id, text in expected]
    assert len(" ".join(SHORT_WORDS)) < 400
    assert [doc_id for doc_id, _ in sorted(set(before) - set(expected))] == [
        302,
        303,
        306,
        307,
    ]
    actual = rows(after["suffix_array_dedup"], "doc_id", "text", "n_chars")
    assert actual == [(doc_id, text, len(text)) for doc_id, text in expected]


def test_packing_preserves_all_remaining_tokens(after):
    packed = {}
    for doc_id, _, ids in rows(after["best_fit_packing"], "doc_id", "piece", "ids"):
        packed.setdefault(doc_id, []).extend(ids)
    deduped_docs = rows(after["suffix_array_dedup"], "doc_id", "text")
    assert packed == {
        doc_id: [*corpus.token_ids(text), 2] for doc_id, text in deduped_docs
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [])).isEmpty()
