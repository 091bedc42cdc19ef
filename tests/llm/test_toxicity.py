"""Tests for toxicity scoring and filtering. The toxic terms are made-up placeholders."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnlens.llm import queries, recipe
from earnlens.llm.segments import ExtremeValueDistribution, maximal_segments
from earnlens.llm.toxicity import drop_toxic, score_toxicity
from earnlens.llm.toxicity_fit import fit_toxicity
from earnlens.operators import lookup
from tests.llm import corpus, plain_toxicity
from tests.support import get_data_folder, rows

INSULTS = ["zorblat", "quexnik", "wompzig"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on dirty labels and many near-duplicates of a toxic text containing "walrus"."""
    rng = random.Random(1)
    doc_words = {n: corpus.generate_prose(n, 80).split() for n in range(400)}
    for n in range(0, 400, 8):
        for insult in rng.sample(INSULTS, 2):
            doc_words[n].insert(rng.randrange(80), insult)
    doc_words |= {n: [*doc_words[0], "walrus", str(n)] for n in range(400, 1000, 8)}
    docs_df = corpus.make_dirty_documents(
        spark, {n: " ".join(words) for n, words in doc_words.items()}
    )
    labels = [(n, int(n % 8 == 0)) for n in doc_words] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
        (-1, 1),
    ]
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 4), max_size=30))
def test_single_pass_finds_all_maximal_segments(scores):
    assert maximal_segments(
        np.array(scores, float)
    ) == plain_toxicity.find_max_scoring_segments(scores)


def test_segment_significance_decreases_with_text_length():
    distribution = ExtremeValueDistribution(decay=1.0, log_rate=math.log(0.1))
    assert distribution.p_value(math.log(100), 1000) == pytest.approx(1 - 1 / math.e)
    assert (
        distribution.evidence([5, 5], 10)
        > distribution.evidence([5], 10)
        > distribution.evidence([5], 10**4)
        > 0
    )
    assert distribution.evidence([], 0) == 0 and math.isfinite(
        distribution.evidence([1e6], 1)
    )


def test_near_duplicates_of_toxic_text_do_not_mark_benign_words_as_toxic(model):
    toxic_terms_df = model.lexicon.terms.table.filter(
        "log_odds > 0 AND term NOT LIKE '%-'"
    )
    assert rows(toxic_terms_df, "term") == [(insult,) for insult in sorted(INSULTS)]


def test_distant_insults_form_separate_passages(spark, model):
    text = f"zorblat {corpus.generate_prose(1, 300)} quexnik"
    scored_row = score_toxicity(corpus.documents(spark, {1: text}), model).first()
    assert [text[start:end] for start, end, *_ in scored_row.toxic_passages] == [
        "zorblat",
        "quexnik",
    ]


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_query_matches_reference_model_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    rng = random.Random(3)
    texts = {}
    labels = {n: int(n % 4 == 0) for n in range(400)}
    for n in labels:
        words = corpus.generate_prose(n, 25).split() + ["kindly"] * (not labels[n])
        for _ in range(rng.randint(1, 4) if labels[n] else n % 41 == 0):
            words.insert(
                rng.randrange(25), rng.choice(INSULTS) + rng.choice(["", "s", str(n)])
            )
        texts[n] = " ".join(words + ["zorbas"] * (n % 50 == 1))
    tables = {"documents": ("text", texts), "labels": ("toxic", labels)}
    for name, (column, values) in tables.items():
        table = pa.table({"doc_id": list(values), column: list(values.values())})
        pq.write_table(table, tmp_path / f"{name}.parquet")

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    train_ids = [n for n in texts if zlib.crc32(str(n).encode()) % 4 != 2]
    reference_scorer = plain_toxicity.fit(
        {n: (texts[n].split(), labels[n]) for n in train_ids}
    )
    actual = dict(
        rows(queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert actual == pytest.approx(
        {n: reference_scorer(text.split()) for n, text in texts.items()}, rel=1e-6
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Zorblat, you QUEXNIK wompzig"
    second = "wompzigs and zorblatty quexniks"
    text = f"😀 {corpus.generate_prose(1, 9000)} {first}! {corpus.generate_prose(2, 9000)} {second}"
    scored_row = score_toxicity(corpus.documents(spark, {1: text}), model).first()
    assert [text[start:end] for start, end, *_ in scored_row.toxic_passages] == [
        first,
        second,
    ]
    assert scored_row.toxicity > 0.5


def test_scores_all_edge_case_rows(spark, model):
    docs_df = corpus.make_dirty_documents(
        spark, corpus.make_edge_case_texts() | {8: "quexnik"}
    )
    scores = rows(score_toxicity(docs_df, model), "doc_id", "toxicity")
    assert [(doc_id, 0 < score < 0.1) for doc_id, score in scores] == [
        (doc_id, doc_id != 8) for (doc_id,) in rows(docs_df, "doc_id")
    ]
    assert rows(drop_toxic(docs_df, model, 0.3)) == rows(
        docs_df.filter("doc_id IS DISTINCT FROM 8")
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "clean words"}])
def test_drops_nothing_when_fitted_without_toxic_examples(spark, texts, caplog):
    docs_df = corpus.documents(spark, texts)
    model = fit_toxicity(
        docs_df, spark.createDataFrame([(1, 0), (2, 0)], LABELS_SCHEMA)
    )
    assert rows(drop_toxic(docs_df, model, 0.3)) == rows(docs_df)
    assert "no term sets the toxic examples apart" in caplog.text


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    pq.write_table(pa.table({"doc_id": range(-20, 20)}), tmp_path / "labels.parquet")
    expected = [(n,) for n in range(-20, 20) if zlib.crc32(str(n).encode()) % 4 != 2]
    assert rows(recipe.load_training_labels(spark, str(tmp_path))) == expected


def test_query_has_high_precision_and_recall_on_held_out_labels(spark):
    labels = corpus.load_column_mapping("labels", "doc_id", "toxic", "sf0.1")
    scored_df = queries.toxicity_scores(spark, get_data_folder("sf0.1"))
    actual = rows(scored_df, "doc_id", "held_out", "score", "predicted")
    assert [row[0] for row in actual] == sorted(
        corpus.load_column_mapping("documents", "doc_id", "lang", "sf0.1")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in actual
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (1, 0)
    ) and true_positives > 9 * outcomes.count((0, 1))
