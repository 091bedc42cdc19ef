"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

import pytest

from earnlens.llm import queries
from earnlens.llm.identifiers import ANY_IDENTIFIER, HIGH_PRECISION_RULES, find_mentions
from earnlens.llm.personal_data import find_pii
from tests.llm import corpus
from tests.support import get_data_folder, get_executed_plan, make_df, rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


def is_address(value):
    return all(float(octet) <= 255 for octet in value.split("."))


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_phone_number(number):
    return f"+1 (555) 010-{number:04}"


def embed_in_prose(sentences):
    numbered = enumerate(sentences)
    return {
        n: f"{corpus.generate_prose(n, 9)} {sentence} {corpus.generate_prose(-n, 9)}"
        for n, sentence in numbered
    }


def collect_learned_spans(result, texts):
    spans = rows(
        result.spans.filter("NOT by_rule"), "id", "start", "end", "kind", "confidence"
    )
    return {
        texts[doc_id][start:end]: (kind, confidence)
        for doc_id, start, end, kind, confidence in spans
    }


@pytest.fixture(scope="module")
def announced(spark):
    """Return sample texts and their PII detection result.

    "fax" precedes only local numbers, which must first be learned from the "call me at" pattern.
    """
    sentences = [f"call me at {make_phone_number(n)}" for n in range(200)]
    sentences += [
        f"{cue} 555-{n:04}" for cue in ("Call me at", "fax:") for n in range(40)
    ]
    sentences += [f"write to user{n}@example.org" for n in range(40)]
    sentences += [f"order number 777-{n:04}" for n in range(1500)]
    sentences += [f"hotline {make_phone_number(0)}"] * 300
    sentences += [
        "fax 020 7946 0999",
        "write to ann [at] example [dot] org",
        "hotline 888-1234",
    ]
    sentences += [f"order number {make_phone_number(1)}", "somewhere 1-555-010-0002"]
    texts = embed_in_prose(sentences)
    return texts, find_pii(corpus.documents(spark, texts))


def test_query_matches_reference_rules(spark):
    actual = rows(queries.personal_data(spark, get_data_folder("sf0.01")))
    texts = corpus.load_column_mapping("documents", "doc_id", "text", "sf0.01")
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans, n_spans, n_learned in actual:
        expected = [
            ":".join(map(str, span)) for span in find_rule_based_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == corpus.sha256(",".join(expected).encode())
        assert [span for span in spans.split(",") if span in expected] == expected
        assert n_spans == len(expected) + n_learned


def test_linear_scans_match_reference_rules_on_random_input(spark):
    rng = random.Random(1)
    fragments = [
        *"0129.. -+@()a_é😀",
        "255",
        "256",
        "4111",
        "0000",
        "b.c",
        "1.2",
        "4111 1111",
        "@x.y",
    ]
    texts = {
        n: "".join(rng.choices(fragments[n % 3 :: n % 2 + 1], k=60))
        for n in range(4000)
    }
    texts |= {
        -n: "".join(rng.choices("0123456789" * 2 + " -.+", k=90))
        for n in range(1, 2000)
    }
    mentions_df = find_mentions(
        corpus.documents(spark, texts).toDF("id", "text"), HIGH_PRECISION_RULES
    )
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in find_rule_based_spans(text)
    )
    assert rows(mentions_df, "id", "kind", "start", "end") == expected
    assert {kind for _, kind, *_ in expected} == set(REFERENCE_RULES)


def test_patterns_detect_unseen_formats_over_two_bootstrap_iterations(announced):
    texts, result = announced
    learned = collect_learned_spans(result, texts)
    assert {value: kind for value, (kind, _) in learned.items()} == {
        **{f"555-{n:04}": "phone" for n in range(40)},
        "020 7946 0999": "phone",
        "1-555-010-0002": "phone",
        "ann [at] example [dot] org": "email",
    }
    assert (
        0.5
        <= learned["020 7946 0999"][1]
        < learned["555-0000"][1]
        < learned["1-555-010-0002"][1]
        == 1
    )


def test_patterns_are_scored_by_distinct_instances(announced):
    _, result = announced
    patterns = {
        name: rest
        for name, *rest in rows(result.patterns, "pattern", "kind", "instances")
    }
    assert patterns["call me at _"] == ["phone", 240] and patterns["fax _"] == [
        "phone",
        41,
    ]
    assert not {"hotline _", "order number _"} & patterns.keys()


def test_rejects_pattern_no_better_than_chance(spark):
    texts = embed_in_prose(
        [
            *(f"the {make_phone_number(n)}" for n in range(90)),
            "the 1234567",
            "the 7654321",
        ]
    )
    assert collect_learned_spans(find_pii(corpus.documents(spark, texts)), texts) == {}


def test_seeds_bootstrap_pii_kind_without_a_rule(spark):
    distractors = [f"part PX-{n:05}" for n in range(100)]
    texts = embed_in_prose([*(f"customer KD-{n:05}" for n in range(22)), *distractors])
    seed_records = [{"value": f"kd{n:05}", "kind": "customer"} for n in range(20)] + [
        {"kind": "other"}
    ]
    seeds_df = make_df(spark, "value string, kind string", seed_records)
    learned = collect_learned_spans(
        find_pii(corpus.documents(spark, texts), seeds=seeds_df), texts
    )
    assert {value: kind for value, (kind, _) in learned.items()} == {
        f"KD-{n:05}": "customer" for n in range(22)
    }


def test_redaction_preserves_schema_and_non_pii_text_in_edge_cases(spark):
    pii_text = f"😀 a@1.2.3.4.org,{make_phone_number(1)}x4111-1111-1111-1111, 4111111111111112 é 10.0.0.1"
    texts = corpus.make_edge_case_texts() | {10: pii_text}
    docs_df = corpus.make_dirty_documents(spark, texts)
    result = find_pii(docs_df)
    redacted_text = "😀 <EMAIL>,<PHONE>x<CARD>, 4111111111111112 é <IP>"
    assert rows(result.redact(), "doc_id", "text") == sorted(
        (texts | {10: redacted_text}).items()
    )
    assert result.redact().dtypes == docs_df.dtypes
    span_counts = rows(result.per_document().selectExpr("doc_id", "size(spans)"))
    assert span_counts == [(doc_id, 5 * (doc_id == 10)) for doc_id in sorted(texts)]


def test_large_adversarial_input_avoids_stack_overflow_and_excessive_backtracking(
    spark,
):
    adversarial = [
        "1" * 10**6,
        "a" * 10**6,
        "1 " * 10**5,
        "a-" * 10**5 + "@",
        "+1" + " " * 10**6,
    ]
    texts = dict(enumerate([*adversarial, "a@b" + ".c" * 10**5, "é a@b.c " * 50_000]))
    result = find_pii(corpus.documents(spark, texts))
    expected = texts | {5: "<EMAIL>", 6: "é <EMAIL> " * 50_000}
    assert dict(rows(result.redact())) == expected


def test_plan_has_no_text_shuffle_or_python_udfs(spark):
    docs_df = spark.read.parquet(f"{get_data_folder('sf0.001')}/documents.parquet")
    texts_df = docs_df.selectExpr("doc_id AS id", "text")
    plan = get_executed_plan(
        find_mentions(texts_df, [*HIGH_PRECISION_RULES, ANY_IDENTIFIER])
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange") == 1 and "text#" not in plan.partition("Exchange")[0]


def test_handles_empty_input(spark):
    result = find_pii(corpus.documents(spark, {}))
    assert (
        rows(result.per_document())
        == rows(result.patterns)
        == rows(result.redact())
        == []
    )
