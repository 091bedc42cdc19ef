"""Detect and redact personally identifiable information (PII) using only DataFrame functions.

Email addresses, IP addresses, card numbers and phone numbers in standard formats are matched by
rules (see `identifiers`). These matches are the seeds for learning each kind's context patterns
from the corpus (see `bootstrap`). The patterns catch PII that the rules miss, such as a local phone
number after "call me at" or an obfuscated address after "write to", without flagging an order
number in the same format.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.llm.bootstrap import bootstrap, explode_patterns
from earnlens.llm.frames import (
    checkpoint,
    quoted_columns,
    deduplicate_by_id,
    unique_column_name,
)
from earnlens.llm.identifiers import (
    ANY_IDENTIFIER,
    HIGH_PRECISION_RULES,
    IdentifierRule,
    evaluate_once,
    find_mentions,
)
from earnlens.operators.lookup import Lookup


@dataclass(frozen=True)
class PiiResult:
    """The PII `spans` detected in `documents`, and the context `patterns` learned from them.

    Each span has a document `id`, `start` and `end` offsets in code points, a `kind`, a
    `confidence` and a `by_rule` flag. Spans can overlap only if they come from different rules.
    """

    spans: DataFrame
    patterns: DataFrame
    documents: DataFrame
    id_col: str
    text_col: str

    def per_document(self) -> DataFrame:
        """Return one row per document with its id and its `spans`, sorted by start offset."""
        span = F.struct("start", "end", "kind", "confidence", "by_rule")
        spans_by_doc = self.spans.groupBy("id").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        joined = self.documents.select(F.col(self.id_col).alias("id")).join(
            spans_by_doc, "id", "left"
        )
        spans = F.coalesce("spans", F.array()).alias("spans")
        return joined.select(F.col("id").alias(self.id_col), spans)

    def redact(self) -> DataFrame:
        """Replace each span with a placeholder such as `<EMAIL>`, without adding any columns.

        Overlapping spans get a single placeholder, taken from the span that starts first (the
        longest one on a tie). Null text stays null.
        """
        by_start = Window.partitionBy("id").orderBy("start", F.desc("end"), "kind")
        prev_max_end = F.max("end").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        redaction = F.when(
            F.col("start") >= F.col("reached"), F.struct("reached", "start", "kind")
        )
        plan = F.struct(
            F.sort_array(F.collect_list(redaction)).alias("cuts"),
            F.max("end").alias("end"),
        )
        plans = (
            self.spans.withColumn("reached", F.zeroifnull(prev_max_end))
            .groupBy("id")
            .agg(plan)
        )

        plan_col = unique_column_name(self.documents, "plan")
        text = F.col(self.text_col)
        joined = self.documents.join(
            plans.toDF(self.id_col, plan_col), self.id_col, "left"
        )
        redacted = F.nvl2(
            plan_col, _redact_spans(F.make_valid_utf8(text), F.col(plan_col)), text
        )
        return joined.withColumn(self.text_col, redacted).select(
            quoted_columns(self.documents)
        )


def find_pii(
    documents: DataFrame,
    *,
    min_confidence: float = 0.5,
    rules: Sequence[IdentifierRule] = HIGH_PRECISION_RULES,
    seeds: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PiiResult:
    """Find all matches of `rules`, plus other identifiers inferred to be of the same kinds.

    An identifier is inferred if any of its occurrences matches a pattern with at least
    `min_confidence`, or if it differs from a known identifier only in case and separators. Optional
    `seeds`, with columns `value` and `kind`, provide examples of kinds that have no rule, such as
    customer numbers. Null seeds are ignored.

    Texts are scanned in full regardless of length; null and empty texts have no spans. Rows are
    deduplicated by id, rows with a null id are dropped, and all other columns are ignored, whatever
    their names. Empty input produces no spans or patterns.
    """
    if not 0 < min_confidence <= 1:
        raise ValueError("min_confidence must lie in (0, 1]")
    documents = deduplicate_by_id(documents, id_col)
    texts = documents.select(id_col, text_col).toDF("id", "text")
    mentions = _drop_overlapping_candidates(
        find_mentions(texts, [*rules, ANY_IDENTIFIER])
    )
    mentions = checkpoint(
        mentions.withColumn("instance", _normalize_identifier("value")).drop("value")
    )
    rule_matches = mentions.filter(F.isnotnull("kind"))
    candidates = mentions.filter(F.isnull("kind"))

    seed_instances = rule_matches.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.select(_normalize_identifier("value"), "kind")
        ).dropna()
    learned = bootstrap(explode_patterns(mentions), seed_instances, min_confidence)

    span_cols = ["id", "start", "end"]
    rule_spans = rule_matches.select(*span_cols, "kind", F.lit(1.0), F.lit(True))
    inferred = Lookup(learned.instances).join(
        candidates.select(*span_cols, "instance"), "instance"
    )
    spans = rule_spans.union(
        inferred.select(*span_cols, "kind", "confidence", F.lit(False))
    )
    spans = spans.toDF(*span_cols, "kind", "confidence", "by_rule")
    return PiiResult(spans, learned.patterns, documents, id_col, text_col)


def _normalize_identifier(value_col: str) -> Column:
    """Lowercase an identifier and strip its separators."""
    return F.translate(F.lower(value_col), " ()+-/", "")


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    """Drop candidates (mentions with a null `kind`) that overlap a rule match."""
    by_start = Window.partitionBy("id").orderBy("start")
    by_start_desc = Window.partitionBy("id").orderBy(F.desc("start"))
    is_rule_match = F.isnotnull("kind")
    prev_match_end = F.max(F.when(is_rule_match, F.col("end"))).over(by_start)
    next_match_start = F.min(F.when(is_rule_match, F.col("start"))).over(by_start_desc)
    overlaps_match = (prev_match_end > F.col("start")) | (
        next_match_start < F.col("end")
    )
    flagged = mentions.withColumn("covered", overlaps_match.eqNullSafe(True))
    return flagged.filter(is_rule_match | ~F.col("covered")).drop("covered")


def _redact_spans(text: Column, plan: Column) -> Column:
    # Slice a character array, because every substring call rescans code points from the start.
    def apply_redactions(characters: Column) -> Column:
        def render_segment(redaction: Column) -> Column:
            start = (redaction.reached + 1).cast("int")
            length = (redaction.start - redaction.reached).cast("int")
            prefix = F.slice(characters, start, length)
            return F.concat_ws(
                "", prefix, F.lit("<"), F.upper(redaction.kind), F.lit(">")
            )

        suffix = F.substr(text, (plan.end + 1).cast("int"))
        return F.concat_ws("", F.transform(plan.cuts, render_segment), suffix)

    return evaluate_once(F.split(text, ""), apply_redactions)
