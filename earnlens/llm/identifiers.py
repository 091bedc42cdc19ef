"""Regex rules for personally identifiable information (PII), and detection of it in text.

The patterns avoid backtracking and never restart inside a run of characters that already failed to
match. A scan therefore takes linear time and constant stack space, even on a megabyte of digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of characters on each side of a mention that are searched for context words.
_CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class IdentifierRule:
    """Detects one `kind` of identifier as the valid, leftmost non-overlapping matches of `pattern`.

    A match that fails `is_valid` is discarded entirely. `clue` is a prefilter regex: only texts
    that match it are scanned.
    """

    kind: str | None
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    digit_sums = F.transform(weighted, lambda n: F.when(n > 9, n - 9).otherwise(n))
    return F.aggregate(digit_sums, F.lit(0), lambda acc, n: acc + n) % 10 == 0


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"

EMAIL = IdentifierRule(
    "email", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++", "@"
)
IP = IdentifierRule(
    "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _has_valid_octets
)
CARD = IdentifierRule(
    "card",
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "[0-9][0-9 -]{15}",
    _passes_luhn,
)
PHONE = IdentifierRule(
    "phone", r"\+[0-9](?:[ ().-]*+[0-9])++", r"\+[0-9]", _has_phone_length
)
HIGH_PRECISION_RULES = (EMAIL, IP, CARD, PHONE)

_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_ADDRESS_PATTERN = rf"{_MAILBOX}{{1,64}}+{_AT}{_LABEL}(?:{_DOT}{_LABEL})*+"
_NUMBER_PATTERN = r"[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){5,33}+"
_CODE_PATTERN = r"(?=[A-Za-z_:-]{0,127}+[0-9])[A-Za-z0-9][\w:-]{4,126}[A-Za-z0-9]"

# Matches candidate identifiers of any kind: a plain or obfuscated email address, a number of 6 to
# 34 digits in any grouping, or a code of 6 to 128 characters that contains a digit.
ANY_IDENTIFIER = IdentifierRule(
    None,
    rf"(?<![\p{{L}}\p{{N}}])(?:{_ADDRESS_PATTERN}|{_NUMBER_PATTERN}|{_CODE_PATTERN})(?![\p{{L}}\p{{N}}])",
    r"[0-9@\[(]",
)


def find_mentions(texts_df: DataFrame, rules: Sequence[IdentifierRule]) -> DataFrame:
    """Return one row per valid match of each rule in `texts_df`, whose `id` must be unique.

    Each mention has the text's `id`, its `kind` and `value`, its `start` and `end` offsets in code
    points, and the context `before` and `after` it. Only mentions are shuffled, never full texts.
    """
    text = F.col("text")
    match_cols = {
        f"found_{i}": _extract_matches(text, rule) for i, rule in enumerate(rules)
    }
    context_cols = [
        _with_context(text, F.col(name), rule) for name, rule in zip(match_cols, rules)
    ]
    matches_df = (
        texts_df.withColumns(match_cols)
        .select("id", F.posexplode(F.array(*context_cols)).alias("form", "matches"))
        .select("id", "form", F.posexplode("matches").alias("number", "match"))
        .select("id", "form", "number", "match.*")
    )
    # Spark returns matches without offsets, so derive them from a running sum of gap and match lengths.
    running_window = Window.partitionBy("id", "form").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(running_window)
    spans_df = matches_df.repartition("id").withColumn("end", end)

    rule_index, value = F.col("form"), F.col("value")
    is_valid = F.coalesce(
        *(F.when(rule_index == i, rule.is_valid(value)) for i, rule in enumerate(rules))
    )
    kind = (
        F.lit([rule.kind for rule in rules])
        .cast("array<string>")[rule_index]
        .alias("kind")
    )
    start = (F.col("end") - F.length(value)).alias("start")
    return spans_df.filter(is_valid).select(
        "id", kind, value, start, "end", "before", "after"
    )


def _extract_matches(text: Column, rule: IdentifierRule) -> Column:
    return F.when(
        text.rlike(rule.clue), F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    )


def _with_context(text: Column, matches: Column, rule: IdentifierRule) -> Column:
    """Annotate each match with the length of the preceding `gap` and the surrounding text."""

    def build_match_structs(gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda value, i: F.struct(
                value.alias("value"),
                F.length(gaps[i]).alias("gap"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return F.when(
        F.size(matches) > 0,
        evaluate_once(F.split(text, rule.pattern), build_match_structs),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without Spark recomputing `value` for each element `func` iterates over."""
    return F.transform(F.array(value), func)[0]
