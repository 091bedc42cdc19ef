import math
import random
from decimal import ROUND_HALF_UP, Decimal

from earnlens.operators import constraints
from earnlens.settings import DEFAULT_RUN, DEFAULT_TICKER
from tests.support import make_df, rows, make_staged_row


def prepare_and_collect(spark, column, values):
    staged_rows = [
        make_staged_row(n, 1, "A", "2024-01-01", **{column: value})
        for n, value in enumerate(values)
    ]
    result_df = constraints.prepare_for_storage(
        make_df(spark, "staged_rows", staged_rows)
    )
    return [row[1:] for row in rows(result_df, "row_id", column, "broken_rules")]


def test_decimal_ties_round_away_from_zero(spark):
    rng = random.Random(1)
    texts = [
        "1.005",
        "-1.005",
        *(f"{rng.randrange(10**9) / 100:.2f}5" for _ in range(500)),
    ]
    expected = [
        float(Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)) for text in texts
    ]
    assert prepare_and_collect(spark, "close", map(float, texts)) == [
        (value, []) for value in expected
    ]


def test_overflowing_values_are_nulled_and_flagged(spark):
    overflow = (None, ["overflow_pe_ratio"])
    assert prepare_and_collect(
        spark, "pe_ratio", [999999.994, math.nan, 999999.995, -math.inf, 1e300]
    ) == [
        (999999.99, []),
        (None, []),
        *[overflow] * 3,
    ]


def test_volume_strings_are_cast_to_integers(spark):
    volumes = {
        "12.9": 12,
        " -12.9 ": -12,
        "1.5e6": 1_500_000,
        "12,400": 0,
        "7d": 0,
        "": 0,
        None: 0,
    }
    assert prepare_and_collect(spark, "volume", [*volumes, "1e20"]) == [
        *((volume, []) for volume in volumes.values()),
        (None, ["overflow_volume"]),
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    staged_df = make_df(
        spark,
        "staged_rows",
        [make_staged_row(1, 1, None, "2024-01-01", updated_at=None)],
    )
    columns = ("ticker", "updated_at", "broken_rules")
    explicit_nulls_df = constraints.prepare_for_storage(staged_df, DEFAULT_RUN.time)
    assert rows(explicit_nulls_df, *columns) == [
        (None, None, ["null_ticker", "null_updated_at"])
    ]
    defaulted_df = constraints.prepare_for_storage(
        staged_df.select("date", "close"), DEFAULT_RUN.time
    )
    assert rows(defaulted_df, *columns) == [(DEFAULT_TICKER, DEFAULT_RUN.time, [])]


def test_reports_all_constraint_violations(spark):
    staged_rows = [
        make_staged_row(1, 1, "A", "2024-01-01"),
        make_staged_row(2, 1, "A", "2024-01-01", close=math.nan, eps_ttm=1e6),
        make_staged_row(3, 2, "A", "2024-01-01"),
        make_staged_row(4, 1, "a", "2024-01-01", close=math.inf),
        make_staged_row(5, 1, "B", None),
        make_staged_row(6, 1, "B", None),
    ]
    checked_df = constraints.check_batches(make_df(spark, "staged_rows", staged_rows))
    assert rows(constraints.constraint_violations(checked_df), "row_id", "rule") == [
        (1, "repeated_key"),
        (2, "null_close"),
        (2, "overflow_eps_ttm"),
        (2, "repeated_key"),
        (4, "overflow_close"),
        (5, "null_date"),
        (6, "null_date"),
    ]


def test_rejected_batch_preserves_overflowing_value(spark):
    staged_rows = [
        make_staged_row(1, 1, "A", "2024-01-01", 1e9),
        make_staged_row(2, 2, "A", "2024-01-01", 1.005),
    ]
    checked_df = constraints.check_batches(make_df(spark, "staged_rows", staged_rows))
    result = constraints.split_by_validity(checked_df, "batch_id")
    assert rows(result.refused, "pe_ratio", "broken_rules") == [
        (1e9, ["overflow_pe_ratio"])
    ]
    assert rows(result.accepted, "pe_ratio", "volume") == [(1.01, 0)]
