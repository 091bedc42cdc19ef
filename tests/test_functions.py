import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earnlens.functions import csv_text, dates, numbers
from earnlens.settings import Run
from tests.support import day, make_df, parse_utc


def evaluate_expression(spark, data_type, values, expression):
    records = [{"n": n, "value": value} for n, value in enumerate(values)]
    result_df = make_df(spark, f"n int, value {data_type}", records).select(
        "n", expression(F.col("value"))
    )
    return [row[1] for row in sorted(result_df.collect(), key=lambda row: row[0])]


def test_parse_number_accepts_only_finite_decimal_notation(spark):
    valid = {"18.5": 18.5, " +1.5e1 ": 15.0, "-.5": -0.5, "7.": 7.0, "0": 0.0}
    invalid = [
        "7d",
        "7f",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "",
        ".",
        "-",
        "1,5",
        "1\n",
        "\t1",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], numbers.parse_number
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_whole_part_truncates_exactly(spark):
    texts = [
        "12.9",
        "-12.9",
        " 12 ",
        "+007",
        "1.5e6",
        "15e-1",
        "0.0001e4",
        "1e-400",
        "0e400",
        ".9",
        "0.99999999999999999999999999999999999999999",
        "9223372036854775807.9",
        "-9223372036854775808.9",
        "9007199254740993",
        "0000000000000000000000000000012.5",
    ]
    truncated = evaluate_expression(
        spark, "string", texts, lambda text: numbers.whole_part(text).cast("bigint")
    )
    assert truncated == [int(Decimal(text)) for text in texts]


@settings(max_examples=3, deadline=None, database=None)
@given(st.integers())
def test_whole_part_matches_exact_arithmetic(spark, seed):
    rng = random.Random(seed)

    def generate_digits(count):
        return "".join(rng.choices(rng.choice(["09", "9", "0", "0123456789"]), k=count))

    texts = [
        f"{rng.choice('+- ')}{generate_digits(rng.randint(1, 25))}.{generate_digits(rng.randint(0, 25))}"
        f"e{rng.randint(-30, 20)} "
        for _ in range(1000)
    ]
    exact_values = [int(Decimal(text)) for text in texts]
    truncated = evaluate_expression(
        spark, "string", texts, lambda t: numbers.whole_part(t).try_cast("bigint")
    )
    assert truncated == [
        value if -(2**63) <= value < 2**63 else None for value in exact_values
    ]


def test_whole_part_preserves_bigint_overflow(spark):
    texts = ["1e20", "-1e400", "9223372036854775808", "1e99999999999999999999"]
    truncated = evaluate_expression(spark, "string", texts, numbers.whole_part)
    assert all(abs(int(value)) >= 2**63 for value in truncated)


def test_eps_rounding_matches_numpy(spark):
    closes = [random.Random(n).randrange(1, 10**7) / 100 for n in range(2000)]
    earnings = evaluate_expression(
        spark, "double", closes, lambda c: numbers.earnings_per_share(c, F.lit(40))
    )
    assert earnings == np.round(np.array(closes) / 40, 4).tolist()


def test_eps_is_null_without_positive_ratio(spark):
    ratios = [0.0, -5.0, math.nan, None]
    earnings = evaluate_expression(
        spark, "double", ratios, lambda r: numbers.earnings_per_share(F.lit(9), r)
    )
    assert earnings == [None] * 4


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-01",
        "2024-01",
        "2024-01-01 ",
        "2024-01-01T00",
        "0000-01-01",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", ["2024-02-29", *invalid], dates.parse_day
    )
    assert parsed == [day("2024-02-29"), *[None] * len(invalid)]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        "2025-05-31T23:59:59.999999",
        "2025-06-01T00:00",
        "1969-12-31T23:59:59.5",
    ]
    assert evaluate_expression(spark, "timestamp", timestamps, dates.utc_day) == [
        day(t[:10]) for t in timestamps
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab," é', max_size=5), min_size=2, max_size=5), min_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()

    def parse_fields(line):
        return F.transform(csv_text.split_fields(line), csv_text.unquote)

    assert evaluate_expression(spark, "string", lines, parse_fields) == records


@pytest.mark.parametrize(
    ("run_day", "years", "first_month"),
    [
        ("2025-06-16", 20, "2005-07-01"),
        ("2025-03-01", 20, "2005-03-01"),
        ("2024-02-29", 1, "2023-03-01"),
        ("2024-12-31", 1, "2024-01-01"),
    ],
)
def test_window_starts_at_first_full_month(run_day, years, first_month):
    assert Run(parse_utc(run_day), years).first_month == day(first_month)


def test_run_month_uses_utc():
    tokyo_time = datetime(2025, 7, 1, 3, tzinfo=timezone(timedelta(hours=9)))
    assert Run(tokyo_time).month == day("2025-06-01")
