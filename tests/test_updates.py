"""Tests that compare set-based upserts with a row-by-row reference implementation."""

import math
import random

import numpy as np
import pytest

from earnlens.jobs import repair, updates
from earnlens.plans import sql, storage
from earnlens.settings import DEFAULT_RUN
from earnlens.sources.landing import Landing
from earnlens.sources.valuation_table import ValuationTable
from tests.support import (
    assert_results_equal,
    get_data_folder,
    day,
    make_df,
    write_landing_file,
    rows,
    run_sql,
    make_staged_row,
    make_valuation_row,
)

KEYS = [
    (ticker, date)
    for ticker in "ABC"
    for date in ("2023-12-01", "2024-01-01", "2024-01-31")
]
VALUE_COLUMNS = ("close", "pe_ratio", "eps_ttm", "pe_source")
INITIAL_ROWS = [
    make_valuation_row(*key, ratio, pe_source="old")
    for key, ratio in zip(KEYS[::2], (8, None, 0, -2, 8))
]
INVALID_BATCH_IDS = {5, 17, 39}


def make_staged_batches():
    """Return staged rows for 40 batches, each of which contains the first key."""
    rng, staged_rows = random.Random(3), []
    for batch_id in range(40):
        for key in [KEYS[0], *rng.sample(KEYS[1:-1], batch_id % 3 == 0)]:
            ratio = rng.choice([None, math.nan, None, 8.0, 0.01, -2.0])
            values = {
                "close": rng.choice([100, 20_000]),
                "pe_source": rng.choice(["a", None]),
            }
            staged_rows.append(
                make_staged_row(
                    len(staged_rows), batch_id, *key, ratio, eps_ttm=1, **values
                )
            )
        if batch_id in INVALID_BATCH_IDS:
            staged_rows.append(
                make_staged_row(len(staged_rows), batch_id, None, "2024-01-01")
            )
    return staged_rows


def iter_accepted_rows():
    for row in make_staged_batches():
        if row["batch_id"] not in INVALID_BATCH_IDS:
            yield (
                row | {"pe_ratio": None} if row["pe_ratio"] != row["pe_ratio"] else row
            )


def upsert_sequentially(preserve):
    rows_by_key = {}
    for row in [*INITIAL_ROWS, *iter_accepted_rows()]:
        key = row["ticker"], day(row["date"])
        existing_ratio = rows_by_key.get(key, {}).get("pe_ratio")
        if preserve and row["pe_ratio"] is None and existing_ratio is not None:
            eps = (
                np.round(row["close"] / existing_ratio, 4)
                if existing_ratio > 0
                else math.inf
            )
            preserved_values = {
                "pe_ratio": existing_ratio,
                "pe_source": rows_by_key[key]["pe_source"],
            }
            row = row | preserved_values | {"eps_ttm": eps if eps < 1e6 else None}
        rows_by_key[key] = row
    return [
        (*key, *map(rows_by_key[key].get, VALUE_COLUMNS)) for key in sorted(rows_by_key)
    ]


@pytest.fixture
def table(spark, tmp_path):
    table = ValuationTable(spark, str(tmp_path / "table"))
    table.upsert(make_df(spark, "stored_valuations", INITIAL_ROWS))
    return table


@pytest.mark.parametrize("preserve", [False, True])
def test_full_replay_after_partial_run_matches_sequential_upserts(
    spark, table, preserve
):
    staged_df = make_df(spark, "staged_rows", make_staged_batches())
    updates.upsert_valuations(staged_df.filter("batch_id < 20"), table, preserve)
    reports = updates.upsert_valuations(staged_df, table, preserve)
    assert rows(table.read(), "ticker", "date", *VALUE_COLUMNS) == upsert_sequentially(
        preserve
    )
    rejected_rows = rows(reports.read("refused_rows"), "row_id", "broken_rules")
    assert rejected_rows == [
        (row["row_id"], [] if row["ticker"] else ["null_ticker"])
        for row in make_staged_batches()
        if row["batch_id"] in INVALID_BATCH_IDS
    ]


def test_published_eps_updates_ratio_only_when_derived_ratio_is_valid(spark, table):
    eps_values = [
        (KEYS[0], 1, "2024-02-01"),
        (KEYS[0], 32, "2024-02-01"),
        (KEYS[0], None, "2024-03-01"),
        (KEYS[0], 2, "2024-01-01"),
        (KEYS[1], 5, "2024-02-01"),
        (KEYS[2], -4, "2024-02-01"),
        (KEYS[6], 0.0001, "2024-02-01"),
    ]
    releases = [
        {
            "release_id": n,
            "ticker": ticker,
            "date": date,
            "eps_ttm": eps,
            "published_on": published_on,
        }
        for n, ((ticker, date), eps, published_on) in enumerate(eps_values)
    ]
    for _ in range(2):
        updates.apply_published_eps(make_df(spark, "published_eps", releases), table)
        assert [
            row[3:] for row in rows(table.read(), "ticker", "date", *VALUE_COLUMNS)
        ] == [
            (3.13, 32, "actual"),
            (None, -4, "old"),
            (0, None, "old"),
            (-2, 0.0001, "old"),
            (8, None, "old"),
        ]


def test_revision_history_is_preserved_across_upserts(spark, tmp_path):
    table = ValuationTable(spark, str(tmp_path / "table"))
    staged_rows = []
    table.upsert(
        make_df(spark, "stored_valuations", [make_valuation_row("A", "2024-01-01", 10)])
    )
    for batch_id, ratio in ((1, 20), (2, 30)):
        staged_rows.append(
            make_staged_row(batch_id, batch_id, "A", "2024-01-01", ratio)
        )
        staged_df = make_df(spark, "staged_rows", staged_rows)
        updates.record_revisions(staged_df, table.read(), str(tmp_path / "out"))
        updates.upsert_valuations(staged_df, table)
    revisions_df = updates.record_revisions(
        staged_df, table.read(), str(tmp_path / "out")
    ).read()
    assert rows(revisions_df, "version", "pe_ratio", "from_batch", "to_batch") == [
        (1, 10, None, 1),
        (2, 20, 1, 2),
        (3, 30, 2, None),
    ]


def test_only_accepted_batches_cause_key_conflicts_for_later_inserts(spark, table):
    # Each batch shares a ticker with the next. "A" already exists, and None violates a constraint.
    tickers_by_batch = [
        ["A", "P"],
        ["P", "Q"],
        ["Q", "R"],
        ["R", "S"],
        ["S", "T"],
        ["T", None],
        ["T"],
    ]
    staged_rows = [
        make_staged_row(10 * batch_id + n, batch_id, ticker, "2023-12-01", batch_id)
        for batch_id, tickers in enumerate(tickers_by_batch)
        for n, ticker in enumerate(tickers)
    ]
    reports = updates.insert_valuations(
        make_df(spark, "staged_rows", staged_rows), table
    )
    rejected_df = reports.read("refused_rows")
    assert rows(rejected_df.selectExpr("row_id", "array_join(broken_rules, '')")) == [
        *((0, "existing_key"), (1, ""), (20, "existing_key"), (21, "")),
        *((40, "existing_key"), (41, ""), (50, ""), (51, "null_ticker")),
    ]
    first_run_rows = rows(table.read())
    inserted_rows = rows(table.read().filter("ticker > 'C'"), "ticker", "pe_ratio")
    assert inserted_rows == [("P", 1), ("Q", 1), ("R", 3), ("S", 3), ("T", 6)]
    updates.insert_valuations(make_df(spark, "staged_rows", staged_rows), table)
    assert rows(table.read()) == first_run_rows and len(first_run_rows) == len(
        INITIAL_ROWS
    ) + len(inserted_rows)


def test_inserts_match_sequential_batch_processing(spark):
    folder = get_data_folder("sf0.01")
    valid_batches_sql = sql.statement("accepted_batches")
    keys_expr = "list(ticker || date) AS keys"
    existing_keys = set(
        run_sql(folder, f"SELECT {keys_expr} FROM stored_valuations")["keys"][0].as_py()
    )
    batch_keys_sql = (
        f"SELECT batch_id, {keys_expr} FROM ({valid_batches_sql}) GROUP BY 1 ORDER BY 1"
    )
    accepted_ids = []
    for batch in run_sql(folder, batch_keys_sql).to_pylist():
        if existing_keys.isdisjoint(batch["keys"]):
            existing_keys.update(batch["keys"])
            accepted_ids.append(batch["batch_id"])
    inserted_cte = (
        f"WITH sent AS (FROM ({valid_batches_sql}) WHERE batch_id IN {accepted_ids})"
    )
    expected = run_sql(
        folder, f"{inserted_cte} FROM ({sql.statement('upserted_table')})"
    )
    assert_results_equal(storage.guarded_inserts(spark, folder), expected)


def test_repair_archives_original_rows_and_is_idempotent(spark, tmp_path):
    legacy_rows = [
        make_valuation_row("A", "2020-01-01", 5, eps_ttm=7, pe_source="seed"),
        make_valuation_row("A", "2020-01-31", 6),
        make_valuation_row("A", "2020-02-29", 8),
        *(
            make_valuation_row("A", f"2020-0{n}-01", 9, eps_ttm=1, pe_source="scaled")
            for n in (3, 4, 5)
        ),
    ]
    monthly_ratios = [(1, 50), (3, 12.495), (4, 1e7)]
    backup_rows = [
        {"pair_id": n, "ticker": "A", "date": f"2020-0{n}-01", "pe_ratio": ratio}
        for n, ratio in monthly_ratios
    ]
    write_landing_file(tmp_path, "backup_pairs", backup_rows)
    table = ValuationTable(spark, str(tmp_path / "table"))
    table.upsert(make_df(spark, "stored_valuations", legacy_rows))
    for _ in range(2):
        repair.repair_legacy_rows(Landing(spark, str(tmp_path)), table, DEFAULT_RUN)
        actual = rows(table.read(), "date", *VALUE_COLUMNS[1:], "updated_at")
        assert [(*row[:-1], row[-1] == DEFAULT_RUN.time) for row in actual] == [
            (day("2020-01-01"), 5, 7, "seed", False),
            (day("2020-02-01"), 8, 12.5, "unavailable", True),
            (day("2020-03-01"), 12.5, 8, "seed", True),
            (day("2020-04-01"), None, None, "unavailable", True),
            (day("2020-05-01"), None, None, "unavailable", True),
        ]
    assert rows(repair.get_originals_archive(table).read()) == rows(
        make_df(spark, "stored_valuations", legacy_rows[1:])
    )
