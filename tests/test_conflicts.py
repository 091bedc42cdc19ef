import random

import pytest

from earnlens.jobs import updates
from earnlens.operators import conflicts
from earnlens.sources.valuation_table import ValuationTable
from tests.support import counting_jobs, make_df, rows, make_staged_row


def resolve_conflicts_sequentially(keys_by_claimant):
    claimed_keys, winners = set(), []
    for claimant, keys in sorted(keys_by_claimant.items()):
        if claimed_keys.isdisjoint(keys):
            claimed_keys.update(keys)
            winners.append(claimant)
    return winners


def make_claims_df(spark, keys_by_claimant):
    records = [
        {"who": claimant, "key": key}
        for claimant, keys in keys_by_claimant.items()
        for key in keys
    ]
    return make_df(spark, "who bigint, key bigint", records)


def test_long_chain_of_conflicting_batches_resolves_in_one_pass(spark, tmp_path):
    batch_keys = {batch: [f"T{batch}", f"T{batch + 1}"] for batch in range(1000)}
    staged_rows = [
        make_staged_row(0, batch, key, "2024-01-01", batch)
        for batch in batch_keys
        for key in batch_keys[batch]
    ]
    table = ValuationTable(spark, str(tmp_path))
    with counting_jobs(spark) as job_count:
        updates.insert_valuations(make_df(spark, "staged_rows", staged_rows), table)
        assert job_count() < 70
    expected = sorted(
        (key, batch)
        for batch in resolve_conflicts_sequentially(batch_keys)
        for key in batch_keys[batch]
    )
    assert rows(table.read(), "ticker", "pe_ratio") == expected


@pytest.mark.parametrize("large_at", [-200, 0])
def test_matches_sequential_resolution_with_small_ranges_and_skew(
    spark, monkeypatch, large_at
):
    monkeypatch.setattr(conflicts, "RANGE_ENTRIES", 100)
    rng = random.Random(large_at)
    claims = {
        n: {*rng.sample(range(300), 2), *[-1] * (n % 3 == 0)} for n in range(-99, 100)
    }
    claims[large_at] = set(range(200))
    conflicting = [
        n for n in claims if any(claims[n] & claims[m] for m in claims if m != n)
    ]
    winners_df = conflicts.resolve_key_conflicts(
        make_claims_df(spark, claims), ["key"], "who"
    )
    assert rows(winners_df) == [
        (n,) for n in resolve_conflicts_sequentially(claims) if n in conflicting
    ]


def test_keys_with_same_claimants_form_one_conflict_group(spark):
    claims = {1: range(0, 500), 2: range(250, 750), 3: range(400, 900), 4: [1000]}
    graph_df = conflicts.build_conflict_graph(
        make_claims_df(spark, claims), ["key"], "who"
    )
    conflict_groups = {}
    for group_id, claimant in rows(graph_df):
        conflict_groups.setdefault(group_id, []).append(claimant)
    assert sorted(conflict_groups.values()) == [[1, 2], [1, 2, 3], [2, 3]]


def test_disjoint_keys_have_no_conflicts(spark):
    assert (
        rows(
            conflicts.resolve_key_conflicts(
                make_claims_df(spark, {1: [1], 2: [2]}), ["key"], "who"
            )
        )
        == []
    )
