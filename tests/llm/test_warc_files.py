"""Tests for splitting third-party archives. All records are synthetic, including corrupt ones."""

import gzip
import io
import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnlens.llm import warc
from earnlens.llm.warc_files import index_files
from earnlens.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    iter_record_offsets,
)
from tests.llm.test_warc import NESTED_RECORD, ids_by_task, make_reader
from tests.support import rows

IDS = [f"{n:03}" for n in range(60)]
# Every payload contains bytes that look like a record boundary, both plain and compressed.
PAYLOADS = [
    NESTED_RECORD + random.Random(n).randbytes(900) + gzip.compress(NESTED_RECORD)
    for n in IDS
]
RECORDS = [
    format_record({"WARC-Record-ID": n}, payload) for n, payload in zip(IDS, PAYLOADS)
]
RECORD_TRIPLES = [b"".join(RECORDS[n : n + 3]) for n in range(0, len(RECORDS), 3)]
FILES = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(gzip.compress(record, 0) for record in RECORDS),
    "sized.warc.gz": b"".join(gzip_member(record, 4) for record in RECORDS),
    "threes.warc.gz": b"".join(map(gzip.compress, RECORD_TRIPLES)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


@pytest.fixture
def crawl(tmp_path):
    (tmp_path / "a crawl").mkdir()
    return tmp_path / "a crawl"


@pytest.fixture
def index(tmp_path):
    return str(tmp_path / "an index")


def find_record_offsets(data):
    return list(iter_record_offsets(io.BytesIO(data), len(data)))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(0, 9000), min_size=1, max_size=8), st.data())
def test_compressed_record_has_offset_only_at_gzip_member_boundary(sizes, data):
    records = [format_record({}, random.Random(size).randbytes(size)) for size in sizes]
    *starts, end = accumulate(map(len, records), initial=0)
    uncompressed = b"".join(records)
    assert find_record_offsets(uncompressed) == starts

    split_points = data.draw(st.sets(st.sampled_from(starts) | st.integers(0, end)))
    boundaries = sorted({0, *split_points, end})
    compress = data.draw(st.sampled_from([gzip.compress, gzip_member]))
    members = [
        compress(uncompressed[low:high], 4) for low, high in pairwise(boundaries)
    ]
    member_offsets = dict(zip(boundaries, accumulate(map(len, members), initial=0)))
    assert find_record_offsets(b"".join(members)) == [
        member_offsets.get(start) for start in starts
    ]


def test_indexed_files_are_split_across_tasks_without_losing_records(
    spark, crawl, index
):
    for name, data in FILES.items():
        (crawl / name).write_bytes(data)
    index_df = index_files(spark, str(crawl), index, split_bytes=3000)
    assert rows(index_df, "records", "damage") == [(len(IDS), None)] * len(FILES)
    assert sorted(os.listdir(crawl)) == sorted(FILES)

    for name in FILES:
        assert ids_by_task(make_reader(crawl / name, splitBytes="9000")) == [IDS]
        indexed_reader = make_reader(crawl / name, splitBytes="9000", index=index)
        tasks = ids_by_task(indexed_reader)
        assert sum(tasks, []) == IDS
        assert len(tasks) == 1 if name == "whole.warc.gz" else len(tasks) >= 7
        assert all(
            len(partition.value) == 1 for partition in indexed_reader.partitions()
        )

    warc.register(spark)
    filtered_df = warc.read(
        spark, str(crawl), where="record_id >= '030'", index=index, splitBytes=30000
    )
    expected = sorted(list(zip(IDS, PAYLOADS))[30:] * len(FILES))
    assert rows(filtered_df, "record_id", "payload") == expected
    assert filtered_df.rdd.getNumPartitions() > 2 * len(FILES)


def test_indexing_is_incremental_and_stale_offsets_are_ignored(spark, crawl, index):
    def update_index():
        index_df = index_files(spark, str(crawl), index, split_bytes=3000)
        return [Path(file).stem for (file,) in rows(index_df, "file")]

    assert update_index() == []
    for name, data in {
        "a": FILES["plain.warc"],
        "small": RECORDS[0],
        "empty": b"",
    }.items():
        (crawl / f"{name}.warc").write_bytes(data)
    assert update_index() == update_index() == ["a"]

    (crawl / "b.warc").write_bytes(FILES["plain.warc"])
    (crawl / "a.warc").write_bytes(FILES["members.warc.gz"])
    reader = make_reader(crawl / "a.warc", splitBytes="9000", index=index)
    assert ids_by_task(reader) == [IDS]
    assert update_index() == ["a", "a", "b"]
    assert sum(ids_by_task(reader), []) == IDS and len(reader.partitions()) >= 7


def test_corruption_is_reported_and_split_read_behaves_like_unsplit_read(
    spark, crawl, index
):
    (crawl / "cut.warc").write_bytes(b"".join(RECORDS[:41])[:-500])
    (crawl / "noise.warc.gz").write_bytes(random.Random(0).randbytes(20_000))
    index_df = index_files(spark, str(crawl), index, split_bytes=3000)
    assert rows(index_df.filter("damage IS NOT NULL"), "records") == [(0,), (40,)]

    with pytest.raises(CorruptArchiveError, match="cut.warc"):
        ids_by_task(make_reader(crawl, splitBytes="9000", index=index))
    tasks = ids_by_task(
        make_reader(crawl, splitBytes="9000", index=index, ignoreCorruptFiles="true")
    )
    assert sum(tasks, []) == IDS[:40] and len(tasks) > 4


def test_missing_index_path_raises(crawl, index):
    with pytest.raises(FileNotFoundError):
        make_reader(crawl, index=index).partitions()
