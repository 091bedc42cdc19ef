"""All pages and records in these tests are synthetic, including the corrupt ones."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as source
from pyspark.sql.types import StructType

from earnlens.llm import page_archive, queries, warc
from earnlens.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    read_records,
)
from tests.llm import corpus
from tests.support import get_executed_plan, rows, parse_utc

PAGES_SCHEMA = "page_id long, url string, html string"
NESTED_RECORD = format_record({"WARC-Type": "response"}, b"a record inside a payload")
BLOCKS = [
    b"",
    NESTED_RECORD,
    random.Random(1).randbytes(300_000),
    b"\r\n\r\n" * 9000,
    b"last",
]
RECORDS = [
    format_record({"WARC-Record-ID": str(n)}, block) for n, block in enumerate(BLOCKS)
]
ENCODED_FILES = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(gzip_member(record, 4) for record in RECORDS),
    "foreign members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_blocks(data, ids="01234"):
    records = read_records(
        io.BytesIO(data), 0, len(data), lambda h: h["warc-record-id"] in ids, True
    )
    return [record.block for record in records]


def make_reader(folder, **options):
    schema = StructType().add("record_id", "string").add("payload", "binary")
    return warc.WarcReader({"path": str(folder), "pushDown": "true"} | options, schema)


def ids_by_task(reader):
    tasks = (reader.read(partition) for partition in reader.partitions())
    return [
        [row["record_id"] for batch in task for row in batch.to_pylist()]
        for task in tasks
    ]


@pytest.mark.parametrize("packing", ENCODED_FILES)
@pytest.mark.parametrize("ids", ["01234", "13", "04", ""])
def test_reads_selected_records_from_every_encoding(packing, ids):
    assert read_blocks(ENCODED_FILES[packing], ids) == [BLOCKS[int(n)] for n in ids]


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(ENCODED_FILES["sized members"]) == ENCODED_FILES["plain"]


def test_filtered_out_payload_is_not_decompressed():
    corrupt_data = bytearray(ENCODED_FILES["sized members"])
    corrupt_data[100_000:200_000] = bytes(100_000)
    assert read_blocks(corrupt_data, "14") == [NESTED_RECORD, b"last"]
    with pytest.raises(CorruptArchiveError):
        read_blocks(corrupt_data, "2")


@pytest.mark.parametrize("packing", ENCODED_FILES)
def test_truncated_file_raises_unless_corrupt_files_are_ignored(tmp_path, packing):
    (tmp_path / "cut.warc").write_bytes(ENCODED_FILES[packing][:150_000])
    with pytest.raises(CorruptArchiveError, match="cut.warc"):
        ids_by_task(make_reader(tmp_path))
    with pytest.raises(CorruptArchiveError):
        read_blocks(ENCODED_FILES[packing][:150_000], ids="")
    assert ids_by_task(make_reader(tmp_path, ignoreCorruptFiles="true")) == [["0", "1"]]


def test_parses_folded_repeated_and_mixed_case_headers():
    data = b"WARC/1.0\r\nA: x\r\n\ty\r\na:z\r\nCONTENT-LENGTH: 0\r\n\r\n\r\n\r\n"
    (record,) = read_records(io.BytesIO(data), 0, len(data), bool, False)
    assert record == ({"a": "x y, z", "content-length": "0"}, None)


@pytest.mark.parametrize(
    ("condition", "ids"),
    [
        (source.In(("record_id",), ("1", "4")), "14"),
        (source.Not(source.StringStartsWith(("record_id",), "1")), "0234"),
        (source.GreaterThan(("content_length",), 900), "23"),
        (source.IsNull(("refers_to",)), "01234"),
        (source.Not(source.EqualTo(("refers_to",), "x")), ""),
    ],
)
def test_header_predicates_are_pushed_down_with_sql_null_semantics(
    tmp_path, condition, ids
):
    (tmp_path / "all.warc").write_bytes(ENCODED_FILES["plain"])
    reader = make_reader(tmp_path)
    payload_filter = source.IsNotNull(("payload",))
    assert list(reader.pushFilters([condition, payload_filter])) == [payload_filter]
    assert ids_by_task(reader) == [list(ids)]


@pytest.mark.parametrize("level", ["0", "4"])
def test_large_file_is_split_and_uncommitted_attempt_is_not_read(tmp_path, level):
    ids = [f"{n:03}" for n in range(200)]
    common_fields = {
        "record_type": "resource",
        "date": "2025-01-01",
        "payload": NESTED_RECORD,
    }
    batch = pa.RecordBatch.from_pylist([{"record_id": n} | common_fields for n in ids])
    writer = warc.WarcWriter(
        {"path": str(tmp_path), "compressionLevel": level, "splitBytes": "900"}
    )
    _, second_attempt = (writer.write(iter([batch])) for _ in range(2))
    assert ids_by_task(make_reader(tmp_path)) == [[]]
    writer.commit([second_attempt])
    tasks = ids_by_task(make_reader(tmp_path, splitBytes="5000"))
    assert sum(tasks, []) == ids and len(tasks) > 5


def test_archived_pages_query_round_trips_every_page(spark, tmp_path):
    html = corpus.load_column_mapping("pages", "page_id", "html")
    html |= {1000 + n: html[0] for n in range(25)} | {
        2000: None,
        2001: "",
        2002: "é\r\n\r\n" * 10**5,
    }
    urls = ["http://example.org/"] * len(html)
    pages = {"page_id": list(html), "url": urls, "html": list(html.values())}
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")

    expected = []
    for page_id, text in sorted(html.items()):
        payload = (text or "").encode()
        canonical_id = max(n for n in html if (html[n] or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert rows(queries.archived_pages(spark, str(tmp_path))) == expected


def test_spark_scan_handles_edge_case_rows_and_predicate_pushdown(spark, tmp_path):
    injected_url = "http://example.org/\r\nWARC-Type: revisit"
    records = [
        (1, None, "long enough"),
        (2, injected_url, "long enough"),
        (3, "", "x"),
        (4, "é", "x"),
    ]
    pages_df = spark.createDataFrame(
        [*records, records[0], (None, "a", "b")], PAGES_SCHEMA
    )
    folder = str(tmp_path / "an archive")
    page_archive.write_pages(
        corpus.with_conflicting_columns(pages_df), folder, parse_utc("2025-01-01"), 2
    )
    assert rows(page_archive.read_pages(spark, folder)) == [
        (1, "urn:page:1", "revisit", 2, b"long enough"),
        (
            2,
            "http://example.org/%0D%0AWARC-Type: revisit",
            "response",
            None,
            b"long enough",
        ),
        (3, "", "response", None, b"x"),
        (4, "é", "response", None, b"x"),
    ]

    responses_df = warc.read(spark, folder, where="record_type = 'response'")
    assert "= response" not in get_executed_plan(responses_df)
    assert (responses_df.filter("target_uri = 'é'").count(), responses_df.count()) == (
        1,
        3,
    )


def test_empty_table_round_trips(spark, tmp_path):
    page_archive.write_pages(
        spark.createDataFrame([], PAGES_SCHEMA),
        str(tmp_path / "out"),
        parse_utc("2025-01-01"),
    )
    assert rows(page_archive.read_pages(spark, str(tmp_path / "out"))) == []


def test_multi_megabyte_url_round_trips(spark, tmp_path):
    pages = [
        (1, "data:," + "x" * 3 * 2**20, "same"),
        (2, "http://example.org/", "same"),
    ]
    page_archive.write_pages(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(tmp_path),
        parse_utc("2025-01-01"),
    )
    actual = rows(
        page_archive.read_pages(spark, str(tmp_path)), "page_id", "url", "payload"
    )
    assert actual == [(page_id, url, b"same") for page_id, url, _ in pages]
