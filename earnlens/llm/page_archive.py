"""Read and write web pages as WARC files with deduplicated payloads."""

from __future__ import annotations

import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.llm import warc
from earnlens.llm.frames import checkpoint, deduplicate_by_id, utf8_bytes
from earnlens.operators.lookup import Lookup, salted_join

PAGE_ID_HEADER = "Page-ID"

# Standard WARC profile for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Append one WARC record per page (`page_id`, `url`, `html`) to the directory at `path`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    is written as a response and the rest as revisits. Null html becomes an empty payload, and a
    null URL defaults to `urn:page:<id>`. Large pages are never split across records. Rows are
    deduplicated by id, rows with a null id are dropped, and all other columns are ignored, whatever
    their names. Empty input writes no files.
    """
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = deduplicate_by_id(pages, "page_id").select(
        "page_id", "url", utf8_bytes("html").alias("payload")
    )
    with_original = Lookup(_find_revisits(pages, min_revisit_bytes)).join(
        pages, "page_id", "left", False
    )

    page_id = F.col("page_id").cast("string")
    is_revisit = F.col("original").isNotNull()
    profile = F.when(is_revisit, F.lit(_IDENTICAL_PAYLOAD_PROFILE))
    headers = F.create_map(
        F.lit(PAGE_ID_HEADER), page_id, F.lit("WARC-Profile"), profile
    )
    records = with_original.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id"), warc_date).alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.coalesce("url", F.concat(F.lit("urn:page:"), page_id)).alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, _record_id(F.col("original"), warc_date)).alias("refers_to"),
        headers.alias("headers"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    warc.register(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str, *payload_exprs: Column) -> DataFrame:
    """Read archived pages as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit resolves to the payload of the page it refers to, or to nulls if that page is missing.
    If given, `payload_exprs` are aliased expressions over `payload` that are returned instead of
    it. They are evaluated once per stored payload, before any shuffle.
    """
    warc.register(spark)
    common_cols = ["record_type", "record_id", "target_uri", "headers"]
    page_cols = [
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]
    raw_responses = warc.read(
        spark, path, where="record_type = 'response'", columns=[*common_cols, "payload"]
    )
    content = F.struct(*(payload_exprs or ["payload"])).alias("content")
    responses = checkpoint(raw_responses.select(*page_cols, "record_id", content))

    raw_revisits = warc.read(
        spark,
        path,
        where="record_type = 'revisit'",
        columns=[*common_cols, "refers_to"],
    )
    revisits = checkpoint(
        raw_revisits.select(*page_cols, F.col("refers_to").alias("record_id"))
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), "content"
    )
    resolved = salted_join(revisits, originals, ["record_id"], "left")

    records = resolved.unionByName(responses, allowMissingColumns=True)
    return records.select("page_id", "url", "record_type", "refers_to", "content.*")


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in upper-case RFC 4648 base32, converting 10 hex digits to 8."""
    digest = F.sha1(data)
    groups = (
        F.lpad(F.conv(digest.substr(pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(
        F.concat(*groups), conv_alphabet, string.ascii_uppercase + "234567"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id` and `original` for each page that duplicates another page's payload.

    Payloads are compared by SHA-256 because SHA-1 collisions are too easy to forge.
    """
    candidates = pages.filter(F.length("payload") >= min_bytes)
    digests = checkpoint(
        candidates.select("page_id", F.sha2("payload", 256).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    duplicates = salted_join(digests, groups.filter("n > 1"), ["digest"], "inner")
    return duplicates.filter("page_id != original").select("page_id", "original")


def _record_id(page_id: Column, warc_date: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries reuse it."""
    digest = F.md5(F.concat_ws(" ", F.lit(warc_date), page_id))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
