"""Named queries for the corpus operators, taking a session and a directory of Parquet tables.

Each query applies one operator to a whole table using the settings in `recipe`. Large outputs such
as texts and token ids are summarised by size and digest, which is enough to compare two runs.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.llm import bpe, packing, page_archive, recipe, spelling
from earnlens.llm.alignment import count_links, score_alignments
from earnlens.llm.embedding_dedup import find_near_duplicate_vectors
from earnlens.llm.exact_dedup import find_exact_duplicates
from earnlens.llm.frames import utf8_bytes
from earnlens.llm.identifiers import HIGH_PRECISION_RULES
from earnlens.llm.personal_data import find_pii
from earnlens.llm.sharding import assign_shards
from earnlens.llm.simhash import find_near_duplicates
from earnlens.llm.substring_dedup import find_copied_words
from earnlens.llm.suffix_dedup import find_repeated_bytes, find_shared_words
from earnlens.llm.toxicity import score_toxicity
from earnlens.llm.toxicity_fit import fit_toxicity
from earnlens.session import new_scratch_path

# A document's stored size is its text plus a 64-bit id.
_ID_BYTES = 8


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, toxic passages and held-out flag."""
    documents = recipe.table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, recipe.load_training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        recipe.held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_passages",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = find_near_duplicates(
        recipe.table(spark, data_dir, "documents"),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which of its exact copies is retained and the number of copies."""
    return find_exact_duplicates(
        recipe.table(spark, data_dir, "documents"), keep=recipe.DEDUP_KEEP_POLICY
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    documents = recipe.table(spark, data_dir, "documents")
    return bpe.map_encoded(
        documents, recipe.load_vocabulary(tokenizer), _token_digests, schema
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in long repeated substrings and a digest of the remainder.

    `n_repeated_words` counts the words in long passages shared with another document, regardless
    of their length in bytes.
    """
    documents = recipe.table(spark, data_dir, "documents")
    deduplicated = find_repeated_bytes(documents, recipe.MIN_REPEAT_BYTES).cut()
    n_removed = _array_sum(F.transform("removed", lambda span: span.end - span.start))
    byte_stats = deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    word_coverage = find_shared_words(documents, recipe.MIN_SHARED_WORDS).coverage()
    n_repeated_words = F.zeroifnull("covered").alias("n_repeated_words")
    return byte_stats.join(word_coverage, "doc_id", "left").select(
        *byte_stats.columns, n_repeated_words
    )


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words copied from earlier documents, with a digest of the remainder."""

    @F.arrow_udf("n_words long, n_removed long, kept_sha256 string")
    def summarize_words(kept: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(list(map(_word_summary, kept, removed)))

    documents = recipe.table(spark, data_dir, "documents")
    deduplicated = find_copied_words(documents, recipe.MIN_COPIED_WORDS).cut()
    return deduplicated.withColumn(
        "words", summarize_words("kept", "removed.bytes")
    ).select("doc_id", "words.*")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by `rows`, and adding shards requires a full reassignment.
    """
    doc_stats = recipe.table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_stats, recipe.NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to shared scratch storage, then read back a summary of each."""
    archive_path = new_scratch_path(spark, "pages")
    page_archive.write_pages(
        recipe.table(spark, data_dir, "pages"), archive_path, datetime.now(timezone.utc)
    )
    pages = page_archive.read_pages(
        spark,
        archive_path,
        F.length("payload").cast("long").alias("payload_bytes"),
        page_archive.base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id in its group."""
    return find_near_duplicate_vectors(
        recipe.table(spark, data_dir, "embeddings"), recipe.MIN_COSINE
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum of its token ids."""
    chunks = packing.chunk_documents(
        recipe.table(spark, data_dir, "documents"),
        recipe.load_vocabulary(tokenizer),
        recipe.SEQUENCE_LENGTH,
        recipe.EOS_TOKEN_ID,
        keep_ids=False,
    )
    return packing.pack_chunks(chunks, recipe.SEQUENCE_LENGTH)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    kinds = [rule.kind for rule in HIGH_PRECISION_RULES]

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span.kind == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in kinds))
        labels = F.transform(
            by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    documents = recipe.table(spark, data_dir, "documents")
    pii_result = find_pii(documents, min_confidence=recipe.MIN_PATTERN_CONFIDENCE)
    spans = F.col("spans")
    rule_spans = F.filter(spans, lambda span: span.by_rule)
    return pii_result.per_document().select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.size(spans).cast("long").alias("n_spans"),
        (F.size(spans) - F.size(rule_spans)).cast("long").alias("n_learned"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in the corpus with its count and the more frequent spelling it maps to."""
    return find_spelling_variants(recipe.table(spark, data_dir, "documents"))


def find_spelling_variants(documents: DataFrame) -> DataFrame:
    """Run the `spelling_variants` query on a DataFrame instead of a stored table."""
    word_counts = spelling.count_words(
        documents, min_letters=recipe.MIN_WORD_LETTERS, min_count=recipe.MIN_WORD_COUNT
    )
    return spelling.group_variants(word_counts, min_ratio=recipe.MIN_FORM_RATIO)


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output for each document and score how typical it is of the corpus."""
    documents = recipe.table(spark, data_dir, "documents")
    link_counts = count_links(documents, recipe.aligner(tokenizer, piece_model))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return (
        score_alignments(documents, link_counts)
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )


def _token_digests(
    doc_ids: pa.Array, ids: pa.ListArray, codec: bpe.Codec
) -> pa.RecordBatch:
    columns = {
        "doc_id": doc_ids,
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [_sha256(row.values.to_numpy().astype("<u4")) for row in ids],
        "decoded_sha256": [_sha256(text.as_buffer()) for text in codec.decode(ids)],
    }
    return pa.record_batch(columns)


def _word_summary(kept: pa.Scalar, removed: pa.Scalar) -> dict:
    words = kept.as_py().split()
    n_removed = sum(len(span.split()) for span in removed.as_py())
    digest = _sha256(b" ".join(words))
    return {
        "n_words": len(words) + n_removed,
        "n_removed": n_removed,
        "kept_sha256": digest,
    }


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
