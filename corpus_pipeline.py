"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <inputs> <output>

Each stage takes a Spark session, the previous stage's output, and the directory of input tables.
Every stage except the last preserves its input columns.

Null text is treated as empty. Exact deduplication drops rows with a null `doc_id` and collapses
rows that share a `doc_id` into one. An empty input is valid for every stage and produces no
sequences. No stage truncates text, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.llm import packing, recipe
from earnlens.llm.exact_dedup import drop_exact_duplicates
from earnlens.llm.simhash import drop_near_duplicates
from earnlens.llm.suffix_dedup import find_repeated_bytes, find_shared_words
from earnlens.llm.toxicity import drop_toxic
from earnlens.llm.toxicity_fit import fit_toxicity
from earnlens.session import build_session, new_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and filter out toxic documents.

    Null and empty texts have nothing to score and are kept. A toxic passage is still detected
    inside a very long text. Duplicate rows are kept or dropped together, and a score equal to the
    threshold counts as toxic.
    """
    model = fit_toxicity(docs, recipe.load_training_labels(spark, sf_dir))
    return drop_toxic(docs, model, recipe.TOXICITY_THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id.

    Null and empty texts are treated as equal. Texts are compared in full, regardless of length.
    """
    return drop_exact_duplicates(docs, keep=recipe.DEDUP_KEEP_POLICY)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates with SimHash, keeping the smallest id in each cluster.

    Texts with no words, including nulls, form one cluster. All shingles are used, regardless of
    text length.
    """
    return drop_near_duplicates(
        docs,
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_HAMMING_DISTANCE,
    )


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of long repeated byte strings and long cross-document word sequences.

    Both are detected on the stage's input, at any position in a text of any length. `n_chars` is
    recomputed. Documents that become empty are kept, and null text remains null.
    """
    repeated_spans = find_repeated_bytes(docs, recipe.MIN_REPEAT_BYTES)
    cleaned = repeated_spans.union(
        find_shared_words(docs, recipe.MIN_SHARED_WORDS)
    ).remove()
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents, returning one row per chunk with its token `ids` and position.

    Null or empty text yields only the EOS token. Long texts are split into full-length chunks.
    """
    chunks = packing.chunk_documents(
        docs, recipe.load_vocabulary(), recipe.SEQUENCE_LENGTH, recipe.EOS_TOKEN_ID
    )
    return packing.pack_chunks(chunks, recipe.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage and reading it back."""
    docs = recipe.table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.inputs)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
