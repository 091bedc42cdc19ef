"""Inputs and settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.llm.token_groups import Aligner, PieceModel
from earnlens.llm.vocabulary import Vocabulary

TOXICITY_THRESHOLD = 0.3
DEDUP_KEEP_POLICY = "largest"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_REPEAT_BYTES = 400
MIN_SHARED_WORDS = 51
MIN_COPIED_WORDS = 13
MIN_COSINE = 0.9
NUM_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
MIN_PATTERN_CONFIDENCE = 0.5
MIN_WORD_LETTERS = 5
MIN_WORD_COUNT = 3
MIN_FORM_RATIO = 2
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_col: str) -> Column:
    """Return true for the 25% of ids whose labels are held out for model evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~held_out("doc_id"))


def load_vocabulary(tokenizer: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer`, defaulting to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    return Vocabulary.from_file(tokenizer or _tokenizer_path(TOKENIZER_FILE))


def aligner(tokenizer: str | None = None, piece_model: str | None = None) -> Aligner:
    """Build an aligner from the tokenizer's vocabulary and a SentencePiece model.

    `piece_model` defaults to `SENTENCEPIECE_MODEL_FILE` in `$TOKENIZER_DIR`.
    """
    model = PieceModel(piece_model or _tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return Aligner(load_vocabulary(tokenizer), model)


def _tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a tokenizer, or set TOKENIZER_DIR to a folder with {name}"
        )
    return Path(os.environ["TOKENIZER_DIR"]) / name
