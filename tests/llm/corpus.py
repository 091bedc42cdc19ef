"""Small synthetic test corpora and naive reference implementations."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earnlens.llm.recipe import TOKENIZER_FILE
from tests.support import get_data_folder, make_df, rows

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id data content count key row spans piece node verdict fingerprint kept shard ids _salt a.b"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ce dï fo gu ha jé ki lo mu na pe ri so tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_texts() -> dict[int, str | None]:
    """Return null, blank, duplicate, non-Latin and very long texts, with IDs of any size and sign."""
    duplicate_text = generate_prose(1, 120)
    return {
        -5: None,
        0: "",
        1: " \t\r\n",
        2: "One",
        3: duplicate_text,
        2**40: duplicate_text,
        5: "漢字 😀 İstanbul ǅ\x00 it's <|endoftext|>",
        6: f"{generate_prose(2, 120_000)} {duplicate_text}",
        7: None,
    }


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return make_df(spark, "doc_id long, text string", records).repartition(3)


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents from `texts`, adding a duplicate row, a null-ID row and conflicting columns."""
    duplicate_row = list(texts.items())[len(texts) // 2]
    return with_conflicting_columns(
        documents(spark, [*texts.items(), duplicate_row, (None, "no id")])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name if len(name) % 2 else None).cast("string")
            for name in CONFLICTING_COLUMNS
        }
    )


def load_column_mapping(
    table: str, key_column: str, value_column: str, scale: str = "sf0.001"
) -> dict:
    columns = pq.read_table(f"{get_data_folder(scale)}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_column], columns[value_column]))


def query_documents(sql: str, scale: str = "sf0.001") -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_data_folder(scale)}/documents.parquet"
        ).create_view("documents")
        return connection.sql(sql).to_arrow_table()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))


def token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def hamming_components(
    fingerprints: Mapping[int, int], radius: int = 3
) -> dict[int, int]:
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    return components(
        fingerprints,
        (
            p
            for p in pairs
            if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= radius
        ),
    )


def repeated_byte_masks(
    texts: Mapping[int, str | None], width: int
) -> dict[int, bytearray]:
    """Return a mask per text, set to 1 for each byte in a window that occurs more than once."""
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [
            hash(doc_bytes[i : i + width]) for i in range(len(doc_bytes) - width + 1)
        ]
        for doc_id, doc_bytes in data.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    masks = {doc_id: bytearray(len(doc_bytes)) for doc_id, doc_bytes in data.items()}
    for doc_id, doc_windows in windows.items():
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            masks[doc_id][start : start + width] = b"\1" * width
    return masks


def remove_masked_bytes(text: str | None, mask: bytearray) -> bytes:
    return bytes(
        byte for byte, is_masked in zip((text or "").encode(), mask) if not is_masked
    )


def remove_shared_windows(
    texts: Mapping[int, str | None], width: int
) -> dict[int, list[str]]:
    """Return each text's words after removing every window that also occurs in another text."""
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    windows = {
        doc_id: [
            hash(tuple(doc_words[i : i + width]))
            for i in range(len(doc_words) - width + 1)
        ]
        for doc_id, doc_words in words.items()
    }
    doc_frequency = Counter(
        window for doc_windows in windows.values() for window in set(doc_windows)
    )
    for doc_id, doc_windows in windows.items():
        for start in (
            i for i, window in enumerate(doc_windows) if doc_frequency[window] > 1
        ):
            words[doc_id][start : start + width] = [""] * width
    return {
        doc_id: list(filter(None, doc_words)) for doc_id, doc_words in words.items()
    }


def collect_remaining_words(df: DataFrame) -> dict[int, list[str]]:
    return {
        doc_id: split_words(remaining.decode())
        for doc_id, remaining in rows(df, "doc_id", "kept")
    }
