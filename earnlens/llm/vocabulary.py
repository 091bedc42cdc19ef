"""The tokens and merges of a byte-level BPE tokenizer."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Vocabulary:
    """`spellings` maps ids to bytes. `merges` lists (left, right, merged) ids in priority order.

    `reserved` maps special tokens, such as end-of-text, to the single id they always encode to.
    """

    spellings: list[bytes]
    merges: list[tuple[int, int, int]]
    reserved: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a Hugging Face `tokenizers` JSON file. Executors do not need the file.

        Truncation, padding and post-processor settings are ignored. Any other setting that would
        change the token ids is rejected.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer"
            )
        token_to_id = config["model"]["vocab"]
        char_to_byte = _unicode_to_byte_map()
        reserved = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in reserved.items()
        }
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(
                    char_to_byte[character] for character in token
                )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            spellings=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            reserved=reserved,
        )

    def __post_init__(self) -> None:
        known_ids = set(self.byte_tokens())
        if len(known_ids) != 256:
            raise ValueError("every byte needs a token of its own")
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            known_ids.add(merged)

    def byte_tokens(self) -> list[int]:
        """Return the ids of the single-byte tokens."""
        return [
            token_id
            for token_id, token_bytes in enumerate(self.spellings)
            if len(token_bytes) == 1
        ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    )


def _unicode_to_byte_map() -> dict[str, int]:
    """Map characters to bytes. Visible bytes are stored as is, and the rest from U+0100 upward."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_visible = [byte for byte in range(256) if byte not in visible]
    shifted = {chr(256 + index): byte for index, byte in enumerate(non_visible)}
    return {chr(byte): byte for byte in visible} | shifted
