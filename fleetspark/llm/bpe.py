"""Byte-level BPE for Spark tasks, producing the same token ids as the ``tokenizers`` library.

Merging is delegated to ``tiktoken``, which is several times faster and uses less memory.
The vocabulary is validated on load to guarantee that both libraries give identical results.
"""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.llm.texts import flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
# Token ids stored as binary are little-endian uint32.
ID_TYPE = np.dtype("<u4")
# Byte-level pre-tokenization pattern. The group is matched without backtracking.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Characters treated as whitespace by at least one Unicode version or regex engine.
WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]
MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:]) for char in WHITESPACE_CHARS if char > "\x7f"
]


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer for use on executors, broadcast because it holds the full vocabulary."""

    tokenizer: Broadcast[Tokenizer]
    merger: Broadcast[tiktoken.Encoding]
    spellings: Broadcast[pa.LargeBinaryArray]

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path | None = None) -> "ByteBpe":
        """Load a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Only the driver needs access to the file. Truncation and padding are disabled.
        """
        tokenizer = Tokenizer.from_file(
            str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        if not (
            _splits_at_word_boundaries(config)
            and _merges_follow_id_order(config, tokenizer)
        ):
            raise ValueError(
                "needs a plain byte-level BPE: no normalizer, prefix space or dropout"
            )

        token_bytes = _token_bytes_by_id(tokenizer)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        mergeable_ids = set(config["model"]["vocab"].values()) - set(
            added_tokens.values()
        )
        encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={
                token_bytes[token_id]: token_id for token_id in mergeable_ids
            },
            special_tokens=added_tokens,
        )
        components = tokenizer, encoding, pa.array(token_bytes, pa.large_binary())
        return cls(*map(spark.sparkContext.broadcast, components))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special tokens in the text map to their own ids."""
        try:
            ids = self.merger.value.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            ids = self.tokenizer.value.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, ID_TYPE)

    def narrowest_id_type(self) -> np.dtype:
        """Return the smallest little-endian dtype that fits every token id."""
        return np.min_scalar_type(len(self.spellings.value) - 1).newbyteorder("<")

    def spell(self, ids: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids into concatenated bytes and token boundary offsets."""
        return flatten_bytes(self.spellings.value.take(ids))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text, keeping special tokens.

        Invalid UTF-8 is replaced with U+FFFD, null and unknown ids are skipped, and a null array
        decodes to an empty string.
        """

        def decode_each(id_lists: pa.Array) -> pa.Array:
            token_bytes = self.spellings.value
            texts = []
            for row in id_lists.fill_null([]):
                token_ids = row.values.drop_null().to_numpy()
                data, _ = self.spell(
                    token_ids[(token_ids >= 0) & (token_ids < len(token_bytes))]
                )
                texts.append(str(data, "utf-8", "replace").encode())
            return pa.array(texts, pa.string())

        return F.arrow_udf(decode_each, "string")(ids)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets in concatenated texts that no token can span, regardless of context.

    These are the text boundaries and every space or line feed not preceded by whitespace. The
    pre-tokenization pattern never matches or looks ahead across these offsets.
    """
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev = data[spaces - 1]
    prev_two = data[spaces - 2].astype(np.int32) << 8 | data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[(prev > ord(" ")) & ~np.isin(prev_two, MULTIBYTE_SPACE_SUFFIXES)]
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check that text is split only by ``SPLIT_PATTERN`` and unambiguous added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    added_strings = sorted(token["content"] for token in added)
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and all("!" <= char <= "~" for char in "".join(added_strings))
        and not any(
            longer.startswith(shorter) for shorter, longer in pairwise(added_strings)
        )
    )


def _merges_follow_id_order(config: dict, tokenizer: Tokenizer) -> bool:
    """Check that merging adjacent tokens by lowest resulting id reproduces the merge list.

    This holds if ids increase along the merge list and every token encodes to itself. The only
    adjacent pair that can then form a token is the one in its merge rule.
    """
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return (
        len(tokens) == 256 + len(merged_ids)
        and merged_ids == sorted(set(merged_ids))
        and all(len(parts) == 1 for parts in map(tokenizer.model.tokenize, tokens))
    )


def _token_bytes_by_id(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by id.

    The vocabulary stores printable non-space bytes as is and maps the rest to U+0100 onwards.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    to_latin1 = dict(enumerate(remapped, 0x100))
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    return [(token or "").translate(to_latin1).encode("latin-1") for token in tokens]
