"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from tastemesh.llm.batches import annotate, binary_array, sizes_to_offsets

# Pre-tokenization pattern used to build the rank files; BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Boundaries that no SPLIT_PATTERN match or lookahead crosses: where whitespace begins, and where
# punctuation follows an ASCII letter or digit, a hiragana or a common ideograph.
SAFE_SPLIT_PATTERN = (
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=\p{P})"
)
PART_CHARS = 16_384
# tiktoken's regex engine overflows its stack on runs of about a million characters.
MAX_MATCHED_PART_CHARS = 200_000
# One placeholder per character class in the split pattern, chosen to have no other role in the pattern.
CHAR_CLASS_PLACEHOLDERS = {
    r"\p{L}": "x",
    r"\p{N}": "0",
    r"\s": "\t",
    r"[^\s\p{L}\p{N}]": "#",
}


def split_at_safe_boundaries(text: str, part_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``part_chars`` characters, preserving its tokenization."""
    start = 0
    while len(text) - start > part_chars and (
        boundary := regex.search(SAFE_SPLIT_PATTERN, text, pos=start + part_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def pretokenize(text: str) -> list[str]:
    """Return the split pattern matches that tiktoken would find, with no limit on match length.

    The ``regex`` package recognizes newer Unicode letters and digits than tiktoken. Characters are therefore
    classified with tiktoken, and the pattern runs over placeholders that both libraries classify the same way.
    """
    chars_to_classify = "".join(
        character for character in set(text) if not " " <= character <= "~"
    )
    byte_ranks, replacements = {bytes([byte]): byte for byte in range(256)}, {}
    for pattern, placeholder in CHAR_CLASS_PLACEHOLDERS.items():
        probe = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        replacements |= dict.fromkeys(
            map(ord, bytes(probe.encode_ordinary(chars_to_classify)).decode()),
            placeholder,
        )
    return [
        text[match.start() : match.end()]
        for match in regex.finditer(SPLIT_PATTERN, text.translate(replacements))
    ]


class _Codec:
    """Executor-side codec. The rank file's bytes are serialized to each task, which builds its own encoder."""

    def __init__(self, rank_lines: bytes, part_chars: int):
        self.rank_lines = rank_lines
        self.part_chars = part_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self.rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def merging_only(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _ids(self, text: str) -> np.ndarray:
        ids = []
        for part in split_at_safe_boundaries(text, self.part_chars):
            if len(part) <= MAX_MATCHED_PART_CHARS:
                ids.append(self.splitting.encode_to_numpy(part, disallowed_special=()))
            else:
                matches = pretokenize(part)
                ids += [
                    self.merging_only.encode_to_numpy(match, disallowed_special=())
                    for match in matches
                ]
        return np.concatenate(ids)

    def encode(self, texts: pa.Array) -> dict:
        ids = [self._ids(text.decode(errors="replace")) for text in texts.to_pylist()]
        counts = list(map(len, ids))
        token_ids = pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32),
            np.concatenate(ids).astype(np.int32),
        )
        return {"token_ids": token_ids, "n_tokens": counts}

    def decode(self, token_ids: pa.Array) -> dict:
        sequences = token_ids.to_numpy(False)
        return {
            "decoded": [
                None if ids is None else self.splitting.decode_bytes(ids.tolist())
                for ids in sequences
            ]
        }

    def encode_checked(self, texts: pa.Array) -> dict:
        encoded = self.encode(texts)
        decoded = pa.array(self.decode(encoded["token_ids"])["decoded"], texts.type)
        return encoded | {"round_trips": pc.equal(decoded, texts)}


class BytePairTokenizer:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file, which only needs to exist on the driver."""

    def __init__(self, rank_file: str | Path, part_chars: int = PART_CHARS):
        if part_chars < 1:
            raise ValueError("part_chars must be positive")
        self._codec = _Codec(Path(rank_file).read_bytes(), part_chars)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row's full text, adding ``token_ids`` and the token count ``n_tokens``.

        Rows are encoded independently, regardless of their ids. Null or empty texts produce no tokens, and
        special token strings are treated as ordinary text.
        """
        return annotate(
            docs, self._codec.encode, "token_ids ARRAY<INT>, n_tokens BIGINT"
        )

    def encode_checked(self, docs: DataFrame) -> DataFrame:
        """Tokenize like ``encode`` and add ``round_trips``: whether the ids decode to the original bytes.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        return annotate(
            docs,
            self._codec.encode_checked,
            "token_ids ARRAY<INT>, n_tokens BIGINT, round_trips BOOLEAN",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into the binary column ``decoded``, preserving nulls.

        The output is raw bytes because a slice of token ids may end inside a multi-byte character.
        """
        return annotate(encoded, self._codec.decode, "decoded BINARY", "row.token_ids")


def _to_little_endian(token_ids: pa.Array) -> dict:
    byte_offsets = 4 * sizes_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    )
    return {
        "token_bytes": binary_array(
            token_ids.flatten().to_numpy().astype("<u4"), byte_offsets
        )
    }


def with_token_bytes(encoded: DataFrame) -> DataFrame:
    """Add ``token_bytes``: the ``token_ids`` as little-endian 32-bit integers, the format training jobs read."""
    return annotate(encoded, _to_little_endian, "token_bytes BINARY", "row.token_ids")
