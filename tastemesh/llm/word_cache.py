"""Byte-level tokenization from a ``tokenizers`` file, cached so that cost scales with the distinct word count."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tastemesh.llm.batches import binary_array, sizes_to_offsets, flatten_bytes

WORDS_REMEMBERED = 500_000
WORDS_AT_ONCE = 1_000_000
WORDS_PER_PHRASE, PHRASES_PER_CALL = 64, 32
SEARCHED_BYTES = 2**22


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


ASCII_SPACE = _byte_class(b" \t\n\v\f\r")
ASCII_LETTER = _byte_class(bytes(byte for byte in range(128) if chr(byte).isalpha()))
ASCII_MARK = _byte_class(b".,:;!?")
PRINTABLE = _byte_class(bytes(range(0x21, 0x7F)))
# Includes the UTF-8 lead bytes of all non-ASCII whitespace characters.
MAY_BEGIN_SPACE = ASCII_SPACE | _byte_class(b"\xc2\xe1\xe2\xe3")
# Lookup table over byte pairs: true for whitespace after a printable character, or punctuation after a letter.
ENDS_A_WORD = (
    np.outer(PRINTABLE, ASCII_SPACE) | np.outer(ASCII_LETTER, ASCII_MARK)
).ravel()


def _is_leading_space(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    return (byte == ord(" ")) & ~MAY_BEGIN_SPACE[next_byte]


def word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where concatenated UTF-8 texts can be split without changing their tokens.

    The byte-level pre-tokenizer regex never matches or looks ahead across the end of a word, or across
    the position just before a word's leading space.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - 1, SEARCHED_BYTES):
        next_bytes = data[start + 1 : start + 1 + SEARCHED_BYTES]
        chunk = data[start : start + len(next_bytes)]
        is_boundary[start + 1 : start + 1 + len(next_bytes)] |= ENDS_A_WORD[
            chunk.astype(np.uint16) << 8 | next_bytes
        ]
        is_boundary[start : start + len(next_bytes)] |= _is_leading_space(
            chunk, next_bytes
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachingTokenizer:
    """A ``tokenizers`` wrapper that gives identical output but only encodes words missing from a per-task cache.

    The tokenizer definition is serialized with each task. No special tokens are added, and any in the input
    are treated as plain text. At most ``WORDS_REMEMBERED`` words are cached; the rest are re-encoded.
    """

    def __init__(self, tokenizer_file: str | Path):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_non_special_tokens = not all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_non_special_tokens
        ):
            raise ValueError(
                "Only a byte-level tokenizer that leaves texts unchanged can be applied word by word"
            )
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize valid UTF-8 texts and return the flattened token ids and each text's offsets into them."""
        data, text_offsets = flatten_bytes(texts)
        offsets = word_bounds(data, text_offsets)
        ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int32)]
        for start in range(0, len(offsets) - 1, WORDS_AT_ONCE):
            encoded = self._look_up(
                binary_array(data, offsets[start : start + WORDS_AT_ONCE + 1])
            )
            ids.append(encoded.flatten().to_numpy())
            counts.append(encoded.value_lengths().to_numpy().astype(np.int32))
        return (
            np.concatenate(ids),
            sizes_to_offsets(np.concatenate(counts))[
                np.searchsorted(offsets, text_offsets)
            ],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache keeps the first words seen, as frequent words appear early."""
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode(dict_encoded.dictionary[n_cached:])]
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:WORDS_REMEMBERED],
            ids[:WORDS_REMEMBERED],
        )
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating space-prefixed ones into phrases as the library is faster on longer texts."""
        data, offsets = flatten_bytes(words)
        is_joined = _is_leading_space(
            data[offsets[:-1]], data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        )
        is_joined[::WORDS_PER_PHRASE] = False
        phrases = (
            binary_array(data, np.delete(offsets, np.flatnonzero(is_joined)))
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = [np.zeros(0, np.uint32)]
        for batch in batched(phrases, PHRASES_PER_CALL):
            [encoded] = self._tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(ids)
        offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(offsets, ids)
