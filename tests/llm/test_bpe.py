from __future__ import annotations

import base64
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm.bpe import (
    SPLIT_PATTERN,
    BytePairTokenizer,
    pretokenize,
    split_at_safe_boundaries,
    with_token_bytes,
)
from tastemesh.llm.queries import RANK_FILE, vocabulary_file
from tests.llm.support import documents, make_dirty_documents, with_conflicting_columns


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, vocabulary_file(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer(vocabulary_file(RANK_FILE), part_chars=100)


@settings(deadline=None, max_examples=500)
@given(st.text(" \n\t\x1c\x85 　'slre1.,!é́漢の。😀"), st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_tokens(library, text, part_chars):
    tokens = [
        token
        for part in split_at_safe_boundaries(text, part_chars)
        for token in library.encode_ordinary(part)
    ]
    assert tokens == library.encode_ordinary(text)


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, library):
    rows = [
        *make_dirty_documents(),
        (900, "漢字の文。" * 500),
        (901, " " * 250_000 + "it's"),
    ]
    rows += [(902, "é" * n + "\u0558's") for n in (1_000, 210_000)]
    results = tokenizer.decode(
        with_token_bytes(
            tokenizer.encode(with_conflicting_columns(documents(spark, rows)))
        )
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.token_bytes == struct.pack(f"<{row.n_tokens}I", *row.token_ids)
        assert row.decoded == (row.text or "").encode()


def test_pretokenize_matches_tiktoken_character_classes(library):
    """Probe each character's class with 's: the apostrophe starts a match only after a letter, digit or whitespace."""
    text = "".join(
        f"{chr(code)}'s" for code in range(0x34000) if not 0xD800 <= code < 0xE000
    )
    tokens = [
        token
        for match in pretokenize(text)
        for token in library._encode_single_piece(match)
    ]
    assert tokens == library.encode_ordinary(text)


def test_million_character_run_round_trips(spark, tokenizer):
    docs = documents(spark, [(1, "\n" * 1_100_000 + "end"), (2, "ab" * 600_000)])
    assert (
        tokenizer.decode(tokenizer.encode(docs))
        .filter("decoded = binary(text)")
        .count()
        == 2
    )


def test_partial_utf8_sequence_decodes_to_raw_bytes(spark, tokenizer, library):
    lead_byte_token = library.encode_single_token(b"\xf0")
    encoded = spark.createDataFrame(
        [([lead_byte_token],), ([],), (None,)], "token_ids ARRAY<INT>"
    ).coalesce(1)
    assert [row.decoded for row in tokenizer.decode(encoded).collect()] == [
        b"\xf0",
        b"",
        None,
    ]
