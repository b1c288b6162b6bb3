"""Test packing against a piece-by-piece best-fit reference, and token IDs against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemesh.llm import word_cache
from tastemesh.llm.packing import SequencePacker
from tastemesh.llm.queries import PACKING_FILE, packed_pieces, vocabulary_file
from tastemesh.llm.word_cache import CachingTokenizer
from tests.llm.support import documents, make_dirty_documents, with_conflicting_columns
from tests.support import assert_rows, sample_dir

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0   　aZé中7.,!'—…😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
PACKERS = [
    SequencePacker(64),
    SequencePacker(64, max_documents=3),
    SequencePacker(64, max_attention=1100),
    SequencePacker(64, 5, 1500, weights=(1, 2, 3)),
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(PACKING_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def caching():
    return CachingTokenizer(vocabulary_file(PACKING_FILE))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    caching, plain_ids, texts
):
    with pytest.MonkeyPatch.context() as patch:
        for name, limit in {
            "WORDS_REMEMBERED": 50,
            "WORDS_AT_ONCE": 7,
            "SEARCHED_BYTES": 5,
        }.items():
            patch.setattr(word_cache, name, limit)
        ids, offsets = caching(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        CachingTokenizer(vocabulary_file("word_bpe_49k.json"))


def reference_best_fit(lengths: list[int], packer: SequencePacker) -> list[list[int]]:
    def residual(contents: list[int]) -> np.ndarray:
        return 1 - np.divide(
            [sum(contents), len(contents), sum(n * n for n in contents)],
            packer.capacities,
        )

    sequences = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            contents
            for contents in sequences
            if residual([*contents, length]).min() >= 0
        ]:
            min(
                candidates,
                key=lambda contents: residual([*contents, length]) ** 2
                @ packer.weights,
            ).append(length)
        else:
            sequences.append([length])
    return sequences


def lengths_by_sequence(rows: list) -> list[list[int]]:
    """Return the piece lengths in each sequence, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert set(sequences) == set(range(len(sequences)))
    return list(sequences.values())


@pytest.mark.parametrize("packer", PACKERS, ids=str)
def test_batched_placement_matches_reference_best_fit(spark, packer):
    rng = random.Random(5)
    lengths = [
        min(packer.longest_piece, 1 + int(rng.expovariate(1 / 15))) for _ in range(300)
    ] + [9] * 150
    pieces = spark.createDataFrame(pa.table({"length": lengths})).selectExpr(
        "*", "1L AS doc_id", "0 AS piece"
    )
    placed = packer.place(
        with_conflicting_columns(pieces.repartition(3)).selectExpr(
            "*", "'old' AS offset", "'old' AS lot"
        )
    )
    assert sorted(lengths_by_sequence(placed.collect())) == sorted(
        reference_best_fit(lengths, packer)
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**12 // length for length in range(1, 2049)}
    runs = list(SequencePacker().plan(counts))
    n_sequences = max(run.first_sequence + run.n_pieces // run.each for run in runs)
    assert (
        sum(run.n_pieces for run in runs) == sum(counts.values()) and len(runs) < 20_000
    )
    assert n_sequences < 1.0001 * sum(length * n for length, n in counts.items()) / 2048


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="between 1 and 10 tokens"):
        list(SequencePacker(64, max_attention=100).plan({11: 1}))


@pytest.mark.parametrize("rows", [[], make_dirty_documents()], ids=["empty", "unruly"])
def test_sequences_contain_every_token_exactly_once(spark, plain_ids, rows):
    rows = rows and [*rows, *((200 + n, " a" * n) for n in (98, 99, 100, 199))]
    tokenizer = CachingTokenizer(vocabulary_file(PACKING_FILE))
    actual = []
    for row in (
        SequencePacker(100, max_documents=4)
        .sequences(with_conflicting_columns(documents(spark, rows)), tokenizer)
        .collect()
    ):
        ids = np.frombuffer(row.token_bytes, "<u4").tolist()
        assert len(ids) <= 100 and len(row.pieces) <= 4
        assert [*(p.offset for p in row.pieces), len(ids)] == [
            0,
            *accumulate(p.length for p in row.pieces),
        ]
        actual += [
            (p.doc_id, p.piece, ids[p.offset : p.offset + p.length]) for p in row.pieces
        ]
    assert_rows(
        actual,
        [
            (row[0], n, ids)
            for row in rows
            for n, _, ids in reference_chunks(plain_ids(row[1]), 100)
        ],
    )


def reference_chunks(ids: list[int], max_length: int) -> list[tuple]:
    ids = [*ids, 0]
    stops = sorted(range(len(ids), 0, -max_length))
    return [
        (n, start, ids[start:stop])
        for n, (start, stop) in enumerate(zip([0, *stops], stops))
    ]


def test_sample_matches_reference_chunks_and_packs_efficiently(spark, plain_ids):
    rows = packed_pieces(spark, sample_dir("sf0.01")).collect()
    expected = [
        (doc["doc_id"], n, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc in pq.read_table(
            f"{sample_dir('sf0.01')}/documents.parquet"
        ).to_pylist()
        for n, start, ids in reference_chunks(plain_ids(doc["text"]), 2048)
    ]
    assert_rows([row[:5] for row in rows], expected)
    sequence_lengths = list(map(sum, lengths_by_sequence(rows)))
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) < 1.005 * sum(sequence_lengths) / 2048
    )
