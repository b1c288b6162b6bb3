from __future__ import annotations

import math
import random
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.llm.lattice import Lattice, PieceTrie, SubwordModel
from tastemesh.llm.queries import PIECE_FILE, vocabulary_file
from tastemesh.llm.word_counts import WordCounts
from tests.llm.support import (
    documents,
    split_lowercase_words,
    generate_text,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows

TEXTS = ["The tion", "é😀 aB", "\x00", "", None, "ing\n ing ▁a"]


@pytest.fixture(scope="module")
def model():
    return SubwordModel.from_sentencepiece(vocabulary_file(PIECE_FILE))


def enumerate_segmentations(
    data: bytes, piece_probs: dict[bytes, float]
) -> list[tuple[list[bytes], float]]:
    if not data:
        return [([], 1.0)]
    return [
        ([data[:end], *rest], piece_probs[data[:end]] * prob)
        for end in range(1, len(data) + 1)
        if data[:end] in piece_probs
        for rest, prob in enumerate_segmentations(data[end:], piece_probs)
    ]


def test_score_marginalizes_over_all_segmentations(spark, model):
    piece_probs = dict(zip(model.pieces, np.exp(model.log_probs)))
    assert sum(piece_probs.values()) + model.end_probability == pytest.approx(1)
    for row in model.score(
        with_conflicting_columns(documents(spark, enumerate(TEXTS)))
    ).collect():
        lattices = [
            enumerate_segmentations(f" {word}".encode(), piece_probs)
            for word in split_lowercase_words(row.text)
        ]
        marginals = [sum(prob for _, prob in paths) for paths in lattices]
        assert row.score == pytest.approx(
            sum(map(math.log10, [*marginals, model.end_probability]))
        )


def test_single_pass_scoring_matches_separate_passes(spark, model):
    docs = with_conflicting_columns(documents(spark, enumerate(TEXTS)))
    counts = WordCounts.of(docs.filter("doc_id < 2"))
    combined_df = model.score(docs, baseline=counts)
    assert_rows(
        combined_df,
        counts.score(model.score(docs)).select(combined_df.columns).collect(),
    )


def test_adaptation_adds_expected_piece_counts(spark, model):
    piece_probs = dict(zip(model.pieces, np.exp(model.log_probs)))
    piece_counts = {piece: 5 * prob for piece, prob in piece_probs.items()}
    for word in (word for text in TEXTS for word in split_lowercase_words(text)):
        paths = enumerate_segmentations(f" {word}".encode(), piece_probs)
        for pieces, prob in paths:
            for piece in pieces:
                piece_counts[piece] += prob / sum(path_prob for _, path_prob in paths)
    adapted = model.adapted(
        WordCounts.of(documents(spark, enumerate(TEXTS))), prior_pieces=5
    )
    assert adapted.pieces == model.pieces
    assert np.allclose(
        adapted.shares,
        np.array(list(piece_counts.values())) / sum(piece_counts.values()),
        atol=0,
    )


@pytest.mark.parametrize("portion", [1, 3, 2**16])
def test_lattice_is_independent_of_chunk_size(model, monkeypatch, portion):
    monkeypatch.setattr("tastemesh.llm.lattice.LATTICE_BYTES", portion)
    words = [b"-" * 11, "qzx漢字tion".encode(), b"a"]
    counts = [2, 3, 5]
    piece_probs = dict(zip(model.pieces, np.exp(model.log_probs)))
    marginals = []
    piece_counts = Counter()
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(b" " + word, piece_probs)
        marginals.append(sum(prob for _, prob in paths))
        for pieces, prob in paths:
            for piece in pieces:
                piece_counts[piece] += count * prob / marginals[-1]
    lattice = Lattice(PieceTrie(model.pieces), model.log_probs, pa.array(words))
    assert np.allclose(lattice.log_marginals(), np.log(marginals))
    assert np.allclose(
        lattice.expected_uses(np.array(counts)),
        [piece_counts[piece] for piece in model.pieces],
        atol=0,
    )


def test_dense_lattice_has_bounded_peak_memory(model, monkeypatch):
    monkeypatch.setattr("tastemesh.llm.lattice.LATTICE_BYTES", 256)
    trie, n_bytes = PieceTrie(model.pieces), 20_000
    Lattice(trie, model.log_probs, pa.array([b"warm"]))
    tracemalloc.start()
    piece_counts = Lattice(
        trie, model.log_probs, pa.array([b"-" * n_bytes])
    ).expected_uses(np.ones(1))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100 * n_bytes
    assert piece_counts @ list(map(len, model.pieces)) == pytest.approx(n_bytes + 1)


def make_unigram_model_bytes(piece_probs: dict[str, float]) -> bytes:
    """Serialize a synthetic SentencePiece model as protobuf. The model type defaults to unigram."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    normal_type, unknown_type = 1, 2
    normal_pieces = (
        encode_piece(text, math.log(prob), normal_type)
        for text, prob in piece_probs.items()
    )
    return encode_piece("<unk>", 0, unknown_type) + b"".join(normal_pieces)


def test_unigram_vocabulary_scores_are_preserved(spark, tmp_path):
    piece_probs = {"▁ab": 0.4, "▁a": 0.3, "b": 0.2, "ab": 0.06, "▁": 0.04, "zz": 1e-12}
    (tmp_path / "unigram.model").write_bytes(make_unigram_model_bytes(piece_probs))
    model = SubwordModel.from_sentencepiece(tmp_path / "unigram.model")
    continue_prob = 1 - model.end_probability
    marginal = 0.4 * continue_prob + (0.3 * 0.2 + 0.04 * 0.06) * continue_prob**2
    expected = math.log10(marginal * model.end_probability)
    assert model.score(documents(spark, [(1, "Ab")])).first().score == pytest.approx(
        expected
    )


def test_adaptation_favors_held_out_prose_over_noise(spark, model):
    rng = random.Random(11)
    text = generate_text(rng, 200, "de")
    held_out_df = documents(
        spark, [(1, text), (2, "".join(rng.sample(text, len(text))))]
    )
    adapted = model.adapted(
        WordCounts.of(
            documents(spark, [(n, generate_text(rng, 500, "de")) for n in range(20)])
        )
    )
    before, after = (
        dict(lm.score(held_out_df).select("doc_id", "score").collect())
        for lm in (model, adapted)
    )
    assert after[1] > 0.6 * before[1] and after[2] < 1.5 * after[1]


@pytest.mark.parametrize("n_common", [0, 40, 10**6])
def test_word_scores_match_reference(spark, n_common):
    rows = make_dirty_documents()
    counts = Counter(
        token for row in rows[::2] for token in [*split_lowercase_words(row[1]), None]
    )
    total, expected = counts.total(), []
    for row in rows:
        tokens = [*split_lowercase_words(row[1]), None]
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                row[0],
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    scored = WordCounts.of(documents(spark, rows[::2])).score(
        with_conflicting_columns(documents(spark, rows)), n_common=n_common
    )
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )
