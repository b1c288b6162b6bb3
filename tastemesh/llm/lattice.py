"""Document likelihood under a unigram model of subword pieces, summed over all segmentations.

The model samples pieces independently until it samples end-of-sequence (EOS). A text is split into
words, with ASCII letters lowercased and a space prepended to each word. Every segmentation has a
boundary between words, and between any two bytes that are not adjacent in any piece. These boundaries
split a text's lattice into independent *runs*, and the forward algorithm is vectorized across them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tastemesh.llm.batches import (
    CHUNK_BYTES,
    WordBatch,
    annotate,
    chunks,
    enumerate_groups,
    flatten_bytes,
    group_sums,
)
from tastemesh.llm.counting import tally
from tastemesh.llm.word_counts import WordCounts

WORD_BOUNDARY_MARKER = "▁"
LATTICE_BYTES = 2**16
DEFAULT_END_PROBABILITY = 1e-3


class PieceTrie:
    """Trie of reversed pieces, used to find all pieces that end at a given byte."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.branches = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))
        self.are_neighbors = np.zeros((256, 256), bool)
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            self.are_neighbors[pair] = True

    def run_bounds(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the run boundaries: word offsets, plus positions between two bytes that no piece spans."""
        is_spanned = np.pad(self.are_neighbors[data[:-1], data[1:]], 1)
        is_spanned[word_offsets] = False
        return np.flatnonzero(~is_spanned)

    def pieces_ending(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the IDs of the pieces that end at each position and are at most ``max_lengths`` bytes long.

        The result has one row per end position and one column per piece length (1, 2, ...), with -1 for no match.
        """
        rows = np.arange(len(ends))
        nodes = np.zeros(len(ends), np.int64)
        columns = []
        while len(rows):
            length = len(columns) + 1
            nodes = (
                self.branches.get_indexer(nodes << 8 | data[ends[rows] - length]) + 1
            )
            columns.append(np.full(len(ends), -1, np.int32))
            columns[-1][rows] = self.piece_at[nodes]
            can_extend = (nodes > 0) & (max_lengths[rows] > length)
            rows, nodes = rows[can_extend], nodes[can_extend]
        return np.stack(columns, axis=1)


class Edges:
    """Lattice edges ending at the given positions, stored as ``pieces``, ``starts`` and ``ends``.

    The start of every run maps to position 0. ``places`` must be sorted by ``depths``, their offsets within
    their runs. All positions at the same depth are processed in one step.
    """

    def __init__(
        self, trie: PieceTrie, data: np.ndarray, places: np.ndarray, depths: np.ndarray
    ):
        matches = trie.pieces_ending(data, places, depths)
        rows, columns = np.nonzero(matches >= 0)
        self.pieces = matches[rows, columns]
        self.ends = places[rows]
        self.starts = np.where(columns + 1 == depths[rows], 0, self.ends - columns - 1)
        self._place_bounds = np.append(np.flatnonzero(columns == 0), len(rows))
        self._step_bounds = np.searchsorted(
            depths, np.arange(depths[0], depths[-1] + 2)
        )

    def steps(self) -> list[tuple[slice, np.ndarray]]:
        """Return each step's slice of edges and, within that slice, the offset of each position's first edge."""
        edge_bounds = pairwise(self._place_bounds[self._step_bounds].tolist())
        return [
            (
                slice(edge_start, edge_stop),
                self._place_bounds[pos_start:pos_stop] - edge_start,
            )
            for (edge_start, edge_stop), (pos_start, pos_stop) in zip(
                edge_bounds, pairwise(self._step_bounds.tolist())
            )
        ]


class Lattice:
    """Segmentation lattice for a batch of words, with each position's forward log probability within its run.

    Position ``p`` follows the ``p``-th byte of the concatenated words. Edges far outnumber bytes, so
    they are built in batches of ``LATTICE_BYTES`` positions, regardless of word length.
    """

    def __init__(self, trie: PieceTrie, log_probs: np.ndarray, words: pa.Array):
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        run_offsets = trie.run_bounds(data, offsets)
        self._trie = trie
        self._log_probs = log_probs
        self._data = data
        self._run_ends = run_offsets[1:]
        self._word_runs = np.searchsorted(run_offsets, offsets)
        self._depths = enumerate_groups(np.diff(run_offsets))[1] + 1
        positions = (
            np.argsort(
                self._depths.astype(np.min_scalar_type(self._depths.max())),
                kind="stable",
            )
            + 1
        )
        self._portions = np.split(
            positions, range(LATTICE_BYTES, len(positions), LATTICE_BYTES)
        )
        self.forward = np.zeros(len(data) + 1)
        for edges in map(self._edges, self._portions):
            weights = log_probs[edges.pieces]
            for step, group_starts in edges.steps():
                incoming_log_probs = self.forward[edges.starts[step]] + weights[step]
                self.forward[edges.ends[step][group_starts]] = np.logaddexp.reduceat(
                    incoming_log_probs, group_starts
                )

    def _edges(self, places: np.ndarray) -> Edges:
        return Edges(self._trie, self._data, places, self._depths[places - 1])

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return group_sums(self.forward[self._run_ends], self._word_runs)

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word counts."""
        node_counts = np.zeros_like(self.forward)
        piece_counts = np.zeros_like(self._log_probs)
        node_counts[self._run_ends] = np.repeat(word_counts, np.diff(self._word_runs))
        for edges in map(self._edges, reversed(self._portions)):
            edge_counts = np.exp(
                self.forward[edges.starts]
                + self._log_probs[edges.pieces]
                - self.forward[edges.ends]
            )
            for step, _ in reversed(edges.steps()):
                edge_counts[step] *= node_counts[edges.ends[step]]
                node_counts[edges.starts[step]] += edge_counts[step]
            piece_counts += np.bincount(edges.pieces, edge_counts, len(piece_counts))
        return piece_counts


def _score(
    trie: PieceTrie, log_probs: np.ndarray, log_end: float, words: WordBatch
) -> np.ndarray:
    batches = chunks(pa.record_batch({"word": words.distinct}), LATTICE_BYTES)
    log_marginals = np.concatenate(
        [
            [],
            *(
                Lattice(trie, log_probs, batch["word"]).log_marginals()
                for batch in batches
            ),
        ]
    )
    return (group_sums(log_marginals[words.ids], words.bounds) + log_end) / math.log(10)


def _count_pieces(
    trie: PieceTrie, log_probs: np.ndarray, words: pa.Array, counts: pa.Array
) -> dict:
    piece_counts = np.zeros(len(log_probs))
    for batch in chunks(pa.record_batch({"word": words, "n": counts}), LATTICE_BYTES):
        piece_counts += Lattice(trie, log_probs, batch["word"]).expected_uses(
            batch["n"].to_numpy()
        )
    return {"piece": np.flatnonzero(piece_counts), "n": piece_counts[piece_counts > 0]}


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model with a fixed byte-string vocabulary, relative frequencies (``shares``) and an EOS probability."""

    pieces: Sequence[bytes]
    shares: np.ndarray
    end_probability: float = DEFAULT_END_PROBABILITY

    def __post_init__(self):
        if not {bytes([byte]) for byte in range(256)} <= set(self.pieces):
            raise ValueError(
                "Every single byte must be a piece, so that any text can be segmented"
            )

    @staticmethod
    def from_sentencepiece(model_file: str | Path) -> SubwordModel:
        """Load pieces and scores from a SentencePiece model file, which only needs to exist on the driver.

        A unigram model's scores are log probabilities. A BPE model's scores are integer ranks, which are
        converted to frequencies using Zipf's law. Single-byte fallback pieces get the rarest piece's weight.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        scores_are_ranks = np.array_equal(scores, scores.round())
        weights = (
            1 / (np.searchsorted(np.sort(-scores), -scores) + 1)
            if scores_are_ranks
            else np.exp(scores)
        )
        piece_weights = defaultdict(
            float, {bytes([byte]): weights.min() for byte in range(256)}
        )
        for piece, weight in zip(processor.id_to_piece(ids), weights):
            piece_weights[piece.replace(WORD_BOUNDARY_MARKER, " ").encode()] += weight
        return SubwordModel(
            list(piece_weights),
            np.array(list(piece_weights.values())) / sum(piece_weights.values()),
        )

    @property
    def log_probs(self) -> np.ndarray:
        """The natural log of the probability of sampling each piece."""
        return np.log(self.shares) + math.log1p(-self.end_probability)

    def adapted(
        self, counts: WordCounts, n_iterations: int = 1, prior_pieces: float = 10_000
    ) -> SubwordModel:
        """Return a model with the same vocabulary, refitted to a corpus by expectation-maximization (EM).

        The current distribution acts as a prior of ``prior_pieces`` pseudo-counts, so no piece gets zero
        probability and an empty corpus leaves the model unchanged. Each iteration collects one count per piece.
        """
        model, trie = self, PieceTrie(self.pieces)
        for _ in range(n_iterations):
            kernel = partial(_count_pieces, trie, model.log_probs)
            expected_counts = tally(
                counts.table.select("word", "n"), kernel, "piece BIGINT", "DOUBLE"
            ).toArrow()
            piece_counts = prior_pieces * np.exp(self.log_probs)
            piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
                "n"
            ].to_numpy()
            eos_count = prior_pieces * self.end_probability + counts.n_texts
            model = replace(
                self,
                shares=piece_counts / piece_counts.sum(),
                end_probability=eos_count / (eos_count + piece_counts.sum()),
            )
        return model

    def score(self, docs: DataFrame, baseline: WordCounts | None = None) -> DataFrame:
        """Add ``score`` to every row: the log10 probability of its full text followed by EOS.

        Rows are scored independently, regardless of their IDs. A null or empty text is scored as EOS alone.
        If ``baseline`` is given, its ``score`` output columns replace the text and are computed in the same scan.
        """
        scorer = partial(
            _score,
            PieceTrie(self.pieces),
            self.log_probs,
            math.log(self.end_probability),
        )
        if baseline:
            return baseline.score(docs, score=scorer)

        def kernel(texts: pa.Array) -> dict:
            return {"score": scorer(WordBatch(texts, lower=True))}

        return annotate(docs, kernel, "score DOUBLE", limit=4 * CHUNK_BYTES)
