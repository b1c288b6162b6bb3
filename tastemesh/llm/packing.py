"""Sequence packing of tokenized documents using best-fit decreasing vector bin packing.

A training sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Among the sequences where a piece fits all three, it is assigned to the one that
minimizes the weighted norm of the residual capacities.

Pieces of equal length are interchangeable, as are sequences holding the same lengths. Assignments are
therefore planned in runs from the length histogram, whose size is independent of the corpus size. Spark
numbers the pieces of each length and joins them to their runs. The result is equivalent to a single
best-fit pass over the whole corpus, with no partially filled sequences left over per partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemesh.functions.draws import DEFAULT_SEED
from tastemesh.llm.batches import (
    BATCH_BYTES,
    binary_array,
    sizes_to_offsets,
    enumerate_groups,
    map_chunks,
)
from tastemesh.llm.rows import pack, text_or_empty, unpack
from tastemesh.operators.relational import (
    broadcast_if_small,
    number_rows_by_key,
    summarize,
)
from tastemesh.sources.scratch import materialize

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

BYTES_PER_ID = 4


class PackingRun(NamedTuple):
    """Assigns ``n_pieces`` of one ``length``, from ``first_piece``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_piece: int
    n_pieces: int
    each: int
    first_sequence: int
    first_offset: int


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into fixed-capacity sequences; a capacity of None adds no limit beyond ``max_tokens``.

    ``weights`` apply to the unused fractions of token, document and attention capacity in the residual norm.
    """

    max_tokens: int = 2048
    max_documents: int | None = None
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    end_id: int = 0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or min(self.weights) <= 0:
            raise ValueError("Capacities and weights must be positive")

    @property
    def capacities(self) -> tuple[int, int, int]:
        max_documents = (
            self.max_tokens if self.max_documents is None else self.max_documents
        )
        return (
            self.max_tokens,
            max_documents,
            self.max_tokens**2 if self.max_attention is None else self.max_attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.max_tokens, math.isqrt(self.capacities[2]))

    def cut(self, docs: DataFrame, encode: Encoder) -> DataFrame:
        """Tokenize each text, append ``end_id``, and split it into ``doc_id, piece, start, length, token_bytes`` rows.

        Only documents longer than ``longest_piece`` are split, and only the first piece may be shorter than
        that. ``token_bytes`` holds the token ids as little-endian 32-bit integers. A null or empty text yields
        one single-token piece. Every row is a document regardless of its id, and other columns are ignored.
        """
        texts = docs.selectExpr(
            "bigint(doc_id)", f"binary(make_valid_utf8({text_or_empty()})) AS text"
        )
        schema = (
            "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_bytes BINARY"
        )
        # Spark batches slightly exceed the limit. Avoid splitting them, as encoders may have per-call overhead.
        return map_chunks(texts, partial(self._pieces, encode), schema, 2 * BATCH_BYTES)

    def place(self, pieces: DataFrame) -> DataFrame:
        """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset`` within that sequence.

        Sequences are numbered from 0 and filled from offset 0, both without gaps. Pieces of equal length
        are ordered by a seeded hash, so the result is deterministic. All columns are shuffled, so drop
        large ones first. Empty input produces no rows.
        """
        sort_key = f"xxhash64({self.seed}, row.doc_id, row.piece) AS lot"
        rows = pack(pieces).selectExpr(
            "row",
            "bigint(row.length) AS length",
            sort_key,
            "monotonically_increasing_id() AS n",
        )
        rows = materialize(rows)
        runs = np.array(
            list(self.plan(dict(rows.groupBy("length").count().collect()))), np.int64
        )
        run_table = pa.table(
            list(runs.reshape(-1, len(PackingRun._fields)).T), PackingRun._fields
        )
        run_table = broadcast_if_small(
            pieces.sparkSession.createDataFrame(run_table), runs.size
        )
        assigned = number_rows_by_key(rows, "length", ["lot", "n"]).join(
            run_table, "length"
        )
        assigned = assigned.selectExpr("*", "place - 1 - first_piece AS turn").filter(
            "turn BETWEEN 0 AND n_pieces - 1"
        )
        offset = "first_offset + turn % each * length"
        return unpack(
            assigned, sequence_id="first_sequence + turn div each", offset=offset
        )

    def sequences(self, docs: DataFrame, encode: Encoder) -> DataFrame:
        """Pack the output of ``cut`` into training sequences of ``sequence_id, token_bytes, pieces``.

        ``pieces`` lists ``offset, length, doc_id, piece`` in order, for building the attention mask.
        """
        pieces = materialize(
            self.cut(docs, encode).selectExpr(
                "*", "monotonically_increasing_id() AS serial"
            )
        )
        assigned = self.place(pieces.drop("token_bytes")).join(
            pieces.select("serial", "token_bytes"), "serial"
        )
        piece_struct = (
            "struct(struct(offset, length, doc_id, piece) AS label, token_bytes)"
        )
        return summarize(
            assigned, "sequence_id", parts=f"sort_array(collect_list({piece_struct}))"
        ).selectExpr(
            "sequence_id",
            "aggregate(parts.token_bytes, X'', (so_far, more) -> so_far || more) AS token_bytes",
            "parts.label AS pieces",
        )

    def plan(self, counts: Mapping[int, int]) -> Iterator[PackingRun]:
        """Yield best-fit decreasing packing runs for ``counts``, a histogram of piece lengths.

        Sequences with identical contents are tracked as a *group*, a range of ids. The initial group has enough
        empty sequences for every piece. Adding a piece only makes a sequence a better fit, so it takes as many
        as it can hold. Each length splits at most two groups.
        """
        if not all(length and 0 < length <= self.longest_piece for length in counts):
            raise ValueError(
                f"Pieces must have between 1 and {self.longest_piece} tokens"
            )
        available = np.zeros((3, 2 * len(counts) + 1), np.int64)
        available[:, 0], groups = self.capacities, [range(sum(counts.values()))]
        scales = np.divide(self.weights, np.square(self.capacities, dtype=float))
        for length in sorted(counts, reverse=True):
            demand = np.array([length, 1, length**2])
            n_assigned = 0
            while n_remaining := counts[length] - n_assigned:
                residual = available[:, : len(groups)] - demand[:, None]
                feasible = np.flatnonzero((residual >= 0).all(axis=0))
                best = feasible[
                    (scales @ np.square(residual[:, feasible], dtype=float)).argmin()
                ]
                per_sequence = min(
                    n_remaining, int((available[:, best] // demand).min())
                )
                selected = groups[best][: n_remaining // per_sequence]
                rest = groups[best][n_remaining // per_sequence :]
                yield PackingRun(
                    length,
                    n_assigned,
                    per_sequence * len(selected),
                    per_sequence,
                    selected[0],
                    self.max_tokens - int(available[0, best]),
                )
                if rest:
                    available[:, len(groups)] = available[:, best]
                    groups.append(rest)
                groups[best] = selected
                available[:, best] -= per_sequence * demand
                n_assigned += per_sequence * len(selected)

    def _pieces(self, encode: Encoder, doc_ids: pa.Array, texts: pa.Array) -> dict:
        token_ids, offsets = encode(texts)
        token_ids = np.insert(
            token_ids.astype("<u4", copy=False), offsets[1:], self.end_id
        )
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // self.longest_piece)
        doc_idx, piece_idx = enumerate_groups(n_pieces)
        ends = sizes[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * self.longest_piece
        lengths = np.minimum(ends, self.longest_piece)
        return {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx,
            "start": ends - lengths,
            "length": lengths,
            "token_bytes": binary_array(
                token_ids, BYTES_PER_ID * sizes_to_offsets(lengths)
            ),
        }
