"""Corpus word counts and smoothed word-unigram likelihood scoring.

Each text is tokenized into words, with ASCII letters lowercased, followed by one end token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemesh.llm.batches import (
    CHUNK_BYTES,
    WordBatch,
    enumerate_groups,
    group_sums,
    group_into_lists,
    with_kernel_result,
)
from tastemesh.llm.counting import most_frequent, tally
from tastemesh.llm.rows import pack, text_bytes, unpack
from tastemesh.operators.relational import summarize
from tastemesh.sources.scratch import materialize

WordScorer = Callable[[WordBatch], np.ndarray]

# Maximum count and byte length of the words sent to every task; all other words are resolved with a join.
COMMON_WORDS, COMMON_WORD_BYTES = 500_000, 32


def _count_words(texts: pa.Array) -> dict:
    words = WordBatch(texts, lower=True)
    return {"word": words.distinct, "n": np.bincount(words.ids)}


def _look_up(
    common: pa.Array,
    log_counts: np.ndarray,
    others: Mapping[str, WordScorer],
    texts: pa.Array,
) -> dict:
    words = WordBatch(texts, lower=True)
    indices = (
        pc.index_in(words.distinct, common).fill_null(len(common)).to_numpy()[words.ids]
    )
    is_rare = indices == len(common)
    text_idx, _ = enumerate_groups(words.counts)
    return {
        "n_words": words.counts,
        "log_counts": group_sums(np.append(log_counts, 0.0)[indices], words.bounds),
        "rare": group_into_lists(
            text_idx[is_rare], len(texts), words.distinct.take(words.ids[is_rare])
        ),
        **{name: scorer(words) for name, scorer in others.items()},
    }


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of each binary ``word`` and its count ``n``, plus corpus totals."""

    table: DataFrame
    n_texts: int
    n_words: int
    n_distinct: int

    @staticmethod
    def of(docs: DataFrame) -> WordCounts:
        """Count words across all rows, including duplicate rows. A null text counts as an empty text."""
        table = materialize(
            tally(
                docs.selectExpr(f"{text_bytes()} AS text"), _count_words, "word BINARY"
            )
        )
        return WordCounts(
            table,
            docs.count(),
            *summarize(table, n="coalesce(sum(n), 0)", kinds="count(*)").first(),
        )

    def score(
        self,
        docs: DataFrame,
        smoothing: float = 0.1,
        n_common: int = COMMON_WORDS,
        **others: WordScorer,
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to each row and drop its text.

        The score is the sum of the tokens' log10 probabilities, with additive ``smoothing`` over all
        known tokens plus one unknown token. A null or empty text has only the end token, and ids are
        ignored. The ``n_common`` most frequent words are looked up during the scan and only the rest
        are joined, which avoids hot join keys. ``n_common`` does not affect the results. Each scorer
        in ``others`` adds a column, reusing the words already split during the scan.
        """
        common = most_frequent(
            self.table.filter(f"length(word) <= {COMMON_WORD_BYTES}"), n_common
        ).toArrow()
        common_words = common["word"].cast(pa.large_binary()).combine_chunks()
        lookup_fn = partial(
            _look_up,
            common_words,
            np.log10(1 + common["n"].to_numpy() / smoothing),
            others,
        )
        schema = "n_words BIGINT, log_counts DOUBLE, rare ARRAY<BINARY>"
        schema += "".join(f", {name} DOUBLE" for name in others)
        scanned = with_kernel_result(
            pack(docs), lookup_fn, schema, text_bytes("row.text"), limit=4 * CHUNK_BYTES
        )
        scanned = scanned.withColumn("row", scanned["row"].dropFields("text"))
        scanned = materialize(
            scanned.selectExpr(
                "row", "result.*", "monotonically_increasing_id() AS serial"
            )
        )
        rare = scanned.selectExpr("serial", "explode(rare) AS word").join(
            self.table, "word"
        )
        rare = summarize(
            rare,
            "serial",
            n_rare_known="count(*)",
            rare_log_counts=f"sum(log10(1 + n / {smoothing}D))",
        )
        totals = scanned.selectExpr("* EXCEPT (rare)", "size(rare) AS n_rare").join(
            rare, "serial", "left"
        )
        train_tokens = self.n_words + self.n_texts
        has_end_token = int(self.n_texts > 0)
        unk_log_prob = math.log10(
            smoothing
            / (train_tokens + smoothing * (self.n_distinct + has_end_token + 1))
        )
        end_log_count = math.log10(1 + self.n_texts / smoothing)
        return unpack(
            totals,
            n_tokens="n_words + 1",
            n_known=f"n_words - n_rare + coalesce(n_rare_known, 0) + {has_end_token}",
            train_tokens=f"{train_tokens}L",
            base_score=f"(n_words + 1) * {unk_log_prob}D + log_counts + coalesce(rare_log_counts, 0) + {end_log_count}D",
            **{name: name for name in others},
        )
