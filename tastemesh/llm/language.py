"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from every longer one (method C, with exclusion). Counts are not updated
during encoding, and the language with the shortest code length is predicted.

A *gram* is a byte n-gram: one byte plus up to ``order`` preceding bytes, packed into an integer with a
leading sentinel bit. Dropping the last byte, ``gram >> 8``, gives its context in the same encoding.

No counts are pruned. Frequent contexts are shipped to the tasks with all their n-grams in all
languages. A rare context's effect on a byte's code length depends only on that context and its parent
(the context one byte shorter), so these cost deltas are stored in a table, then joined and summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemesh.llm.batches import (
    CHUNK_BYTES,
    annotate,
    enumerate_groups,
    flatten_bytes,
    group_sums,
    group_into_lists,
    with_kernel_result,
)
from tastemesh.llm.counting import most_frequent, tally
from tastemesh.llm.rows import pack, text_bytes, text_or_empty, unpack
from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.sources.scratch import (
    IterationState,
    materialize,
    materialize_result,
    scratch_scope,
)

UNDETERMINED = "und"
MAX_ORDER = 6
PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
# Each distinct n-gram is scored once per slice, so larger slices trade memory for less computation.
SLICE_BYTES = 2 * CHUNK_BYTES
EMPTY_CONTEXT = 1
# Cost deltas are summed as fixed-point integers so that row order cannot affect tie-breaking.
UNITS_PER_BIT = 2**30
TEXT_DIGEST = f"unhex(sha2({text_bytes('row.text')}, 256)) AS digest"


def _suffix(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel = np.int64(1) << 8 * length
    return grams & (sentinel - 1) | sentinel


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def iter_byte_ngrams(
    texts: pa.Array, order: int, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice, yield the n-gram ending at each byte and the text offsets within the slice.

    A context can cross a slice boundary but never a text boundary.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate((np.zeros(7, np.uint8), data))
    for start in range(0, max(len(data), 1), slice_bytes):
        size = min(slice_bytes, len(data) - start)
        grams = _suffix(
            np.ndarray(size, ">i8", padded, start, strides=(1,)).astype(np.int64),
            order + 1,
        )
        for length in range(1, order + 1):
            prefix_ends = offsets[:-1][np.diff(offsets) >= length] + length - 1 - start
            prefix_ends = prefix_ends[(prefix_ends >= 0) & (prefix_ends < size)]
            grams[prefix_ends] = _suffix(grams[prefix_ends], length)
        yield grams, np.clip(offsets - start, 0, size)


class ContextTree:
    """Static n-gram counts of all lengths for one language. Every suffix of an n-gram must be included."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(grams)
        self.grams = grams[sort_order]
        self.counts = counts[sort_order]
        lengths = np.searchsorted(
            1 << 8 * np.arange(1, MAX_ORDER + 2), self.grams, "right"
        )
        self.depth = int(lengths[-1])
        self.contexts, context_starts, self.escapes = np.unique(
            self.grams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, context_starts)
        # PPM exclusion: after an escape, bytes observed in the context are excluded from its parent's counts.
        parent_counts = self.counts[
            _search_sorted(self.grams, _suffix(self.grams, lengths - 1))[0]
        ]
        self.ruled_out = np.add.reduceat(
            np.where(lengths > 1, parent_counts, 0), context_starts
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        excluded_counts = np.zeros(len(grams))
        is_pending = np.ones(len(grams), bool)
        for length in range(self.depth, 0, -1):
            rows = np.flatnonzero(is_pending & (grams >= 1 << 8 * length))
            suffixes = _suffix(grams[rows], length)
            nodes, has_context = _search_sorted(self.contexts, suffixes >> 8)
            rows = rows[has_context]
            nodes = nodes[has_context]
            gram_indices, is_seen = _search_sorted(self.grams, suffixes[has_context])
            denominators = (
                self.totals[nodes] - excluded_counts[rows] + self.escapes[nodes]
            )
            bits[rows] += np.log2(
                denominators
                / np.where(is_seen, self.counts[gram_indices], self.escapes[nodes])
            )
            excluded_counts[rows] = self.ruled_out[nodes]
            is_pending[rows[is_seen]] = False
        bits[is_pending] += np.log2(max(1, 256 - self.escapes[0]))
        return bits


def _count_ngrams(order: int, texts: pa.Array, labels: pa.Array) -> dict:
    count_tables = []
    for lang in labels.unique():
        for slice_grams, _ in iter_byte_ngrams(
            texts.filter(pc.equal(labels, lang)), order
        ):
            grams, counts = np.unique(slice_grams, return_counts=True)
            count_tables.append(
                pa.table(
                    {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
                )
            )
    return {
        name: pa.concat_tables(count_tables)[name].combine_chunks()
        for name in ("lang", "gram", "n")
    }


def _explode_suffixes(
    grams: DataFrame, order: int, min_length_expr: str = "1"
) -> DataFrame:
    """Emit one row per suffix of ``gram`` that is at least ``min_length_expr`` (a SQL expression) bytes long."""
    sentinel = "shiftleft(1L, 8 * length)"
    exploded = grams.selectExpr(
        "*", f"explode(sequence({min_length_expr}, {order + 1})) AS length"
    ).filter(f"{sentinel} <= gram")
    return exploded.selectExpr(
        "* EXCEPT (gram, length)", f"gram % {sentinel} + {sentinel} AS gram"
    )


def _build_context_nodes(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Aggregate by language and context: next-byte counts (``followers``), total (``n``) and distinct bytes (``escapes``)."""
    suffix_counts = summarize(
        _explode_suffixes(ngram_counts, order), ["lang", "gram"], n="sum(n)"
    )
    return summarize(
        suffix_counts.selectExpr("*", "gram div 256 AS context"),
        ["lang", "context"],
        followers="map_from_entries(collect_list(struct(int(gram % 256), n)))",
        n="sum(n)",
        escapes="count(*)",
    )


def _compute_cost_deltas(rare_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each rare node's code length deltas from its parent: ``if_seen`` per observed byte, else ``if_new``."""
    sentinel = "shiftleft(1L, length(bin(context)) - 9)"
    children = rare_nodes.selectExpr(
        "*", "n + escapes AS choices", f"context % {sentinel} + {sentinel} AS parent"
    )
    parents = nodes.selectExpr(
        "lang",
        "context AS parent",
        "followers AS in_parent",
        "n + escapes AS parent_choices",
    )
    excluded_count = (
        "aggregate(map_keys(followers), 0L, (total, byte) -> total + in_parent[byte])"
    )
    seen_delta = "log2(choices / times * in_parent[byte] / parent_choices)"
    unseen_delta = f"log2(choices / escapes * (parent_choices - {excluded_count}) / parent_choices)"
    return children.join(parents, ["lang", "parent"]).selectExpr(
        "context",
        "lang",
        f"transform_values(followers, (byte, times) -> bigint(rint({UNITS_PER_BIT} * {seen_delta}))) AS if_seen",
        f"bigint(rint({UNITS_PER_BIT} * {unseen_delta})) AS if_new",
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """PPM language classifier.

    ``trees`` maps each language, in alphabetical order, to its tree of frequent contexts. ``rare`` is a
    materialized table of cost deltas for the remaining contexts, if there are any.
    """

    order: int
    trees: dict[str, ContextTree]
    rare: DataFrame | None = None

    @staticmethod
    def fit(
        labelled: DataFrame, order: int = 4, max_grams: int = 1_000_000
    ) -> LanguageIdentifier:
        """Fit n-gram counts on the full text of every row with a non-null ``lang``, including duplicates.

        The trees shipped to the tasks hold the most frequent contexts, up to ``max_grams`` n-grams of
        about 40 bytes each, and always include the empty context. The remaining contexts are applied
        through a join, so ``max_grams`` does not affect results beyond rounding.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        spark = labelled.sparkSession
        texts = labelled.filter("lang IS NOT NULL").selectExpr(
            f"{text_bytes()} AS text", "string(lang) AS lang"
        )
        ngram_counts = tally(
            texts, partial(_count_ngrams, order), "lang STRING, gram BIGINT"
        )
        model_state = IterationState(spark)
        with scratch_scope(spark):
            nodes = materialize(_build_context_nodes(ngram_counts, order))
            contexts = materialize(
                summarize(nodes, "context", n="sum(n)", n_grams="sum(escapes)")
            )
            frequent = most_frequent(contexts, max_grams, size="n_grams")
            frequent = materialize(
                frequent.union(contexts.filter(f"context = {EMPTY_CONTEXT}")).select(
                    "context"
                )
            )
            frequent_counts = nodes.join(frequent, "context", "semi").selectExpr(
                "lang", "context", "explode(followers)"
            )
            frequent_counts = frequent_counts.selectExpr(
                "lang", "context * 256 + key AS gram", "value AS n"
            ).toArrow()
            rare_nodes = nodes.join(frequent, "context", "anti")
            rare_deltas = (
                None
                if rare_nodes.isEmpty()
                else model_state.store(_compute_cost_deltas(rare_nodes, nodes))
            )
        trees = {}
        for lang in sorted(frequent_counts["lang"].unique().to_pylist()):
            lang_counts = frequent_counts.filter(
                pc.equal(frequent_counts["lang"], lang)
            )
            trees[lang] = ContextTree(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
            )
        return LanguageIdentifier(order, trees, rare_deltas)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, based only on its text.

        The score is the predicted language's posterior probability under a uniform prior. Ties are
        broken alphabetically. Texts that are null, empty or contain no letters get ``und``, 0 and null,
        as do all texts if the model has no languages.
        """
        if self.rare is None:
            return annotate(
                docs,
                partial(_predict_languages, self.order, self.trees),
                PREDICTION_SCHEMA,
                limit=SLICE_BYTES,
            )
        predictions = materialize_result(
            docs.sparkSession,
            lambda: self._joined_guesses(docs).dropDuplicates(["digest"]),
        )
        scored = join_skewed(
            pack(docs).selectExpr("row", TEXT_DIGEST), predictions, "digest", "left"
        )
        return unpack(
            scored,
            **{
                name: f"result.{name}"
                for name in predictions.schema["result"].dataType.names
            },
        )

    def accept(
        self, docs: DataFrame, min_score: float = 0.65, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Return the rows, unchanged, that meet both the confidence and the compression threshold.

        Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
        """
        if not self.trees:
            return docs.filter(rf"{text_or_empty()} RLIKE r'\p{{L}}'")
        meets_thresholds = f"result.score >= {min_score} AND result.bits_per_byte <= {max_bits_per_byte}"
        if self.rare is None:
            kernel = partial(_predict_languages, self.order, self.trees)
            scored = with_kernel_result(
                pack(docs),
                kernel,
                PREDICTION_SCHEMA,
                text_bytes("row.text"),
                limit=SLICE_BYTES,
            )
            return unpack(scored.filter(meets_thresholds))
        # The set of rejected digests is usually small enough to broadcast, which avoids shuffling the texts.
        rejected = materialize_result(
            docs.sparkSession,
            lambda: self._joined_guesses(docs)
            .filter(f"({meets_thresholds}) IS NOT TRUE")
            .select("digest")
            .distinct(),
        )
        return unpack(
            pack(docs).selectExpr("row", TEXT_DIGEST).join(rejected, "digest", "anti")
        )

    def _joined_guesses(self, docs: DataFrame) -> DataFrame:
        """Return each row's text ``digest`` and prediction ``result``, using both frequent and rare contexts."""
        schema = "bits ARRAY<DOUBLE>, n_bytes BIGINT, rare ARRAY<STRUCT<gram BIGINT, shortest INT, times INT>>"
        frequent = np.unique(
            np.concatenate([tree.contexts for tree in self.trees.values()])
        )
        kernel = partial(_score_frequent_contexts, self.order, self.trees, frequent)
        base_scores = with_kernel_result(
            pack(docs), kernel, schema, text_bytes("row.text"), limit=SLICE_BYTES
        )
        base_scores = materialize(
            base_scores.selectExpr(
                TEXT_DIGEST, "result.*", "monotonically_increasing_id() AS serial"
            )
        )
        grams = _explode_suffixes(
            base_scores.selectExpr("serial", "inline(rare)"), self.order, "shortest"
        )
        grams = grams.selectExpr(
            "serial", "gram div 256 AS context", "int(gram % 256) AS byte", "times"
        )
        delta_expr = "sum(times * coalesce(try_element_at(if_seen, byte), if_new))"
        deltas = summarize(
            join_skewed(grams, self.rare, "context"),
            ["serial", "lang"],
            units=delta_expr,
        )
        deltas = summarize(
            deltas, "serial", changes="collect_list(struct(lang, units))"
        )
        joined = base_scores.drop("rare").join(deltas, "serial", "left")
        predictions = with_kernel_result(
            joined,
            partial(_finalize_predictions, list(self.trees)),
            PREDICTION_SCHEMA,
            "bits",
            "n_bytes",
            "changes",
        )
        return predictions.select("digest", "result")


def _iter_distinct_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice, yield the sorted distinct n-grams, each byte's index into them, and the text offsets."""
    for grams, offsets in iter_byte_ngrams(texts, order):
        encoded = pa.array(grams).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        yield distinct, inverse[encoded.indices.to_numpy()], offsets


def _count_scorable_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text's length in bytes, or 0 if it contains no letters."""
    has_letter = pc.match_substring_regex(
        texts.cast(pa.large_binary()).view(pa.large_string()), r"\pL"
    ).to_numpy(False)
    return np.where(has_letter, pc.binary_length(texts).to_numpy(), 0)


def _select_best_languages(
    langs: Sequence[str], bits: np.ndarray, n_bytes: np.ndarray
) -> dict:
    min_bits = bits.min(axis=0)
    has_letter = n_bytes > 0
    return {
        "lang_pred": pa.array([*langs, UNDETERMINED]).take(
            np.where(has_letter, bits.argmin(axis=0), len(langs))
        ),
        "score": np.where(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
        "bits_per_byte": pa.array(min_bits / np.maximum(n_bytes, 1), mask=~has_letter),
    }


def _predict_languages(
    order: int, trees: dict[str, ContextTree], texts: pa.Array
) -> dict:
    if not trees:
        default_prediction = {
            "lang_pred": UNDETERMINED,
            "score": 0.0,
            "bits_per_byte": None,
        }
        return {
            name: [value] * len(texts) for name, value in default_prediction.items()
        }
    bits = np.zeros((len(trees), len(texts)))
    for grams, inverse, offsets in _iter_distinct_ngrams(texts, order):
        bits += [
            group_sums(tree.code_lengths(grams)[inverse], offsets)
            for tree in trees.values()
        ]
    return _select_best_languages(list(trees), bits, _count_scorable_bytes(texts))


def _score_frequent_contexts(
    order: int, trees: dict[str, ContextTree], frequent: np.ndarray, texts: pa.Array
) -> dict:
    """Compute each text's code lengths (``bits``) from the frequent contexts and collect its ``rare`` n-grams.

    ``shortest`` is the length of an n-gram's shortest suffix that has a rare context.
    """
    bits = np.zeros((len(trees), len(texts)))
    text_index_batches = []
    rare_batches = []
    for grams, inverse, offsets in _iter_distinct_ngrams(texts, order):
        bits += [
            group_sums(tree.code_lengths(grams)[inverse], offsets)
            for tree in trees.values()
        ]
        min_rare_lengths = np.zeros(len(grams), np.int32)
        for length in range(order + 1, 1, -1):
            min_rare_lengths[
                (grams >= 1 << 8 * length)
                & ~_search_sorted(frequent, _suffix(grams, length) >> 8)[1]
            ] = length
        rare_positions = np.flatnonzero((min_rare_lengths > 0)[inverse])
        pair_keys = (np.searchsorted(offsets, rare_positions, "right") - 1) * len(
            grams
        ) + inverse[rare_positions]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        text_indices, gram_indices = np.divmod(pair_keys, len(grams))
        fields = [
            grams[gram_indices],
            min_rare_lengths[gram_indices],
            counts.astype(np.int32),
        ]
        text_index_batches.append(text_indices)
        rare_batches.append(
            pa.StructArray.from_arrays(fields, ["gram", "shortest", "times"])
        )
    return {
        "bits": group_into_lists(
            np.arange(len(texts)).repeat(len(trees)),
            len(texts),
            pa.array(bits.T.ravel()),
        ),
        "n_bytes": _count_scorable_bytes(texts),
        "rare": group_into_lists(
            np.concatenate(text_index_batches),
            len(texts),
            pa.concat_arrays(rare_batches),
        ),
    }


def _finalize_predictions(
    langs: Sequence[str], bits: pa.Array, n_bytes: pa.Array, changes: pa.Array
) -> dict:
    total_bits = bits.flatten().to_numpy().reshape(-1, len(langs)).T.copy()
    text_indices, _ = enumerate_groups(
        pc.list_value_length(changes).fill_null(0).to_numpy()
    )
    delta_langs, delta_units = changes.flatten().flatten()
    total_bits[
        pc.index_in(delta_langs, pa.array(langs, delta_langs.type)).to_numpy(),
        text_indices,
    ] += (
        delta_units.to_numpy() / UNITS_PER_BIT
    )
    return _select_best_languages(langs, total_bits, n_bytes.to_numpy())
