"""Remove duplicate substrings using seed-and-extend matching.

A *window* is a word sequence of the minimum duplicate length. Winnowing assigns each window an *anchor*,
its n-gram with the lowest hash, so identical windows have identical anchors and most adjacent windows
share one. Each later occurrence of an anchor is paired with the first occurrence to form a *seed*.
Adjacent seeds on the same diagonal form a candidate span, which is extended word by word in both
directions. Maximal matches at least one window long are duplicates.

Pairing each occurrence only with the first keeps the work linear regardless of anchor frequency.
Two later occurrences may still match each other after both diverge from the first, so windows left
unmatched by extension are compared with each other. The result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tastemesh.llm.batches import (
    WordBatch,
    binary_array,
    sizes_to_offsets,
    enumerate_groups,
    group_into_lists,
    map_chunks,
    with_kernel_result,
    mix64,
)
from tastemesh.llm.rows import doc_key, text_bytes, unpack
from tastemesh.llm.sieve import BloomFilterSet, join_doc_attributes, fetch_texts
from tastemesh.operators.relational import join_skewed, summarize, union_all
from tastemesh.sources.scratch import materialize, materialize_result

SPANS = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
ANCHORS = "ARRAY<STRUCT<anchor: BIGINT, at: BIGINT, lead: BIGINT, n_windows: BIGINT>>"
# Windows and candidate spans overlap, so expand them in batches of about this many words to limit memory use.
WORDS_AT_ONCE = 2**18


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _find_marked_runs(
    words: WordBatch, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of each maximal run of marked words within a single text."""
    continues = np.append(False, mask) & np.append(mask, False)
    continues[words.bounds] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    stops = np.flatnonzero(mask & ~continues[1:]) + 1
    return np.searchsorted(words.bounds, starts, "right") - 1, starts, stops


def _to_struct_lists(
    group_ids: np.ndarray, n_groups: int, **fields: np.ndarray
) -> pa.Array:
    return group_into_lists(
        group_ids,
        n_groups,
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )


def _to_span_lists(
    words: WordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    return _to_struct_lists(
        rows,
        len(words.counts),
        start=starts - words.bounds[rows],
        stop=stops - words.bounds[rows],
    )


def _flatten_spans(
    words: WordBatch, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert ``_to_span_lists``, clipping each span to the end of its text."""
    rows = pc.list_parent_indices(spans).to_numpy()
    flat = spans.flatten()
    starts, stops = (
        words.bounds[rows] + flat.field(name).to_numpy() for name in ("start", "stop")
    )
    return rows, starts, np.minimum(stops, words.bounds[rows + 1])


def _find_matches(
    ids: np.ndarray,
    own: np.ndarray,
    source: np.ndarray,
    lengths: np.ndarray,
    window: int,
) -> np.ndarray:
    pair, offset = enumerate_groups(lengths + 1)
    own_pos = own[pair] + offset
    source_pos = source[pair] + offset
    is_match = (offset < lengths[pair]) & (
        ids.take(own_pos, mode="clip") == ids.take(source_pos, mode="clip")
    )
    ranges = own_pos[np.flatnonzero(np.diff(is_match, prepend=False))].reshape(-1, 2)
    return ranges[ranges[:, 1] - ranges[:, 0] >= window]


def _extend_matches(
    words: WordBatch,
    own: np.ndarray,
    source: np.ndarray,
    lengths: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges of at least ``window`` words where the spans at ``own`` match those at ``source``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // WORDS_AT_ONCE)) + 1
    batches = zip(
        *(np.split(column, split_points) for column in (own, source, lengths))
    )
    starts, stops = np.concatenate(
        [_find_matches(words.ids, *batch, window) for batch in batches]
    ).T
    return starts, stops


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window of ``width`` values."""
    windows = sliding_window_view(values, width)
    return np.concatenate(
        [
            part.argmin(axis=1)
            for part in np.array_split(windows, windows.size // WORDS_AT_ONCE + 1)
        ]
    )


def _winnow(window: int, anchor_words: int, texts: pa.Array) -> dict:
    """Find the duplicate spans within each text, along with its anchors and the windows they represent.

    An anchor's windows start ``lead`` words before it. An anchor is dropped if all its windows duplicate
    its previous occurrence in the text, so a periodic text costs no more than a single period.
    """
    words = WordBatch(texts)
    hashes = np.append(words.hashes(), np.zeros(2 * window, np.uint64))
    ngrams = np.zeros(len(hashes) - anchor_words, np.uint64)
    for step in range(anchor_words):
        ngrams = mix64(ngrams + hashes[step : step + len(ngrams)])
    rows, offset = enumerate_groups(np.maximum(words.counts - window + 1, 0))
    windows = words.bounds[rows] + offset
    argmin = windows + _sliding_argmin(ngrams, window - anchor_words + 1)[windows]
    changes = np.flatnonzero(np.diff(argmin, prepend=-1))
    rows = rows[changes]
    pos = argmin[changes]
    first = windows[changes]
    n_windows = np.diff(changes, append=len(argmin))

    by_hash = np.argsort(ngrams[pos], kind="stable")
    earlier, later = by_hash[:-1], by_hash[1:]
    is_seed = (ngrams[pos[earlier]] == ngrams[pos[later]]) & (
        rows[earlier] == rows[later]
    )
    later, shift = later[is_seed], (pos[later] - pos[earlier])[is_seed]
    own = np.maximum(first[later], words.bounds[rows[later]] + shift)
    starts, stops = _extend_matches(
        words,
        own,
        own - shift,
        first[later] + n_windows[later] + window - 1 - own,
        window,
    )
    n_matched = sizes_to_offsets(
        _coverage_mask(len(words.ids), starts, stops - window + 1)
    )
    keep_mask = n_matched[first + n_windows] - n_matched[first] < n_windows

    rows = rows[keep_mask]
    pos = pos[keep_mask]
    first = first[keep_mask]
    n_windows = n_windows[keep_mask]
    anchor = ngrams[pos].view(np.int64)
    rel_pos = pos - words.bounds[rows]
    return {
        "anchors": _to_struct_lists(
            rows,
            len(texts),
            anchor=anchor,
            at=rel_pos,
            lead=pos - first,
            n_windows=n_windows,
        ),
        "repeats": _to_span_lists(
            words,
            *_find_marked_runs(words, _coverage_mask(len(words.ids), starts, stops)),
        ),
    }


def _extract_excerpts(docs: pa.Array, texts: pa.Array, spans: pa.Array) -> dict:
    words = WordBatch(texts)
    rows, starts, stops = _flatten_spans(words, spans)
    span_fields = {
        name: spans.flatten().field(name) for name in ("start", "stop", "is_source")
    }
    return {
        "doc": docs.take(rows),
        **span_fields,
        "excerpt": words.joined(starts, stops),
    }


def _compare_excerpts(
    window: int,
    docs: pa.Array,
    starts: pa.Array,
    lags: pa.Array,
    own: pa.Array,
    source: pa.Array,
) -> dict:
    """Return the duplicates in each candidate span, plus each window that differs from the source with its ``digest``.

    A span's first word aligns with word ``lag`` of the source excerpt, which may be before the start of the source.
    """
    n = len(docs)
    words = WordBatch(pa.concat_arrays([own, source]))
    skips = np.maximum(np.append(-lags.to_numpy(), lags.to_numpy()), 0)
    aligned = words.bounds[:-1] + skips
    available = words.counts - skips
    start, stop = _extend_matches(
        words,
        aligned[:n],
        aligned[n:],
        np.minimum(available[:n], available[n:]),
        window,
    )
    span_ids, offset = enumerate_groups(words.counts[:n] - window + 1)
    windows = words.bounds[span_ids] + offset
    windows = windows[
        ~_coverage_mask(len(words.ids), start, stop - window + 1)[windows]
    ]
    data = memoryview(words.data)
    byte_ranges = zip(
        words.starts[windows].tolist(), words.ends[windows + window - 1].tolist()
    )
    digests = [None] * len(start) + [
        xxhash.xxh3_128_digest(data[low:high]) for low, high in byte_ranges
    ]
    start = np.append(start, windows)
    stop = np.append(stop, windows + window)
    span_ids = np.searchsorted(words.bounds, start, "right") - 1
    doc_offset = starts.to_numpy()[span_ids] - words.bounds[span_ids]
    return {
        "doc": docs.take(span_ids),
        "start": start + doc_offset,
        "stop": stop + doc_offset,
        "digest": digests,
    }


def _cut(texts: pa.Array, spans: pa.Array) -> dict:
    words = WordBatch(texts)
    rows, starts, stops = _find_marked_runs(
        words, _coverage_mask(len(words.starts), *_flatten_spans(words, spans)[1:])
    )
    next_word = np.append(words.starts, len(words.data))[stops]
    gaps = np.column_stack(
        (words.starts[starts], np.minimum(next_word, words.byte_bounds[rows + 1]))
    )
    kept_bytes = np.concatenate(np.split(words.data, gaps.ravel())[::2])

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    return {
        "kept_text": binary_array(
            kept_bytes,
            words.byte_bounds - sizes_to_offsets(sum_by_row(gaps[:, 1] - gaps[:, 0])),
        ),
        "n_words": words.counts,
        "n_removed": sum_by_row(stops - starts),
        "repeats": _to_span_lists(words, rows, starts, stops),
    }


def _find_candidate_spans(winnowed: DataFrame, window: int) -> DataFrame:
    """Return candidate spans as ``doc, start, stop, source, shift``.

    Each span is a run of windows whose anchors first occur in ``source``, ``shift`` words earlier.
    """
    anchors = winnowed.selectExpr("doc", "inline(anchors)")
    repeated = materialize(
        summarize(anchors, "anchor", n="count(*)").filter("n > 1").drop("n")
    )
    anchors, _ = BloomFilterSet(repeated, "anchor").split(anchors, "anchor")
    first_occurrences = summarize(anchors, "anchor", first="min(struct(doc, at))")
    seeds = join_skewed(anchors, first_occurrences, "anchor").filter(
        "first != struct(doc, at)"
    )
    seeds = seeds.selectExpr(
        "doc",
        "first.doc AS source",
        "at - first.at AS shift",
        "at - lead AS start",
        "n_windows",
    )
    diagonal_window = "OVER (PARTITION BY doc, source, shift ORDER BY start)"
    seeds = seeds.selectExpr(
        "*", f"start > lag(start + n_windows) {diagonal_window} AS follows_gap"
    )
    seeds = seeds.selectExpr("*", f"count_if(follows_gap) {diagonal_window} AS stretch")
    spans = summarize(
        seeds,
        ["doc", "source", "shift", "stretch"],
        low="min(start)",
        high="max(start + n_windows)",
    )
    return materialize(
        spans.selectExpr(
            "doc", "low AS start", f"high + {window - 1} AS stop", "source", "shift"
        )
    )


def _extend_candidate_spans(
    docs: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Join each candidate span to its source for ``_compare_excerpts``, shuffling excerpts instead of whole texts.

    Source ranges are rounded outwards to a grid that is coarser for longer spans. This limits each word
    of a source document to a few excerpts, regardless of how many texts copy from it.
    """
    key_type = candidates.schema["doc"].dataType.simpleString()
    low = "greatest(start - shift, 0) div grid * grid"
    high = "(stop - shift + grid - 1) div grid * grid"
    pairs = candidates.selectExpr(
        "*", "shiftleft(1L, greatest(length(bin(stop - start)) - 2, 0)) AS grid"
    ).selectExpr(
        "struct(doc, start, stop) AS own",
        f"named_struct('doc', source, 'start', {low}, 'stop', {high}) AS source",
        f"start - shift - {low} AS lag",
    )
    requests = pairs.selectExpr("own.*", "false AS is_source").union(
        pairs.selectExpr("source.*", "true AS is_source")
    )
    requests = materialize(
        summarize(requests, "doc", spans="collect_set(struct(start, stop, is_source))")
    )
    schema = (
        f"doc {key_type}, start BIGINT, stop BIGINT, is_source BOOLEAN, excerpt BINARY"
    )
    excerpts = materialize(
        map_chunks(
            fetch_texts(docs, requests).select("doc", "text", "spans"),
            _extract_excerpts,
            schema,
        )
    )
    # The source may be a hot key. Join it last, when the rows are large enough for Spark to detect and split the skew.
    for side, condition in (("own", "NOT is_source"), ("source", "is_source")):
        lookup = excerpts.filter(condition).selectExpr(
            f"struct(doc, start, stop) AS {side}", f"excerpt AS {side}_words"
        )
        pairs = pairs.join(lookup, side)
    excerpt_pairs = pairs.select(
        "own.doc", "own.start", "lag", "own_words", "source_words"
    )
    schema = f"doc {key_type}, start BIGINT, stop BIGINT, digest BINARY"
    return materialize(
        map_chunks(excerpt_pairs, partial(_compare_excerpts, window), schema)
    )


def _find_repeated_spans(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return ``doc, spans`` for documents that contain duplicate substrings. Spans may overlap."""
    kernel = partial(_winnow, window, anchor_words)
    winnowed = docs.selectExpr(f"{doc_key()} AS doc", "text")
    winnowed = with_kernel_result(
        winnowed, kernel, f"anchors {ANCHORS}, repeats {SPANS}", text_bytes()
    )
    winnowed = materialize(winnowed.select("doc", "result.*"))

    compared = _extend_candidate_spans(
        docs, _find_candidate_spans(winnowed, window), window
    )
    unmatched = compared.filter("digest IS NOT NULL")
    first_occurrences = summarize(
        unmatched, "digest", first="min(struct(doc, start))", n="count(*)"
    ).filter("n > 1")
    duplicates = [
        winnowed.selectExpr("doc", "inline(repeats)"),
        compared.filter("digest IS NULL"),
        join_skewed(unmatched, first_occurrences, "digest").filter(
            "first != struct(doc, start)"
        ),
    ]
    duplicates = union_all(part.select("doc", "start", "stop") for part in duplicates)
    return summarize(duplicates, "doc", spans="collect_set(struct(start, stop))")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``repeats`` (the maximal duplicate word spans) to every row.

    A word and its trailing whitespace are removed if the word is part of ``window`` consecutive words that
    also occur earlier, either in the same document or in one with a smaller id. ``anchor_words`` defaults
    to half a window and only affects performance, never the result.

    Rows with the same id and text are treated as one document, and each gets its result. Null ids sort last,
    and different texts with the same id are ordered by hash. Null text has no words and an empty
    ``kept_text``; an empty table returns no rows.
    """
    anchor_words = anchor_words or (window + 1) // 2
    if not 0 < anchor_words <= window:
        raise ValueError("An anchor needs at least one word and at most a window")
    duplicates = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(docs, window, anchor_words)
    )
    schema = f"kept_text BINARY, n_words BIGINT, n_removed BIGINT, repeats {SPANS}"
    deduped = with_kernel_result(
        join_doc_attributes(docs, duplicates),
        _cut,
        schema,
        text_bytes("row.text"),
        "spans",
    )
    result_columns = {
        name: f"result.{name}" for name in ("n_words", "n_removed", "repeats")
    }
    return unpack(deduped, kept_text="string(result.kept_text)", **result_columns)
