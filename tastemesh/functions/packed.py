"""Vectorized aggregation and ranking of the lists fetched for one block of probes or users, within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemesh.functions.scores import RANK_KEY_SCALE, Score

TERMS_PER_CHUNK = 2**15


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().value_lengths().to_numpy().astype(np.int64)


def to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list array from sizes and flat values; the inverse of ``list_lengths`` and ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), values
    )


class Segments:
    """Contiguous segments of a flat array, defined by their ``sizes``."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = sizes
        self.starts = sizes.cumsum() - sizes

    def members(self, segment_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode the given segments, returning each element's index into ``segment_ids`` and into the flat array."""
        sizes = self.sizes[segment_ids]
        parents = np.arange(len(segment_ids)).repeat(sizes)
        return parents, np.arange(len(parents)) + (
            self.starts[segment_ids] - sizes.cumsum() + sizes
        ).repeat(sizes)


def chunk_by_cost(costs: np.ndarray) -> list[np.ndarray]:
    """Split row indices into chunks that each cost about ``TERMS_PER_CHUNK``, excluding their last row."""
    chunk_ids = ((costs + 1).cumsum() - costs) // TERMS_PER_CHUNK
    return np.split(np.arange(len(costs)), np.flatnonzero(np.diff(chunk_ids)) + 1)


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys`` using binary search, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = sorted_keys.searchsorted(values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def hash_lookup(unique_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``unique_keys``, or -1; a hash-based ``find`` for large unsorted inputs."""
    return pc.index_in(values, pa.array(unique_keys)).fill_null(-1).to_numpy()


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable sort order of non-negative integers. Packing the index into the low bits is 10x as fast."""
    index_bits = len(values).bit_length()
    if values.max(initial=0) >> (63 - index_bits):
        return values.argsort(kind="stable")
    return np.sort(values << index_bits | np.arange(len(values))) & (2**index_bits - 1)


def argsort_groups(group_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``stable_argsort`` of ``group_keys`` and the start offset of each group in that order."""
    order = stable_argsort(group_keys)
    return order, np.flatnonzero(np.diff(group_keys[order], prepend=-1))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    uniques, codes = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, codes[encoded.indices.to_numpy()]


def merged(pieces: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys`` and concatenate the lists in all other columns.

    Rows in a group are ordered by the first element of their first list, so single-id rows produce a sorted list.
    """
    group_keys = np.zeros(len(pieces), np.int64)
    for key in keys:
        uniques, codes = factorize(pieces[key].to_numpy().astype(np.int64))
        group_keys = group_keys * len(uniques) + codes
    order, starts = argsort_groups(group_keys)
    if len(starts) == len(pieces):
        return pieces
    sort_column = pieces.drop_columns(keys).column(0)
    order = stable_argsort(
        factorize(
            np.append(flatten_lists(sort_column), 0)[
                Segments(list_lengths(sort_column)).starts
            ]
        )[1]
    )
    pieces = pieces.take(order[stable_argsort(group_keys[order])])

    def merge_column(name: str) -> pa.Array:
        column = pieces[name].combine_chunks()
        if name in keys:
            return column.take(starts)
        return to_list_array(
            np.add.reduceat(list_lengths(pieces[name]), starts), column.flatten()
        )

    return pa.table({name: merge_column(name) for name in pieces.column_names})


def rank_within_rows(
    rows: np.ndarray,
    scores: np.ndarray,
    k: int,
    max_boost: float = 1.0,
    gains: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices sorted by row and descending score, and their zero-based ranks within each row.

    Ties keep their input order. Scores that stay clearly below their row's ``k``-th highest even after
    adding ``gains`` and multiplying by ``max_boost`` are pruned.
    """
    segments = Segments(np.bincount(rows))
    scale = 4 * np.abs(scores).max(initial=1.0)
    kth = np.sort(rows - scores / scale)[
        segments.starts + segments.sizes.clip(max=k) - 1
    ]
    thresholds = (np.arange(len(kth)) - kth - 1 / RANK_KEY_SCALE) * scale
    candidates = np.flatnonzero(
        scores + gains
        >= np.minimum(thresholds, thresholds / max_boost).repeat(segments.sizes)
    )
    rank_keys, dense_ranks = np.unique(
        -np.rint(scores[candidates] * RANK_KEY_SCALE), return_inverse=True
    )
    rows = rows[candidates]
    return (
        candidates[stable_argsort(rows * len(rank_keys) + dense_ranks)],
        np.arange(len(rows)) - Segments(np.bincount(rows)).starts[rows],
    )


def best_in_lists(
    score: Score, k: int | None, at_least: float, probes: pa.Table, lists: pa.Table
) -> Iterator[dict]:
    """Yield each probe's top ``k`` entries from its requested posting lists in rank order, or all if ``k`` is None.

    An entry's overlap is the sum of the probe's ``weights`` over the posting lists that contain the entry and
    over their shared hot keys. Lists of the highest ``kind`` may instead supply a precomputed ``overlap`` as a
    lower bound. The ids in an entry's ``others`` inherit its score and are ranked as separate entries.
    """
    lists = lists.sort_by([("kind", "ascending"), ("key", "ascending")])
    kinds = lists["kind"].to_numpy()
    keys = lists["key"].to_numpy()
    probe_kinds, probe_keys, weights = (
        flatten_lists(probes[name]) for name in ("kinds", "keys", "weights")
    )
    list_idx = np.full(len(probe_keys), -1)
    for kind, kind_start in zip(*np.unique(kinds, return_index=True)):
        positions = hash_lookup(keys[kinds == kind], probe_keys[probe_kinds == kind])
        list_idx[probe_kinds == kind] = np.where(
            positions < 0, -1, kind_start + positions
        )
    requests = Segments(list_lengths(probes["keys"]))
    postings = Segments(np.append(list_lengths(lists["entry"]), 0))
    entries, entry_sizes, copies, other_ids = (
        flatten_lists(lists[name])
        for name in ("entry", "entry_size", "copies", "others")
    )
    entry_codes = factorize(entries)[1]
    min_overlap, min_shared = (
        np.pad(values, (len(entries) - len(values), 0))
        for values in (
            flatten_lists(lists["overlap"]),
            flatten_lists(lists["n_shared"]),
        )
    )
    entry_hot = Segments(flatten_lists(lists["n_hot"]))
    probe_hot = Segments(list_lengths(probes["hot"]))
    other_segments = Segments(flatten_lists(lists["n_others"]))
    hot_keys, probe_hot_codes = np.unique(
        flatten_lists(probes["hot"]), return_inverse=True
    )
    entry_hot_codes = hash_lookup(hot_keys, flatten_lists(lists["hot_keys"]))
    hot_weights = flatten_lists(probes["hot_weights"])
    probe_ids, probe_sizes, n_excluded = (
        probes[name].to_numpy() for name in ("probe", "probe_size", "n_excluded")
    )

    for chunk in chunk_by_cost(
        np.add.reduceat(postings.sizes[list_idx], requests.starts)
    ):
        row, request_idx = requests.members(chunk)
        parents, posting_idx = postings.members(list_idx[request_idx])
        row = row[parents]
        weight = weights[request_idx][parents]
        order, starts = argsort_groups(row * len(entries) + entry_codes[posting_idx])
        row = row[starts]
        posting_idx = posting_idx[order]
        weight = weight[order]
        pair_idx = np.arange(len(starts)).repeat(
            np.diff(starts, append=len(posting_idx))
        )
        entry_idx = posting_idx[starts]
        np.minimum.at(entry_idx, pair_idx, posting_idx)
        overlap = np.zeros(len(starts))
        n_shared = np.bincount(pair_idx[weight > 0], minlength=len(starts))
        np.add.at(overlap, pair_idx, weight)

        hot_row, hot_idx = probe_hot.members(chunk)
        lookup_keys, kind_start = np.unique(
            hot_row * (len(hot_keys) + 1) + probe_hot_codes[hot_idx], return_index=True
        )
        active_pairs = np.flatnonzero(probe_hot.sizes[chunk][row])
        offset = 0
        hot_overlap = np.zeros(len(row))
        while len(
            active_pairs := active_pairs[
                entry_hot.sizes[entry_idx[active_pairs]] > offset
            ]
        ):
            match_idx = find(
                lookup_keys,
                row[active_pairs] * (len(hot_keys) + 1)
                + entry_hot_codes[entry_hot.starts[entry_idx[active_pairs]] + offset],
            )
            hot_overlap[active_pairs[match_idx >= 0]] += hot_weights[
                hot_idx[kind_start[match_idx[match_idx >= 0]]]
            ]
            n_shared[active_pairs[match_idx >= 0]] += 1
            offset += 1
        overlap += hot_overlap
        np.maximum.at(overlap, pair_idx, min_overlap[posting_idx])
        np.maximum.at(n_shared, pair_idx, min_shared[posting_idx])

        scores = score(
            overlap,
            probe_sizes[chunk][row].astype(float),
            entry_sizes[entry_idx].astype(float),
        )
        is_allowed = (entries[entry_idx] != probe_ids[chunk][row]) | (
            n_excluded[chunk][row] == 0
        )
        selected = np.flatnonzero(
            is_allowed
            & (np.rint(scores * RANK_KEY_SCALE) >= np.rint(at_least * RANK_KEY_SCALE))
        )
        if k is not None:
            order, positions = rank_within_rows(row[selected], scores[selected], k)
            selected = selected[order[positions < k]]
        result_ids = entries[entry_idx[selected]]
        source_idx, other_idx = other_segments.members(entry_idx[selected])
        if len(other_idx):
            selected, result_ids = np.append(selected, selected[source_idx]), np.append(
                result_ids, other_ids[other_idx]
            )
            id_order = stable_argsort(
                row[selected] * len(result_ids) + factorize(result_ids)[1]
            )
            order, positions = rank_within_rows(
                row[selected[id_order]], scores[selected[id_order]], k
            )
            selected, result_ids = (
                values[id_order[order[positions < k]]]
                for values in (selected, result_ids)
            )
        sizes = np.bincount(row[selected], minlength=len(chunk))
        yield {
            "probe": probe_ids[chunk],
            "probe_size": probe_sizes[chunk],
            "asked_by": probes["asked_by"].slice(chunk[0], len(chunk)).combine_chunks(),
            "entry": to_list_array(sizes, result_ids),
            "entry_size": to_list_array(sizes, entry_sizes[entry_idx[selected]]),
            "copies": to_list_array(sizes, copies[entry_idx[selected]]),
            "n_shared": to_list_array(sizes, n_shared[selected]),
            "overlap": to_list_array(sizes, overlap[selected]),
            "score": to_list_array(sizes, scores[selected]),
            "hot_overlap": to_list_array(sizes, hot_overlap[selected]),
        }


def all_in_lists(score: Score, probes: pa.Table, lists: pa.Table) -> Iterator[dict]:
    """Run ``best_in_lists`` without a limit and explode the result to one row per probe and entry."""
    for batch in best_in_lists(score, None, 0.0, probes, lists):
        columns = {
            name: values.flatten()
            for name, values in batch.items()
            if isinstance(values, pa.ListArray)
        }
        yield columns | {
            "probe": batch["probe"].repeat(batch["entry"].value_lengths().to_numpy())
        }


def tally_lists(
    n: int | None, max_boost: float, users: pa.Table, ballots: pa.Table
) -> Iterator[dict]:
    """Score each user's unrated items by similarity-weighted neighbor votes; a user may span several input rows.

    If ``n`` is set, keep only items that could reach the top ``n`` after adding the similarities of all
    neighbors missing from ``ballots`` and multiplying by up to ``max_boost``.
    """
    users = users.sort_by("user_id")
    user_ids, user_starts = np.unique(users["user_id"].to_numpy(), return_index=True)
    neighbors = Segments(
        np.add.reduceat(list_lengths(users["neighbor_id"]), user_starts)
    )
    similarities = flatten_lists(users["similarity"])
    vote_segments = Segments(np.append(list_lengths(ballots["items"]), 0))
    user_list_idx, neighbor_list_idx = np.split(
        hash_lookup(
            ballots["voter"].to_numpy(),
            np.append(user_ids, flatten_lists(users["neighbor_id"])),
        ),
        [len(user_ids)],
    )
    (items, item_codes), votes = factorize(
        flatten_lists(ballots["items"])
    ), flatten_lists(ballots["votes"])
    max_gains = np.add.reduceat(
        similarities * (neighbor_list_idx < 0), neighbors.starts
    )
    for chunk in chunk_by_cost(
        np.add.reduceat(vote_segments.sizes[neighbor_list_idx], neighbors.starts)
        + vote_segments.sizes[user_list_idx]
    ):
        row, neighbor_idx = neighbors.members(chunk)
        parents, vote_idx = vote_segments.members(neighbor_list_idx[neighbor_idx])
        pair_keys = row[parents] * len(items) + item_codes[vote_idx]
        order, starts = argsort_groups(pair_keys)
        scores = np.add.reduceat(
            (similarities[neighbor_idx][parents] * votes[vote_idx])[order], starts
        )
        pair_keys = pair_keys[order[starts]]
        counts = np.diff(starts, append=len(order))
        rated_row, rated_idx = vote_segments.members(user_list_idx[chunk])
        rated_idx = find(pair_keys, rated_row * len(items) + item_codes[rated_idx])
        candidates, (row, column) = np.delete(
            np.arange(len(pair_keys)), rated_idx[rated_idx >= 0]
        ), np.divmod(pair_keys, len(items))
        if n is not None:
            order, positions = rank_within_rows(
                row[candidates],
                scores[candidates],
                n,
                max_boost,
                max_gains[chunk][row[candidates]],
            )
            candidates = candidates[order]
            keep_mask = positions < n
            can_increase = (max_gains[chunk] > 0) | (max_boost > 1)
            if can_increase.any():
                thresholds = np.full(len(chunk), np.inf)
                nth_idx = candidates[
                    (positions == n - 1) & can_increase[row[candidates]]
                ]
                thresholds[row[nth_idx]] = np.rint(scores[nth_idx] * RANK_KEY_SCALE) - 1
                upper_bounds = (
                    scores[candidates] + max_gains[chunk][row[candidates]]
                ) * max_boost
                keep_mask |= (
                    np.rint(upper_bounds * RANK_KEY_SCALE)
                    >= thresholds[row[candidates]]
                )
            candidates = candidates[keep_mask]
        yield {
            "user_id": user_ids[chunk][row[candidates]],
            "item_id": items[column[candidates]],
            "n_neighbors": counts[candidates],
            "score": scores[candidates],
        }


def best_of_histories(n: int, users: pa.Table, lists: pa.Table) -> Iterator[dict]:
    """Yield each user's top ``n`` items by total similarity to their ``history``, excluding ``seen`` items."""
    users = merged(users, ["user_id"])
    user_ids = users["user_id"].to_numpy()
    histories = Segments(list_lengths(users["history"]))
    seen = Segments(list_lengths(users["seen"]))
    list_idx = hash_lookup(lists["item_id"].to_numpy(), flatten_lists(users["history"]))
    similarities = flatten_lists(lists["similarity"])
    (items, item_codes), neighbors = factorize(
        flatten_lists(lists["neighbor_id"])
    ), Segments(np.append(list_lengths(lists["neighbor_id"]), 0))
    seen_codes = hash_lookup(items, flatten_lists(users["seen"]))
    stride = len(items) + 1
    costs = np.bincount(
        np.arange(len(user_ids)).repeat(histories.sizes),
        neighbors.sizes[list_idx],
        len(user_ids),
    )
    for chunk in chunk_by_cost(costs.astype(np.int64) + seen.sizes):
        (row, history_idx), (seen_row, seen_idx) = histories.members(
            chunk
        ), seen.members(chunk)
        parents, neighbor_idx = neighbors.members(list_idx[history_idx])
        pair_keys = row[parents] * stride + item_codes[neighbor_idx]
        order, starts = argsort_groups(pair_keys)
        pair_keys = pair_keys[order[starts]]
        scores = np.add.reduceat(similarities[neighbor_idx[order]], starts)
        rated_idx = find(pair_keys, seen_row * stride + seen_codes[seen_idx])
        candidates, (row, column) = np.delete(
            np.arange(len(pair_keys)), rated_idx[rated_idx >= 0]
        ), np.divmod(pair_keys, stride)
        order, positions = rank_within_rows(row[candidates], scores[candidates], n)
        candidates = candidates[order[positions < n]]
        ranks = positions[positions < n] + 1
        yield {
            "user_id": user_ids[chunk][row[candidates]],
            "rank": ranks,
            "item_id": items[column[candidates]],
            "score": scores[candidates],
        }


def compute_feature_overlap(
    candidates: pa.Table, feature_sets: pa.Table
) -> Iterator[dict]:
    """Add ``feature_match``: for each item in a row's ``item_id`` list, the fraction of its features the user has."""
    feature_sets = feature_sets.sort_by("is_user")
    ids = feature_sets["id"].to_numpy()
    n_items = len(feature_sets) - np.count_nonzero(feature_sets["is_user"].to_numpy())
    item_idx = hash_lookup(ids[:n_items], flatten_lists(candidates["item_id"]))
    user_idx = hash_lookup(ids[n_items:], candidates["user_id"].to_numpy())
    user_idx = np.where(user_idx < 0, -1, user_idx + n_items)
    item_segments = Segments(list_lengths(candidates["item_id"]))
    feature_segments = Segments(np.append(list_lengths(feature_sets["features"]), 0))
    features, feature_codes = factorize(flatten_lists(feature_sets["features"]))
    for chunk in chunk_by_cost(
        np.add.reduceat(feature_segments.sizes[item_idx] + 1, item_segments.starts)
        + feature_segments.sizes[user_idx]
    ):
        row, candidate_idx = item_segments.members(chunk)
        parents, item_feature_idx = feature_segments.members(item_idx[candidate_idx])
        user_row, user_feature_idx = feature_segments.members(user_idx[chunk])
        match_idx = hash_lookup(
            user_row * len(features) + feature_codes[user_feature_idx],
            row[parents] * len(features) + feature_codes[item_feature_idx],
        )
        match_ratios = np.bincount(
            parents[match_idx >= 0], minlength=len(row)
        ) / feature_segments.sizes[item_idx[candidate_idx]].clip(min=1)
        batch = candidates.slice(chunk[0], len(chunk))
        input_columns = {
            name: batch[name].combine_chunks() for name in batch.column_names
        }
        yield input_columns | {
            "feature_match": to_list_array(item_segments.sizes[chunk], match_ratios)
        }


def collect_neighbor_ratings(users: pa.Table, lists: pa.Table) -> Iterator[dict]:
    """Look up the neighbors' ratings (``marks``) of each user's listed items; a user may span several input rows.

    Each list contains either a user's items or an item's raters, and each rating appears in only one list.
    """
    users, lists = users.sort_by("user_id"), lists.sort_by("is_user")
    user_ids, user_starts = np.unique(users["user_id"].to_numpy(), return_index=True)
    keys = lists["id"].to_numpy()
    is_user = lists["is_user"].to_numpy()
    postings = list_lengths(lists["others"])
    n_items = np.count_nonzero(~is_user)
    ratings = flatten_lists(lists["marks"])
    similarities = flatten_lists(users["similarity"])
    postings = Segments(np.append(postings, 0))
    posting_ids = flatten_lists(lists["others"])
    segments = {
        name: Segments(np.add.reduceat(list_lengths(users[name]), user_starts))
        for name in ("item_id", "neighbor_id")
    }
    flat_ids = {name: flatten_lists(users[name]) for name in segments}
    join_directions = ("item_id", "neighbor_id", 0, n_items), (
        "neighbor_id",
        "item_id",
        n_items,
        None,
    )
    for lookup_col, match_col, start, end in join_directions:
        list_idx = hash_lookup(keys[start:end], flat_ids[lookup_col])
        list_idx = np.where(list_idx < 0, -1, list_idx + start)
        uniques, target_codes = factorize(flat_ids[match_col])
        posting_codes = hash_lookup(uniques, posting_ids)
        stride = len(uniques) + 1
        costs = np.bincount(
            np.arange(len(user_ids)).repeat(segments[lookup_col].sizes),
            postings.sizes[list_idx] + 1,
            len(user_ids),
        )
        for chunk in chunk_by_cost(costs.astype(np.int64) + segments[match_col].sizes):
            (row, request_idx), (target_row, target_idx) = segments[lookup_col].members(
                chunk
            ), segments[match_col].members(chunk)
            parents, posting_idx = postings.members(list_idx[request_idx])
            match_idx = hash_lookup(
                target_row * stride + target_codes[target_idx],
                row[parents] * stride + posting_codes[posting_idx],
            )
            parents = parents[match_idx >= 0]
            posting_idx = posting_idx[match_idx >= 0]
            matches = {
                lookup_col: request_idx[parents],
                match_col: target_idx[match_idx[match_idx >= 0]],
            }
            yield {name: flat_ids[name][matches[name]] for name in matches} | {
                "user_id": user_ids[chunk][row[parents]],
                "similarity": similarities[matches["neighbor_id"]],
                "mark": ratings[posting_idx],
            }
