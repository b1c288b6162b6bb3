"""Connected components of a bounded edge list, computed within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of each ``(a, b)`` edge in place, labeling each node with its component's lowest node."""
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def min_priority_nodes(edges: pa.Table) -> pa.RecordBatch:
    """Map each ``node`` to the node with the lowest priority value in its component (``choice``).

    ``edges`` has endpoints ``a`` and ``b`` with priorities ``lot_a`` and ``lot_b``.
    """
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    node_codes = endpoints.indices.to_numpy()
    priorities = np.zeros(len(endpoints.dictionary), np.int64)
    priorities[node_codes] = np.concatenate(
        [edges[name].to_numpy() for name in ("lot_a", "lot_b")]
    )
    priority_order = np.argsort(priorities)
    labels = np.arange(len(priorities))
    union_components(labels, *np.split(np.argsort(priority_order)[node_codes], 2))
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "choice": nodes.take(labels)})


def contract(
    links_at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``min_priority_nodes`` whenever at least ``links_at_once`` edges are buffered, then to the remainder."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= links_at_once:
            yield min_priority_nodes(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield min_priority_nodes(pa.Table.from_batches(buffer))
