"""Compact serialization of tables with numeric and numeric list columns, for transfer between tasks.

Row formats use eight bytes per number plus overhead per list. This format stores only a length per list
and compresses each byte plane of a column separately, omitting constant planes. Wide values that
repeat, such as weights and popular keys, are dictionary-encoded. Ascending runs, such as sorted
lists of ids, are delta-encoded.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tastemesh.functions.packed import to_list_array, factorize

EncodedColumn = pa.Array | list | dict | tuple

REPEAT_SAMPLE_SIZE = 256


def serialize_table(table: pa.Table) -> bytes:
    """Serialize ``table`` to bytes losslessly."""
    return pickle.dumps(
        {
            name: _encode_column(table[name].combine_chunks())
            for name in table.column_names
        }
    )


def deserialize_table(payload: bytes) -> pa.Table:
    """Deserialize a table. The payload is unpickled, so it must come from a task of the same job."""
    return pa.table(
        {name: _decode_column(column) for name, column in pickle.loads(payload).items()}
    )


def deserialize_and_concat(payloads: Iterable[pa.BinaryScalar]) -> pa.Table:
    return pa.concat_tables(
        deserialize_table(payload.as_py()) for payload in payloads
    ).combine_chunks()


def _encode_column(column: pa.Array) -> EncodedColumn:
    dtype = column.type
    is_populated = len(column) and not column.null_count
    if pa.types.is_list(dtype):
        null_mask = column.is_null() if column.null_count else None
        return [
            _encode_column(column.value_lengths().fill_null(0)),
            _encode_column(column.flatten()),
            null_mask,
        ]
    if not (
        is_populated and (pa.types.is_integer(dtype) or pa.types.is_floating(dtype))
    ):
        return pa.concat_arrays([column])
    values = column.to_numpy()
    bits = values.view(f"<i{values.itemsize}")
    is_run_start = np.append(True, bits[1:] < bits[:-1])
    use_delta = bool(
        np.count_nonzero(is_run_start)
        < min(len(bits) // 4, np.count_nonzero(bits[1:] > bits[:-1]) // 3)
    )
    residuals = (
        np.where(is_run_start, bits, np.diff(bits, prepend=bits[0]))
        if use_delta
        else bits ^ bits[0]
    )
    varying_bytes = (
        np.bitwise_or.reduce(residuals, keepdims=True)
        .view(np.uint8)
        .nonzero()[0]
        .tolist()
    )
    if not use_delta and len(varying_bytes) > 2 and _has_frequent_repeats(bits):
        uniques, codes = factorize(bits)
        if len(uniques) <= 256 ** (len(varying_bytes) - 1):
            return {
                "distinct": _encode_column(pa.array(uniques.view(values.dtype))),
                "places": _encode_column(pa.array(codes)),
            }
    byte_matrix = residuals.view(np.uint8).reshape(len(bits), -1)
    planes = {
        offset: pa.compress(byte_matrix[:, offset].copy(), "zstd", asbytes=True)
        for offset in varying_bytes
    }
    run_lengths = (
        _encode_column(pa.array(np.diff(is_run_start.nonzero()[0], append=len(bits))))
        if use_delta
        else None
    )
    return values.dtype.str, len(bits), int(bits[0]), run_lengths, planes


def _has_frequent_repeats(bits: np.ndarray) -> bool:
    """Return whether duplicates make up at least a quarter of an evenly spaced sample."""
    sample = np.sort(bits[:: max(1, len(bits) // REPEAT_SAMPLE_SIZE)])
    return len(sample) >= REPEAT_SAMPLE_SIZE and 4 * np.count_nonzero(
        sample[1:] == sample[:-1]
    ) >= len(sample)


def _decode_column(column: EncodedColumn) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    if isinstance(column, dict):
        return _decode_column(column["distinct"]).take(_decode_column(column["places"]))
    if isinstance(column, list):
        sizes, elements, null_mask = column
        lists = to_list_array(
            _decode_column(sizes).to_numpy(), _decode_column(elements)
        )
        return (
            lists
            if null_mask is None
            else pa.ListArray.from_arrays(lists.offsets, lists.values, mask=null_mask)
        )
    dtype, n, first_value, run_lengths, planes = column
    residuals = np.zeros(n, f"<i{np.dtype(dtype).itemsize}")
    byte_matrix = residuals.view(np.uint8).reshape(n, -1)
    for offset, plane in planes.items():
        byte_matrix[:, offset] = np.frombuffer(
            pa.decompress(plane, n, "zstd"), np.uint8
        )
    if run_lengths is None:
        return pa.array((residuals ^ first_value).view(dtype))
    sizes = _decode_column(run_lengths).to_numpy()
    prefix_sums = residuals.cumsum(dtype=residuals.dtype)
    return pa.array(
        (
            prefix_sums
            - (prefix_sums - residuals)[sizes.cumsum() - sizes].repeat(sizes)
        ).view(dtype)
    )
