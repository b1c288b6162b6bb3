"""Utilities for running vectorized Arrow/NumPy kernels over text in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.llm.rows import pack, text_bytes, unpack

Kernel = Callable[..., Mapping[str, Any]]

CHUNK_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless a size is already configured.

    With Spark's default of 64 MiB, the text, results and their copies use several hundred MB per task.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def chunks(batch: pa.RecordBatch, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of about ``limit`` bytes or list elements; an oversized row gets its own slice.

    Unused memory is released afterwards, because Arrow's pool would otherwise hold it for the worker's lifetime.
    """
    row_sizes = np.ones(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (pa.binary(), pa.large_binary()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    offsets, start = sizes_to_offsets(row_sizes), 0
    while start < len(batch):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def _apply_kernel(
    kernel: Kernel, chunk: pa.RecordBatch, schema: pa.Schema
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(kernel(*chunk.columns), schema)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, limit: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each chunk's columns; it returns equal-length columns by name and may change the row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, limit):
                yield _apply_kernel(kernel, chunk, arrow_schema)

    return limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def with_kernel_result(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *input_exprs: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add a ``result`` struct by applying ``kernel`` to the SQL ``input_exprs``; it must return one row per input row."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(columns), list(input_exprs))
        chunk_results = [
            _apply_kernel(kernel, chunk, arrow_schema).to_struct_array()
            for chunk in chunks(batch, limit)
        ]
        return pa.chunked_array(chunk_results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    result = F.arrow_udf(process_batch, result_type).asNondeterministic()(
        *map(F.expr, input_exprs)
    )
    return limit_arrow_batch_size(df).withColumn("result", result)


def annotate(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    input_expr: str = text_bytes("row.text"),
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``input_expr``, a SQL expression over ``row`` (the text by default)."""
    annotated = with_kernel_result(pack(docs), kernel, schema, input_expr, limit=limit)
    return unpack(
        annotated,
        **{name: f"result.{name}" for name in StructType.fromDDL(schema).names},
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets; empty groups sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    nonempty_groups = np.flatnonzero(np.diff(offsets))
    sums[nonempty_groups] = np.add.reduceat(values, offsets[nonempty_groups])
    return sums


def group_into_lists(
    group_ids: np.ndarray, n_groups: int, values: pa.Array
) -> pa.ListArray:
    """Collect ``values`` into one list per group; ``group_ids`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch:
    """A batch of texts split on ASCII whitespace, with the words stored in flat arrays.

    ``bounds`` gives each text's range of words, and ``starts`` and ``ends`` each word's byte range in
    ``data``. ``ids`` index the ``distinct`` dictionary, so two words are equal if and only if their ids are.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.byte_bounds = flatten_bytes(texts)
        self.data = np.frombuffer(data.tobytes().lower(), np.uint8) if lower else data
        self._in_word = in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self.data[self._in_word], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def ids(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    @property
    def distinct(self) -> pa.Array:
        return self._encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_numpy(False)), np.uint64
        )[self.ids]

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        group_ids, positions = enumerate_groups(stops - starts)
        words = self.distinct.take(self.ids[starts[group_ids] + positions])
        return pc.binary_join(
            group_into_lists(group_ids, len(starts), words),
            pa.scalar(b" ", pa.large_binary()),
        )
