"""Corpus-wide frequency counts and selection of the most frequent items within a size budget."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.llm.batches import Kernel, chunks, limit_arrow_batch_size
from tastemesh.operators.relational import summarize

MAX_BUFFERED_COUNTS = 1_000_000
# Log-scale histogram bucket for a count. Each level spans about 9%, so there are at most 504 levels.
COUNT_LEVEL = "floor(8 * log2(n))"


def tally(
    df: DataFrame, kernel: Kernel, keys: str, count_type: str = "BIGINT"
) -> DataFrame:
    """Sum the per-chunk counts ``n`` returned by ``kernel``, grouped by the columns in the DDL schema ``keys``.

    Each task buffers about ``MAX_BUFFERED_COUNTS`` rows at a time and pre-aggregates them before the shuffle.
    """
    schema = StructType.fromDDL(f"{keys}, n {count_type}")
    arrow_schema = to_arrow_schema(schema)
    key_cols = schema.names[:-1]

    def merge_counts(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(partials, arrow_schema)
            .group_by(key_cols, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.select([*key_cols, "n_sum"])
            .rename_columns(arrow_schema.names)
            .to_batches()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in chunks(batch):
                buffer.append(
                    pa.RecordBatch.from_pydict(kernel(*chunk.columns), arrow_schema)
                )
                if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer)
                    buffer = []
        yield from merge_counts(buffer)
        buffer.clear()
        pa.default_memory_pool().release_unused()

    return summarize(
        limit_arrow_batch_size(df).mapInArrow(count_partition, schema),
        key_cols,
        n="sum(n)",
    )


def most_frequent(counts: DataFrame, limit: int, size: str = "1") -> DataFrame:
    """Return the rows of materialized ``counts`` with the highest ``n`` whose ``size`` (SQL) sums to at most ``limit``.

    The cutoff comes from a histogram of count levels, which avoids sorting the rows. Rows in the
    same level are kept or dropped together.
    """
    histogram = summarize(
        counts.selectExpr("*", f"{COUNT_LEVEL} AS level"), "level", size=f"sum({size})"
    )
    cumulative_size_expr = "sum(size) OVER (ORDER BY level DESC) AS reached"
    cutoff = summarize(
        histogram.selectExpr("*", cumulative_size_expr).where(f"reached <= {limit}"),
        cut="min(level)",
    )
    return counts.where(F.expr(COUNT_LEVEL) >= cutoff.scalar())
