"""Block-partitioned joins between rows and the lists they request, without exploding the lists.

Requester rows (``askers``) are hash-partitioned into *blocks*, whose number scales with the workload. A list
is sent once to each block that needs it, however many rows there request it, and processed by a vectorized
kernel. Requests and lists are co-located by key hash in *shards* (the ``home`` column). Both are shuffled as
serialized payloads (the ``parcel`` column), so Spark never sorts one row per request.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.functions.packed import (
    to_list_array,
    argsort_groups,
    merged,
    stable_argsort,
)
from tastemesh.functions.parcels import (
    serialize_table,
    deserialize_table,
    deserialize_and_concat,
)
from tastemesh.functions.vectors import vector
from tastemesh.operators.relational import repartition_by_keys, top_k
from tastemesh.session import get_parallelism

BlockKernel = Callable[[pa.Table, pa.Table], Iterator[dict]]

MEMBERS_PER_BLOCK = 2_000_000
BLOCKS_PER_TASK = 2
BLOCKS_PER_HOME = 16
NUMBERS_TRIED_PER_BLOCK = 16
BYTES_AT_ONCE = 2**25
PARCEL_SCHEMA = "block INT, parcel BINARY"


def pack_runs(rows: DataFrame, key: str) -> DataFrame:
    """Collapse consecutive rows with the same ``key`` into one row of arrays.

    There is no shuffle, so a key may appear in several output rows.
    """
    columns = [name for name in rows.columns if name != key]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(starts, append=len(keys))
            yield pa.record_batch(
                {
                    key: keys[starts],
                    **{name: to_list_array(sizes, batch[name]) for name in columns},
                }
            )

    dtypes = dict(rows.dtypes)
    return rows.mapInArrow(
        pack,
        ", ".join(
            [f"{key} {dtypes[key]}", *(f"{c} ARRAY<{dtypes[c]}>" for c in columns)]
        ),
    )


def pack_sorted_runs(rows: DataFrame, key: str) -> DataFrame:
    """Apply ``pack_runs`` and sort each row's arrays by the first array, so that it can be delta-encoded."""
    columns = [name for name in rows.columns if name != key]
    runs = pack_runs(rows, key).selectExpr(
        key, f"sort_array(arrays_zip({', '.join(columns)})) AS run"
    )
    return runs.selectExpr(key, *(f"run.{name} AS {name}" for name in columns))


@dataclass(frozen=True)
class _PartitionedRequests:
    """Requester rows (``askers``) serialized by block, and their ``requests`` for ``keys`` serialized by shard."""

    askers: DataFrame
    requests: DataFrame
    keys: list[str]
    n_homes: int


class CachedRequesters(AbstractContextManager):
    """Cache of materialized requesters that look up the same keys in every iteration while the lists change.

    Requesters are partitioned once and stay cached, co-located with their incoming lists, until the context exits.
    Each extra block needs its own copies of the lists, so there is one block per core, or a multiple of that if
    the blocks would be too large.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._held: dict[tuple[str, str], _PartitionedRequests] = {}

    def __exit__(self, *_) -> None:
        for partitioned in self._held.values():
            partitioned.askers.unpersist()
            partitioned.requests.unpersist()

    def dealt(
        self, by: str, wanted: str, dtypes: dict[str, str], n_members: int
    ) -> _PartitionedRequests:
        if (by, wanted) not in self._held:
            spark = self._rows.sparkSession
            n_cores = spark.sparkContext.defaultParallelism
            n_blocks = n_cores * max(1, round(n_members / MEMBERS_PER_BLOCK / n_cores))
            block_expr = f"{vector(map(str, _balanced_block_ids(spark, n_blocks)))}[{_hash_range(by, n_blocks)}]"
            partitioned = _deal(self._rows, block_expr, wanted, dtypes, n_blocks)
            requests = (
                repartition_by_keys(partitioned.requests, "block")
                .groupBy("block")
                .applyInArrow(_deduplicate_requests, PARCEL_SCHEMA)
            )
            requesters = repartition_by_keys(partitioned.askers, "block")
            self._held[by, wanted] = replace(
                partitioned, askers=requesters.persist(), requests=requests.persist()
            )
            # Materialize the cache: Spark only relies on a cached table's partitioning once it is populated.
            requesters.count()
        return self._held[by, wanted]


def map_with_lists(
    askers: DataFrame | CachedRequesters,
    by: str,
    wanted: str,
    lists: DataFrame,
    n_members: int,
    kernel: BlockKernel,
    schema: str,
) -> DataFrame:
    """Run ``map_blocks`` over materialized requester rows (``askers``) and the ``lists`` they request.

    Requesters are hash-partitioned on the SQL expression ``by``. ``wanted`` is a SQL generator over a requester
    row whose output columns are the join key of ``lists``. ``n_members`` estimates the total list length across
    all requests. If all non-key columns of ``lists`` are arrays, a key may span several rows, which are merged
    before being passed to ``kernel``.
    """
    dtypes = dict(lists.dtypes)
    if isinstance(askers, CachedRequesters):
        partitioned = askers.dealt(by, wanted, dtypes, n_members)
    else:
        parallelism = get_parallelism(askers.sparkSession)
        n_blocks = max(BLOCKS_PER_TASK * parallelism, n_members // MEMBERS_PER_BLOCK)
        partitioned = _deal(askers, _hash_range(by, n_blocks), wanted, dtypes, n_blocks)
    keys = partitioned.keys
    n_shards = partitioned.n_homes

    def deserialize_and_apply(
        requesters: pa.Table, parcels: pa.Table
    ) -> Iterator[dict]:
        return kernel(
            deserialize_and_concat(requesters["parcel"]),
            merged(deserialize_and_concat(parcels["parcel"]), keys),
        )

    requests = partitioned.requests.selectExpr(
        "block AS home", "false AS is_list", "parcel"
    )
    list_payloads = _route_to_shards(lists, keys, n_shards, True).selectExpr(
        "block AS home", "true AS is_list", "parcel"
    )
    shards = requests.union(list_payloads).repartitionById(n_shards, "home")
    responses = shards.sortWithinPartitions("home", "is_list").mapInArrow(
        partial(_serve_requests, keys), PARCEL_SCHEMA
    )
    if isinstance(askers, CachedRequesters):
        # The cached side of a union avoids a shuffle only if both sides are co-partitioned.
        responses = repartition_by_keys(responses, "block")
    return map_blocks(partitioned.askers, responses, deserialize_and_apply, schema)


def _hash_range(by: str, n: int) -> str:
    """Build a SQL expression that maps ``by`` to one of ``n`` hash ranges.

    Using ranges preserves locality for requesters that shared a block in an earlier step.
    """
    return f"int(shiftrightunsigned(xxhash64({by}), 32) * {n} div {2**32})"


def _balanced_block_ids(spark: SparkSession, n: int) -> list[int]:
    """Return ``n`` block IDs that ``repartition_by_keys`` distributes round-robin across tasks.

    With the first ``n`` integers, hash collisions would assign several blocks to some tasks.
    """
    candidates = spark.range(NUMBERS_TRIED_PER_BLOCK * n).selectExpr("int(id) AS block")
    ranked = top_k(
        candidates.selectExpr(
            "*", f"pmod(hash(block), {get_parallelism(spark)}) AS task"
        ),
        "task",
        "block",
        n,
    )
    return [row.block for row in ranked.orderBy("rank", "task").take(n)]


def _deal(
    askers: DataFrame, block: str, wanted: str, dtypes: dict[str, str], n_blocks: int
) -> _PartitionedRequests:
    n_shards = max(get_parallelism(askers.sparkSession), n_blocks // BLOCKS_PER_HOME)
    askers = askers.selectExpr("*", f"{block} AS block")
    requests = askers.selectExpr("block", wanted)
    keys = requests.columns[1:]
    requests = requests.selectExpr(
        "block", *(f"CAST({key} AS {dtypes[key]}) AS {key}" for key in keys)
    )
    requests = _route_to_shards(requests, keys, n_shards, False)
    return _PartitionedRequests(
        askers.mapInArrow(_serialize_by_block, PARCEL_SCHEMA), requests, keys, n_shards
    )


def _route_to_shards(
    rows: DataFrame, keys: list[str], n_shards: int, is_list: bool
) -> DataFrame:
    rows = rows.dropna(subset=keys).selectExpr(
        "*", f"pmod(hash({', '.join(keys)}), {n_shards}) AS home"
    )
    return rows.mapInArrow(
        partial(_serialize_by_shard, keys[0], is_list), PARCEL_SCHEMA
    )


def _deduplicate_requests(parcels: pa.Table) -> pa.Table:
    """Merge a shard's requests into one payload, dropping duplicates sent by different tasks."""
    requests = deserialize_and_concat(parcels["parcel"])
    requests = requests.take(
        np.lexsort([column.to_numpy() for column in reversed(requests.columns)])
    )
    differs = np.any(
        [np.diff(column.to_numpy()) != 0 for column in requests.columns], axis=0
    )
    return pa.table(
        {
            "block": parcels["block"][:1],
            "parcel": [serialize_table(requests.filter(np.append(True, differs)))],
        }
    )


def _rebatch_by_size(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate the input into tables of roughly ``BYTES_AT_ONCE`` bytes."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= BYTES_AT_ONCE:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort on the low 36 bits, so that keys mostly ascend and can be delta-encoded."""
    return stable_argsort(keys.astype(np.int64) & (2**36 - 1))


def _serialize_by_destination(
    table: pa.Table, rows: np.ndarray, destinations: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize the selected ``rows`` into one payload per destination, preserving their order."""
    order, starts = argsort_groups(destinations.astype(np.int64))
    for destination, indices in zip(
        destinations[order[starts]], np.split(rows[order], starts[1:])
    ):
        yield pa.record_batch(
            {
                "block": np.int32([destination]),
                "parcel": [serialize_table(table.take(indices))],
            }
        )


def _serialize_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _rebatch_by_size(pa.Table.from_batches([batch]) for batch in batches):
        yield from _serialize_by_destination(
            chunk.drop_columns("block"),
            np.arange(len(chunk)),
            chunk["block"].to_numpy(),
        )


def _serialize_by_shard(
    key: str, is_list: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize lists or requests by shard (``home``), deduplicating a block's repeated requests."""
    for chunk in _rebatch_by_size(pa.Table.from_batches([batch]) for batch in batches):
        indices = (
            np.arange(len(chunk))
            if is_list
            else stable_argsort(chunk["block"].to_numpy().astype(np.int64))
        )
        indices = indices[_argsort_keys(chunk[key].to_numpy()[indices])]
        if not is_list:
            differs = np.any(
                [np.diff(column.to_numpy()[indices]) != 0 for column in chunk.columns],
                axis=0,
            )
            indices = indices[np.append(True, differs)]
        yield from _serialize_by_destination(
            chunk.drop_columns("home"), indices, chunk["home"].to_numpy()[indices]
        )


def _serve_requests(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lists requested by each block.

    A shard's requests must come first in the input. They are buffered and its lists are streamed against them.
    """
    records = (row for batch in batches for row in batch.to_pylist())
    for _, shard_records in groupby(records, lambda row: row["home"]):
        requests = None
        for is_list, group in groupby(shard_records, lambda row: row["is_list"]):
            tables = (deserialize_table(row["parcel"]) for row in group)
            if not is_list:
                requests = pa.concat_tables(tables)
            elif requests is not None:
                merge_by_key = partial(merged, keys=keys)
                for lists in map(
                    merge_by_key,
                    _rebatch_by_size(map(merge_by_key, _rebatch_by_size(tables))),
                ):
                    yield from _build_responses(
                        requests,
                        lists.take(_argsort_keys(lists[keys[0]].to_numpy())),
                        keys,
                    )


def _build_responses(
    requests: pa.Table, lists: pa.Table, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    list_index = lists.select(keys).append_column(
        "row", pa.array(np.arange(len(lists)))
    )
    matches = requests.join(list_index, keys, join_type="inner", use_threads=False)
    encoded_pairs = np.sort(
        matches["block"].to_numpy().astype(np.int64) * len(lists)
        + matches["row"].to_numpy()
    )
    blocks, indices = np.divmod(
        encoded_pairs[np.diff(encoded_pairs, prepend=-1) > 0], len(lists)
    )
    return _serialize_by_destination(lists, indices, blocks)


def map_blocks(
    left: DataFrame, right: DataFrame, kernel: BlockKernel, schema: str
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``block`` and apply ``kernel`` to each block present on both sides.

    ``kernel`` receives both sides' rows and yields dicts that map column names to arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [[], []]
        for batch in batches:
            for side_batches, name in zip(sides, ("left_row", "right_row")):
                if batch[name].null_count < len(batch):
                    side_batches.append(
                        pa.RecordBatch.from_struct_array(batch[name].drop_null())
                    )
        if all(sides):
            sides = [
                pa.Table.from_batches(side_batches).combine_chunks()
                for side_batches in sides
            ]
            for result in kernel(*sides):
                yield pa.record_batch(
                    {name: result[name] for name in arrow_schema.names}
                ).cast(arrow_schema)

    left = left.selectExpr("block", "struct(* EXCEPT (block)) AS left_row")
    unioned = left.unionByName(
        right.selectExpr("block", "struct(* EXCEPT (block)) AS right_row"), True
    )
    return (
        repartition_by_keys(unioned, "block")
        .groupBy("block")
        .applyInArrow(apply_kernel, schema)
    )
