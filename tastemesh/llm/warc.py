"""Write pages as WARC archives and read archives back as one nested row per capture."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh.llm.batches import CHUNK_BYTES, limit_arrow_batch_size, map_chunks
from tastemesh.llm.rows import text_bytes
from tastemesh.llm.sieve import BloomFilterSet
from tastemesh.llm.warc_format import serialize_capture, parse_archive
from tastemesh.operators.graph import connected_components
from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.session import map_concurrently
from tastemesh.sources.folders import Folder
from tastemesh.sources.scratch import materialize

RECORD_SCHEMA = """record_id STRING, record_type STRING, date STRING, target_uri STRING, concurrent_to ARRAY<STRING>,
    refers_to STRING, stated_digest STRING, http_head STRING, fields MAP<STRING, ARRAY<STRING>>,
    payload BINARY, payload_bytes BIGINT, payload_digest STRING"""
RECORD_OVERHEAD_BYTES = 512
RECORD_START = b"WARC/1."
MAX_CONCURRENT_RENAMES = 32
CAPTURE_COLUMNS = ("record_id", "page_id", "url", "payload", "original")
IS_REQUEST_OR_METADATA = "record_type IN ('request', 'metadata')"
IS_RESPONSE_LIKE = "record_type IN ('response', 'revisit', 'resource')"


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id`` and replace a duplicate ``payload`` with a reference to its ``original``."""
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        f"{text_bytes('html')} AS payload",
    )
    hashes = pages.where(f"length(payload) >= {min_revisit_bytes}").selectExpr(
        "xxhash64(payload) AS payload_hash"
    )
    duplicate_hashes = materialize(
        summarize(hashes, "payload_hash", n="count(*)").where("n > 1")
    )
    candidates, unique_pages = BloomFilterSet(duplicate_hashes, "payload_hash").split(
        pages, "xxhash64(payload)"
    )
    candidates = materialize(
        candidates.selectExpr(
            "*", "uuid() AS record_id", "sha2(payload, 256) AS sha256"
        )
    )
    original_expr = "max(struct(page_id, url, record_id, length(payload) AS n_bytes, unhex(sha1(payload)) AS sha1))"
    is_revisit = (
        f"record_id != original.record_id AND original.n_bytes >= {min_revisit_bytes}"
    )
    candidates = join_skewed(
        candidates, summarize(candidates, "sha256", original=original_expr), "sha256"
    ).selectExpr(
        "record_id",
        "page_id",
        "url",
        f"if({is_revisit}, NULL, payload) AS payload",
        f"if({is_revisit}, original, NULL) AS original",
    )
    return candidates.unionByName(
        unique_pages.selectExpr("*", "uuid() AS record_id"), allowMissingColumns=True
    )


def _serialize(date: str, *columns: pa.Array) -> dict:
    captures = pa.RecordBatch.from_arrays(
        list(columns), list(CAPTURE_COLUMNS)
    ).to_pylist()
    return {
        "members": [
            serialize_capture(date, capture).removesuffix(b"\0") for capture in captures
        ]
    }


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    pages_per_file: int | None = None,
) -> None:
    """Write a request, a response or revisit, and a metadata record for each ``page_id, url, html`` row.

    ``path`` must not exist. The output ``*.warc.gz`` files are gzipped per record. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: one row with the largest id is written as the response
    and the rest, including duplicate rows, as revisits. Null html becomes an empty payload, a null id sorts
    first and is omitted from the metadata, and a null URL becomes ``about:blank``. Other columns are ignored.

    Each task writes one file, so file sizes follow Spark's byte-based partition sizing unless
    ``pages_per_file`` sets a lower limit.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = _plan_captures(pages, min_revisit_bytes).select(*CAPTURE_COLUMNS)
    gzip_members = map_chunks(captures, partial(_serialize, date), "members BINARY")
    # Spark's text writer commits per task on any file system, but appends a separator to every row.
    # A small gzip member always ends in a zero byte, so we strip it and let the separator restore it.
    writer = gzip_members.selectExpr("string(members)").write.option(
        "maxRecordsPerFile", pages_per_file or 0
    )
    writer.text(path, "none", "\0")
    _rename_to_warc(Folder(pages.sparkSession, path))


def _rename_to_warc(folder: Folder) -> None:
    """Change the extension of Spark's part files from ``.txt`` to ``.warc.gz``."""

    def rename_files(names: list[str]) -> None:
        for name in names:
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")

    part_files = [name for name in folder.names() if name.endswith(".txt")]
    batches = [
        part_files[i::MAX_CONCURRENT_RENAMES]
        for i in range(min(len(part_files), MAX_CONCURRENT_RENAMES))
    ]
    map_concurrently(folder.spark, rename_files, batches, MAX_CONCURRENT_RENAMES)


def _read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as ``path, piece`` byte chunks, keeping each file's chunks in order within one task.

    Spark's text reader decompresses ``*.gz`` files as a stream and never splits them across tasks, so they
    are read with ``RECORD_START`` as the delimiter. Other files are read whole: Spark would split them, and
    a task starting mid-file cannot distinguish a record header from a payload that looks like one.
    """
    is_gzipped = "endswith(_metadata.file_name, '.gz')"
    streamed_chunks = spark.read.text(path, lineSep=RECORD_START.decode()).where(
        is_gzipped
    )
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .where(f"NOT {is_gzipped}")
        .select("path", "content")
    )
    return streamed_chunks.selectExpr(
        "_metadata.file_path AS path", "binary(value) AS piece"
    ).union(whole_files)


def _parse_archive_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for path, file_rows in groupby(rows, itemgetter(0)):
        chunks = (
            RECORD_START + chunk if i else chunk
            for i, (_, chunk) in enumerate(file_rows)
        )
        yield from parse_archive(path, chunks)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` as one ``RECORD_SCHEMA`` row per record.

    ``*.gz`` files of any size are streamed a few records at a time. Other files are loaded into memory
    and must be under 2 GB. The payload of an HTTP record is its body; ``payload_bytes`` and
    ``payload_digest`` are computed from the bytes read.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in _parse_archive_chunks(batches):
            buffer.append(record)
            n_bytes += record["payload_bytes"] + RECORD_OVERHEAD_BYTES
            if n_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return limit_arrow_batch_size(_read_archive_chunks(spark, path)).mapInArrow(
        parse_partition, RECORD_SCHEMA
    )


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Return ``record_id, capture_id`` for every linked record that is not a response, revisit or resource.

    A record linked directly to response-like records takes the lowest of their ids. The rest are grouped into
    connected components, each taking the lowest adjacent capture id or, failing that, its own lowest record id.
    """
    edges = records.selectExpr("record_id AS own", "explode(concurrent_to) AS other")
    edges = edges.selectExpr("stack(2, own, other, other, own) AS (record_id, partner)")
    responses = records.where(IS_RESPONSE_LIKE).select("record_id")
    matched = join_skewed(
        edges, responses.withColumnRenamed("record_id", "partner"), "partner", "semi"
    )
    matched = materialize(summarize(matched, "record_id", capture_id="min(partner)"))
    unmatched = materialize(
        join_skewed(
            edges, responses.union(matched.select("record_id")), "record_id", "anti"
        )
    )
    if unmatched.isEmpty():
        return matched

    unmatched = materialize(
        join_skewed(
            unmatched,
            matched.withColumnRenamed("record_id", "partner"),
            "partner",
            "left",
        )
    )
    roots = connected_components(
        unmatched.where("capture_id IS NULL").selectExpr(
            "record_id AS a", "partner AS b"
        )
    )
    existing_ids = (
        records.where(IS_REQUEST_OR_METADATA)
        .selectExpr("record_id", "record_id AS own_id")
        .distinct()
    )
    nodes = summarize(unmatched, "record_id", touched="min(capture_id)").join(
        existing_ids, "record_id", "left"
    )
    nodes = nodes.join(
        roots.selectExpr("string(node) AS record_id", "string(root)"),
        "record_id",
        "left",
    )
    nodes = materialize(
        nodes.selectExpr("* EXCEPT (root)", "coalesce(root, record_id) AS root")
    )
    components = summarize(
        nodes, "root", capture_id="coalesce(min(touched), min(own_id))"
    )
    return matched.unionByName(
        join_skewed(nodes, components, "root").select("record_id", "capture_id")
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group each transaction's records into one ``capture_id, requests, response, metadata`` row of structs.

    Records are grouped by following ``concurrent_to`` links transitively, in either direction and across
    files. ``response`` is the response, revisit or resource record and supplies the capture id.
    ``requests`` and ``metadata`` are arrays sorted by record id. Each of those records belongs to exactly
    one capture, which has no response if none is reachable. Missing parts are null. The structs contain
    all columns of ``records``, so drop ``payload`` first if it is not needed.
    """
    records = materialize(records)
    auxiliary = records.where(IS_REQUEST_OR_METADATA).selectExpr(
        "record_id", "struct(*) AS record"
    )
    auxiliary = auxiliary.join(_assign_capture_ids(records), "record_id", "left")
    auxiliary = auxiliary.selectExpr(
        "coalesce(capture_id, record_id) AS capture_id", "record"
    )
    id_comparator = (
        "(a, b) -> int(a.record_id > b.record_id) - int(a.record_id < b.record_id)"
    )
    grouped = summarize(
        auxiliary,
        "capture_id",
        records=f"array_sort(collect_list(record), {id_comparator})",
    )
    responses = records.where(IS_RESPONSE_LIKE).selectExpr(
        "record_id AS capture_id", "struct(*) AS response"
    )
    return responses.join(grouped, "capture_id", "full").selectExpr(
        "capture_id",
        "filter(records, it -> it.record_type = 'request') AS requests",
        "response",
        "filter(records, it -> it.record_type = 'metadata') AS metadata",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` that each revisit refers to.

    The column is null for non-revisits and for revisits whose original is not in the input.
    """
    captures = materialize(captures)
    is_revisit = "response.record_type <=> 'revisit' AND response.refers_to IS NOT NULL"
    non_revisits = captures.where(f"NOT ({is_revisit})")
    originals = non_revisits.selectExpr(
        "capture_id AS original_id", "struct(response, metadata) AS original"
    )
    revisits = captures.where(is_revisit).selectExpr(
        "*", "response.refers_to AS original_id"
    )
    resolved = join_skewed(revisits, originals, "original_id", "left").drop(
        "original_id"
    )
    return resolved.unionByName(non_revisits, allowMissingColumns=True)
