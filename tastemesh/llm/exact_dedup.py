"""Exact deduplication using Golomb-coded fingerprints.

Each partition sorts short fingerprints of its texts and sends one compressed message to the owner of
each fingerprint range, about three bytes per document. The owner responds with a bitmap of the
fingerprints it received more than once. Only the flagged rows, the duplicate candidates, have their
texts shuffled and compared byte by byte.

Texts are duplicates if they are identical after collapsing each run of whitespace to a single space.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm import golomb
from tastemesh.llm.batches import sizes_to_offsets, group_into_lists, map_chunks
from tastemesh.llm.rows import pack, normalize_whitespace, unpack
from tastemesh.llm.sieve import BloomFilterSet
from tastemesh.operators.relational import join_skewed, summarize, top_row
from tastemesh.sources.scratch import materialize, materialize_result

HASH_BITS = 60
ROWS_PER_FLUSH = 2_000_000
MESSAGE_SCHEMA = "owner BIGINT, code BINARY, tags ARRAY<BIGINT>, slots ARRAY<INT>"


def _build_messages(span: int, rows: pa.Table) -> pa.RecordBatch:
    """Build one message per owner, where each owner covers a range of ``span`` fingerprints.

    Only ``code``, the encoded distinct fingerprints, is sent to the owner. The sender keeps
    the rows' ``tags`` and ``slots``, the index of each row's fingerprint in ``code``.
    """
    rows = rows.sort_by("fingerprint")
    fingerprints, slots = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    owners, owner_starts, message_ids = np.unique(
        fingerprints // span, return_index=True, return_inverse=True
    )
    message_ids = message_ids[slots]
    return pa.record_batch(
        {
            "owner": owners,
            "code": [
                golomb.encode(part)
                for part in np.split(fingerprints % span, owner_starts[1:])
            ],
            "tags": group_into_lists(
                message_ids, len(owners), rows["tag"].combine_chunks()
            ),
            "slots": group_into_lists(
                message_ids,
                len(owners),
                pa.array(slots - owner_starts[message_ids], pa.int32()),
            ),
        }
    )


def _emit_messages(span: int, batches):
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_FLUSH:
            yield _build_messages(span, pa.Table.from_batches(buffer))
            buffer = []
    if any(map(len, buffer)):
        yield _build_messages(span, pa.Table.from_batches(buffer))


def _flag_shared_fingerprints(inbox: pa.Table) -> pa.Table:
    """Return a bitmap for each of an owner's messages, flagging fingerprints that also occur in another message."""
    fingerprints = [golomb.decode(encoded) for encoded in inbox["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    flags = np.split(
        counts[inverse] > 1, sizes_to_offsets(list(map(len, fingerprints)))[1:-1]
    )
    return pa.table(
        {
            "message": inbox["message"],
            "bitmap": [np.packbits(part).tobytes() for part in flags],
        }
    )


def _extract_duplicate_tags(tags: pa.Array, slots: pa.Array, bitmaps: pa.Array) -> dict:
    """Return the tags of rows whose fingerprint was flagged by the owner or is shared by rows of the same message."""
    candidate_tags = []
    for message_tags, message_slots, bitmap in zip(
        tags.to_numpy(False), slots.to_numpy(False), bitmaps.to_pylist()
    ):
        local_counts = np.bincount(message_slots)
        flags = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(local_counts))
        candidate_tags.append(message_tags[(local_counts + flags > 1)[message_slots]])
    return {"tag": np.concatenate(candidate_tags)}


def find_duplicate_candidates(digests: DataFrame, spare_bits: int) -> DataFrame:
    """Return the ``tag`` (``doc_id`` hash) of each row in materialized ``digests`` whose ``text_sha256`` may be duplicated.

    There are no false negatives, and the false positive rate is about one in ``2 ** spare_bits``. The number of
    owners grows with the square root of the row count, keeping each owner's input small while avoiding tiny messages.
    """
    n_rows = digests.count()
    n_owners = math.isqrt(n_rows) // 16 + 1
    span = max(1, min(n_rows << spare_bits, 1 << HASH_BITS) // n_owners)
    fingerprint_expr = f"bigint(conv(left(text_sha256, {HASH_BITS // 4}), 16, 10)) % {span * n_owners}L"
    fingerprints = digests.selectExpr(
        "xxhash64(doc_id) AS tag", f"{fingerprint_expr} AS fingerprint"
    )
    messages = fingerprints.mapInArrow(partial(_emit_messages, span), MESSAGE_SCHEMA)
    messages = materialize(
        messages.selectExpr("*", "monotonically_increasing_id() AS message")
    )
    by_owner = messages.select("owner", "message", "code").groupBy("owner")
    # Materialize the bitmaps so they are not built and consumed in one stage, which needs two Python workers per task.
    with_bitmaps = messages.join(
        materialize(
            by_owner.applyInArrow(
                _flag_shared_fingerprints, "message BIGINT, bitmap BINARY"
            )
        ),
        "message",
    )
    return map_chunks(
        with_bitmaps.select("tags", "slots", "bitmap"),
        _extract_duplicate_tags,
        "tag BIGINT",
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.selectExpr("doc_id", f"sha2({normalize_whitespace()}, 256) AS text_sha256")
    )


def find_duplicate_groups(docs: DataFrame, spare_bits: int = 12) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Exactly one row per duplicate group is marked ``kept``: the one with the smallest id, with ties broken
    arbitrarily. Null ids sort last. Null and empty texts are treated as equal. Other columns are ignored,
    and empty input returns no rows.
    """
    digests = _compute_digests(docs)
    tags = materialize_result(
        docs.sparkSession,
        lambda: find_duplicate_candidates(digests, spare_bits).distinct(),
    )
    bloom_filter = BloomFilterSet(tags, "tag")
    tag_matches = F.expr("tag = xxhash64(doc_id)")
    bloom_hits, unique_digests = bloom_filter.split(digests, "xxhash64(doc_id)")
    unique_digests = unique_digests.unionByName(
        bloom_hits.join(tags, tag_matches, "anti")
    )
    candidates = bloom_filter.passing(docs.select("doc_id", "text"), "xxhash64(doc_id)")
    sort_key = "named_struct('no_id', doc_id IS NULL, 'id', doc_id, 'serial', monotonically_increasing_id())"
    candidates = candidates.selectExpr(
        f"{sort_key} AS place", f"binary({normalize_whitespace()}) AS text"
    )
    candidates = materialize(candidates.selectExpr("*", "xxhash64(text) AS text_hash"))
    groups = summarize(
        candidates, ["text_hash", "text"], first="min(place)", group_size="count(*)"
    )
    groups = groups.selectExpr("*", "sha2(text, 256) AS text_sha256")
    verified = join_skewed(candidates, groups, ["text_hash", "text"]).selectExpr(
        "place.id AS doc_id",
        "first.id AS keep_id",
        "group_size",
        "place = first AS kept",
        "text_sha256",
    )
    singletons = unique_digests.selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    return verified.join(tags, tag_matches).drop("tag").unionByName(singletons)


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = 12) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` keeps, with all columns; identical rows are reduced to one."""
    tags = materialize_result(
        docs.sparkSession,
        lambda: find_duplicate_candidates(_compute_digests(docs), spare_bits),
    )
    candidates, unique_docs = BloomFilterSet(tags, "tag").split(
        pack(docs), "xxhash64(row.doc_id)"
    )
    candidates = candidates.selectExpr(
        "row", f"binary({normalize_whitespace('row.text')}) AS text"
    )
    deduplicated = top_row(
        candidates, "text", "row.doc_id NULLS LAST, xxhash64(row.text)"
    )
    return unpack(unique_docs.unionByName(deduplicated.select("row")))
