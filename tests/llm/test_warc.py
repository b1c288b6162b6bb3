from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from collections import defaultdict
from operator import length_hint

import pyarrow.parquet as pq
import pytest

from tastemesh.llm import warc
from tastemesh.llm.queries import archived_pages
from tastemesh.llm.warc_format import parse_archive
from tests.llm.support import PAGES, table, with_conflicting_columns
from tests.support import assert_rows

# Synthetic pages. Some mimic WARC syntax or attempt header injection to test record framing.
ROWS = [
    (1, "https://a.example/x?y=1#z", "<p>same</p>"),
    (7, "https://b.example", "<p>same</p>"),
    (7, "https://b.example", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (
        2,
        "http://c.example/\r\nWARC-Type: fake",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00é😀",
    ),
    (3, "", None),
    (4, "no url at all", ""),
    (5, "https://d.example", "long " * 400_000),
    *((100 + n, f"https://e.example/{n}", "hot") for n in range(50)),
]


def record(record_type: str, record_id: str, *links: str, block: bytes = b"") -> bytes:
    lines = [f"WARC-Type: {record_type}", f"warc-record-id:\r\n <{record_id}>"]
    lines += [f"WARC-Concurrent-To: <{link}>" for link in links]
    return (
        "\r\n".join(
            ["WARC/1.0", *lines, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    pq.write_table(table(PAGES, ROWS), tmp_path / "pages.parquet")
    ids_by_payload = defaultdict(list)
    for page_id, _, html in sorted(ROWS, key=lambda row: -(row[0] or 0)):
        ids_by_payload[(html or "").encode()].append(page_id)
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (("revisit", ids[0]) if i else ("response", None))
        for payload, ids in ids_by_payload.items()
        for i, page_id in enumerate(ids)
    ]
    assert_rows(archived_pages(spark, str(tmp_path)), expected)


def test_pages_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    path = str(tmp_path / "archives")
    pages = with_conflicting_columns(spark.createDataFrame(table(PAGES, ROWS)))
    warc.write_archives(pages, path, min_revisit_bytes=4, pages_per_file=9)
    members = []
    for part in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = part.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(ROWS) and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )

    captures = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, path))
    )
    page_id_expr = "bigint(try_element_at(metadata[0].fields, 'page-id')[0])"
    restored = captures.selectExpr(
        page_id_expr, "string(coalesce(original.response, response).payload)"
    )
    assert_rows(restored, [(row[0], row[2] or "") for row in ROWS])
    assert captures.filter("original IS NOT NULL").count() == 3
    [request] = captures.filter(f"{page_id_expr} = 1").first().requests
    assert request.http_head == "GET /x?y=1 HTTP/1.1\r\nHost: a.example"


@pytest.mark.parametrize("pages_per_file, n_files", [(None, 2), (50, 84)])
def test_writes_one_archive_per_task_unless_pages_per_file_is_set(
    spark, tmp_path, pages_per_file, n_files
):
    pages = spark.range(0, 4200, 1, 2).selectExpr(
        "id AS page_id", "string(NULL) AS url", "string(id) AS html"
    )
    warc.write_archives(
        pages, str(tmp_path / "archives"), pages_per_file=pages_per_file
    )
    parts = list((tmp_path / "archives").glob("part-*"))
    assert all(part.name.endswith(".warc.gz") for part in parts)
    response_counts = [
        gzip.decompress(part.read_bytes()).count(b"WARC-Type: response")
        for part in parts
    ]
    assert list(filter(None, response_counts)) == [4200 // n_files] * n_files


def test_links_are_followed_in_both_directions_and_across_files(spark, tmp_path):
    first = (
        record("warcinfo", "info")
        + record("request", "q1")
        + record("metadata", "m2", "a2", "q2")
    )
    second = record("response", "a1", "q1", block=b"body") + record(
        "metadata", "m1", "q1"
    )
    third = (
        record("response", "a2")
        + record("request", "q2", "a2")
        + record("metadata", "m3", "a2")
    )
    (tmp_path / "1.warc").write_bytes(first + record("request", "lost", "nowhere"))
    (tmp_path / "2.warc.gz").write_bytes(
        gzip.compress(second + third + record("response", "alone"))
    )
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert_rows(
        captures.select(
            "capture_id", "requests.record_id", "response.payload", "metadata.record_id"
        ),
        [
            ("a1", ["q1"], b"body", ["m1"]),
            ("a2", ["q2"], b"", ["m2", "m3"]),
            ("alone", None, b"", None),
        ]
        + [("lost", ["lost"], None, [])],
    )


def test_each_record_belongs_to_one_capture_regardless_of_chain_length(spark, tmp_path):
    chain = [f"m{n:02}" for n in range(40)]
    records = [
        record("response", "a"),
        record("request", "q1", "a"),
        record("request", "q2", "a"),
    ]
    records += [
        record("metadata", record_id, previous_id)
        for previous_id, record_id in zip(["q1", *chain], chain)
    ]
    records += [
        record("response", "b", "q3"),
        record("request", "q3"),
        record("metadata", "between", "q3", "q2"),
    ]
    records += [
        record("request", "x", "gone"),
        record("metadata", "y", "gone"),
        record("metadata", "z", "z"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(records))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert_rows(
        captures.select("capture_id", "requests.record_id", "metadata.record_id"),
        [
            ("a", ["q1", "q2"], ["between", *chain]),
            ("b", ["q3"], []),
            ("x", ["x"], ["y"]),
            ("z", [], ["z"]),
        ],
    )


def test_streamed_archive_preserves_arbitrary_payload_bytes(spark, tmp_path):
    rng = random.Random(6)
    # Synthetic payloads containing invalid UTF-8, line endings, and full or partial WARC version lines.
    fragments = [
        b"\xff\x00\xc3",
        b"\xef\xbb\xbf",
        b"\r",
        b"\n",
        *(b"WARC/1.1\r\n"[:n] for n in range(1, 11)),
    ]
    blocks = {
        f"r{n}": b"".join(rng.choices(fragments, k=rng.randint(0, 3000)))
        for n in range(300)
    }
    members = [
        gzip.compress(record("resource", record_id, block=block))
        for record_id, block in blocks.items()
    ]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(members[:200]))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(members[200:]))
    assert_rows(
        warc.read_records(spark, str(tmp_path)).select("record_id", "payload"),
        list(blocks.items()),
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_archive_is_parsed_incrementally(pack):
    rng = random.Random(7)
    archive = pack(
        b"".join(
            record("resource", f"r{n}", block=rng.randbytes(9000)) for n in range(200)
        )
    )
    chunks = iter(
        [
            b"",
            archive[:1],
            *(archive[start : start + 777] for start in range(1, len(archive), 777)),
        ]
    )
    records = parse_archive("cut.warc", chunks)
    first = next(records)
    assert length_hint(chunks) > len(archive) // 777 // 2
    assert [first, *records] == list(parse_archive("whole.warc", [archive]))


def test_read_fails_on_truncated_gzip_file(spark, tmp_path):
    members = [
        gzip.compress(record("response", record_id, block=b"0123456789"))
        for record_id in "ab"
    ]
    (tmp_path / "bad.warc.gz").write_bytes(b"".join(members)[:-20])
    with pytest.raises(Exception, match="bad.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-8], lambda data: gzip.compress(data)[:-9], bytes.swapcase],
)
def test_rejects_corrupted_archive(damage):
    with pytest.raises(ValueError, match="bad.warc is not a whole WARC file"):
        list(
            parse_archive(
                "bad.warc", [damage(record("response", "a", block=b"0123456789"))]
            )
        )
