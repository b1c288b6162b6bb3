from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from tastemesh.llm.queries import secret_spans
from tastemesh.llm.secret_scan import scan_secrets
from tests.llm.support import (
    DOCUMENTS,
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

# All credentials in this file are fake test values.
FROM_A_MANUAL = "q7Zp2Lm9Xc4Vb8Nk"
LEAKED = "h3Kd8Wq1Zr6Ty5Ux"
FORKED = "m5Rt8Yw2Qe7Ui4Op"
UNLABELLED_SECRET = "tm_9fQ2xLr7ZbK4vNc8WdHs1Ya"
FRAGMENTS = [
    *"token ToKen api_key APIKEY passwd paſſword secret = : ' \" AKIA ABCDEFGH0123 0123456789ab abc é😀 - .".split(),
    *" \n",
]


def reference_secret_spans(text: str) -> list[str]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(8)
    texts = {row[0]: row[1] for row in make_edge_case_documents()}
    texts |= {
        1000 + n: "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 400)))
        for n in range(400)
    }
    pq.write_table(table(DOCUMENTS, texts.items()), tmp_path / "documents.parquet")
    rows = secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("owned")
        ] == spans
    assert all(
        any(row[column] for row in rows)
        for column in ("n_assign", "n_access", "n_hex", "n_live")
    )


def test_assignment_span_starts_at_name_and_is_classified_by_value(spark, tmp_path):
    texts = {
        1: f"é😀 Token = '{'ab' * 12}'",
        2: "password: short",
        3: f"secret={LEAKED}",
    }
    pq.write_table(table(DOCUMENTS, texts.items()), tmp_path / "documents.parquet")
    expected = [(1, "assign:3:36,hex:12:36"), (2, ""), (3, "assign:0:23,owned:7:23")]
    assert_rows(secret_spans(spark, str(tmp_path)).select("doc_id", "spans"), expected)


def test_owner_count_distinguishes_example_keys_from_live_keys(spark):
    rows = [(n, f"api_key = '{FROM_A_MANUAL}'", None, f"owner{n}") for n in range(3)]
    rows += [(10 + n, f"password: {LEAKED}", None, "careless") for n in range(12)]
    rows += [
        rows[3],
        (30, f"secret={FORKED}", None, "a"),
        (None, f"secret={FORKED}", None, None),
    ]
    rows += [
        (40, "token=your_token_1", None, "a"),
        (41, f"see {UNLABELLED_SECRET} here", None, "a"),
        (42, None),
    ]
    findings = scan_secrets(
        with_conflicting_columns(documents(spark, rows))
    ).selectExpr("doc_id", "inline_outer(findings)")
    expected = [(n, "assign", 3, 3, "example") for n in range(3)]
    expected += [(doc_id, "assign", 12, 1, "live") for doc_id in (10, *range(10, 22))]
    expected += [
        (30, "assign", 2, 2, "shared"),
        (None, "assign", 2, 2, "shared"),
        (40, "assign", 1, 1, "placeholder"),
    ]
    expected += [(41, "opaque", 1, 1, "live"), (42, None, None, None, None)]
    assert_rows(
        findings.select("doc_id", "kind", "n_repositories", "n_owners", "verdict"),
        expected,
    )
