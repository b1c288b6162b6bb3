"""Detect credentials and use ownership counts to distinguish live ones from copied examples.

A key copied from documentation appears under many owners. A leaked key appears under a single owner,
possibly in many repositories. Candidates are counted by hash, so secret values never leave the scanning task.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.batches import with_kernel_result
from tastemesh.llm.rows import text_bytes
from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.sources.scratch import materialize

ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
# Maps each candidate kind to a pattern that captures the value, and the value's minimum length.
DETECTORS = {
    "assign": (ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "opaque": (r"([A-Za-z0-9+_-]{20,})", 20),
}
# Matches every text that contains a candidate, with few false positives.
PREFILTER_PATTERN = (
    ASSIGNMENT_PATTERN
    + r"|AKIA|[0-9a-f]{24}|[0-9][A-Za-z0-9+_-]{9}|[A-Za-z0-9+_-]{9}[0-9]"
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|12345"
)
MIN_ENTROPY_BITS = 30

CANDIDATES_SCHEMA = """found ARRAY<STRUCT<
    start: INT, end: INT, match_start: INT, kind: STRING, value_sha256: STRING, looks_live: BOOLEAN>>"""


def looks_live(value: str) -> bool:
    """Check whether a value looks like a generated credential: letters and digits, high entropy, no placeholder."""
    entropy = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    has_letters_and_digits = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return (
        has_letters_and_digits
        and entropy >= MIN_ENTROPY_BITS
        and not re.search(PLACEHOLDER_PATTERN, value)
    )


def _find_candidates(text: str) -> list[tuple]:
    candidates = []
    for kind, (pattern, min_length) in DETECTORS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[1]
            if len(value) >= min_length and (kind != "opaque" or looks_live(value)):
                digest = hashlib.sha256(value.encode()).hexdigest()
                candidates.append(
                    (*match.span(1), match.start(), kind, digest, looks_live(value))
                )
    return sorted(candidates, key=lambda candidate: candidate[0])


def _scan(texts: pa.Array) -> dict:
    candidates = [[]] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        candidates[row] = _find_candidates(texts[row].as_py().decode(errors="replace"))
    return {"found": candidates}


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return ``doc_id, findings`` for every row; ``owner`` and ``repository`` are SQL expressions over ``docs``.

    Each finding has the value's ``start`` and exclusive ``end`` in code points, its ``kind`` and
    ``value_sha256``, its corpus-wide ``n_repositories`` and ``n_owners`` counts, and a ``verdict``.
    The full pattern match begins at ``match_start``, which for an assignment points to the name
    before the value. Findings are sorted by start, then in ``DETECTORS`` order.

    - ``example``: at least ``example_owners`` owners, or multiple owners and at least ``example_repositories``
      repositories in total.
    - ``placeholder``: otherwise, if the value does not look generated.
    - ``live``: otherwise, if the value has a single owner.
    - ``shared``: everything else, such as a key in a fork.

    Null owners count as one owner, and an owner's null repositories count as one repository. Duplicate rows
    each get their findings without affecting the counts. Null or empty text has no findings; an empty table
    returns no rows.
    """
    holder = f"named_struct('owner', {owner}, 'repository', {repository}) AS holder"
    scanned = with_kernel_result(
        docs.selectExpr("doc_id", holder, "text"),
        _scan,
        CANDIDATES_SCHEMA,
        text_bytes(),
    )
    scanned = materialize(
        scanned.selectExpr(
            "doc_id", "holder", "result.*", "monotonically_increasing_id() AS serial"
        )
    )
    candidates = scanned.selectExpr(
        "doc_id", "serial", "holder", "posexplode(found) AS (place, candidate)"
    )
    candidates = candidates.select("doc_id", "serial", "holder", "place", "candidate.*")
    locations = candidates.select("value_sha256", "holder.*").distinct()
    repos_per_owner = summarize(locations, ["value_sha256", "owner"], n="count(*)")
    ownership = summarize(
        repos_per_owner, "value_sha256", n_repositories="sum(n)", n_owners="count(*)"
    )
    verdict = f"""CASE
        WHEN n_owners >= {example_owners} OR n_owners > 1 AND n_repositories >= {example_repositories} THEN 'example'
        WHEN NOT looks_live THEN 'placeholder'
        WHEN n_owners = 1 THEN 'live'
        ELSE 'shared' END"""
    finding = f"struct(start, end, kind, value_sha256, n_repositories, n_owners, {verdict} AS verdict, match_start)"
    classified = summarize(
        join_skewed(candidates, ownership, "value_sha256"),
        ["serial", "doc_id"],
        findings=f"sort_array(collect_list(struct(place, {finding} AS finding))).finding",
    ).drop("serial")
    empty_findings = (
        F.array().cast(classified.schema["findings"].dataType).alias("findings")
    )
    return classified.unionByName(
        scanned.filter("size(found) = 0").select("doc_id", empty_findings)
    )
