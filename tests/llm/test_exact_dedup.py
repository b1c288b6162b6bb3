from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import golomb, sieve
from tastemesh.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    find_duplicate_candidates,
)
from tests.llm.support import documents, make_dirty_documents, with_conflicting_columns
from tests.support import assert_rows


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**60), min_size=1))
def test_golomb_coding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    content_expr = "if(id < 400, id % 200, id)"
    digests = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS doc_id", f"sha2(string({content_expr}), 256) AS text_sha256"
    )
    candidates = find_duplicate_candidates(
        digests.repartition(4, "doc_id"), spare_bits=10
    )
    tags = spark.range(20_000).selectExpr("id", "xxhash64(id) AS tag")
    ids = {row.id for row in tags.join(candidates, "tag").collect()}
    assert set(range(400)) <= ids and len(ids) < 460


@pytest.mark.parametrize("spare_bits", [0, 12])
def test_duplicate_groups_match_reference_despite_fingerprint_collisions(
    spark, spare_bits
):
    rows = make_dirty_documents() + [
        (1000 + n, "hot" if n % 3 else f"text {n}") for n in range(900)
    ]
    assert_rows(
        find_duplicate_groups(
            with_conflicting_columns(documents(spark, rows)), spare_bits
        ),
        reference_duplicate_groups(rows),
    )


def test_deduplication_preserves_full_rows_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    rows = make_dirty_documents() + [
        (1000 + n, f"text {n % 1500}") for n in range(2500)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert_rows(
        [(row.doc_id,) for row in deduplicated],
        [group[:1] for group in reference_duplicate_groups(rows) if group[3]],
    )


def test_shuffles_few_non_candidate_texts_even_with_small_bloom_filter(
    spark, monkeypatch, tmp_path
):
    rows = [(n, f"text {n if n % 10 else n % 1000}") for n in range(10_000)]
    documents(spark, rows).repartition(30).write.parquet(str(tmp_path / "docs"))
    shuffled_counts = []
    original_passing = sieve.BloomFilterSet.passing

    def filter_and_count(*args):
        texts = original_passing(*args)
        shuffled_counts.append(texts.count())
        return texts

    monkeypatch.setattr(sieve, "MAX_PAGES", 3)
    monkeypatch.setattr(sieve.BloomFilterSet, "passing", filter_and_count)
    assert_rows(
        find_duplicate_groups(spark.read.parquet(str(tmp_path / "docs"))),
        reference_duplicate_groups(rows),
    )
    assert 1000 <= sum(shuffled_counts) < 1400
