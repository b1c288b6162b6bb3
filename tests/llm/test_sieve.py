from __future__ import annotations

import pytest

from tastemesh.llm import sieve
from tastemesh.llm.rows import doc_key
from tastemesh.llm.sieve import BloomFilterSet, join_doc_attributes, fetch_texts
from tests.llm.support import documents
from tests.support import assert_rows


@pytest.fixture
def small_filters(monkeypatch):
    monkeypatch.setattr(sieve, "MAX_PAGES", 8)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = BloomFilterSet(
        spark.range(0, 20_000, 10), "id"
    ).split(spark.range(20_000), "id")
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(0, 20_000, 10)) <= candidate_ids and len(candidate_ids) < 2_400
    assert unmatched_df.count() == 20_000 - len(candidate_ids)


def test_false_positive_rate_stays_low_beyond_single_filter_capacity(
    spark, small_filters, tmp_path
):
    spark.range(0, 20_000, 1, 40).write.parquet(str(tmp_path / "rows"))
    candidates_df, unmatched_df = BloomFilterSet(spark.range(0, 20_000, 5), "id").split(
        spark.read.parquet(str(tmp_path / "rows")), "id"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(0, 20_000, 5)) <= candidate_ids and len(candidate_ids) < 4_600
    assert unmatched_df.count() == 20_000 - len(candidate_ids)


@pytest.mark.parametrize("n_wanted", [0, 10, 900, 1_500])
def test_joins_are_correct_regardless_of_bloom_filter_load(
    spark, small_filters, n_wanted
):
    docs = documents(spark, [(n, f"text {n}") for n in range(2_000)])
    attributes_df = docs.filter(f"doc_id < {n_wanted}").selectExpr(
        f"{doc_key()} AS doc", "-doc_id AS fact"
    )
    joined_df = join_doc_attributes(docs, attributes_df).select("row.doc_id", "fact")
    assert_rows(joined_df, [(n, -n if n < n_wanted else None) for n in range(2_000)])
    texts_df = fetch_texts(docs, attributes_df).selectExpr("fact", "string(text)")
    assert_rows(texts_df, [(-n, f"text {n}") for n in range(n_wanted)])
