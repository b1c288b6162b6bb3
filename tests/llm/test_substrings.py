from __future__ import annotations

import random

import pytest

from tastemesh.llm.rows import doc_key
from tastemesh.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    documents,
    generate_words,
    make_dirty_documents,
    with_conflicting_columns,
    split_words,
)


def assert_matches_reference_scan(
    docs, window: int, anchor_words: int | None = None
) -> None:
    results = remove_duplicate_substrings(docs, window, anchor_words).selectExpr(
        f"{doc_key()} AS identity", "*"
    )
    results = results.orderBy("identity").collect()
    assert len(results) == docs.count()
    seen, removed_by_doc = set(), {}
    for row in results:
        words = split_words(row.text)
        if row.identity not in removed_by_doc:
            removed_by_doc[row.identity] = set()
            for start in range(len(words) - window + 1):
                if (ngram := tuple(words[start : start + window])) in seen:
                    removed_by_doc[row.identity].update(range(start, start + window))
                seen.add(ngram)
        removed_indices = removed_by_doc[row.identity]
        assert [i for span in row.repeats for i in range(*span)] == sorted(
            removed_indices
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert split_words(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    "alphabet, window, anchor_words", [("ab", 12, 3), ("abcd", 6, 6)]
)
def test_deduplicates_random_texts_with_small_alphabet(
    spark, alphabet, window, anchor_words
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randint(0, 60))))
        for n in rng.sample(range(999), 120)
    ]
    assert_matches_reference_scan(documents(spark, rows), window, anchor_words)


def test_handles_dirty_rows_and_edited_copies_of_common_passage(spark):
    rng = random.Random(5)
    rows = make_dirty_documents()
    passage = generate_words(rng, 90)
    for n in range(300):
        edited = [
            rng.choice("xy") if rng.random() < 0.04 else word
            for word in passage[rng.randint(0, 40) :]
        ]
        rows.append(
            (
                1000 + n,
                " ".join(
                    generate_words(rng, rng.randint(0, 9)) + edited * rng.randint(1, 2)
                ),
            )
        )
    assert_matches_reference_scan(with_conflicting_columns(documents(spark, rows)), 20)


def test_deduplicates_periodic_texts_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("tastemesh.llm.substrings.WORDS_AT_ONCE", 50)
    rows = [
        (1, "a " * 3000),
        (2, "b " + "a " * 500 + "c d e " * 700 + "f"),
        (3, "d e c " * 40),
    ]
    assert_matches_reference_scan(documents(spark, rows), 20)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, "Title\n\na\tb  c\nThe  end\n")])
    deduplicated = dict(
        remove_duplicate_substrings(docs, window=3)
        .select("doc_id", "kept_text")
        .collect()
    )
    assert deduplicated == {1: "a b c", 2: "Title\n\nThe  end\n"}
