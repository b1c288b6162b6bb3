from __future__ import annotations

import random
from collections import Counter
from string import ascii_lowercase

import pytest

from tastemesh.llm.language_filter import filter_known_languages
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

CYRILLIC = "".join(map(chr, range(0x430, 0x450)))


@pytest.mark.parametrize("sample_bytes", [40_000, 10**9])
def test_drops_labelled_and_duplicated_noise_but_keeps_clean_and_rare_texts(
    spark, sample_bytes
):
    rng = random.Random(11)
    clean = [
        (generate_text(rng, rng.choice([3, 40, 300]), lang), lang)
        for lang in [*SYLLABLES] * 120
    ]
    clean += [
        (generate_text(rng, 80, "fr"), None),
        (generate_text(rng, 80, "de"), "en"),
        *clean[:5],
    ]
    rare = [("Ελάχιστα κείμενα είναι γραμμένα σε αυτή τη γλώσσα.", "el")]
    rare += [
        ("".join(rng.choices("山川の水は空と花です。", k=200)), "ja") for _ in range(3)
    ]
    # Synthetic noise: random letters, either labelled as a real language or left unlabelled.
    noise = [
        ("".join(rng.choices(f"{letters}    ", k=600)), lang)
        for letters in (ascii_lowercase, CYRILLIC)
        for lang in [*SYLLABLES, None] * 5
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [(n, *row) for n, row in enumerate(clean + rare + noise + noise[::4])],
        )
    )
    filtered_docs = filter_known_languages(docs, sample_bytes=sample_bytes)
    assert filtered_docs.dtypes == docs.dtypes
    assert Counter((row.text, row.lang) for row in filtered_docs.collect()) == Counter(
        clean + rare
    )


def test_drops_only_texts_without_letters_when_corpus_is_unlabelled(spark):
    docs = documents(
        spark,
        [(1, "Some words"), (None, "Some words"), (2, None), (3, ""), (4, "12 -")],
    )
    assert Counter(row.doc_id for row in filter_known_languages(docs).collect()) == {
        1: 1,
        None: 1,
    }
