from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.llm.language import LanguageIdentifier, iter_byte_ngrams
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    make_dirty_documents,
    with_conflicting_columns,
)


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, one byte at a time, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for offset, byte in enumerate(data):
            for start in range(max(0, offset - order), offset + 1):
                context_counts[data[start:offset]][byte] += 1
    bits, data = 0.0, text.encode()
    for offset, byte in enumerate(data):
        excluded = set()
        for start in range(max(0, offset - order), offset + 1):
            if counts := context_counts.get(data[start:offset]):
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, make_dirty_documents()))
    )


def test_code_lengths_match_reference_ppm(spark, model):
    rows = make_dirty_documents()
    predictions = model.identify(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(predictions) == len(rows)
    for prediction in predictions:
        if not any(map(str.isalpha, prediction.text or "")):
            assert (
                prediction.lang_pred,
                prediction.score,
                prediction.bits_per_byte,
            ) == ("und", 0.0, None)
        elif len(prediction.text) < 25_000:
            training = {
                lang: [row[1] for row in rows if row[2:3] == (lang,)]
                for lang in sorted(SYLLABLES)
            }
            bits = {
                lang: reference_code_length(texts, prediction.text, model.order)
                for lang, texts in training.items()
            }
            assert prediction.lang_pred == min(bits, key=bits.get)
            assert prediction.bits_per_byte * len(
                prediction.text.encode()
            ) == pytest.approx(min(bits.values()))
            assert 1 / 3 <= prediction.score <= 1


@pytest.mark.parametrize("slice_bytes", [1, 3, 7])
def test_ngrams_are_independent_of_slice_size(slice_bytes):
    texts = pa.array([b"abcdefghij", b"", b"k", b"lmnopq"])
    [(expected_ngrams, expected_bounds)] = iter_byte_ngrams(texts, 4)
    ngrams, bounds = zip(*iter_byte_ngrams(texts, 4, slice_bytes))
    assert np.array_equal(np.concatenate(ngrams), expected_ngrams) and np.array_equal(
        sum(bounds), expected_bounds
    )


def test_pruned_model_is_bounded_normalized_and_accurate(spark):
    pruned_model = LanguageIdentifier.fit(
        documents(spark, make_dirty_documents()), max_grams=600
    )
    assert 300 < sum(len(tree.grams) for tree in pruned_model.trees.values()) <= 600
    for context in (b"", b"the ", b"keit", b"\xff\xfe"):
        [(ngrams, bounds)] = iter_byte_ngrams(
            pa.array([context + bytes([byte]) for byte in range(256)]),
            pruned_model.order,
        )
        for tree in pruned_model.trees.values():
            assert np.exp2(
                -tree.code_lengths(ngrams[bounds[1:] - 1])
            ).sum() == pytest.approx(1)
    rng = random.Random(9)
    test_docs = documents(
        spark,
        [
            (n, generate_text(rng, 6, lang), lang)
            for n, lang in enumerate([*SYLLABLES] * 30)
        ],
    )
    assert pruned_model.identify(test_docs).filter("lang != lang_pred").count() == 0


@pytest.mark.parametrize(("order", "max_grams"), [(4, 2_000), (6, 0)])
def test_long_tail_labels_do_not_drop_ngram_counts(spark, order, max_grams):
    rng = random.Random(4)
    training = {
        lang: [generate_text(rng, 100, lang) for _ in range(2)]
        for lang in sorted(SYLLABLES)
    }
    training |= {
        f"tail{n:02}": [generate_text(rng, 3, lang)]
        for n, lang in enumerate([*SYLLABLES] * 10)
    }
    labelled_docs = documents(
        spark,
        [(None, text, lang) for lang, texts in training.items() for text in texts],
    )
    test_texts = [generate_text(rng, 30, lang) for lang in SYLLABLES] + [
        "a",
        "the мир\x00ing",
        "thing " * 9,
        *training["tail07"],
    ]
    rows = [(None, text) for text in [*test_texts, test_texts[0], None, "", "42"]]
    predictions = LanguageIdentifier.fit(labelled_docs, order, max_grams).identify(
        with_conflicting_columns(documents(spark, rows))
    )
    predictions = predictions.collect()
    assert Counter(prediction.text for prediction in predictions) == Counter(
        text for _, text in rows
    )
    for prediction in predictions:
        if prediction.text not in test_texts:
            assert (
                prediction.lang_pred,
                prediction.score,
                prediction.bits_per_byte,
            ) == ("und", 0.0, None)
            continue
        bits = {
            lang: reference_code_length(texts, prediction.text, order)
            for lang, texts in training.items()
        }
        min_bits = min(bits.values())
        assert prediction.bits_per_byte * len(
            prediction.text.encode()
        ) == pytest.approx(min_bits, abs=1e-6)
        assert prediction.lang_pred == min(bits, key=bits.get)
        assert prediction.score == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


def test_pruning_does_not_change_code_lengths_or_accepted_documents(spark, model):
    pruned_model = LanguageIdentifier.fit(
        documents(spark, make_dirty_documents()), max_grams=600
    )
    multi_slice_text = generate_text(random.Random(5), 500, "de") * 1_000
    docs = with_conflicting_columns(
        documents(
            spark, [*make_dirty_documents(), (1, multi_slice_text), (2, "привет мир")]
        )
    )
    actual, expected = (
        {row.text: row.bits_per_byte for row in identifier.identify(docs).collect()}
        for identifier in (pruned_model, model)
    )
    assert [actual[text] for text in expected] == pytest.approx(
        list(expected.values()), abs=1e-8
    )
    accepted = pruned_model.accept(docs)
    assert accepted.columns == docs.columns
    assert Counter(accepted.collect()) == Counter(model.accept(docs).collect())


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_text(random.Random(3), 9, "fr")),
                (2, "привет мир"),
                (3, "42"),
                (4,),
            ],
        )
    )
    accepted = model.accept(docs)
    assert accepted.columns == docs.columns
    assert accepted.collect() == docs.filter("doc_id = 1").collect()


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, "42")])
    empty_model = LanguageIdentifier.fit(docs)
    assert {row.lang_pred for row in empty_model.identify(docs).collect()} == {"und"}
    assert [row.doc_id for row in empty_model.accept(docs).collect()] == [1]
