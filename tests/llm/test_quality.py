from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tastemesh.llm.quality import BAD, GOOD, RULES, LabelModel, Rule, measure
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    make_dirty_documents,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_counts_match_reference(spark):
    rng = random.Random(9)
    fragments = ["a", "b", "😀", "#", "<|", " ", " ", "\n", "\r\n", " ", "\x0b"]
    rows = make_dirty_documents() + [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 300)))) for n in range(200)
    ]
    metrics_df = measure(with_conflicting_columns(documents(spark, rows)))
    scored_df = LabelModel.fit(metrics_df).judge(metrics_df)
    plan = scored_df.where("kept")._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and plan.count("sort_array(") == 1
    results = scored_df.collect()
    assert len(results) == len(rows)
    for row in results:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_quality_counts(row.text or "")
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)


@pytest.mark.parametrize("segment_chars", [1, 40])
def test_row_based_counts_match_array_based_counts(spark, monkeypatch, segment_chars):
    rng = random.Random(10)
    fragments = ["a", "B", "😀", "#!", "7.", " ", "   ", "\n", "\r\n", "\x85", "\x0b"]
    rows = [(n % 50, "".join(rng.choices(fragments, k=n))) for n in range(150)] + [
        (None, " " * 99),
        (1, None),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*rows, *rows[-9:], (7, "again " * 300), (8, generate_text(rng, 500))],
        )
    )
    array_based = measure(docs).collect()
    monkeypatch.setattr("tastemesh.llm.quality.LONG_TEXT_BYTES", 3)
    monkeypatch.setattr("tastemesh.llm.quality.SEGMENT_CHARS", segment_chars)
    row_based_df = measure(docs)
    assert "Python" not in row_based_df._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(row_based_df.collect()) == Counter(array_based)


def test_unfinished_lines_rule_ignores_trailing_whitespace(spark):
    paddings = ["", "   ", "    ", " \t\x0b\x0c\r", " " * 5_000]
    finished = ["It ends.", "Does it?", "«Oui»", "好。"]
    unfinished = ["No end", "Dr. No", "So,", "😀"]
    rows = [
        (n_finished, "\n".join(line + padding for line in [*lines, ""]))
        for n_finished, lines in ((4, finished), (0, unfinished))
        for padding in paddings
    ]
    [rule] = [rule for rule in RULES if rule.name == "unfinished_lines"]
    counts = measure(documents(spark, rows)).selectExpr(
        "doc_id", "n_lines", "n_finished_lines", rule.vote
    )
    assert Counter(map(tuple, counts.collect())) == {
        (4, 4, 4, GOOD): len(paddings),
        (0, 4, 0, BAD): len(paddings),
    }


def test_label_model_recovers_true_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6, 0.5]
    is_bad = rng.random(20_000) < 0.3
    signals = {
        f"s{i}": is_bad ^ (rng.random(20_000) > accuracy)
        for i, accuracy in enumerate(accuracies)
    }
    votes = pd.DataFrame(
        {
            name: np.where(rng.random(20_000) < 0.2, 0.5, signal)
            for name, signal in signals.items()
        }
    )
    metrics_df = spark.createDataFrame(
        votes.assign(n_words=100, n_repeat_words=0, is_bad=is_bad)
    )
    model = LabelModel.fit(metrics_df, [Rule(name, name, 0.1, 0.9) for name in signals])
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    baseline_accuracy = ((votes == 1).any(axis=1) == is_bad).mean()
    assert (
        model.judge(metrics_df).where("kept != is_bad").count() / 20_000
        > 0.92
        > baseline_accuracy + 0.3
    )


def test_filters_junk_but_tolerates_single_failed_rule(spark):
    rng = random.Random(10)
    clean = [generate_text(rng, 120) for _ in range(150)] + [
        generate_text(rng, 120).replace(".", ";") for _ in range(30)
    ]
    # Synthetic, deliberately corrupted text.
    junk = [
        separator.join(generate_words(rng, 120))
        for separator in ("### ", " | ", "$$$ ")
        for _ in range(6)
    ]
    junk += ["!! ".join(generate_words(rng, 120)).upper() for _ in range(6)]
    metrics_df = measure(documents(spark, enumerate(clean + junk)))
    kept_ids = {
        row.doc_id
        for row in LabelModel.fit(metrics_df).judge(metrics_df).where("kept").collect()
    }
    assert kept_ids == set(range(len(clean)))
