"""Quality filtering by weak supervision, implemented entirely in Spark SQL.

Each rule labels a document good or bad, or abstains. Expectation-maximisation estimates each rule's
accuracy on good and bad documents from rule agreement across the corpus, without ground-truth labels.
Documents are then filtered by their probability of being good, so a single negative vote from an
unreliable rule does not remove one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.rows import WORD_PATTERN, pack, text_or_empty, unpack
from tastemesh.operators.relational import (
    join_skewed,
    repartition_by_keys,
    summarize,
    top_row,
)
from tastemesh.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 3
# Fitting collects one count per vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Smoothing prior: each rule starts with PRIOR_VOTES pseudo-votes per class at PRIOR_ACCURACY.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 5.0
# Word arrays can take up to 100x the text's size, so longer texts are exploded into rows instead.
LONG_TEXT_BYTES = 2**20
SEGMENT_CHARS = 2**16

WORDS = f"regexp_extract_all(text, {WORD_PATTERN}, 0)"
LINES = rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})"
WINDOWS = f"""transform(
    slice(words, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0)),
    (word, at) -> named_struct(
        'gram', concat_ws(' ', {", ".join(f"words[at + {step}]" for step in range(REPEAT_WINDOW))}), 'at', at))"""
HAS_TERMINAL_PUNCTUATION = r"""line RLIKE r'[.?!"”»。？！]\s*$'"""
# Counts over ``text`` and ``words`` that are additive across segments split at word boundaries.
WORD_COUNTS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
    "n_non_letters": r"regexp_count(concat_ws('', words), r'[^\p{L}\p{M}]')",
    "n_letterless_words": r"size(filter(words, word -> word NOT RLIKE r'\p{L}'))",
}
COUNTS = (*WORD_COUNTS, "n_lines", "n_dup_lines", "n_finished_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes good if ``signal`` is at most ``good``, and bad if it exceeds ``bad``.

    ``signal`` is a SQL expression over the text statistics. The rule abstains between the thresholds or on null.
    """

    name: str
    signal: str
    good: float
    bad: float

    @property
    def vote(self) -> str:
        return f"if({self.signal} > {self.bad}, {BAD}, if({self.signal} <= {self.good}, {GOOD}, {ABSTAIN}))"


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.2, 0.5),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", 0.05, 0.2),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", 0.1, 0.2),
    Rule("letterless_words", "try_divide(n_letterless_words, n_words)", 0.1, 0.2),
    Rule("odd_word_length", "abs(try_divide(word_chars, n_words) - 6)", 2.5, 4),
    Rule("unfinished_lines", "1 - try_divide(n_finished_lines, n_lines)", 0.3, 0.8),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines - 1)", 0.1, 0.5),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.2, 0.5),
)


def measure(docs: DataFrame) -> DataFrame:
    """Add the statistics used by the rules, computed over each row's full text; all are 0 for a null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by any repeated trigram, including its first occurrence. Materialize the result if it is used for
    both fitting and scoring.
    """
    text = text_or_empty("row.text")
    packed = pack(docs)
    is_long = f"octet_length({text}) > {LONG_TEXT_BYTES}"
    doc_stats = _count_in_arrays(
        packed.filter(f"NOT {is_long}").selectExpr("row", f"{text} AS text")
    )
    long_docs = materialize(
        packed.filter(is_long).selectExpr("row", f"unhex(sha2({text}, 256)) AS digest")
    )
    if not long_docs.isEmpty():
        counts = _count_in_rows(long_docs.selectExpr("digest", f"{text} AS text"))
        doc_stats = doc_stats.unionByName(
            join_skewed(long_docs, counts, "digest").select(doc_stats.columns)
        )
    return unpack(doc_stats, **{name: name for name in COUNTS})


def _count_in_arrays(texts: DataFrame) -> DataFrame:
    """Return each ``row`` with the ``COUNTS`` of its ``text``, using array functions without a shuffle."""
    is_repeated = (
        "it.gram = get(windows, at - 1).gram OR it.gram = get(windows, at + 1).gram"
    )
    repeat_positions = f"flatten(transform(repeats, it -> sequence(it.at, it.at + {REPEAT_WINDOW - 1})))"
    texts = (
        texts.selectExpr("*", f"{WORDS} AS words", f"{LINES} AS lines")
        .selectExpr("*", f"sort_array({WINDOWS}) AS windows")
        .selectExpr("*", f"filter(windows, (it, at) -> {is_repeated}) AS repeats")
    )
    count_exprs = WORD_COUNTS | {
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_finished_lines": f"size(filter(lines, line -> {HAS_TERMINAL_PUNCTUATION}))",
        "n_repeat_words": f"size(array_distinct({repeat_positions}))",
    }
    # The generator blocks predicate pushdown, which would otherwise recompute the arrays for every word.
    fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()
    )
    return texts.selectExpr("row", f"inline(array(struct({fields})))")


def _count_in_rows(texts: DataFrame) -> DataFrame:
    """Compute ``COUNTS`` per distinct ``digest, text``, exploding lines and n-grams into rows so Spark can spill."""

    def split_segments(suffix_pattern: str) -> DataFrame:
        segment_expr = f"posexplode(regexp_extract_all(text, r'(?s).{{1,{SEGMENT_CHARS}}}+{suffix_pattern}', 0)) AS (segment, text)"
        segments = repartition_by_keys(
            texts.selectExpr("digest", segment_expr), "digest", "segment"
        )
        return top_row(segments, ["digest", "segment"], "segment")

    lines = split_segments(r"[^\n]*+").selectExpr("digest", f"explode({LINES}) AS line")
    lines = summarize(lines, ["digest", "line"], n="count(*)")
    lines = summarize(
        lines,
        "digest",
        n_lines="sum(n)",
        n_dup_lines="sum(n - 1)",
        n_finished_lines=f"sum(n * int({HAS_TERMINAL_PUNCTUATION}))",
    )
    # Every segment except the last ends with enough whole words to complete n-grams starting in the previous one.
    tokenized = split_segments(
        rf"\S*+(?:\s++\S*+){{0,{REPEAT_WINDOW - 1}}}"
    ).selectExpr("*", f"{WORDS} AS words")
    tokenized = materialize(
        tokenized.selectExpr(
            "* EXCEPT (text)",
            *(f"{expr} AS {name}" for name, expr in WORD_COUNTS.items()),
        )
    )
    totals = summarize(
        tokenized, "digest", **{name: f"sum({name})" for name in WORD_COUNTS}
    )
    return (
        totals.join(lines, "digest", "left")
        .join(_count_repeated_words(tokenized), "digest", "left")
        .fillna(0)
    )


def _count_repeated_words(tokenized: DataFrame) -> DataFrame:
    """Compute ``digest, n_repeat_words`` from the ``words`` of each ``segment``, omitting texts with no repeats."""
    segment_window = "OVER (PARTITION BY digest ORDER BY segment)"
    boundaries = tokenized.selectExpr(
        "digest",
        "segment",
        f"sum(n_words) {segment_window} - n_words AS first_word",
        f"coalesce(lead(slice(words, 1, {REPEAT_WINDOW - 1})) {segment_window}, array()) AS next_words",
    )
    segments = repartition_by_keys(
        tokenized.join(boundaries, ["digest", "segment"]), "segment", "digest"
    )
    ngrams = segments.selectExpr(
        "digest", "first_word", "words || next_words AS words"
    ).selectExpr("digest", "first_word", f"inline({WINDOWS})")
    ngrams = ngrams.selectExpr("digest", "gram", "first_word + at AS at")
    repeated_ngrams = summarize(ngrams, ["gram", "digest"], n="count(*)").filter(
        "n > 1"
    )
    repeat_positions = join_skewed(ngrams, repeated_ngrams, ["gram", "digest"], "semi")
    repeat_positions = repeat_positions.selectExpr(
        "digest", f"explode(sequence(at, at + {REPEAT_WINDOW - 1})) AS at"
    )
    bits = repeat_positions.selectExpr(
        "digest", "at div 64 AS page", "shiftleft(1L, int(at % 64)) AS bit"
    )
    bitmaps = summarize(bits, ["digest", "page"], bits="bit_or(bit)")
    return summarize(bitmaps, "digest", n_repeat_words="sum(bit_count(bits))")


@dataclass(frozen=True)
class LabelModel:
    """Models the fraction of good documents and each rule's per-class accuracy when it does not abstain."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @staticmethod
    def fit(
        doc_stats: DataFrame, rules: Sequence[Rule] = RULES, max_iterations: int = 500
    ) -> LabelModel:
        """Fit the model to the rules' votes on the output of ``measure``; empty input yields the prior.

        Documents with identical votes are equivalent to the model, so Spark counts each vote pattern
        once and the EM iterations run over those counts.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"Give between 1 and {MAX_RULES} rules")
        patterns = doc_stats.groupBy(F.expr(_votes(rules))).count()
        counts = dict(
            sorted((tuple(votes), count) for votes, count in patterns.collect())
        )
        posteriors = {votes: 0.3 ** votes.count(BAD) for votes in counts}
        for _ in range(max_iterations):
            model = LabelModel._best_for(rules, counts, posteriors)
            prev_posteriors, posteriors = posteriors, {
                votes: model.probability(votes) for votes in counts
            }
            if all(
                abs(posteriors[votes] - prev_posteriors[votes]) < 1e-9
                for votes in counts
            ):
                break
        return model

    @staticmethod
    def _best_for(
        rules: Sequence[Rule],
        counts: Mapping[tuple, int],
        posteriors: Mapping[tuple, float],
    ) -> LabelModel:
        good_counts = {
            votes: count * posteriors[votes] for votes, count in counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in counts.items()
        }

        def estimate_accuracy(
            class_counts: Mapping[tuple, float], rule_idx: int, label: int
        ) -> float:
            n_correct = sum(
                weight
                for votes, weight in class_counts.items()
                if votes[rule_idx] == label
            )
            n_votes = sum(
                weight
                for votes, weight in class_counts.items()
                if votes[rule_idx] != ABSTAIN
            )
            return (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES)

        return LabelModel(
            rules,
            (sum(good_counts.values()) + 1) / (sum(counts.values()) + 2),
            [
                estimate_accuracy(good_counts, rule_idx, GOOD)
                for rule_idx in range(len(rules))
            ],
            [
                estimate_accuracy(bad_counts, rule_idx, BAD)
                for rule_idx in range(len(rules))
            ],
        )

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_idx: int, vote: int) -> float:
        """Return a vote's good-to-bad log-likelihood ratio, or 0 if the rule abstains or is no better than chance."""
        good_accuracy = self.accuracy_on_good[rule_idx]
        bad_accuracy = self.accuracy_on_bad[rule_idx]
        if vote == ABSTAIN or good_accuracy + bad_accuracy <= 1:
            return 0.0
        return math.log(
            good_accuracy / (1 - bad_accuracy)
            if vote == GOOD
            else (1 - good_accuracy) / bad_accuracy
        )

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = self._prior_log_odds + sum(
            self._evidence(rule_idx, vote) for rule_idx, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def judge(
        self,
        doc_stats: DataFrame,
        min_quality: float = 0.5,
        min_words: int = 50,
        max_repeat_percent: int = 50,
    ) -> DataFrame:
        """Score the output of ``measure``, adding ``votes``, the ``quality`` probability, ``base_failed`` and ``kept``.

        Texts that are too short (including null and empty ones) or too repetitive always fail. The rest are
        kept if their quality is at least ``min_quality``. Ids are ignored, and identical rows get the same result.
        """
        log_likelihood_ratio = " + ".join(
            f"decode(votes[{rule_idx}], {GOOD}, {self._evidence(rule_idx, GOOD)}D, {BAD}, {self._evidence(rule_idx, BAD)}D, 0D)"
            for rule_idx in range(len(self.rules))
        )
        base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
        return (
            doc_stats.withColumn("votes", F.expr(_votes(self.rules)))
            .withColumn(
                "quality",
                F.expr(
                    f"1 / (1 + exp(-({self._prior_log_odds}D + {log_likelihood_ratio})))"
                ),
            )
            .withColumn("base_failed", F.expr(base_failed))
            .withColumn("kept", F.expr(f"NOT base_failed AND quality >= {min_quality}"))
        )


def _votes(rules: Sequence[Rule]) -> str:
    return f"array({', '.join(rule.vote for rule in rules)})"
