"""Filter out texts that are not in any of a corpus's languages, even if they are labelled as one.

A model assigns short code lengths to its own training texts, whatever their language. Texts are therefore
scored only by models that were not trained on them, and outliers are excluded from the final model.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tastemesh.llm.language import LanguageIdentifier
from tastemesh.llm.rows import doc_key, text_or_empty, unpack
from tastemesh.llm.sieve import join_doc_attributes
from tastemesh.operators.relational import (
    broadcast_if_small,
    join_skewed,
    summarize,
    union_all,
)
from tastemesh.sources.scratch import materialize, materialize_result

# Assign folds by text hash so that duplicates cannot leak between the training and held-out folds.
FOLD_EXPR = f"pmod(xxhash64({text_or_empty()}), 2)"
# Rates are quantized to this resolution so that exact quartiles can be computed in bounded memory.
STEPS_PER_BIT = 32


def _sample_per_label(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample about ``sample_bytes`` of whole texts per label by hash, keeping smaller labels in full."""
    label_sizes = materialize(
        summarize(labelled, "lang", n_bytes=f"1 + sum(octet_length({text_or_empty()}))")
    )
    texts = labelled.select("lang", "text").join(
        broadcast_if_small(label_sizes, 2 * label_sizes.count()), "lang"
    )
    return materialize(
        texts.filter(f"pmod(xxhash64(1, {text_or_empty()}), n_bytes) <= {sample_bytes}")
    )


def _cross_entropy_rates(
    labelled: DataFrame, sample: DataFrame, half: int
) -> DataFrame:
    """Score the texts in fold ``half`` with a model trained on the other fold of ``sample``.

    Returns ``doc``, ``lang`` and ``rate``, the cross-entropy per character in units of ``1 / STEPS_PER_BIT`` bits.
    """
    model = LanguageIdentifier.fit(sample.filter(f"{FOLD_EXPR} != {half}"))
    bytes_per_char = f"try_divide(octet_length({text_or_empty()}), length({text_or_empty()})) AS width"
    held_out = labelled.filter(f"{FOLD_EXPR} = {half}").selectExpr(
        f"{doc_key()} AS doc", "lang", "text", bytes_per_char
    )
    return model.identify(held_out).selectExpr(
        "doc", "lang", f"ceil({STEPS_PER_BIT} * bits_per_byte * width) AS rate"
    )


def _find_outliers(
    labelled: DataFrame, tolerance: float, sample_bytes: int
) -> DataFrame:
    """Return the ``doc`` keys of texts that have no letters or an unusually high cross-entropy for their label."""
    spark = labelled.sparkSession
    sample = _sample_per_label(labelled, sample_bytes)
    rates = union_all(
        materialize_result(spark, partial(_cross_entropy_rates, labelled, sample, fold))
        for fold in (0, 1)
    )
    quartiles = summarize(rates, "lang", q="percentile(rate, array(0.25, 0.5, 0.75))")
    thresholds = quartiles.selectExpr(
        "lang", f"q[2] + greatest(3 * (q[2] - q[0]), {tolerance}D * q[1]) AS highest"
    )
    outliers = join_skewed(rates, thresholds, "lang").filter(
        "rate IS NULL OR rate > highest"
    )
    return outliers.selectExpr("doc", "true AS is_outlier").distinct()


def filter_known_languages(
    docs: DataFrame, tolerance: float = 0.5, sample_bytes: int = 8_000_000
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of the languages learned from the labelled rows.

    Labelled texts are screened with two-fold cross-validation; the two models together train on about
    ``sample_bytes`` per label. A text is an outlier if its bits per character exceed its label's upper quartile
    by more than both three interquartile ranges and ``tolerance`` times the median. Thresholds are per label,
    so a rare language is compared with its own distribution. All inliers are kept and used to train a final
    model. The remaining rows, including those with a null ``lang``, must pass that model's ``accept`` filter.

    Texts that are null, empty or contain no letters are dropped. IDs do not affect the result, and duplicate
    rows are kept or dropped together.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    flagged = join_doc_attributes(
        docs,
        materialize_result(
            docs.sparkSession, lambda: _find_outliers(labelled, tolerance, sample_bytes)
        ),
    )
    is_inlier = "row.lang IS NOT NULL AND is_outlier IS NULL"
    inliers = unpack(flagged.filter(is_inlier))
    candidates = unpack(materialize(flagged.filter(f"NOT ({is_inlier})")))
    return (
        inliers
        if candidates.isEmpty()
        else inliers.union(LanguageIdentifier.fit(inliers).accept(candidates))
    )
