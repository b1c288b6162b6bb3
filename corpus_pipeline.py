"""Prepare a training corpus: language filtering, exact and near deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs`` and no other documents.
All stages except the last preserve the input columns, regardless of their names, and every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.bpe import BytePairTokenizer
from tastemesh.llm.exact_dedup import drop_exact_duplicates
from tastemesh.llm.language_filter import filter_known_languages
from tastemesh.llm.near_dedup import drop_near_duplicates
from tastemesh.llm.queries import (
    RANK_FILE,
    TRAINING_MIX,
    read_documents,
    vocabulary_file,
)
from tastemesh.session import create_session
from tastemesh.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the rows with a ``lang`` label and drop documents that clearly match no known language.

    Documents are never scored by a model trained on them, so labeled noise is still filtered out. Null texts,
    empty texts and texts without letters are dropped. A null ``lang`` or id alone does not drop a row.
    """
    return filter_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep one row with the smallest id per cluster.

    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and shuffle whole documents by source weight, at most twice each, targeting 1.5x the word count.

    A null source is treated as a separate source, and texts without words are never sampled.
    """
    return TRAINING_MIX.draw(docs).documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    A null text produces no tokens.
    """
    return (
        BytePairTokenizer(vocabulary_file(RANK_FILE)).encode_checked(docs).drop("text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_similar_texts),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir).write.parquet(arguments.output)
