"""Small synthetic corpora and pure-Python reference helpers for testing the corpus operators."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
QUERY_NAMES = (
    "predicted_languages exact_copies source_mix repeated_passages token_round_trips archived_pages secret_spans "
    "near_copies quality_verdicts document_likelihoods"
).split()
SYLLABLES = {
    "en": "th ing wh ea ly ed the of and tion".split(),
    "de": "sch ung ei ü keit ver pf tz der ß".split(),
    "fr": "eau è oi ç aux ment que é les ou".split(),
}
# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "row result doc place serial size score kept words lines windows found guess spans cut shard member "
    "sieve_page sieve_bits n_words n_tokens token_ids digest first payload record_id votes is_first "
    "tree low high level leaf proof root piece start"
).split()


def table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(DOCUMENTS, rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_words(rng: random.Random, n: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    words = generate_words(rng, n_words, lang)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build documents with unique IDs covering nulls, blanks, duplicates, unusual whitespace and very long texts."""
    rng = random.Random(1)
    base_rows = [
        (10 + n, generate_text(rng, 80, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 345 --",
        "one",
        "ONE",
        "a b   c\x00d \x1c \x85 É 😀😀",
        "<|endoftext|> x\r\n\r\n",
        "again " * 300,
        base_rows[0][1],
        base_rows[0][1].replace(" ", " \t"),
        f" {base_rows[0][1]}",
        f"{base_rows[1][1]} And more.",
        generate_text(rng, 30_000),
        "x" * 20_000,
    ]
    ids = [-(2**63), 2**63 - 1, *range(100, 100 + len(texts) - 2)]
    return base_rows + [
        (doc_id, text, None, None if doc_id % 2 else "s1")
        for doc_id, text in zip(ids, texts)
    ]


def make_dirty_documents() -> list[tuple]:
    """Extend ``make_edge_case_documents`` with duplicate rows, an ID shared by two texts, and null IDs."""
    rng = random.Random(2)
    rows = make_edge_case_documents()
    invalid_id_rows = [
        (12, generate_text(rng, 70), "en", "s0"),
        (None, generate_text(rng, 70)),
        (None, rows[5][1]),
        (None, None),
    ]
    return [*rows, rows[3], rows[3], *invalid_id_rows]


def make_edge_case_embeddings() -> list[tuple]:
    """Build 64-dimensional vectors with duplicates, followed by invalid vectors, a duplicate row and null IDs."""
    rng = random.Random(3)
    vectors = [[rng.gauss(n % 3 / 9, 0.1) for _ in range(64)] for n in range(60)]
    invalid = [
        [*vectors[0][1:], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows = list(
        enumerate(
            [
                *vectors,
                *[vectors[1]] * 20,
                [0.0] * 64,
                *invalid,
                None,
                [],
                [0.5] * 63,
                [0.5] * 65,
            ],
            -5,
        )
    )
    return [*rows, rows[0], (None, vectors[2]), (None, vectors[3])]


def run_reference_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, f'{name}.parquet')}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
