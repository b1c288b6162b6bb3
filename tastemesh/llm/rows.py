"""SQL expressions for document text, words and keys, and helpers for wrapping rows in a struct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's \s matches exactly the six ASCII whitespace characters.
WORD_PATTERN = r"r'\S+'"
IRREGULAR_WHITESPACE_PATTERN = r"r'\s{2,}|[\t-\r]'"


def text_or_empty(column: str = "text") -> str:
    """Return SQL that casts a column to string and replaces null with an empty string."""
    return f"coalesce(string({column}), '')"


def text_bytes(column: str = "text") -> str:
    """Return SQL for the UTF-8 bytes of ``text_or_empty``."""
    return f"binary({text_or_empty(column)})"


def normalize_whitespace(column: str = "text") -> str:
    """Return SQL that collapses each run of whitespace into a single space."""
    return (
        f"regexp_replace({text_or_empty(column)}, {IRREGULAR_WHITESPACE_PATTERN}, ' ')"
    )


def doc_key(doc_id: str = "doc_id", text: str = "text") -> str:
    """Return SQL for the composite key that identifies and orders documents.

    Rows with the same id and text are the same document. Null ids sort last, and different texts
    with the same id are ordered by hash. The id is stored in the ``id`` field.
    """
    return f"named_struct('no_id', {doc_id} IS NULL, 'id', {doc_id}, 'version', xxhash64({text_or_empty(text)}))"


def assign_fold(n_folds: int) -> str:
    """Return SQL that assigns a fold from the CRC-32 of the document id as a string; null ids go to fold 0."""
    return f"crc32({text_bytes('doc_id')}) % {n_folds}"


def pack(docs: DataFrame) -> DataFrame:
    """Wrap all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"))


def unpack(packed: DataFrame, **results: str | Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, replacing any columns with the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    new_cols = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in results.items()
    ]
    return packed.select(*(F.col("row")[name].alias(name) for name in names), *new_cols)
