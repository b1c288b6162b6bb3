"""Prefilter joins with Bloom filters to avoid shuffling the text of rows that cannot match."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.rows import doc_key, pack, text_bytes
from tastemesh.operators.relational import summarize, top_row, union_all
from tastemesh.sources.scratch import materialize

BITS_PER_KEY = 16
LONGS_PER_PAGE = 16
KEYS_PER_PAGE = 64 * LONGS_PER_PAGE // BITS_PER_KEY
MAX_PAGES = 2**19


class BloomFilterSet:
    """Bloom filters over the SQL expression ``key`` of a materialized table, with a false positive rate of about 1%.

    Each filter is broadcast and has at most ``MAX_PAGES`` pages (64 MiB, about 30 million keys). With more
    keys, a key-only join first finds which keys occur in which files of the input DataFrame. The files are
    then filtered one group at a time, each with a filter built from its own keys, and the result is materialized.
    Each text is therefore still read once and never shuffled, regardless of the number of keys.
    """

    def __init__(self, table: DataFrame, key: str):
        self._hashes = table.selectExpr(f"xxhash64({key}) AS hash")
        self._n_keys = table.count()

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the table."""
        return self._sift(
            df, key, lambda flagged: flagged.filter("sieve_passes")
        ).select(df.columns)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose ``key`` may be in the table and those whose key is definitely absent.

        False positives can differ between DataFrames.
        """
        flagged = self._sift(df, key, lambda flagged: flagged)
        return tuple(
            flagged.filter(condition).select(df.columns)
            for condition in ("sieve_passes", "NOT sieve_passes")
        )

    def _sift(
        self, df: DataFrame, key: str, keep: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        n_groups = self._n_keys // (MAX_PAGES * KEYS_PER_PAGE) + 1
        if n_groups == 1:
            return keep(_marked(df, key, self._hashes, self._n_keys))
        df, file_path = _with_source_file(df)
        group = F.pmod(F.xxhash64(file_path), n_groups)
        hashes = df.select(F.expr(f"xxhash64({key}) AS hash"), group.alias("group"))
        hashes = materialize(
            hashes.join(self._hashes, "hash", "semi")
            .distinct()
            .repartitionByRange("group", "hash")
        )
        sizes = dict(hashes.groupBy("group").count().collect())
        return union_all(
            materialize(
                keep(
                    _marked(
                        df.filter(group == n),
                        key,
                        hashes.filter(hashes.group == n),
                        sizes.get(n, 0),
                    )
                )
            )
            for n in range(n_groups)
        )


def _with_source_file(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the DataFrame, materialized unless it is a file scan, and its file path column for file pruning."""
    try:
        file_path = df.metadataColumn("_metadata")["file_path"]
        df.select(file_path)
    except AnalysisException:
        return _with_source_file(materialize(df))
    return df, file_path


def _marked(df: DataFrame, key: str, hashes: DataFrame, n_keys: int) -> DataFrame:
    """Add a ``sieve_passes`` flag by probing one Bloom filter built from about ``n_keys`` values of ``hash``."""
    n_pages = min(MAX_PAGES, n_keys // KEYS_PER_PAGE + 1)

    def locate_bits(hash_expr: str) -> tuple[str, str, str]:
        def extract_field(shift: int, size: int) -> str:
            return f"int(shiftrightunsigned({hash_expr}, {shift}) % {size})"

        bits = " | ".join(
            f"shiftleft(1L, {extract_field(shift, 64)})" for shift in (0, 6, 12)
        )
        return (
            extract_field(24, n_pages),
            extract_field(18, LONGS_PER_PAGE),
            f"({bits})",
        )

    page, slot, mask = locate_bits("hash")
    bitmasks = hashes.selectExpr(
        f"{page} AS sieve_page", f"{slot} AS slot", f"{mask} AS mask"
    )
    longs = ", ".join(
        f"bit_or(if(slot = {index}, mask, 0L))" for index in range(LONGS_PER_PAGE)
    )
    pages = summarize(bitmasks, "sieve_page", sieve_bits=f"array({longs})")
    page, slot, mask = locate_bits(f"xxhash64({key})")
    probed = df.join(F.broadcast(pages), F.expr(f"sieve_page = {page}"), "left")
    return probed.select(
        *df.columns,
        F.expr(f"{mask} & ~coalesce(sieve_bits[{slot}], 0L) = 0 AS sieve_passes"),
    )


def join_doc_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pack ``docs`` into ``row`` structs and left join ``attributes``, a materialized table with one row per ``doc``.

    Unmatched documents get nulls, and nearly all of them bypass the shuffle.
    """
    candidates, unmatched = BloomFilterSet(attributes, "doc.id").split(
        pack(docs), "row.doc_id"
    )
    keyed = candidates.selectExpr("row", f"{doc_key('row.doc_id', 'row.text')} AS doc")
    return (
        keyed.join(attributes, "doc", "left")
        .drop("doc")
        .unionByName(unmatched, allowMissingColumns=True)
    )


def fetch_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join each document's ``text``, as bytes, to ``wanted``, a materialized table with one row per ``doc``."""
    candidates = BloomFilterSet(wanted, "doc.id").passing(
        docs.select("doc_id", "text"), "doc_id"
    )
    texts = candidates.selectExpr(f"{doc_key()} AS doc", f"{text_bytes()} AS text")
    return top_row(texts, "doc", "doc").join(wanted, "doc")
