"""Predefined ``(spark, data_dir)`` queries over the ``documents``, ``pages`` and ``embeddings`` tables.

Each query applies one operator to a whole table and returns one row per input row, replacing large
outputs with digests. Vocabularies are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
Queries that can be expressed in plain SQL have an equivalent ``*_SQL`` constant in DuckDB's dialect.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tastemesh.llm import quality, warc
from tastemesh.llm.bpe import BytePairTokenizer, with_token_bytes
from tastemesh.llm.centroids import KMeans
from tastemesh.llm.exact_dedup import find_duplicate_groups
from tastemesh.llm.language import LanguageIdentifier
from tastemesh.llm.lattice import SubwordModel
from tastemesh.llm.manifest import Manifest, proof_digest
from tastemesh.llm.mixing import Mixer
from tastemesh.llm.near_dedup import NearDuplicateRule, find_near_duplicate_groups
from tastemesh.llm.packing import SequencePacker
from tastemesh.llm.rows import assign_fold, normalize_whitespace
from tastemesh.llm.secret_scan import scan_secrets
from tastemesh.llm.substrings import remove_duplicate_substrings
from tastemesh.llm.warc_format import PAGE_ID_FIELD
from tastemesh.llm.word_cache import CachingTokenizer
from tastemesh.llm.word_counts import WordCounts
from tastemesh.sources.scratch import materialize, new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
PACKING_FILE = "byte_bpe_50k.json"
TRAINING_MIX = Mixer(weights=(3, 1, 2), budget=1.5, max_epochs=2)
PATTERN_KINDS = ("assign", "access", "hex")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using context trees trained on 75% of the documents."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", f"{assign_fold(4)} = 2 AS held_out", "text", "lang"
    )
    return (
        LanguageIdentifier.fit(docs.filter("NOT held_out"))
        .identify(docs)
        .drop("text", "lang")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_duplicate_groups(read_documents(spark, data_dir))


EXACT_COPIES_SQL = r"""WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY text)"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the corpus size, weighted 3:1:2."""
    return TRAINING_MIX.draw(read_documents(spark, data_dir)).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and remaining text digest."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), window=20
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(trim({normalize_whitespace('kept_text')}), 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = r"""WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, count(*) OVER ahead = 20 AS is_whole, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    tokenizer = BytePairTokenizer(vocabulary_file(RANK_FILE, tokenizer_dir))
    encoded = tokenizer.encode(read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", "token_ids"
    )
    return tokenizer.decode(with_token_bytes(encoded)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and read them back."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_path)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_path).drop("payload")
    )
    return warc.resolve_revisits(captures.drop("requests")).selectExpr(
        f"bigint(metadata[0].fields['{PAGE_ID_FIELD}'][0]) AS page_id",
        "coalesce(original.response.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.response.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        f"bigint(original.metadata[0].fields['{PAGE_ID_FIELD}'][0]) AS refers_to",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans.

    Each source is treated as an owner and each document as a repository. Full matches of the three patterns
    are always included; every value classified as live is also listed as ``owned``.
    """
    kinds = f"array({', '.join(map(repr, (*PATTERN_KINDS, 'owned')))})"

    def select_spans(condition: str, kind: str, start: str) -> str:
        span = f"named_struct('start', {start}, 'kind_no', int(array_position({kinds}, {kind})), 'end', it.end)"
        return f"transform(filter(findings, it -> {condition}), it -> {span})"

    def format_spans(spans: str) -> str:
        formatted = f"concat_ws(':', element_at({kinds}, it.kind_no), it.start, it.end)"
        return f"array_join(transform(sort_array({spans}), it -> {formatted}), ',')"

    pattern_spans = select_spans(
        f"it.kind IN {PATTERN_KINDS}", "it.kind", "it.match_start"
    )
    live_spans = select_spans("it.verdict = 'live'", "'owned'", "it.start")
    return scan_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, it -> it.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans(f'array_union({pattern_spans}, {live_spans})')} AS spans",
        *(
            f"bigint(size(array_distinct(filter(findings, it -> it.verdict = '{verdict}').start))) AS n_{verdict}"
            for verdict in ("live", "example")
        ),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity of four-word shingles and flag the documents to keep."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), NearDuplicateRule(shingle_words=4)
    )


NEAR_COPIES_SQL = r"""WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i + 1 : i + 4] FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id a, y.doc_id b, count(*) shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its quality probability from the rule votes, and whether it is kept."""
    metrics = materialize(
        quality.measure(read_documents(spark, data_dir).select("doc_id", "text")).drop(
            "text"
        )
    )
    scored = quality.LabelModel.fit(metrics).judge(metrics)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under word and subword lattice models fit on 90% of the documents."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", f"{assign_fold(10)} = 0 AS held_out", "text"
    )
    counts = WordCounts.of(docs.filter("NOT held_out"))
    model = SubwordModel.from_sentencepiece(
        vocabulary_file(PIECE_FILE, tokenizer_dir)
    ).adapted(counts)
    scored = model.score(docs, baseline=counts)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=40, five iterations) on 64-dimensional embeddings and return clusters, distances and inertias."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    return (
        KMeans(k=40, dimensions=64, rounds=5, seed=2).cluster(vectors).drop("embedding")
    )


EMBEDDING_CLUSTERS_SQL = """WITH RECURSIVE points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids(step, cluster, centre) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster, point FROM points QUALIFY cluster < 40
    UNION ALL
    SELECT step + 1, cluster, coalesce(mean, centre) FROM centroids LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS mean FROM (
            SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS mean
            FROM range(1, 65) axes(axis), (
                SELECT point,
                    min((list_sum([(point[i] - centre[i]) ** 2 FOR i IN range(1, 65)]), cluster))[2] AS cluster
                FROM points, centroids GROUP BY vec_id, point)
            GROUP BY ALL)
        GROUP BY ALL) USING (cluster)
    WHERE step < 5),
assigned AS (
    SELECT vec_id, cluster, centre, list_sum([(point[i] - centre[i]) ** 2 FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids WHERE step = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)
SELECT vec_id, cluster::INT AS cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum.

    To minimize the number of sequences, only the token limit applies; document count and attention cost are uncapped.
    """
    packer = SequencePacker(max_tokens=2048)
    tokenizer = CachingTokenizer(vocabulary_file(PACKING_FILE, tokenizer_dir))
    chunks = packer.cut(read_documents(spark, data_dir), tokenizer)
    return packer.place(
        chunks.selectExpr("* EXCEPT (token_bytes)", "crc32(token_bytes) AS ids_crc32")
    )


def audit_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify each row of ``copy`` against the Merkle root of the original's manifest and include its proof digest."""
    return (
        Manifest.of(original)
        .verify(copy)
        .selectExpr(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            f"{proof_digest()} AS proof_sha256",
            "folded_root",
            "verified",
        )
    )
