"""Reusable DuckDB CTEs and SQL builders shared by the ``*_SQL`` reference queries."""

from __future__ import annotations

CLEAN_TABLES_CTE = """
clean AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
best AS (SELECT user_id, item_id, max(rating) AS rating FROM clean GROUP BY ALL),
means AS (SELECT user_id, count(*) AS n_items, avg(rating) AS mean_rating FROM best GROUP BY ALL),
popularity AS (SELECT item_id, count(*) AS n_ratings FROM clean GROUP BY ALL),
links AS (SELECT DISTINCT * FROM item_features WHERE item_id IS NOT NULL AND feature_id IS NOT NULL),
targets AS (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL)"""

LATEST_LISTS_CTE = """
latest AS (
    SELECT run_name, user_id, coalesce(item_ids, []) AS item_ids FROM served_lists
    QUALIFY row_number() OVER (PARTITION BY run_name, user_id ORDER BY served_at DESC, list_id DESC) = 1),
entries AS (
    SELECT run_name, user_id, generate_subscripts(item_ids, 1)::INT AS position, unnest(item_ids) AS item_id
    FROM latest)"""

LATEST_EVENTS_CTE = """
decided AS (
    SELECT user_id, item_id, rating, event_id, rated_at FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) = 1)"""


def build_top_k_sql(
    source: str, partition_by: str, score: str, tie_breaker: str, k: int
) -> str:
    """Build a query for the top ``k`` rows of ``source`` per ``partition_by`` group, with their ``rank``."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC, {tie_breaker})::INT"
    return f"SELECT *, {rank_expr} AS rank FROM {source} QUALIFY {rank_expr} <= {k}"


def build_similarity_ctes(
    ratings_table: str, id_col: str, targets_table: str, k: int
) -> str:
    """Build the ``weighted``, ``similar_pairs`` and ``neighbors`` CTEs: damped cosine similarity for the target IDs."""
    join_key = "item_id" if id_col == "user_id" else "user_id"
    return f"""
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY {id_col}) AS n, 1 / ln(1 + count(*) OVER (PARTITION BY {join_key})) AS weight
    FROM (SELECT DISTINCT user_id, item_id FROM {ratings_table})),
similar_pairs AS (
    SELECT a.{id_col}, b.{id_col} AS neighbor_id, count(*) AS n_shared, sum(a.weight) AS cooccurrence,
           sum(a.weight) / sqrt(a.n * b.n) AS similarity
    FROM weighted a JOIN weighted b ON a.{join_key} = b.{join_key} AND a.{id_col} <> b.{id_col}
    WHERE a.{id_col} IN (SELECT {id_col} FROM {targets_table}) GROUP BY a.{id_col}, b.{id_col}, a.n, b.n),
neighbors AS ({build_top_k_sql("similar_pairs", id_col, "similarity", "neighbor_id", k)})"""


def build_user_cf_ctes(ratings_table: str, targets_table: str, k: int = 240) -> str:
    """Build the similarity CTEs plus ``votes``, ``candidates``, ``top5`` and ``lists`` for user-based CF."""
    return f"""{build_similarity_ctes(ratings_table, "user_id", targets_table, k)},
votes AS (
    SELECT * FROM (
        SELECT n.user_id, w.item_id, n.neighbor_id, n.similarity
        FROM neighbors n JOIN weighted w ON w.user_id = n.neighbor_id)
    ANTI JOIN weighted USING (user_id, item_id)),
candidates AS (SELECT user_id, item_id, count(*) AS n_neighbors, sum(similarity) AS score FROM votes GROUP BY ALL),
top5 AS ({build_top_k_sql("candidates", "user_id", "score", "item_id", 5)}),
lists AS (
    SELECT user_id, coalesce(list(item_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS item_ids
    FROM (SELECT DISTINCT user_id FROM {targets_table}) LEFT JOIN top5 USING (user_id) GROUP BY user_id)"""


def build_diversity_rerank_cte(features_table: str) -> str:
    """Build the ``picks`` CTE, which greedily selects five ``candidates`` per user, one per ``turn``.

    Scores are penalized by the Jaccard similarity of an item's features to those of items already selected.
    """
    ctes = [
        f"""open_1 AS MATERIALIZED (
    SELECT user_id, item_id, score, score AS worth, coalesce(tags, []) AS tags FROM candidates
    LEFT JOIN (SELECT item_id, list(DISTINCT feature_id) AS tags FROM {features_table} GROUP BY ALL) USING (item_id))"""
    ]
    jaccard_expr = "len(list_intersect(a.tags, b.tags)) / greatest(1, len(list_distinct(a.tags || b.tags)))"
    for step in range(1, 6):
        ctes.append(
            f"""
pick_{step} AS MATERIALIZED ({build_top_k_sql(f"open_{step}", "user_id", "worth", "item_id", 1)}),
open_{step + 1} AS MATERIALIZED (
    SELECT user_id, a.item_id, a.score, least(a.worth, a.score * (1 - {jaccard_expr})) AS worth, a.tags
    FROM open_{step} a JOIN pick_{step} b USING (user_id) WHERE a.item_id <> b.item_id)"""
        )
    picks_sql = " UNION ALL ".join(
        f"SELECT user_id, {step} AS turn, item_id FROM pick_{step}"
        for step in range(1, 6)
    )
    return f"{', '.join(ctes)}, picks AS ({picks_sql})"


def draw(string_expr: str) -> str:
    """Build an expression for the first 32 bits of a string's MD5 hash, as an integer."""
    return f"('0x' || substr(md5({string_expr}), 1, 8))::BIGINT"


def build_holdout_ctes(
    ratings_table: str,
    test_user_condition: str = "md5('42:split:' || user_id) < '33333334'",
) -> str:
    """Build the train/test split CTEs ``eligible``, ``held_out``, ``tested`` and ``train``."""
    return f"""
liked AS (SELECT DISTINCT user_id, item_id FROM {ratings_table} WHERE rating >= 8),
eligible AS (
    SELECT user_id, count(*) AS n_liked, {test_user_condition} AS is_tested FROM liked GROUP BY user_id HAVING n_liked >= 6),
tested AS (SELECT user_id FROM eligible WHERE is_tested),
offered AS (
    SELECT * FROM liked SEMI JOIN tested USING (user_id)
    JOIN (SELECT item_id, count(*) AS n_ratings FROM {ratings_table} GROUP BY ALL) USING (item_id)),
held_out AS ({build_top_k_sql("offered", "user_id", "n_ratings", "item_id", 5)}),
train AS (SELECT * FROM {ratings_table} ANTI JOIN held_out USING (user_id, item_id))"""


def build_average_precision_sql(recommendations_table: str) -> str:
    """Build a query for each test user's hit count and average precision from ``user_id, rank, item_id`` rows."""
    return f"""
    SELECT user_id, count(rank) AS n_hits, coalesce(sum(hit_number / rank), 0) / 5 AS average_precision
    FROM tested LEFT JOIN (
        SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS hit_number
        FROM {recommendations_table} SEMI JOIN held_out USING (user_id, item_id)) USING (user_id)
    GROUP BY user_id"""


def build_popular_unseen_sql(ratings_table: str, targets_table: str) -> str:
    """Build a query for the five most rated items that each target user has not rated."""
    unseen_sql = f"""(
        SELECT * FROM (SELECT * FROM {targets_table}, (SELECT item_id, count(*) AS n_ratings FROM {ratings_table} GROUP BY ALL))
        ANTI JOIN {ratings_table} USING (user_id, item_id))"""
    return build_top_k_sql(unseen_sql, "user_id", "n_ratings", "item_id", 5)


def build_filled_lists_cte(lists_table: str, key: str, ratings_table: str) -> str:
    """Build the ``filled`` CTE: five ``key, rank, listed_item_id, item_id`` rows per list.

    Empty positions are filled by deterministic sampling from the 100 most popular items.
    """
    return f"""
pool AS (
    SELECT coalesce(list(item_id ORDER BY n DESC, item_id), []) AS ids
    FROM (SELECT item_id, count(*) AS n FROM {ratings_table} GROUP BY ALL ORDER BY n DESC, item_id LIMIT 100)),
filled AS (
    SELECT {key}, place::INT AS rank, item_ids[place] AS listed_item_id,
           coalesce(item_ids[place], ids[1 + {draw(f"'42:fill:' || {key} || ':' || place")} % nullif(len(ids), 0)])
               AS item_id
    FROM {lists_table}, pool, range(1, 6) AS places(place))"""


def build_line_parsing_ctes(
    table: str, fields: dict[str, str], allows_more_fields: bool = True
) -> str:
    """Build CTEs ``<table>_judged`` (all lines), ``<table>_parsed`` (no headers) and ``<table>_rows`` (valid rows)."""
    field_exprs = {
        name: f"""CASE WHEN regexp_full_match(split_part(line, ',', {i}), '[ \\t]*[+-]?[0-9]+[ \\t]*')
                  THEN try_cast(trim(split_part(line, ',', {i}), ' ' || chr(9)) AS {data_type}) END"""
        for i, (name, data_type) in enumerate(fields.items(), 1)
    }
    conditions = [f"{expr} IS NOT NULL" for expr in field_exprs.values()]
    if not allows_more_fields:
        conditions.append(f"len(string_split(line, ',')) = {len(fields)}")
    typed_cols = ", ".join(
        f"if(is_good, {expr}, NULL) AS {name}" for name, expr in field_exprs.items()
    )
    return f"""
{table}_judged AS (
    SELECT *, line = first_value(line) OVER (PARTITION BY file_name ORDER BY line_no) AS is_header,
           {" AND ".join(conditions)} AS is_good
    FROM {table}),
{table}_parsed AS (
    SELECT file_name, {typed_cols}, if(is_good, NULL, line) AS bad_line FROM {table}_judged WHERE NOT is_header),
{table}_rows AS (SELECT * EXCLUDE (bad_line) FROM {table}_parsed WHERE bad_line IS NULL)"""


RATING_LINES_CTE = build_line_parsing_ctes(
    "rating_lines", {"user_id": "BIGINT", "item_id": "BIGINT", "rating": "INT"}
)
FEATURE_LINES_CTE = build_line_parsing_ctes(
    "feature_lines", {"item_id": "BIGINT", "feature_id": "BIGINT"}
)
TARGET_LINES_CTE = build_line_parsing_ctes(
    "target_lines", {"user_id": "BIGINT"}, allows_more_fields=False
)
