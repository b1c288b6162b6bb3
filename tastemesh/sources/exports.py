"""Writers and matching readers for the CSV export formats.

An export is a folder of part files. Rows are sorted by key within and across parts, so reading the
parts in name order gives one sorted file. Sorting samples its input first, so pass a materialized
table if the rows are expensive to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from tastemesh.operators.relational import top_row

# Column headers and line terminator of the recommendation list export format.
LIST_USER_HEADER = "userId"
LIST_ITEMS_HEADER = "RecommendedItemIds"
LINE_END = "\r\n"


def _csv_writer(rows: DataFrame, single_file: bool) -> DataFrameWriter:
    writer = (rows.coalesce(1) if single_file else rows).write
    return writer.options(
        lineSep=LINE_END, escape='"', emptyValue="", ignoreTrailingWhiteSpace=False
    )


def write_lists(
    lists: DataFrame,
    path: str,
    partition_by: str | None = None,
    single_file: bool = False,
) -> None:
    """Write ``user_id, item_ids`` as lines such as ``1,3 4 5 ``, with a space after every item.

    ``partition_by`` names a string column to partition the output by. ``single_file`` coalesces to
    one task, for small exports whose consumer cannot read multiple part files.
    """
    partition_cols = [partition_by] if partition_by else []
    rows = lists.selectExpr(
        *(f"url_encode({name}) AS {name}" for name in partition_cols),
        f"user_id AS {LIST_USER_HEADER}",
        f"concat_ws(' ', CAST(item_ids AS ARRAY<STRING>), '') AS {LIST_ITEMS_HEADER}",
    )
    writer = _csv_writer(rows.orderBy(*partition_cols, LIST_USER_HEADER), single_file)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(
        path, header=True
    )


def read_lists(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> DataFrame:
    """Read a list export as ``user_id``, the raw ``recommended_item_ids`` text and the parsed ``item_ids``."""
    partition_cols = [partition_by] if partition_by else []
    schema = ", ".join(
        [
            f"{LIST_USER_HEADER} BIGINT",
            *(f"{name} STRING" for name in [LIST_ITEMS_HEADER, *partition_cols]),
        ]
    )
    items_sql = f"coalesce({LIST_ITEMS_HEADER}, '')"
    return spark.read.csv(path, schema, header=True).selectExpr(
        *(f"url_decode(coalesce({name}, '')) AS {name}" for name in partition_cols),
        f"{LIST_USER_HEADER} AS user_id",
        f"{items_sql} AS recommended_item_ids",
        f"CAST(array_remove(split({items_sql}, ' '), '') AS ARRAY<BIGINT>) AS item_ids",
    )


def write_keyed(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write two columns as headerless ``key,value`` lines, serializing arrays, maps and structs as JSON."""
    key_col, value_col = rows.columns
    if isinstance(rows.schema[value_col].dataType, (ArrayType, MapType, StructType)):
        rows = rows.selectExpr(key_col, f"to_json({value_col}) AS {value_col}")
    _csv_writer(rows.orderBy(key_col), single_file).csv(path)


def write_latest_values(
    rows: DataFrame, key_col: str, value_col: str, order_by: str, path: str
) -> None:
    """Write the latest value per key with ``write_keyed``. ``order_by`` must sort the latest row first."""
    write_keyed(top_row(rows, key_col, order_by).select(key_col, value_col), path)


def read_keyed(
    spark: SparkSession, path: str, key_col: str, value_col: str, value_type: str
) -> DataFrame:
    """Read a key-value export. JSON keys are always strings, so a map type must be ``MAP<STRING, ...>``."""
    rows = spark.read.csv(path, f"{key_col} BIGINT, {value_col} STRING", escape='"')
    parse_sql = (
        f"from_json({value_col}, '{value_type}')"
        if "<" in value_type
        else f"CAST({value_col} AS {value_type})"
    )
    return rows.selectExpr(key_col, f"{parse_sql} AS {value_col}")


def write_pages(pages: DataFrame, path: str) -> None:
    """Write a key, ``page``, ``n_pages`` and a collection as ``key,value`` lines, sorted by key and page.

    The value is always JSON of the form ``{"page": 1, "n_pages": 2, "members": ...}``, even for a single page.
    """
    key_col, _, _, members_col = pages.columns
    lines = pages.selectExpr(
        key_col,
        "page",
        f"to_json(struct(page, n_pages, {members_col} AS members)) AS value",
    )
    _csv_writer(lines.orderBy(key_col, "page").drop("page"), single_file=False).csv(
        path
    )


def read_pages(
    spark: SparkSession, path: str, key_col: str, members_col: str, members_type: str
) -> DataFrame:
    """Read a paginated export. The type restrictions of ``read_keyed`` apply."""
    lines = read_keyed(
        spark,
        path,
        key_col,
        "value",
        f"STRUCT<page: INT, n_pages: INT, members: {members_type}>",
    )
    return lines.select(key_col, "value.*").withColumnRenamed("members", members_col)
