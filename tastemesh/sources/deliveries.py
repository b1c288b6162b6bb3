"""Parse raw CSV deliveries with fixed positional fields, comma delimiters and no quoting.

The first line of a file is always treated as its header, and every line equal to it is dropped to
handle concatenated exports. Spark's CSV reader cannot do that or distinguish the text of a
malformed line from an empty field, so files are read as text and parsed in SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.sources.folders import Folder
from tastemesh.sources.scratch import materialize
from tastemesh.sources.tables import BATCH_BYTES, file_stream

INTEGER_FIELD = r"[ \t]*[+-]?[0-9]+[ \t]*"
# Hidden files that are safe to ignore: job markers, checksums and in-progress copies.
MARKER_FILE_PATTERN = r"_SUCCESS|_temporary|_spark_metadata|\.DS_Store|.*\.(crc|tmp)"

Delivery = str | Mapping[str, str]
"""A folder containing each input under its layout name, or a mapping from layout name to path."""


class HiddenFile(ValueError):
    """Raised when a delivery contains a hidden file that Spark would silently skip."""


@dataclass(frozen=True)
class FileLayout:
    """An input file's name within a delivery, and the names and types of its leading fields."""

    name: str
    fields: Mapping[str, str]
    allows_more_fields: bool = True

    def values(self, line_col: str) -> dict[str, str]:
        """Return a SQL expression that parses each field, yielding null if the cast fails."""
        parts = f"split({line_col}, ',', {len(self.fields) + 1})"
        return {
            name: f"try_cast(get({parts}, {i}) AS {dtype})"
            for i, (name, dtype) in enumerate(self.fields.items())
        }

    def is_well_formed(self, line_col: str) -> str:
        """Return a SQL predicate that checks whether a line matches this layout."""
        suffix = r"(,|\z)" if self.allows_more_fields else r"\z"
        pattern = "^" + ",".join([INTEGER_FIELD] * len(self.fields)) + suffix
        casts_succeed = " AND ".join(
            f"{expr} IS NOT NULL" for expr in self.values(line_col).values()
        )
        return f"({line_col} RLIKE r'{pattern}' AND {casts_succeed})"


RATINGS = FileLayout(
    "ratings", {"user_id": "BIGINT", "item_id": "BIGINT", "rating": "INT"}
)
FEATURES = FileLayout("features", {"item_id": "BIGINT", "feature_id": "BIGINT"})
TARGETS = FileLayout("targets", {"user_id": "BIGINT"}, allows_more_fields=False)
LAYOUTS = (RATINGS, FEATURES, TARGETS)


def resolve_input_path(
    spark: SparkSession, delivery: Delivery, layout: FileLayout
) -> str:
    """Return the input path for ``layout``: an explicit path, a subfolder such as ``ratings``, or a CSV file."""
    if isinstance(delivery, Mapping):
        if layout.name not in delivery:
            raise FileNotFoundError(f"No path is given for {layout.name}")
        return delivery[layout.name]
    folder = Folder(spark, delivery)
    for name in (layout.name, f"{layout.name}.csv"):
        if folder.holds(name):
            return folder.child(name)
    raise FileNotFoundError(
        f"{delivery} has neither {layout.name}/ nor {layout.name}.csv"
    )


def reject_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise ``HiddenFile`` if a name under ``path`` starts with ``_`` or ``.`` and is not a known marker."""
    folder = Folder(spark, path)
    for rel_path in (
        [folder.path.rpartition("/")[2]] if folder.is_file() else folder.find("[_.]*")
    ):
        parts = rel_path.split("/")
        if parts[-1].startswith(("_", ".")) and not any(
            re.fullmatch(MARKER_FILE_PATTERN, part) for part in parts
        ):
            raise HiddenFile(
                f"Spark cannot read {rel_path} in {path}: rename it so that it starts with neither _ nor ."
            )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``file_path, split, line``. Large files are read in parallel splits."""
    reject_hidden_files(spark, path)
    return _with_file_metadata(
        spark.read.option("recursiveFileLookup", True).text(path)
    )


def stream_text(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream files arriving in a folder with the ``read_text`` schema. Each micro-batch contains whole files."""
    reject_hidden_files(spark, path)
    return _with_file_metadata(
        file_stream(spark, batch_bytes).option("recursiveFileLookup", True).text(path)
    )


def _build_relative_path_sql(text_df: DataFrame, root: str) -> str:
    """Build SQL that decodes the ``file_path`` URI to a path relative to ``root``, or its name if it is ``root``."""
    path_sql = "url_decode(replace(regexp_replace(file_path, '^[^/]*:(//[^/]*)?', ''), '+', '%2B'))"
    relative_sql = f"substr({path_sql}, {len(Folder(text_df.sparkSession, root).absolute_path().rstrip('/')) + 2})"
    return f"coalesce(nullif({relative_sql}, ''), substring_index({path_sql}, '/', -1))"


def parse_text(text_df: DataFrame, layout: FileLayout, root: str) -> DataFrame:
    """Parse each non-header line into ``file_name`` (relative to ``root``), the layout's fields and ``bad_line``.

    A malformed line has null fields and its raw text in ``bad_line``. ``text_df`` must come directly
    from ``read_text`` or be a micro-batch of ``stream_text``, so that its rows are in file order.
    """
    first_splits = text_df.filter("split = 0").selectExpr(
        "*", "monotonically_increasing_id() AS place"
    )
    headers = summarize(first_splits, "file_path", header="min_by(line, place)")
    headers = headers.selectExpr(
        "*", f"{_build_relative_path_sql(text_df, root)} AS file_name"
    )
    # A left join ensures that only the headers can be broadcast, never the lines.
    data_lines = join_skewed(text_df, headers, "file_path", "left").filter(
        "line IS DISTINCT FROM header"
    )
    return data_lines.selectExpr(
        "*", f"{layout.is_well_formed('line')} AS is_good"
    ).selectExpr(
        "file_name",
        *(
            f"if(is_good, {expr}, NULL) AS {name}"
            for name, expr in layout.values("line").items()
        ),
        "if(is_good, NULL, line) AS bad_line",
    )


def add_line_numbers(text_df: DataFrame, root: str) -> DataFrame:
    """Convert ``read_text`` output to ``file_name, line_no, line`` using per-split positions and offsets."""
    indexed = materialize(
        text_df.selectExpr("*", "monotonically_increasing_id() AS place")
    )
    splits = summarize(
        indexed, ["file_path", "split"], n="count(*)", first_place="min(place)"
    ).selectExpr(
        "*",
        f"{_build_relative_path_sql(text_df, root)} AS file_name",
        "sum(n) OVER (PARTITION BY file_path ORDER BY split) - n AS lines_before",
    )
    return indexed.join(splits, ["file_path", "split"]).selectExpr(
        "file_name", "lines_before + place - first_place + 1 AS line_no", "line"
    )


def check_files(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Validate ``file_name, line_no, line`` rows and report, per file, whether and why a strict load would fail.

    ``header_missing`` flags files whose first line is a valid record, which would be dropped on load.
    """
    headers = summarize(lines, "file_name", header="min_by(line, line_no)")
    headers = headers.selectExpr(
        "*", f"{layout.is_well_formed('header')} AS header_missing"
    )
    classified = join_skewed(lines, headers, "file_name").selectExpr(
        "*",
        "line = header AS is_header",
        f"line != header AND NOT {layout.is_well_formed('line')} AS is_bad",
    )
    report = summarize(
        classified,
        "file_name",
        n_lines="count(*)",
        n_header_lines="count_if(is_header)",
        n_valid="count_if(NOT is_header AND NOT is_bad)",
        n_malformed="count_if(is_bad)",
        first_bad_line_no="min(if(is_bad, line_no, NULL))",
        loadable="NOT max(is_bad)",
        header_missing="max(header_missing)",
    )
    return report.selectExpr(f"'{layout.name}' AS source", "*")
