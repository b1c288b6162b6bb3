"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tastemesh import create_session

JVM_OPTIONS = "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
TIMESTAMP = pa.timestamp("us", "UTC")
LINES = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)
ARROW_SCHEMAS = {
    "ratings": pa.schema(
        {"user_id": pa.int64(), "item_id": pa.int64(), "rating": pa.int32()}
    ),
    "item_features": pa.schema({"item_id": pa.int64(), "feature_id": pa.int64()}),
    "target_users": pa.schema({"user_id": pa.int64()}),
    "rating_lines": LINES,
    "feature_lines": LINES,
    "target_lines": LINES,
    "rating_events": pa.schema(
        {
            "event_id": pa.int64(),
            "user_id": pa.int64(),
            "item_id": pa.int64(),
            "rating": pa.int32(),
            "rated_at": TIMESTAMP,
            "received_at": TIMESTAMP,
        }
    ),
    "served_lists": pa.schema(
        {
            "list_id": pa.int64(),
            "run_name": pa.string(),
            "user_id": pa.int64(),
            "item_ids": pa.list_(pa.int64()),
            "served_at": TIMESTAMP,
        }
    ),
}


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session tuned for many small jobs, with implicit cross joins disabled."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    spark = create_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample data directory for ``scale``, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def _arrow_table(table_name: str, rows: Iterable[Sequence[object]]) -> pa.Table:
    schema = ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence[object]]) -> None:
    pq.write_table(_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence[object]]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in ARROW_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(_normalize_value, rows), key=sort_key)


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(row, expected_row)
        )
        assert (
            rows_match
        ), f"found {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named table."""
    return spark.createDataFrame(_arrow_table(table_name, rows))


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def read_exported_text(export_dir: Path) -> str:
    """Concatenate the part files of a CSV export in filename order, preserving line endings."""
    return "".join(
        part.read_bytes().decode() for part in sorted(export_dir.glob("part-*"))
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
