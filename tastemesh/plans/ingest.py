"""Load raw CSV files into typed tables and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.relational import union_all
from tastemesh.plans.identity import describe_files
from tastemesh.session import map_concurrently
from tastemesh.sources.deliveries import (
    LAYOUTS,
    Delivery,
    FileLayout,
    check_files,
    resolve_input_path,
    add_line_numbers,
    parse_text,
    read_text,
)
from tastemesh.sources.folders import Folder, RunFolder


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match its file layout."""


@dataclass(frozen=True)
class Loaded:
    """An ingested table, partitioned into ``status=loaded`` (typed rows) and ``status=quarantined`` (bad lines)."""

    table: DataFrame
    layout: FileLayout

    @property
    def lines(self) -> DataFrame:
        """All non-header lines, with ``file_name``, the parsed fields and ``bad_line``."""
        return self.table.drop("status")

    @property
    def rows(self) -> DataFrame:
        return self.table.filter("status = 'loaded'").select(*self.layout.fields)

    @property
    def quarantined(self) -> DataFrame:
        return self.table.filter("status = 'quarantined'").select(
            "file_name", "bad_line"
        )


def ingest(
    folder: Folder, source: str, layout: FileLayout, strict: bool = False
) -> Loaded:
    """Parse the files under ``source`` once and publish them in ``folder`` under the layout's name.

    With ``strict``, a malformed line raises ``MalformedLineError`` and nothing is published.
    """
    parsed = parse_text(read_text(folder.spark, source), layout, source)
    parsed = parsed.selectExpr(
        "*", "if(bad_line IS NULL, 'loaded', 'quarantined') AS status"
    )

    def read(path: str) -> Loaded:
        return Loaded(folder.spark.read.schema(parsed.schema).parquet(path), layout)

    def write(path: str) -> None:
        parsed.write.partitionBy("status").parquet(path)
        if strict and (bad_row := read(path).quarantined.first()):
            raise MalformedLineError(
                f"{bad_row.file_name} has the malformed line {bad_row.bad_line!r}"
            )

    return read(folder.publish(layout.name, write))


def load_files(
    spark: SparkSession,
    source: str,
    output_dir: str,
    layout: FileLayout,
    strict: bool = False,
) -> Loaded:
    """Run ``ingest`` as a standalone job with its own run folder."""
    run = RunFolder(
        spark,
        output_dir,
        {"job": "load", layout.name: describe_files(spark, source), "strict": strict},
    )
    loaded = ingest(run, source, layout, strict)
    run.mark_complete()
    return loaded


def start_run(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    layouts: Sequence[FileLayout],
    **settings: object,
) -> tuple[RunFolder, list[DataFrame]]:
    """Create or resume a job's run folder and ingest the delivery's files for each layout into it."""
    sources = {
        layout.name: resolve_input_path(spark, delivery, layout) for layout in layouts
    }
    fingerprints = map_concurrently(
        spark, partial(describe_files, spark), sources.values()
    )
    run = RunFolder(spark, output_dir, settings | dict(zip(sources, fingerprints)))
    return run, map_concurrently(
        spark, lambda layout: ingest(run, sources[layout.name], layout).rows, layouts
    )


def validate_files(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Run ``check_files`` for each layout present in the delivery and union the reports."""
    reports = []
    for layout in LAYOUTS:
        try:
            source = resolve_input_path(spark, delivery, layout)
        except FileNotFoundError:
            continue
        reports.append(
            check_files(add_line_numbers(read_text(spark, source), source), layout)
        )
    if not reports:
        raise FileNotFoundError(f"{delivery} holds no ratings, features or targets")
    return union_all(reports)
