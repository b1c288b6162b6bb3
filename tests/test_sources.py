"""Test delivery parsing, exports, run folders and intermediate tables. Malformed lines are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from tastemesh.sources.deliveries import (
    RATINGS,
    TARGETS,
    add_line_numbers,
    parse_text,
    read_text,
)
from tastemesh.sources.exports import read_keyed, read_lists, write_keyed, write_lists
from tastemesh.sources.folders import RunFolder
from tastemesh.sources.scratch import materialize, scratch_scope, resolve_shared_folder
from tests.odd_tables import CORRUPTED_LINES, HIGHEST_ID, LOWEST_ID
from tests.support import assert_rows, read_exported_text, settings, write_files


def parse(spark, folder: str, layout=RATINGS):
    return parse_text(read_text(spark, folder), layout, folder)


class TestDeliveries:
    def test_drops_lines_matching_each_files_header(self, spark, tmp_path):
        files = {
            "a b+c%41.csv": "u,i,r\r\n1,2,3\r\nu,i,r\r\n1,2,3",
            "old/b.csv": "4,5,6\n7,8,9\n4,5,6\nu,i,r\n",
        }
        folder = write_files(tmp_path / "in box", files | {"empty.csv": ""})
        Path(folder, "d.csv.gz").write_bytes(gzip.compress(b"h\n0,0,0\n"))
        expected = [
            ("a b+c%41.csv", 1, 2, 3, None),
            ("a b+c%41.csv", 1, 2, 3, None),
            ("old/b.csv", 7, 8, 9, None),
            ("old/b.csv", None, None, None, "u,i,r"),
            ("d.csv.gz", 0, 0, 0, None),
        ]
        assert_rows(parse(spark, folder), expected)

    def test_accepts_only_plain_integers_in_range(self, spark, tmp_path):
        folder = write_files(
            tmp_path, {"a.csv": "\n".join(["header", *CORRUPTED_LINES])}
        )
        accepted = [
            (1, 2, 3, None),
            (1, -2, 3, None),
            (LOWEST_ID, HIGHEST_ID, -(2**31), None),
        ]
        rejected = [(None, None, None, line) for line in CORRUPTED_LINES[:-3]]
        assert_rows(parse(spark, folder).drop("file_name"), accepted + rejected)

    def test_rejects_target_lines_with_extra_fields(self, spark, tmp_path):
        folder = write_files(tmp_path, {"a.csv": "userId\n 4\t\n5,\n6,7\n"})
        assert_rows(
            parse(spark, folder, TARGETS).drop("file_name"),
            [(4, None), (None, "5,"), (None, "6,7")],
        )

    def test_header_and_line_numbers_are_correct_across_splits(self, spark, tmp_path):
        lines = [f"{number},1,1" for number in range(3000, 0, -1)]
        folder = write_files(tmp_path, {"a.csv": "\n".join(lines), "b.csv": "x\ny"})
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "2000",
                "spark.sql.files.openCostInBytes": "1",
            },
        ):
            assert read_text(spark, folder).select("split").distinct().count() > 10
            expected = [("a.csv", number, line) for number, line in enumerate(lines, 1)]
            expected += [("b.csv", 1, "x"), ("b.csv", 2, "y")]
            assert_rows(add_line_numbers(read_text(spark, folder), folder), expected)
            assert_rows(
                parse(spark, folder).select("user_id").dropna(),
                [(user,) for user in range(1, 3000)],
            )


class TestExports:
    def test_writes_lists_in_delivery_format(self, spark, tmp_path):
        lists_df = spark.sql(
            "VALUES (10, array(3, 3)), (2, array()), (1, array(5, 3, 4))"
        ).toDF("user_id", "item_ids")
        write_lists(lists_df, str(tmp_path / "lists"), single_file=True)
        assert (
            read_exported_text(tmp_path / "lists")
            == "userId,RecommendedItemIds\r\n1,5 3 4 \r\n2,\r\n10,3 3 \r\n"
        )
        assert_rows(
            read_lists(spark, str(tmp_path / "lists")).select("user_id", "item_ids"),
            lists_df.collect(),
        )

    def test_keys_are_sorted_across_part_files(self, spark, tmp_path):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            write_keyed(
                spark.range(200).repartition(3).selectExpr("id", "-id AS value"),
                str(tmp_path / "pairs"),
            )
        assert len(list((tmp_path / "pairs").glob("part-*"))) > 1
        assert read_exported_text(tmp_path / "pairs") == "".join(
            f"{key},{-key}\r\n" for key in range(200)
        )

    def test_serializes_map_as_single_json_field(self, spark, tmp_path):
        path = str(tmp_path / "maps")
        write_keyed(
            spark.sql("VALUES (1, map(2, 7, 10, 8)), (2, map())").toDF(
                "user_id", "value"
            ),
            path,
        )
        assert (
            read_exported_text(tmp_path / "maps")
            == '1,"{""2"":7,""10"":8}"\r\n2,{}\r\n'
        )
        assert_rows(
            read_keyed(spark, path, "user_id", "value", "MAP<STRING, INT>"),
            [(1, {"2": 7, "10": 8}), (2, {})],
        )


class TestFolders:
    def test_run_folder_rejects_mismatched_settings(self, spark, tmp_path):
        RunFolder(spark, str(tmp_path), {"k": 1})
        RunFolder(spark, str(tmp_path), {"k": 1})
        with pytest.raises(ValueError, match="other settings"):
            RunFolder(spark, str(tmp_path), {"k": 2})

    def test_run_folder_rejects_unmanaged_files(self, spark, tmp_path):
        with pytest.raises(ValueError, match="no run wrote"):
            RunFolder(spark, write_files(tmp_path, {"lists/mine.csv": ""}), {})

    @pytest.mark.parametrize(
        "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
    )
    def test_cluster_requires_shared_checkpoint_dir(self, master):
        assert resolve_shared_folder("hdfs:///shared", master) == "hdfs:///shared"
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            resolve_shared_folder(None, master)

    def test_scratch_scope_deletes_only_its_own_intermediate_tables(self, spark):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark):
            scoped_path = Path(
                materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
            )
            assert (
                scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
                and scoped_path.exists()
            )
        assert not scoped_path.exists()
        assert outer_df.count() == 3
