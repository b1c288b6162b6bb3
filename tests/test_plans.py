"""End-to-end tests for batch job output, failure handling and resumption. Malformed lines are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from tastemesh.plans.ingest import MalformedLineError, load_files, validate_files
from tastemesh.plans.profiles import export_profiles
from tastemesh.sources.deliveries import RATINGS, HiddenFile
from tests.support import assert_rows, read_exported_text, write_files

DELIVERY = {
    "ratings/a.csv": "userId,itemId,rating\n1,10,4\n1,20,8\n1,20,2\n2,10,9\noops\n",
    "ratings/b.csv": "9,9,9\n2,30,5\n3,40,1\n",
    "features.csv": "itemId,featureId\n10,7\n20,7\n20,8\n20,8\n50,8\n",
    "targets.csv": "userId\n2\n1\n2\n77\n",
}


@pytest.fixture
def input_dir(tmp_path) -> str:
    return write_files(tmp_path / "input", DELIVERY)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def list_part_files(output_dir: Path) -> set[Path]:
    return {path for path in output_dir.rglob("part-*") if "_pending" not in str(path)}


def read_unwrapped_export(export_dir: Path) -> str:
    """Return an export's lines joined by spaces, stripping quotes and the pagination wrapper of single-page keys."""
    lines = read_exported_text(export_dir).replace('"', "").split()
    return " ".join(
        re.sub(r"\{page:1,n_pages:1,members:(.*)\}", r"\1", line) for line in lines
    )


def test_load_quarantines_malformed_lines_and_raises_in_strict_mode(
    spark, input_dir, output
):
    source_dir = f"{input_dir}/ratings"
    load_result = load_files(spark, source_dir, str(output / "lenient"), RATINGS)
    assert_rows(load_result.quarantined, [("a.csv", "oops")])
    assert load_result.rows.count() == 6
    with pytest.raises(MalformedLineError, match="a.csv.*oops"):
        load_files(spark, source_dir, str(output / "strict"), RATINGS, strict=True)
    assert not (output / "strict" / "ratings").exists()
    assert (
        load_files(
            spark, f"{source_dir}/b.csv", str(output / "sound"), RATINGS, strict=True
        ).rows.count()
        == 2
    )


@pytest.mark.parametrize(
    "change", [{"c.csv": "header\n5,5,5\n"}, {"b.csv": "9,9,9\n2,30,5\n3,40,2\n"}]
)
def test_rerun_with_changed_input_raises(spark, input_dir, output, change):
    load_files(spark, f"{input_dir}/ratings", str(output), RATINGS)
    write_files(Path(input_dir, "ratings"), change)
    with pytest.raises(ValueError, match="other settings"):
        load_files(spark, f"{input_dir}/ratings", str(output), RATINGS)


@pytest.mark.parametrize("name", ["_b.csv", "late/.b.csv", "_late/b.csv"])
def test_rejects_hidden_data_files_that_spark_would_skip(
    spark, input_dir, output, name
):
    source_dir = write_files(
        Path(input_dir, "ratings"),
        {"_SUCCESS": "", "_temporary/0/_x": "", ".c.csv.tmp": "h"},
    )
    validate_files(spark, {"ratings": source_dir})
    write_files(Path(source_dir), {name: "header\n1,2,3\noops\n"})
    with pytest.raises(HiddenFile):
        load_files(spark, source_dir, str(output), RATINGS, strict=True)
    with pytest.raises(HiddenFile):
        validate_files(spark, input_dir)


def test_validation_reports_first_malformed_line_and_missing_headers(spark, input_dir):
    report_df = validate_files(spark, input_dir).select(
        "source", "file_name", "first_bad_line_no", "header_missing"
    )
    expected = [
        ("ratings", "a.csv", 6, False),
        ("ratings", "b.csv", None, True),
        ("features", "features.csv", None, False),
        ("targets", "targets.csv", None, False),
    ]
    assert_rows(report_df, expected)


def test_each_profile_is_exported_separately(spark, input_dir, output):
    expected_summary = [
        (1, 2, 6.0, 1, 2, 2, 3),
        (2, 2, 7.0, 1, 1, 1, 1),
        (3, 1, 1.0, 1, 0, 0, 0),
    ]
    assert_rows(
        export_profiles(spark, input_dir, str(output / "whole")), expected_summary
    )
    expected = {
        "user_mean": "1,6.0 2,7.0 3,1.0",
        "user_ratings": "1,{10:4,20:8} 2,{10:9,30:5} 3,{40:1}",
        "user_centered_ratings": "1,{10:-2.0,20:2.0} 2,{10:2.0,30:-2.0} 3,{40:0.0}",
        "user_positive_items": "1,[20] 2,[10] 3,[40]",
        "user_negative_items": "1,[10,20] 2,[30] 3,[]",
        "user_feature_counts": "1,{7:2,8:1} 2,{7:1} 3,{}",
        "item_ratings": "10,{1:4,2:9} 20,{1:8} 30,{2:5} 40,{3:1}",
        "item_positive_users": "10,[2] 20,[1] 30,[] 40,[3]",
        "item_negative_users": "10,[1] 20,[1] 30,[2] 40,[]",
        "item_features": "10,[7] 20,[7,8] 50,[8]",
        "feature_items": "7,[10,20] 8,[20,50]",
    }
    assert {
        name: read_unwrapped_export(output / "whole" / name) for name in expected
    } == expected
    assert_rows(
        export_profiles(spark, input_dir, str(output / "paged"), page_size=1),
        expected_summary,
    )
    line_template = '{},"{{""page"":{},""n_pages"":{},""members"":[{}]}}"\r\n'
    single_page_csv, paginated_csv = (
        read_exported_text(output / run / "feature_items") for run in ("whole", "paged")
    )
    assert single_page_csv.startswith(line_template.format(7, 1, 1, "10,20"))
    assert paginated_csv.startswith(
        line_template.format(7, 1, 2, 10) + line_template.format(7, 2, 2, 20)
    )
