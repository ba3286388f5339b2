"""Tests for listing and reading files in landing folders."""

import os

import pytest

from mainsight.sources import landing, logger_files
from mainsight.sources.inputs import Inputs
from tests.building import make_landed_file, collect_sorted, make_series_file
from tests.watching import get_physical_plan, spy_on_results, get_shuffle_keys


def write_landing_files(root, files: dict[str, str]) -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)


def test_deeply_nested_directories_are_listed_in_parallel(spark, tmp_path):
    paths = [
        f"archive/2026/site/{day:02d}/{point}.csv"
        for day in range(32)
        for point in range(3)
    ]
    paths += ["archive/.a/_b/c d%20/1.csv", "archive/2.csv"]
    write_landing_files(tmp_path, dict.fromkeys(paths, ""))
    (tmp_path / "archive" / "empty").mkdir()
    listing_df = landing.list_files(
        spark, landing.build_landing_roots(tmp_path, ["archive", "gone"])
    )
    assert collect_sorted(listing_df, "file_path") == sorted(paths)
    files_per_task = [
        spark.read.parquet(part_file).filter("length IS NOT NULL").count()
        for part_file in listing_df.inputFiles()
    ]
    num_tasks = min(spark.sparkContext.defaultParallelism, 32)
    assert max(files_per_task) <= 2 * len(paths) / num_tasks


def test_listing_prunes_excluded_folders_and_files(spark, tmp_path, monkeypatch):
    included = ["live/1.csv", "live/catalog/2.csv"]
    excluded = [
        "live/Backup/a/b/c/1.csv",
        "live/catalog/log/2.csv",
        "live/1_alm.csv",
        "live/~$1.csv",
        "live/1.zip",
    ]
    write_landing_files(tmp_path, dict.fromkeys([*included, *excluded], ""))
    os.mkfifo(tmp_path / "live" / "pipe.csv")
    (tmp_path / "live" / "broken.csv").symlink_to(tmp_path / "nowhere")
    listed_levels = spy_on_results(monkeypatch, landing, "materialize_as_table")
    listing_df = landing.list_files(
        spark,
        landing.build_landing_roots(tmp_path, ["live"]),
        logger_files.build_path_filter(),
    )
    assert (
        collect_sorted(listing_df, "file_path") == included and len(listed_levels) == 2
    )


def test_spark_reader_fallback_raises_on_hidden_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_is_listable", lambda uri: False)
    write_landing_files(tmp_path, {"live/a/1.csv": "x"})
    files_df = landing.read_landing_folder(spark, tmp_path, ["live"])
    assert collect_sorted(files_df, "file_path", "content") == [("live/a/1.csv", b"x")]
    write_landing_files(tmp_path, {"live/_old/1.csv": "x", "live/2.csv": ""})
    with pytest.raises(landing.HiddenFilesError, match="2 files"):
        landing.read_landing_folder(spark, tmp_path, ["live"])


def test_only_oversized_file_content_is_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "OVERSIZED_BYTES", 500)
    monkeypatch.setattr(logger_files, "LINES_PER_PIECE", 10)

    def parse_readings():
        return logger_files.parse_file_readings(
            landing.read_landing_folder(spark, tmp_path, ["live"])
        )

    write_landing_files(tmp_path, {"live/1.csv": make_series_file("05/01/2026,1")})
    assert get_shuffle_keys(parse_readings()) == []
    write_landing_files(
        tmp_path,
        {
            "live/2.csv": make_series_file(
                *(f"05/01/2026,{value}" for value in range(100))
            )
        },
    )
    readings_df = parse_readings()
    assert (
        get_shuffle_keys(readings_df) == ["file_path, first_line_no"]
        and get_physical_plan(readings_df).count("MapInArrow") == 2
    )
    expected = [("0001", 4, 1), *(("0002", value + 4, value) for value in range(100))]
    assert (
        sorted(collect_sorted(readings_df, "point_code", "line_no", "raw_value"))
        == expected
    )


def test_file_table_with_a_split_per_core_is_parsed_without_shuffle(
    spark, inputs_of, request
):
    input_dir = inputs_of(
        landing_files=[make_landed_file("live/1.csv", make_series_file("05/01/2026,1"))]
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    plan = get_physical_plan(
        logger_files.parse_file_readings(Inputs(spark, input_dir).landing_files)
    )
    assert "Exchange" not in plan and plan.count("FileScan") == 1
