"""Tests for logger file ingestion, from raw bytes to the readings table. Malformed files are synthetic."""

import logging
import os

from pyspark.sql import functions as F

from mainsight.plans import sensor_loads
from mainsight.plans.runs import EXTRACTED, REJECTED, LoadCounts, Run
from mainsight.queries import sensor_feeds
from mainsight.sources.inputs import Inputs
from mainsight.sources.logger_files import LINES_PER_PIECE
from tests.building import (
    at,
    make_landed_file,
    collect_sorted,
    make_point,
    make_series_file,
)
from tests.comparing import collect_rows


def test_inventory_filters_and_classifies_files_by_path(spark, inputs_of):
    included = [
        "live/7.csv",
        "live/catalog/55_3_inx.csv",
        "archive/a/12345_001.csv",
        "live/B7_x_INX_2.csv",
    ]
    excluded = [
        "live/7_ALM.csv",
        "live/7_log.csv",
        "live/~$7.csv",
        "live/Backup/a/7.csv",
        "live/7.txt",
        "other/7.csv",
    ]
    files = [make_landed_file(path, "a\r\n \t\rb\n\n") for path in included + excluded]
    inventory_df = sensor_feeds.logger_file_inventory(
        spark, inputs_of(landing_files=files)
    )
    assert collect_sorted(
        inventory_df,
        "point_code",
        "channel_no",
        "is_counter",
        "source_code",
        "line_count",
    ) == [
        ("0007", "01", False, "PMAC_LIVE", 2),
        ("0055", "03", True, "PMAC_LIVE", 2),
        ("12345", "001", False, "PMAC_ARCHIVE", 2),
        ("B7", "x", True, "PMAC_LIVE", 2),
    ]


def test_infers_channel_kind_unit_and_sides_from_header(spark, inputs_of):
    expected = {
        '"Time","Debit amont",""': ("PRESSION", "m", True, False),
        '"Time","ENT cuve sortie","l/s"': ("DEBIT", "l/s", True, True),
        'TIME, "01" , "L/S"': ("DEBIT", "L/S", False, False),
        "time,Sonde": ("INDEX", "m3", False, False),
        '"Time","ent ",""': ("AUTRE", "", False, False),
    }
    files = [
        make_landed_file(f"live/{n}.csv", f'"Site Name","Time square"\n{header}')
        for n, header in enumerate(expected)
    ]
    files += [
        make_landed_file("live/8_INX.csv", "Date\tPression amont"),
        make_landed_file("live/9.csv", "no header, at all"),
    ]
    channels_df = sensor_feeds.logger_file_channels(
        spark, inputs_of(landing_files=files)
    )
    actual = [
        row[1:]
        for row in collect_sorted(
            channels_df, "file_path", "kind", "unit", "is_upstream", "is_downstream"
        )
    ]
    assert actual == [*expected.values(), ("INDEX", "m3", False, False)]


def test_parses_valid_lines_after_header_into_readings(spark, inputs_of):
    lines = [
        "05/01/2026,11.5",
        ' "05/01/2026 00:10" ,"12,25"',
        "05/01/2026 00:20,n/a",
        "31/02/2026,1",
    ]
    series_text = "01/01/2026,99\n" + make_series_file(
        *lines, "06/01/2026,NaN", "07/01/2026"
    ).replace("NORD", "Cœur")
    counter_text = "Date - Heure\tV_INDEX3\r\n05/01/2026 08:00:00\t1 200,5\tok\r\n05/01/2026 09:00,7"
    files = [
        make_landed_file("live/1.csv", series_text.encode("cp1252")),
        make_landed_file("live/2_INX.csv", counter_text),
        make_landed_file("live/3.csv", ""),
    ]
    assert collect_rows(
        sensor_feeds.logger_file_readings(spark, inputs_of(landing_files=files))
    ) == [
        ("live/1.csv", 5, at("2026-01-05 00:00"), 11.5, "1/Cœur"),
        ("live/1.csv", 6, at("2026-01-05 00:10"), 12.25, "1/Cœur"),
        ("live/1.csv", 9, at("2026-01-06 00:00"), None, "1/Cœur"),
        ("live/2_INX.csv", 2, at("2026-01-05 08:00"), 1200.5, None),
    ]


def test_large_file_is_split_across_partitions_without_losing_lines(spark, inputs_of):
    line_count = 14 * LINES_PER_PIECE
    files = [
        make_landed_file(
            "live/1.csv",
            make_series_file(
                *(f"05/01/2026,{line_no}" for line_no in range(4, line_count + 4))
            ),
        )
    ]
    readings_df = sensor_feeds.logger_file_readings(
        spark, inputs_of(landing_files=files)
    )
    distinct_lines, mismatch_count, num_partitions = (
        readings_df.withColumn("task", F.spark_partition_id())
        .select(
            F.count_distinct("line_no"),
            F.count_if(F.col("raw_value") != F.col("line_no")),
            F.count_distinct("task"),
        )
        .first()
    )
    assert (distinct_lines, mismatch_count) == (line_count, 0) and num_partitions > 1


def test_load_counts_reconcile_and_older_file_does_not_overwrite_newer(
    spark, inputs_of, warehouse
):
    newer_file = make_landed_file(
        "live/1.csv",
        make_series_file(
            "05/01/2026,2", "06/01/2026,3", "06/01/2026,4", "07/01/2026,1e9"
        ),
    )
    older_file = make_landed_file(
        "archive/1.csv",
        make_series_file("05/01/2026,1", "07/01/2026,5"),
        modified_at="2026-02-01",
    )
    unknown_point_file = make_landed_file(
        "live/2.csv", make_series_file("05/01/2026,1", "06/01/2026,nan")
    )

    def load_files(*files) -> LoadCounts:
        inputs = Inputs(
            spark, inputs_of(landing_files=files, measure_points=[make_point()])
        )
        return sensor_loads.load_logger_files(
            Run(warehouse, "logger"), inputs.landing_files, inputs.measure_points
        )

    assert load_files(newer_file, unknown_point_file) == LoadCounts(
        extracted=6, rejected=3, duplicates=1, loaded=2
    )
    reject_reasons = collect_sorted(
        warehouse.snapshots("logger", REJECTED).read(), "reject_reason"
    )
    assert reject_reasons == [
        "point_mesure_introuvable",
        "valeur_BAD_seuil_absolu",
        "valeur_null",
    ]
    assert {"file_name", "run_id", "run_at"} <= set(
        warehouse.snapshots("logger", EXTRACTED).read().columns
    )
    assert load_files(older_file) == LoadCounts(
        extracted=2, rejected=0, duplicates=1, loaded=1
    )
    assert collect_sorted(warehouse.read("readings"), "flow") == [2.0, 4.0, 5.0]


def test_folder_load_matches_file_table_load_and_is_idempotent(
    spark, small_data, tmp_path
):
    landing_dir = tmp_path / "dépôt 1"
    for path, modified_at, content in collect_rows(
        Inputs(spark, small_data).landing_files
    ):
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
        os.utime(landing_dir / path, (modified_at.timestamp(), modified_at.timestamp()))
    expected = collect_rows(sensor_feeds.logger_files_load(spark, small_data))
    for _ in range(2):
        assert (
            collect_rows(
                sensor_feeds.logger_files_load(
                    spark, small_data, tmp_path / "warehouse", landing_dir
                )
            )
            == expected
        )


def test_assigns_source_code_per_root_and_warns_on_missing_root(
    spark, tmp_path, caplog
):
    roots = {str(tmp_path / name): name.upper() for name in ("north", "south", "gone")}
    for name in ("north", "south"):
        (tmp_path / name / "a").mkdir(parents=True)
        (tmp_path / name / "a" / "7.csv").write_text(make_series_file())
    with caplog.at_level(logging.WARNING):
        inventory_df = sensor_feeds.logger_file_inventory(spark, str(tmp_path), roots)
    assert collect_sorted(inventory_df, "source_code", "point_code") == [
        ("NORTH", "0007"),
        ("SOUTH", "0007"),
    ]
    assert "gone" in caplog.text
