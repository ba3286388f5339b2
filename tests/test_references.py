"""Tests for incremental referential integrity checks, which scan only data written since the last check."""

from datetime import date

from mainsight.cli import main
from mainsight.plans import references
from mainsight.queries import sensor_feeds
from mainsight.sources.inputs import Inputs
from tests.building import (
    make_code,
    collect_sorted,
    make_point,
    make_reading,
    make_unit,
)
from tests.watching import list_table_files


def test_removed_point_is_reported_without_rescanning_old_partitions(
    spark, inputs_of, warehouse, monkeypatch
):
    all_points = [make_point(), make_point("0002")]
    scanned_partitions = []
    original_tally = references._tally

    def tally_spy(table, subfolders, columns):
        scanned_partitions.extend(subfolders)
        return original_tally(table, subfolders, columns)

    def load_readings(*readings: dict) -> None:
        sensor_feeds.readings_load(
            spark,
            inputs_of(sensor_readings=readings, measure_points=all_points),
            warehouse.root,
        )

    def check_references(*points: dict) -> list:
        scanned_partitions.clear()
        dangling_df = references.find_dangling_references(
            warehouse, Inputs(spark, inputs_of(measure_points=points))
        )
        return collect_sorted(
            dangling_df, "code", "problem", "row_count", "first_day", "last_day"
        )

    monkeypatch.setattr(references, "_tally", tally_spy)
    assert check_references() == []
    load_readings(
        make_reading("2026-01-01", 1),
        make_reading("2026-01-02", 1),
        make_reading("2026-01-02", 1, point_code="0002"),
    )
    assert check_references(*all_points) == [] and len(scanned_partitions) == 2

    load_readings(make_reading("2026-01-03", 1))
    files_before = list_table_files(warehouse.root, "piece_references")
    assert check_references(make_point("0002", is_active=None)) == [
        ("0001", "unlisted", 3, date(2026, 1, 1), date(2026, 1, 3)),
        ("0002", "inactive", 1, date(2026, 1, 2), date(2026, 1, 2)),
    ]
    assert scanned_partitions == ["reading_day=2026-01-03"]
    assert len(list_table_files(warehouse.root, "piece_references") - files_before) == 1


def test_province_totals_and_null_codes_are_not_dangling_references(
    spark, inputs_of, warehouse, capsys
):
    indicators_df = spark.sql(
        """SELECT DATE'2026-01-01' AS period_month, 'FUITES' AS type_code, 'x' AS origin, *
        FROM VALUES ('P', 'AGREG_DP'), (NULL, 'C1'), ('P', 'FERME') AS places (province_code, centre_code)"""
    )
    warehouse.table("indicators").replace(indicators_df)
    input_dir = inputs_of(
        service_units=[make_unit(1, "centre", "C1")],
        code_lists=[make_code("province", "P")],
    )
    dangling_df = references.find_dangling_references(
        warehouse, Inputs(spark, input_dir)
    )
    assert collect_sorted(dangling_df, "table_name", "code", "problem") == [
        ("indicators", "FERME", "unlisted")
    ]
    assert (
        main(
            ["check-references", "--inputs", input_dir, "--warehouse", warehouse.root],
            spark,
        )
        == 1
    )
    assert "FERME" in capsys.readouterr().out
