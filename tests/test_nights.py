"""Tests that nightly loads into a populated warehouse process only new data and recover quarantined rows."""

from datetime import datetime

import pytest

from mainsight.cli import main
from mainsight.plans import full_run, quarantine
from mainsight.plans.nightly import run_nightly_load
from mainsight.queries import sensor_feeds
from mainsight.sources.inputs import Inputs
from mainsight.storage.tables import Table
from mainsight.streaming import sensors
from tests.building import (
    at,
    make_landed_file,
    collect_sorted,
    make_point,
    make_reading,
    make_series_file,
    make_sheet,
    write_table,
)
from tests.watching import list_table_files

VARIABLES = [
    {"variable_id": n, "variable_label": "Débit", "stations": [{"station_id": n}]}
    for n in (57, 58)
]
REFERENCE_TABLES = {
    "measure_points": [make_point(), make_point("PCWIN_57")],
    "scada_variables": VARIABLES,
}
NEW_POINTS = [
    *make_sheet("points", [["Id PMAC", "Point de mesure"], [2, "Nouveau"]]),
    *make_sheet("stations", [["Station_ID", "Nom_Station"], [58, "Nouvelle"]]),
]


def make_archive_row(variable_id: int, read_at: str, value: float) -> dict:
    return {"variable_id": variable_id, "read_at": at(read_at), "raw_value": value}


def test_nightly_load_is_incremental_and_recovers_quarantined_rows_from_both_feeds(
    spark, inputs_of, warehouse, monkeypatch
):
    files = [
        make_landed_file("live/1.csv", make_series_file("05/01/2026,1")),
        make_landed_file(
            "live/2.csv",
            make_series_file("05/01/2026,2", "06/01/2026,1e9", "07/01/2026,3"),
        ),
        make_landed_file(
            "archive/2.csv", make_series_file("05/01/2026,99"), modified_at="2026-02-01"
        ),
    ]
    archive = [
        make_archive_row(57, "2026-01-05", 4),
        make_archive_row(57, "2026-01-06", 5),
        *[make_archive_row(58, "2026-01-05", 6)] * 2,
    ]
    first_run = run_nightly_load(
        warehouse,
        Inputs(
            spark,
            inputs_of(landing_files=files, scada_archive=archive, **REFERENCE_TABLES),
        ),
    )
    assert (
        first_run.logger.rejected,
        first_run.scada.rejected,
        first_run.recovered,
    ) == (4, 2, 0)

    # Overwrite the content of already ingested files so that any re-read shows up in the results.
    files = [
        file | {"content": make_series_file("01/01/2026,0").encode()} for file in files
    ]
    files += [
        make_landed_file(
            "live/late/2.csv",
            make_series_file("07/01/2026,7"),
            modified_at="2026-03-02",
        )
    ]
    archive += [
        make_archive_row(57, "2026-01-06 01:00", 8),
        make_archive_row(57, "2026-01-01", 9),
    ]
    inputs = Inputs(
        spark,
        inputs_of(
            landing_files=files,
            scada_archive=archive,
            workbook_cells=NEW_POINTS,
            **REFERENCE_TABLES,
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.table("quarantine"), "replace_groups", lambda *_: 1 / 0)
        run_nightly_load(warehouse, inputs)
    second_run = run_nightly_load(warehouse, inputs)
    assert (
        second_run.logger.extracted,
        second_run.scada.extracted,
        second_run.recovered,
    ) == (1, 3, 4)
    assert collect_sorted(warehouse.read("readings"), "flow") == [
        1,
        2,
        4,
        5,
        6,
        7,
        8,
        9,
    ]
    assert collect_sorted(
        quarantine.read_quarantined(warehouse), "feed", "reject_reason"
    ) == [("logger", "valeur_BAD_seuil_absolu")]
    assert collect_sorted(second_run.checks, "feed", "row_count", "repeated_keys") == [
        ("logger", 3, 0),
        ("scada", 5, 0),
    ]

    files_before = list_table_files(warehouse.root)
    assert (
        main(["night", "--inputs", inputs.folder, "--warehouse", warehouse.root], spark)
        == 0
    )
    rewritten_tables = {
        path.parts[-3] for path in list_table_files(warehouse.root) - files_before
    }
    assert rewritten_tables == {
        "points",
        "views",
        "measure_points",
        "service_units",
        "code_lists",
    }


def test_streaming_ingestion_writes_to_shared_quarantine(
    spark, inputs_of, warehouse, tmp_path
):
    row_by_source = {
        "landing_files": make_landed_file(
            "live/2.csv", make_series_file("05/01/2026,2")
        ),
        "scada_archive": make_archive_row(58, "2026-01-05", 6),
    }
    for name, row in row_by_source.items():
        (tmp_path / name).mkdir()
        write_table(tmp_path / name / "0.parquet", name, [row])
    files_stream, archive_stream = (
        sensors.read_input_stream(spark, tmp_path / name, name)
        for name in row_by_source
    )
    reference_inputs = Inputs(spark, inputs_of(**REFERENCE_TABLES))
    variables_df = reference_inputs.scada_variables
    points_df = reference_inputs.measure_points
    sensors.ingest_logger_files(warehouse, files_stream, points_df).awaitTermination()
    sensors.ingest_scada_archive(
        warehouse, archive_stream, variables_df, points_df, datetime.min
    ).awaitTermination()
    assert (
        quarantine.reprocess_quarantined(
            warehouse, spark.sql("VALUES ('0002'), ('PCWIN_58')").toDF("point_code")
        )
        == 2
    )
    assert (
        collect_sorted(warehouse.read("readings"), "flow") == [2, 6]
        and quarantine.read_quarantined(warehouse).isEmpty()
    )


def test_check_tables_scans_only_new_data_and_still_reports_existing_duplicates(
    spark, inputs_of, warehouse, monkeypatch
):
    def load_days(*days: int) -> None:
        readings = [make_reading(f"2026-01-0{day}", day) for day in days]
        sensor_feeds.readings_load(
            spark,
            inputs_of(sensor_readings=readings, measure_points=[make_point()]),
            warehouse.root,
        )

    def run_check(**options) -> tuple:
        scanned_days = set()

        def spy_read(*args):
            scanned_days.update(
                path.split("reading_day=")[1][8:10]
                for path in Table.read(table, *args).inputFiles()
            )
            return Table.read(table, *args)

        with monkeypatch.context() as patch:
            patch.setattr(table, "read", spy_read)
            (counts,) = collect_sorted(
                full_run.check_tables(warehouse, ["logger"], **options),
                "row_count",
                "repeated_keys",
            )
        return counts, sorted(scanned_days)

    table = warehouse.table("readings")
    assert run_check() == ((0, 0), [])
    load_days(1, 2)
    first_day_df = table.read(["2026-01-01"])
    table.replace(table.read().union(first_day_df))
    assert run_check() == ((3, 1), ["01", "02"])
    load_days(3)
    assert run_check() == ((4, 1), ["03"])
    assert run_check() == ((4, 1), [])
    table.replace_groups(
        first_day_df.select("point_code", "reading_day"), first_day_df.limit(0)
    )
    assert run_check() == ((2, 0), [])
    assert run_check(from_scratch=True) == ((2, 0), ["02", "03"])
