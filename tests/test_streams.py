"""Tests that streaming queries match their batch equivalents, regardless of micro-batch order or restarts."""

import os
import random
import time
from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from mainsight.plans import sensor_loads
from mainsight.plans.runs import REJECTED
from mainsight.queries import sensor_feeds
from mainsight.queries.defaults import AS_OF
from mainsight.sources.inputs import Inputs
from mainsight.sources.landing import build_landing_roots
from mainsight.streaming import sensors
from tests.building import (
    at,
    make_landed_file,
    collect_sorted,
    make_point,
    make_reading,
    make_series_file,
    write_table,
)


def backdate(path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new file in a source directory and returns a stream over it."""
    source_dir = tmp_path / "arrivals"
    file_counter = count()
    source_dir.mkdir()

    def write_source_file(table: str, *rows, days_old: int = 0):
        # Spark ignores dot-prefixed names, so write to one and rename it to keep partial files out of a running stream.
        write_table(source_dir / ".arriving", table, rows)
        backdate(source_dir / ".arriving", days_old)
        (source_dir / ".arriving").rename(source_dir / f"{next(file_counter)}.parquet")
        return sensors.read_input_stream(spark, source_dir, table, files_per_batch=1)

    return write_source_file


@pytest.fixture
def lists(spark, inputs_of) -> Inputs:
    variables = [
        {"variable_id": n, "variable_label": "Débit", "stations": [{"station_id": 57}]}
        for n in (101, 201)
    ]
    points = [
        make_point(code, latitude=0, longitude=0) for code in ("0001", "PCWIN_57")
    ]
    return Inputs(spark, inputs_of(measure_points=points, scada_variables=variables))


def test_batch_replay_is_idempotent_and_older_file_does_not_overwrite_newer(
    warehouse, lists, deliver, monkeypatch
):
    def load_then_fail(*args, original_load=sensor_loads.load_logger_files):
        original_load(*args)
        raise InterruptedError

    stream = deliver(
        "landing_files",
        make_landed_file(
            "live/1.csv", make_series_file("05/01/2026,2", "06/01/2026,nan")
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sensor_loads, "load_logger_files", load_then_fail)
        sensors.ingest_logger_files(
            warehouse, stream, lists.measure_points
        ).awaitTermination()

    older_file = make_landed_file(
        "archive/1.csv",
        make_series_file("05/01/2026,1", "01/01/2020,3"),
        modified_at="2026-02-01",
    )
    sensors.ingest_logger_files(
        warehouse, deliver("landing_files", older_file), lists.measure_points
    ).awaitTermination()
    assert collect_sorted(warehouse.read("readings"), "flow") == [2, 3]
    assert collect_sorted(
        warehouse.snapshots("logger_stream", REJECTED).read_all(), "reject_reason"
    ) == ["valeur_null"]


def test_folder_watcher_loads_old_hidden_and_modified_files_exactly_once(
    warehouse, lists, tmp_path
):
    def write_landing_file(path: str, *lines: str, days_old: int = 0) -> None:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(make_series_file(*lines))
        backdate(tmp_path / path, days_old)

    def run_watcher() -> list:
        roots = build_landing_roots(str(tmp_path), ["live", "archive", "gone"])
        sensors.watch_logger_folders(
            warehouse, roots, lists.measure_points
        ).awaitTermination()
        return collect_sorted(warehouse.read("readings"), "file_name", "flow")

    write_landing_file("live/a/1.csv", "05/01/2026,1")
    write_landing_file("archive/a/1.csv", "06/01/2026,2")
    assert run_watcher() == [("archive/a/1.csv", 2), ("live/a/1.csv", 1)]
    write_landing_file("live/a/1.csv", "05/01/2026,3", "07/01/2026,4")
    write_landing_file("archive/_2025/1.csv", "01/12/2025,5", days_old=30)
    expected = [
        ("archive/_2025/1.csv", 5),
        ("archive/a/1.csv", 2),
        ("live/a/1.csv", 3),
        ("live/a/1.csv", 4),
    ]
    assert run_watcher() == run_watcher() == expected
    assert warehouse.snapshots("logger_folders", "extracted").read_all().count() == 5


def test_less_frequently_polled_root_is_eventually_fully_loaded(
    warehouse, lists, tmp_path
):
    roots = build_landing_roots(str(tmp_path), ["live", "archive"])
    flows_per_run = []
    for day in (1, 2, 3):
        for month, root in enumerate(roots, 1):
            (folder := tmp_path / root / str(day)).mkdir(parents=True)
            (folder / "1.csv").write_text(
                make_series_file(f"0{day}/0{month}/2026,{month}{day}")
            )
        sensors.watch_logger_folders(
            warehouse, roots, lists.measure_points, ticks_apart={"archive": 2}
        ).awaitTermination()
        flows_per_run.append(collect_sorted(warehouse.read("readings"), "flow"))
    assert flows_per_run == [[11, 21], [11, 12, 21], [11, 12, 13, 21, 22, 23]]
    with pytest.raises(ValueError, match="live, archive"):
        sensors.watch_logger_folders(
            warehouse, roots, lists.measure_points, ticks_apart={"archives": 2}
        )


def test_files_are_ingested_regardless_of_age(warehouse, lists, deliver):
    variables = lists.scada_variables
    points = lists.measure_points
    for day, days_old in (("2026-01-02", 0), ("2026-01-03", 30)):
        stream = deliver(
            "scada_archive",
            {"variable_id": 101, "read_at": at(day), "raw_value": 1},
            days_old=days_old,
        )
        sensors.ingest_scada_archive(
            warehouse, stream, variables, points, datetime.min
        ).awaitTermination()
    assert warehouse.table("readings").partitions() == ["2026-01-02", "2026-01-03"]


def test_scada_readings_are_deduplicated_across_batches(warehouse, lists, deliver):
    for variable_id, value in [(201, 3), (101, 9), (201, 2)]:
        stream = deliver(
            "scada_archive",
            {
                "variable_id": variable_id,
                "read_at": at("2026-01-02"),
                "raw_value": value,
            },
        )
    variables = lists.scada_variables
    points = lists.measure_points
    sensors.ingest_scada_archive(
        warehouse, stream, variables, points, datetime(2026, 1, 1)
    ).awaitTermination()
    assert collect_sorted(warehouse.read("readings"), "record_id", "flow") == [(201, 3)]


def test_stream_with_trigger_interval_keeps_running(warehouse, lists, deliver):
    def deliver_scada_reading(day: str):
        return deliver(
            "scada_archive", {"variable_id": 101, "read_at": at(day), "raw_value": 1}
        )

    variables = lists.scada_variables
    points = lists.measure_points
    query = sensors.ingest_scada_archive(
        warehouse,
        deliver_scada_reading("2026-01-02"),
        variables,
        points,
        datetime.min,
        "1 second",
    )
    try:
        query.processAllAvailable()
        deliver_scada_reading("2026-01-03")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table("readings").partitions() == ["2026-01-02", "2026-01-03"]


def test_corrections_update_or_delete_daily_min_flow(warehouse, lists, deliver):
    def ingest_and_get_min_flows(*readings) -> list:
        stream = deliver("sensor_readings", *readings)
        sensors.maintain_daily_min_flow(
            warehouse, stream, lists.measure_points
        ).awaitTermination()
        daily_rows = collect_sorted(
            warehouse.read("daily_min_flow"), "reading_day", "min_flow"
        )
        return [(day.day, min_flow) for day, min_flow in daily_rows]

    initial_readings = (
        make_reading(f"2026-01-0{day} {hour:02d}:00", hour + 1)
        for day in (1, 2)
        for hour in range(10)
    )
    assert ingest_and_get_min_flows(*initial_readings) == [(1, 1), (2, 1)]
    stale_reading = make_reading("2026-01-02 00:00", 0, extracted_at=at("2026-01-03"))
    assert ingest_and_get_min_flows(
        make_reading("2026-01-01 00:00", 50), stale_reading
    ) == [(1, 2), (2, 1)]
    assert (
        ingest_and_get_min_flows(
            make_reading("2026-01-01 01:00", 2, source_code="PMAC_ARCHIVE"),
            make_reading("2026-01-02 00:00", -1),
        )
        == []
    )


def test_new_stream_includes_previously_loaded_readings(
    spark, inputs_of, warehouse, lists, deliver
):
    initial_inputs = inputs_of(
        sensor_readings=[make_reading("2026-03-31 23:00", 7)],
        measure_points=[make_point()],
    )
    sensor_feeds.readings_load(spark, initial_inputs, warehouse.root)
    stream = deliver("sensor_readings", make_reading("2026-03-26", 1))
    sensors.maintain_point_status(
        warehouse, stream, lists.measure_points, lambda: AS_OF
    ).awaitTermination()
    assert collect_sorted(
        warehouse.read("point_status"), "point_code", "last_flow", "readings"
    )[0] == ("0001", 7, 2)


def test_point_status_reflects_corrections_and_late_readings(warehouse, lists, deliver):
    def ingest_and_get_status(*readings) -> list:
        stream = deliver("sensor_readings", *readings)
        sensors.maintain_point_status(
            warehouse, stream, lists.measure_points, lambda: AS_OF
        ).awaitTermination()
        status_df = warehouse.read("point_status")
        status_rows = collect_sorted(
            status_df,
            "point_code",
            "status",
            "last_pressure",
            "mean_pressure",
            "readings",
        )
        assert status_rows[1] == ("PCWIN_57", "INACTIF", None, None, None)
        return status_rows[0][1:]

    assert ingest_and_get_status(make_reading("2026-03-31 23:00", None)) == (
        "INACTIF",
        None,
        None,
        None,
    )
    assert ingest_and_get_status(make_reading("2026-03-31 23:00", 40, "PRESSION")) == (
        "ACTIF",
        40,
        40,
        1,
    )
    late_and_corrected = make_reading("2026-03-26", 10, "PRESSION"), make_reading(
        "2026-03-31 23:00", 50, "PRESSION"
    )
    assert ingest_and_get_status(*late_and_corrected) == ("ACTIF", 50, 30, 2)
    upstream_and_downstream = make_reading(
        "2026-03-31 23:00", 50, "PRESSION", is_upstream=True, is_downstream=True
    )
    assert ingest_and_get_status(upstream_and_downstream) == ("ANCIEN", 10, 10, 2)
    sensors.refresh_point_status_on_timer(
        warehouse, lists.measure_points, lambda: datetime(2026, 5, 1)
    ).awaitTermination()
    assert collect_sorted(warehouse.read("point_status"), "status") == [
        "INACTIF",
        "INACTIF",
    ]


def test_point_status_reflects_old_month_correction_without_daily_aggregates(
    warehouse, lists, deliver
):
    def ingest_and_get_last_pressure(*readings) -> float:
        stream = deliver("sensor_readings", *readings)
        sensors.maintain_point_status(
            warehouse, stream, lists.measure_points, lambda: AS_OF
        ).awaitTermination()
        return collect_sorted(
            warehouse.read("point_status"), "point_code", "last_pressure"
        )[0][1]

    assert (
        ingest_and_get_last_pressure(
            make_reading("2025-12-05", 10, "PRESSION"),
            make_reading("2026-01-20", 30, "PRESSION"),
        )
        == 30
    )
    assert (
        ingest_and_get_last_pressure(
            make_reading(
                "2026-01-20", 30, "PRESSION", is_upstream=True, is_downstream=True
            )
        )
        == 10
    )
    warehouse.table("point_days").replace(warehouse.read("point_days").limit(0))
    sensors.refresh_point_status_on_timer(
        warehouse, lists.measure_points, lambda: AS_OF
    ).awaitTermination()
    assert collect_sorted(
        warehouse.read("point_status"), "point_code", "last_pressure"
    )[0] == ("0001", 10)
