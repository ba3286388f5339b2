"""Tests for validating, quality-grading and merging sensor readings."""

from datetime import datetime

from mainsight.plans import sensor_loads
from mainsight.plans.runs import LoadCounts, Run
from mainsight.queries import sensor_feeds
from mainsight.queries.derived import DerivedTables
from mainsight.sources.databases import build_scada_inputs
from mainsight.sources.inputs import Inputs
from mainsight.sources.scada import extract_archive_readings
from tests.building import at, collect_sorted, make_point, make_reading
from tests.comparing import assert_same_rows, collect_rows


def test_quality_thresholds_are_strict_and_source_specific(spark, inputs_of):
    cases = [
        (
            "PMAC_LIVE",
            "PRESSION",
            {
                0: "GOOD",
                200: "GOOD",
                200.1: "SUSPECT",
                -500: "SUSPECT",
                500.1: None,
                -501: None,
            },
        ),
        ("PCWIN", "PRESSION", {20: "GOOD", 100: "SUSPECT", 100.1: None}),
        ("PMAC_ARCHIVE", "VOLUME", {-1e9: "GOOD"}),
        ("PCWIN", "VOLUME", {-1: "SUSPECT", 1e9: None}),
    ]
    expected = [
        (source, kind, float(value), grade)
        for source, kind, grades in cases
        for value, grade in grades.items()
    ]
    readings = [
        make_reading(f"2026-01-01 00:{minute:02d}", value, kind, source_code=source)
        for minute, (source, kind, value, _) in enumerate(expected)
    ]
    loaded_df = DerivedTables(
        spark, inputs_of(sensor_readings=readings, measure_points=[make_point()])
    ).readings
    assert_same_rows(
        collect_sorted(loaded_df, "source_code", "kind", "raw_value", "quality"),
        [row for row in expected if row[3]],
    )


def test_reject_reason_is_first_failing_rule(spark, inputs_of):
    readings = {
        "valeur_null": make_reading(None, float("nan"), point_code="9999"),
        "date_heure_invalide": make_reading(None, 1, source_code=None),
        "datehe_invalide": make_reading(None, 1, source_code="PCWIN"),
        "source_mesure_introuvable": make_reading(
            "2026-01-01", 1, source_code=None, point_code="9999"
        ),
        "point_mesure_introuvable": make_reading("2026-01-01", 1e9, point_code="9999"),
        "valeur_BAD_seuil_absolu": make_reading("2026-01-01", float("-inf")),
    }
    input_dir = inputs_of(
        sensor_readings=[*readings.values(), make_reading("2026-01-01", 1)],
        measure_points=[make_point()],
    )
    rejects = collect_sorted(
        sensor_feeds.reading_rejects(spark, input_dir), "reject_reason", "reading_id"
    )
    assert dict(rejects) == {
        reason: row["reading_id"] for reason, row in readings.items()
    }


def test_load_readings_is_idempotent(spark, inputs_of, warehouse):
    readings = [
        make_reading("2026-01-01", 1),
        make_reading("2026-01-01", 2),
        make_reading("2026-01-01", 3, extracted_at=at("2026-01-02")),
        make_reading("2026-01-01", None),
        make_reading("2026-01-01", 4, "PRESSION", is_upstream=True, is_downstream=True),
    ]
    inputs = Inputs(
        spark,
        inputs_of(
            sensor_readings=readings, measure_points=[make_point(is_active=False)]
        ),
    )
    for _ in range(2):
        counts = sensor_loads.load_readings(
            Run(warehouse, "readings"), inputs.sensor_readings, inputs.measure_points
        )
        assert counts == LoadCounts(extracted=5, rejected=1, duplicates=2, loaded=2)
        stored_rows = collect_sorted(
            warehouse.read("readings"), "kind", "flow", "pressure", "upstream_pressure"
        )
        assert stored_rows == [
            ("DEBIT", 2.0, None, None),
            ("PRESSION", None, None, None),
        ]


def test_nightly_merge_updates_value_but_preserves_source(spark, inputs_of, warehouse):
    def make_nightly_reading(
        day: int,
        value: float,
        source: str,
        unit: str | None = None,
        read_at: str = "2026-01-01",
    ) -> dict:
        return make_reading(
            read_at,
            value,
            source_code=source,
            unit=unit,
            extracted_at=datetime(2026, 2, day),
        )

    readings = [
        make_nightly_reading(1, 1, "PCWIN"),
        make_nightly_reading(1, 2, "PMAC_LIVE", "l/s"),
        make_nightly_reading(2, 3, "PCWIN", "l/s"),
        make_nightly_reading(3, 4, "PMAC_ARCHIVE"),
        make_nightly_reading(3, 1e9, "PMAC_ARCHIVE"),
        make_nightly_reading(3, 5, "PMAC_ARCHIVE", read_at="2000-01-01"),
    ]
    input_dir = inputs_of(sensor_readings=readings, measure_points=[make_point()])
    for _ in range(2):
        merged_df = sensor_feeds.readings_nightly_merge(
            spark, input_dir, warehouse.root
        )
        assert collect_sorted(
            merged_df, "source_code", "raw_value", "unit", "loaded_at"
        ) == [
            ("PMAC_ARCHIVE", 5.0, None, datetime(2026, 2, 3)),
            ("PMAC_LIVE", 4.0, None, datetime(2026, 2, 3)),
        ]


def test_merged_reading_quality_uses_thresholds_of_updating_source(spark, inputs_of):
    readings = [
        make_reading(
            "2026-01-01",
            5,
            "PRESSION",
            source_code="PCWIN",
            extracted_at=datetime(2026, 2, 1),
        ),
        make_reading("2026-01-01", 50, "PRESSION", extracted_at=datetime(2026, 2, 2)),
        make_reading(None, None),
    ]
    merged_df = sensor_feeds.readings_nightly_merge(
        spark, inputs_of(sensor_readings=readings, measure_points=[make_point()])
    )
    assert collect_sorted(merged_df, "source_code", "raw_value", "quality") == [
        ("PCWIN", 50, "GOOD")
    ]


def test_overlapping_scada_load_upserts_without_duplicates(spark, inputs_of, warehouse):
    stations = [{"station_id": 57}, {"station_id": 58}]
    variables = [
        {"variable_id": var_id, "variable_label": "Débit", "stations": stations}
        for var_id in (101, 201)
    ]

    def load_archive(since: str, *rows: tuple) -> list:
        archive = [
            {"variable_id": var_id, "read_at": at(day), "raw_value": value}
            for var_id, day, value in rows
        ]
        input_dir = inputs_of(
            scada_archive=archive,
            scada_variables=variables,
            measure_points=[make_point("PCWIN_57")],
        )
        stored_df = sensor_feeds.scada_archive_load(
            spark, input_dir, warehouse.root, at(since)
        )
        return [
            row[1:] for row in collect_sorted(stored_df, "read_at", "channel", "flow")
        ]

    initial_rows = [
        (101, "2026-01-01", 1),
        (101, "2026-01-02", 9),
        (201, "2026-01-02", 2),
        (201, "2026-01-02", 3),
    ]
    assert load_archive(
        "2026-01-02", *initial_rows, (7, "2026-01-02", 1), (101, None, 1)
    ) == [("DEBIT_01", 3.0)]
    assert load_archive("2026-01-01", *initial_rows[:3]) == [
        ("DEBIT_01", 1.0),
        ("DEBIT_01", 2.0),
    ]


def test_scada_database_tables_are_converted_to_input_tables(spark):
    tables = build_scada_inputs(
        spark.sql("VALUES (1, TIMESTAMP_NTZ '2026-01-01', 2.5)").toDF(
            "numericInformation_id", "date", "value"
        ),
        spark.sql("VALUES (1, 'Niveau', 'm'), (2, 'Total', 'm3')").toDF(
            "numericInformation_id", "label", "unit"
        ),
        spark.sql("VALUES (1, 57), (1, 58), (1, 99)").toDF(
            "numericInformation_id", "station_id"
        ),
        spark.sql("VALUES (57, 'Nord'), (58, 'Sud')").toDF("station_id", "label"),
    )
    readings_df = extract_archive_readings(
        tables["scada_archive"], tables["scada_variables"], datetime(2026, 1, 1)
    )
    assert collect_rows(readings_df.select("point_code", "channel", "raw_value")) == [
        ("PCWIN_57", "PRESSION_01", 2.5),
        ("PCWIN_58", "PRESSION_01", 2.5),
    ]


def test_load_counts_each_row_once_and_handles_empty_input(
    spark, inputs_of, warehouse, without_broadcast
):
    def run_load(*readings) -> LoadCounts:
        inputs = Inputs(
            spark, inputs_of(sensor_readings=readings, measure_points=[make_point()])
        )
        return sensor_loads.load_readings(
            Run(warehouse, "readings"), inputs.sensor_readings, inputs.measure_points
        )

    assert run_load() == LoadCounts(extracted=0, rejected=0, duplicates=0, loaded=0)
    duplicates = make_reading("2026-01-01", 1), make_reading("2026-01-01", 2)
    assert run_load(*duplicates) == LoadCounts(
        extracted=2, rejected=0, duplicates=1, loaded=1
    )
    assert run_load(make_reading("2026-01-02", 1, point_code="9999")) == LoadCounts(
        1, rejected=1, duplicates=0, loaded=0
    )
