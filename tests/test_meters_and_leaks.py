"""Tests for meter history, burst detection, clock reset repair and sector ranking, using hand-computed values."""

from datetime import date

from mainsight.queries import (
    billing,
    entries,
    reference_data,
    sensor_feeds,
    sensor_reports,
)
from tests.building import (
    make_area,
    at,
    make_batch,
    make_code,
    make_export_row,
    make_line,
    collect_sorted,
    make_point,
    make_reading,
    make_sheet,
    make_unit,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.watching import list_table_files


def month_start(month: int) -> date:
    return date(2026, month, 1)


def test_late_arriving_export_splits_and_merges_meter_versions(
    spark, inputs_of, warehouse
):
    def load_history(*rows) -> list:
        history_df = billing.meter_history_load(
            spark, inputs_of(billing_export=rows), warehouse.root
        )
        return collect_sorted(
            history_df.filter("contract_no = 'c'"),
            "version_no",
            "meter_no",
            "valid_from",
            "valid_to",
            "months",
        )

    stale_row = make_export_row("c", "2026-02-10", meter_no="X")
    initial_rows = [
        make_export_row(contract, f"2026-0{month}-10", meter_no="A")
        for contract in "cd"
        for month in (1, 3)
    ]
    assert load_history(*initial_rows) == [(1, "A", month_start(1), None, 2)]
    split_versions = [
        (1, "A", month_start(1), month_start(2), 1),
        (2, None, month_start(2), month_start(3), 1),
        (3, "A", month_start(3), None, 1),
    ]
    assert (
        load_history(make_export_row("c", "2026-02-10", meter_no="nan"))
        == split_versions
    )
    assert load_history(make_export_row("c", "2026-02-11", meter_no=" A")) == [
        (1, "A", month_start(1), None, 3)
    ]
    files_before = list_table_files(warehouse.root)
    assert (
        load_history(stale_row, *initial_rows) == [(1, "A", month_start(1), None, 3)]
        and list_table_files(warehouse.root) == files_before
    )
    assert warehouse.read("meter_history").count() == 2


def test_meter_age_uses_version_valid_in_each_month(spark, inputs_of):
    export_rows = [
        make_export_row("c", "2026-01-10", meter_no="old", fitted_date="2022-01-31"),
        make_export_row("c", "2026-02-10", meter_no="new"),
        make_export_row("c", "2026-03-10", meter_no="new", fitted_date="2026-03-01"),
        make_export_row(
            "d",
            "2026-01-10",
            meter_no="other",
            fitted_date="2018-01-31",
            sector_no="200",
        ),
    ]
    units = [
        make_unit(1, "zone", "NORD"),
        make_area(2, "10_100", NORD="1"),
        make_area(3, "10_200", NORD="0.25", SUD="0.75"),
    ]
    assert_same_rows(
        collect_rows(
            billing.zone_meter_renewal(
                spark, inputs_of(billing_export=export_rows, service_units=units)
            )
        ),
        [
            ("NORD", month_start(1), 2, 2, 0, (4 + 8 * 0.25) / 1.25, 4.0, 8.0),
            ("NORD", month_start(2), 1, 0, 1, None, None, None),
            ("NORD", month_start(3), 1, 1, 0, *[30 / 365.25] * 3),
        ],
    )


def test_groups_consecutive_alarm_days_into_episodes_with_recovery_date(
    spark, inputs_of
):
    flow_by_day = {1: 10, 2: 10, 3: 10, 4: 20, 5: 30, 7: 40, 8: 16, 9: 15}
    survey_readings = [
        make_reading(f"2026-01-0{day} 02:30", flow, unit=" L/s")
        for day, flow in flow_by_day.items()
    ]
    conflicting_reading = survey_readings[3] | {"raw_value": 10}
    input_dir = inputs_of(
        sensor_readings=[conflicting_reading],
        survey_readings=survey_readings,
        measure_points=[make_point()],
    )
    assert_same_rows(
        collect_rows(
            sensor_reports.burst_episodes(spark, input_dir).drop(
                "point_code", "channel"
            )
        ),
        [
            (
                date(2026, 1, 4),
                date(2026, 1, 5),
                2,
                10.0,
                30.0,
                (10 + 20) * 24 * 3.6,
                date(2026, 1, 9),
            ),
            (
                date(2026, 1, 7),
                date(2026, 1, 7),
                1,
                10.0,
                40.0,
                30 * 24 * 3.6,
                date(2026, 1, 9),
            ),
        ],
    )


def test_clock_repair_shifts_readings_into_latest_series_gap(
    spark, inputs_of, warehouse
):
    valid_readings = [
        make_reading(f"2026-03-{day} {hour:02d}:00", 1)
        for day in (27, 30, 31)
        for hour in range(24)
    ]
    faulty_readings = [
        make_reading("2000-01-01 23:10", 2),
        make_reading("2000-01-02 02:20", float("nan")),
    ]
    mid_interval_reading = make_reading(
        "2000-01-01 05:30", 3, extracted_at=at("2026-03-31 06:00")
    )
    isolated_reading = make_reading("2000-01-01 03:00", 4, channel="DEBIT_02")
    gapless_series = [
        make_reading(f"2026-03-{day:02d} 08:00", 1, "INDEX") for day in range(1, 32)
    ]
    gapless_series.append(make_reading("2000-01-01 09:00", 5, "INDEX"))
    input_dir = inputs_of(
        sensor_readings=[*valid_readings, isolated_reading, *gapless_series],
        survey_readings=[*faulty_readings, mid_interval_reading],
    )
    repairs_df = sensor_feeds.clock_fault_repair(spark, input_dir, warehouse.root)
    assert_same_rows(
        collect_sorted(
            repairs_df, "source_table", "raw_value", "spacing_seconds", "repaired_at"
        ),
        [
            ("survey_readings", 2.0, 3600.0, at("2026-03-28 23:10")),
            ("survey_readings", None, 3600.0, at("2026-03-29 02:20")),
            ("survey_readings", 3.0, 3600.0, at("2026-03-31 05:30")),
            ("sensor_readings", 4.0, None, at("2026-03-31 03:00")),
            ("sensor_readings", 5.0, 86400.0, None),
        ],
    )
    assert collect_sorted(warehouse.read("unrepaired_readings"), "raw_value") == [5]


def test_regulator_alignment_matches_across_midnight_and_prefers_earlier_reading_on_ties(
    spark, inputs_of
):
    def make_pressure_reading(day_and_time: str, value: float, **flags) -> dict:
        return make_reading(
            f"2026-01-0{day_and_time}",
            value,
            "PRESSION",
            channel=f"PRESSION_0{len(flags)}",
            **flags,
        )

    readings = [
        make_pressure_reading(day_and_time, value, is_upstream=True)
        for day_and_time, value in {"1 23:50": 60, "2 00:10": 250}.items()
    ]
    downstream = {"2 00:00": 40, "2 00:40": 41, "2 00:41": 42}
    readings += [
        make_pressure_reading(
            day_and_time, value, is_upstream=False, is_downstream=True
        )
        for day_and_time, value in downstream.items()
    ]
    input_dir = inputs_of(
        sensor_readings=readings,
        measure_points=[make_point(is_regulator=True, is_active=False)],
    )
    aligned_df = sensor_reports.regulator_side_alignment(spark, input_dir).orderBy(
        "read_at"
    )
    assert [
        (row.side[:2], row.pressure_drop, row.quality) for row in aligned_df.collect()
    ] == [
        ("up", 20, "GOOD"),
        ("do", 20, "GOOD"),
        ("up", 210, "SUSPECT"),
        ("do", 209, "SUSPECT"),
        ("do", None, "GOOD"),
    ]


def test_sectors_are_ranked_by_night_flow_per_kilometre(spark, inputs_of):
    flows = [("0001", 1, 2, "m3/h"), ("0001", 2, 4, "m3/h"), ("0002", 1, 5, "l/s")]
    flows += [("0003", 1, 1, ""), ("0004", 1, 9, "")]
    readings = [
        make_reading(f"2026-01-0{day} 03:00", flow, point_code=point_code, unit=unit)
        for point_code, day, flow, unit in flows
    ]
    point_rows = [
        [1, "a", "est"],
        [1, "a", "ouest"],
        [2, "b", "Levant"],
        [3, "c", "ouest"],
        [4, "d", "sud"],
    ]
    cells = make_sheet(
        "points", [["Id PMAC", "Point de mesure", "Secteur"], *point_rows]
    )
    cells += make_sheet(
        "sector_lengths", [["NOM_SEC_HY", "Linéaire (m)"], ["Ouest", 100]]
    )
    units = [make_unit(1, "sector", "EST", second_name="Levant", length_km=7)]
    units += [make_unit(2, "sector", "OUEST"), make_unit(3, "sector", "SUD")]
    points = [make_point(f"000{number}") for number in range(1, 5)]
    input_dir = inputs_of(
        sensor_readings=readings,
        measure_points=points,
        workbook_cells=cells,
        service_units=units,
    )
    assert_same_rows(
        collect_sorted(
            sensor_reports.sector_leak_ranking(spark, input_dir),
            "sector_code",
            "points",
            "night_index",
            "priority",
        ),
        [
            ("EST", 2, (3 + 18) * 24 / 7, 2),
            ("OUEST", 1, 240.0, 1),
            ("SUD", 1, None, None),
        ],
    )


def test_suggests_closest_matches_from_same_reference_list(spark, inputs_of):
    cells = make_sheet(
        "history",
        [["NOM_ETAGE"], ["Chateau"], ["chateaux "], ["CHÂTEAU"], ["Inconnu"], ["Col"]],
    )
    units = [make_unit(1, "zone", "A", aliases=["Château"])]
    units += [make_unit(2, "zone", "B", aliases=["Plateau", "Coteau"], is_active=False)]
    input_dir = inputs_of(
        workbook_cells=cells, service_units=[*units, make_unit(3, "sector", "INCONNU")]
    )
    assert collect_rows(reference_data.name_suggestions(spark, input_dir)) == [
        ("zone", "chateau", 1, "A", 0),
        ("zone", "chateau", 2, "B", 2),
        ("zone", "chateaux", 1, "A", 1),
        ("zone", "col", 0, None, None),
        ("zone", "inconnu", 0, None, None),
    ]


def test_regional_completeness_counts_submitted_lines_including_inactive_types(
    spark, inputs_of
):
    codes = [
        make_code("province", "DP1"),
        make_code("province", "DP2"),
        make_code("indicator", "RETIRE", is_active=False),
    ]
    codes += [make_code("indicator", type_code) for type_code in "ABC"] + [
        make_code("complaint", "R")
    ]
    states = [
        ("A", "soumis"),
        ("A", "valide_dp"),
        ("B", "brouillon"),
        ("C", "rejete_dp"),
        ("RETIRE", "soumis"),
    ]
    lines = [
        make_line(line_id, 1, state, type_code)
        for line_id, (type_code, state) in enumerate(
            [*states, ("R", "rejete_regional")]
        )
    ]
    centres = [make_unit(1, "centre", "C1", province_code="DP1")]
    input_dir = inputs_of(
        entry_lines=lines,
        entry_batches=[make_batch(1)],
        service_units=centres,
        code_lists=codes,
    )
    assert collect_rows(entries.regional_completeness(spark, input_dir)) == [
        ("DP1", "complaint", 1, 1, []),
        ("DP1", "indicator", 2, 3, ["B", "C"]),
        ("DP2", "complaint", 0, 1, ["R"]),
        ("DP2", "indicator", 0, 3, ["A", "B", "C"]),
    ]
