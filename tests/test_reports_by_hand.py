"""Tests for reports on four small synthetic networks, against hand-calculated results.

Each case is keyed by query name and specifies the columns to check, the expected rows and an optional row filter.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from mainsight.queries import quality
from mainsight.queries.catalog import QUERIES
from tests.building import (
    make_area,
    at,
    make_batch,
    make_code,
    command,
    make_export_row,
    make_landed_file,
    make_line,
    collect_sorted,
    make_point,
    make_reading,
    make_sheet,
    make_unit,
    write_inputs,
)
from tests.comparing import assert_same_rows, collect_rows

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))


class ReportCase(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"


def leak_network() -> dict:
    """Build inputs with a flow that rises then spikes, a drifting meter and a pressure flatline across midnight."""
    night_minimums = zip(
        (1, 2, 3, 4, 5, 6, 7), (10, 12, 14, 16, 18, 20, 50), strict=True
    )
    flows = [
        make_reading(f"2026-01-0{day} {hour:02d}:00", low + abs(hour - 3))
        for day, low in night_minimums
        for hour in range(10)
    ]
    flow_times = [
        f"2026-03-{28 + hour // 24} {hour % 24:02d}:30" for hour in range(7, 56)
    ]
    drift_readings = [
        make_reading(ts, 10 + i % 2, point_code="0002", unit=" L/s")
        for i, ts in enumerate(flow_times)
    ]
    counters = zip((28, 29, 30), (0, 907.2, 1360.8), strict=True)
    drift_readings += [
        make_reading(f"2026-03-{day} 08:00", value, "INDEX", point_code="0002")
        for day, value in counters
    ]
    pressure_times = [
        "01-31 20",
        "01-31 22",
        "02-01 00",
        "02-01 02",
        "02-01 03",
        "02-01 04",
        "02-01 07",
    ]
    pressures = zip(pressure_times, (40, 40, 40, 40, 41, 40, 40), strict=True)
    flatline_readings = [
        make_reading(f"2026-{ts}:00", value, "PRESSION") for ts, value in pressures
    ]
    return {
        "sensor_readings": flows + drift_readings + flatline_readings,
        "measure_points": [make_point(), make_point("0002")],
    }


LEAK_CASES = {
    "min_flow_trend": ReportCase("days mean_min_flow slope", [(7, 20.0, 5.0)]),
    "night_flow": ReportCase(
        "night_min baseline_nights baseline is_alarm",
        [
            (14.0, 2, None, False),
            (16.0, 3, 12.0, False),
            (18.0, 4, 13.0, False),
            (50.0, 6, 15.0, True),
        ],
        "night_min IN (14, 16, 18, 50)",
    ),
    "flow_counter_agreement": ReportCase(
        "covered_hours flow_volume volume_ratio disagrees",
        [(24.0, 907.2, 1.0, False), (24.0, 907.2, 2.0, True)],
    ),
    "flatline_periods": ReportCase(
        "started_at duration_hours readings flat_value is_ongoing",
        [(at("2026-01-31 20:00"), 6.0, 4, 40.0, False)],
    ),
}


def sensor_network() -> dict:
    def make_memberships(coefficient: str) -> list:
        return [
            {"group_name": "G", "coefficient": Decimal(coefficient), "is_active": True}
        ]

    noon = "2026-03-30 12:00"
    return {
        "measure_points": [
            make_point(
                is_regulator=True,
                is_reservoir=True,
                memberships=make_memberships("1"),
                channel_labels=[{"channel": "x"}],
            ),
            make_point(
                "0002", point_group="gc nord", memberships=make_memberships("-0.5")
            ),
        ],
        "sensor_readings": [
            *(
                make_reading(f"2026-{day} 08:00", value, "INDEX")
                for day, value in (("01-05", 9), ("02-01", 4))
            ),
            make_reading("2000-01-01", 1),
            make_reading("2026-03-27", 2),
            make_reading(noon, 7),
            make_reading(noon, 10, file_name="again.csv"),
            make_reading(noon, 4, point_code="0002"),
            make_reading(noon, 30, "PRESSION", is_upstream=True),
            make_reading(
                noon, -2, "PRESSION", channel="PRESSION_02", is_downstream=True
            ),
            *(
                make_reading(None, value, "AUTRE", header_label="Pile", unit=unit)
                for value, unit in ((3, None), (5, "V"))
            ),
            make_reading(noon, 1, point_code="0099"),
        ],
        "scada_variables": [
            {
                "variable_id": 1207,
                "variable_label": "Débit min jour sortie",
                "unit": "m3/h",
            },
            {"variable_id": 3, "variable_label": None, "unit": " Bar "},
        ],
        "landing_files": [make_landed_file("live/1.csv", "a\n\né".encode("cp1252"))],
    }


SENSOR_CASES = {
    "logger_file_lines": ReportCase("line_no line", [(1, "a"), (3, "é")]),
    "scada_variable_catalog": ReportCase(
        "channel nature granularity is_downstream",
        [
            ("DEBIT_07", "DEBIT_MIN_JOURNALIER_CALCULE", "JOURNALIER", True),
            ("PRESSION_03", "PRESSION_INSTANTANEE", "INSTANTANE", False),
        ],
    ),
    "counter_readings": ReportCase(
        "point_name counter", [("Point 0001", 4.0), ("Point 0001", 9.0)]
    ),
    "monthly_counter_volume": ReportCase(
        "period_month month_volume", [(JAN, -5.0), (FEB, None)]
    ),
    "daily_sensor_summary": ReportCase(
        "readings quality mean_upstream mean_downstream min_pressure",
        [(2, "SUSPECT", 30.0, -2.0, None)],
        "kind = 'PRESSION'",
    ),
    "regulator_readings": ReportCase(
        "upstream_pressure downstream_pressure", [(30.0, None), (None, -2.0)]
    ),
    "regulator_pressures": ReportCase("pressure_drop quality", [(32.0, "SUSPECT")]),
    "group_totals": ReportCase(
        "flow pressure points", [(8.0, None, 2), (None, None, 1)], "hour(read_at) = 12"
    ),
    "point_rankings": ReportCase(
        "ranking point_code score",
        [
            ("busiest", "0001", 7),
            ("busiest", "0002", 1),
            ("suspect", "0001", 1),
            ("channels", "0001", 4),
        ],
    ),
    "collision_hotspots": ReportCase(
        "point_code collisions disagreements most_files", [("0001", 2, 2, 2)]
    ),
    "collision_file_histogram": ReportCase(
        "file_count collisions row_count", [(1, 1, 2), (2, 1, 2)]
    ),
    "late_arrivals": ReportCase(
        "days_late is_clock_fault readings",
        [(None, True, 1), (2, False, 5), (5, False, 1), (59, False, 1), (86, False, 1)],
    ),
    "reading_gaps": ReportCase(
        "silent_days is_clock_fault", [(None, True), (2, False), (26, False)]
    ),
    "unclassified_labels": ReportCase(
        "header_label row_count unit mean_value", [("Pile", 2, "V", 4.0)]
    ),
    "unknown_keys": ReportCase(
        "key_type unknown_key row_count", [("point", "0099", 1)]
    ),
    "reject_summary": ReportCase(
        "reject_reason row_count",
        [("date_heure_invalide", 2), ("point_mesure_introuvable", 1)],
    ),
    "reference_audit": ReportCase(
        "audit members figure", [("label_coverage", 2, 0.5), ("group_size", 2, 0.5)]
    ),
}


def billing_network() -> dict:
    """Build inputs with one area split between two zones, plus their rollup. The second export has no valid latitudes."""

    def make_bill(
        contract: str,
        start: str,
        end: str,
        start_index: int,
        end_index: int,
        volume: int,
        **overrides,
    ) -> dict:
        measures = {
            "start_index": start_index,
            "end_index": end_index,
            "actual_volume": volume,
            "billed_volume": volume,
        }
        return (
            make_export_row(
                contract,
                end,
                start_date=start,
                **{name: str(measures[name]) for name in measures},
            )
            | overrides
        )

    history = [
        [
            "NOM_ETAGE",
            "Mois_année",
            "Nombre de clients",
            "Vol amené",
            "Vol Facturé",
            "Rendement",
        ],
        ["NORD", "Jan-26", 5, 100, 80, 0.8],
        ["SUD", "Jan-26", 5, 100, 40, 0.4],
        ["TOUT", "Jan-26", 10, 200, 120, 0.6],
        ["NORD", "Mar-26", None, 100, 110, 0.7],
    ]
    return {
        "service_units": [
            make_unit(2, "zone", "NORD"),
            make_unit(1, "zone", "SUD"),
            make_unit(3, "zone", "TOUT", category="Agrégation"),
            make_unit(4, "zone", "FERME", is_active=False),
            make_unit(5, "sector", "S1", length_km=1.23456),
            make_area(6, "10_100", NORD="0.5", SUD="0.5"),
            make_area(7, "20_200", SUD="0.5", TOUT="0.5"),
        ],
        "billing_export": [
            make_bill(
                "a", "2026-01-01", "2026-01-31", 0, 30, 30, latitude="34", end_code="K"
            ),
            make_bill(
                "b",
                "2026-01-11",
                "2026-01-21",
                0,
                5,
                10,
                category="G",
                fitted_date="2022-04-01",
                latitude=" ",
            ),
            make_bill(
                "a",
                "2026-02-03",
                "2026-03-05",
                28,
                34,
                6,
                end_code="P",
                fitted_date="2018-04-01",
            )
            | {"latitude": "nan", "file_name": "second.xlsx"},
        ],
        "workbook_cells": make_sheet("history", history),
    }


NORTH = "zone_code = 'NORD'"
BILLING_CASES = {
    "zone_consumption": ReportCase(
        "billing_month customers large_customers billed_volume volume_30d mean_days",
        [(JAN, 2, 1, 20.0, 30.0, 20.0), (MAR, 1, 0, 3.0, 3.0, 30.0)],
        NORTH,
    ),
    "zone_meter_age": ReportCase(
        "billing_month meters mean_age", [(JAN, 2, 6.0), (MAR, 1, 8.0)], NORTH
    ),
    "customer_main_zone": ReportCase(
        "contract_no zone_code", [("a", "SUD"), ("b", "SUD")]
    ),
    "latest_month_billing": ReportCase(
        "zone_code billing_month billed_volume", [("NORD", MAR, 3.0), ("SUD", MAR, 3.0)]
    ),
    "billing_breakdown": ReportCase(
        "billing_month category customers", [(JAN, "G", 1), (JAN, "", 1), (MAR, "", 1)]
    ),
    "anomaly_breakdown": ReportCase(
        "anomaly_label occurrences customers",
        [("Compteur bloqué", 2, 1), ("Compteur en panne", 2, 1)],
    ),
    "meter_reading_audit": ReportCase(
        "contract_no previous_month gap_days index_jump volume_gap abnormal_run",
        [
            ("a", None, None, None, 0.0, 1),
            ("a", JAN, 3, -2.0, 0.0, 2),
            ("b", None, None, None, 5.0, 0),
        ],
    ),
    "column_completeness": ReportCase(
        "delivery row_count filled",
        [("export.xlsx", 2, 1), ("second.xlsx", 1, 0)],
        "column_name = 'latitude'",
    ),
    "monthly_efficiency": ReportCase(
        "period_month is_good is_medium has_losses",
        [(JAN, True, True, True), (MAR, False, True, False)],
        NORTH,
    ),
    "efficiency_trend": ReportCase(
        "change_points trend", [(None, "STABLE"), (-10.0, "BAISSE")], NORTH
    ),
    "loss_share": ReportCase(
        "share_pct is_rollup", [(12.5, False), (37.5, False), (50.0, True)]
    ),
    "latest_complete_balance": ReportCase(
        "period_month lost", [(JAN, 20.0), (JAN, 60.0), (JAN, 80.0)]
    ),
    "efficiency_summary": ReportCase(
        "member row_count billed mean_efficiency",
        [
            ("NORD", 2, 190.0, 0.75),
            ("2026-01", 3, 240.0, 0.6),
            ("vol_amene_seul", 1, 110.0, 0.7),
        ],
        "member IN ('NORD', '2026-01', 'vol_amene_seul')",
    ),
    "billed_volume_reconciliation": ReportCase(
        "presence billed_ratio export_efficiency",
        [("both", 0.5, 0.2), ("export_only", None, None)],
        "zone_code='SUD'",
    ),
    "zone_group_balance": ReportCase(
        "period_month zones lost rollup_zones is_complete",
        [(JAN, 2, 80.0, 1, True), (MAR, 1, -10.0, 1, False)],
    ),
    "zone_catalog": ReportCase(
        "zone_code is_rollup", [("NORD", False), ("SUD", False), ("TOUT", True)]
    ),
    "sector_catalog": ReportCase("sector_code length_km", [("S1", 1.235)]),
}


def entry_network() -> dict:
    def make_correction(field: str, old: str, new: str) -> dict:
        metadata = {"corrected_by": "agent", "corrected_at": at("2026-02-05")}
        return metadata | {"field_name": field, "old_text": old, "new_text": new}

    def make_decision(day: int, verdict: str, *corrections: dict) -> dict:
        decision = {
            "stage": "dp",
            "verdict": verdict,
            "decided_by": "chief",
            "decided_at": at(f"2026-02-{day:02d}"),
        }
        return decision | {"corrections": list(corrections)}

    def make_comment(text: str, day: str) -> dict:
        event = {"batch_id": 1, "acted_at": at(day), "is_pending": False}
        return command("COMMENTAIRE_LOT_DP", "chief", {"commentaire": text}, **event)

    def make_kpi_sheet(name: str, leaks: float, rate: float) -> list:
        return make_sheet(
            "kpi", [["", "Jan-26"], ["FUITES", leaks], ["TAUX", rate]], "DP1.xlsx", name
        )

    rejection = make_decision(
        4,
        "rejete",
        make_correction("valeur_brute", "1", "2"),
        make_correction("nombre_reclamations", "1", "2"),
    )
    return {
        "service_units": [
            make_unit(unit_id, "centre", f"C{unit_id}", province_code="DP1")
            for unit_id in (1, 2)
        ],
        "code_lists": [
            make_code("province", "DP1", display_order=2),
            make_code("province", "DP2", display_order=1),
            make_code("indicator", "FUITES"),
            make_code("indicator", "TAUX", unit="%"),
            make_code("complaint", "COUPURES", unit="count"),
            make_code("user", "agent", category="agent_dp", province_code="DP1"),
            make_code("user", "chief", category="admin_dp", province_code="DP1"),
        ],
        "entry_batches": [
            make_batch(1, submitted_at=at("2026-02-02")),
            make_batch(2, period_month=MAR, data_type="reclamations"),
            make_batch(3, centre_id=2),
        ],
        "entry_lines": [
            make_line(
                1,
                1,
                "valide_regional",
                raw_value=5,
                decisions=[make_decision(1, "rejete"), make_decision(12, "valide")],
            ),
            make_line(
                2,
                1,
                "valide_regional",
                "COUPURES",
                raw_value=2,
                complaint_count=2,
                decisions=[rejection],
            ),
            make_line(3, 2, "soumis", "COUPURES", modified_at=at("2026-02-28")),
            make_line(4, 3, "valide_dp"),
        ],
        "app_actions": [
            make_comment("é", "2026-02-09"),
            make_comment("b", "2025-02-01"),
        ],
        "workbook_cells": [
            *make_kpi_sheet("C1", 4, 50),
            *make_kpi_sheet("C2", 3, 70),
            *make_sheet("kpi", [["", "Jan-26"], ["FUITES", 9]], "DP1.xlsx", "Recap DP"),
        ],
    }


ENTRY_CASES = {
    "complaint_report": ReportCase(
        "centre_name title is_custom complaint_count", [("C1", "Coupures", False, 2)]
    ),
    "kpi_origin_comparison": ReportCase(
        "workbook_only entry_only in_both differing", [(3, 0, 1, 1), (0, 1, 0, 0)]
    ),
    "province_kpi_rollup": ReportCase(
        "province_code centres centre_value stated_value final_value",
        [
            ("DP1", 2, 8.0, 9.0, 9.0),
            ("ALL", 2, None, None, 9.0),
            ("DP1", 2, 60.0, None, 60.0),
        ],
        "type_code = 'FUITES' OR centre_value = 60",
    ),
    "figure_value_profile": ReportCase(
        "value_count median_value", [(1, 5.0), (3, 4.0)], "type_code = 'FUITES'"
    ),
    "figure_coverage": ReportCase(
        "row_count total_rows centres types", [(5, 1, 3, 2), (1, 0, 1, 1), (1, 0, 1, 1)]
    ),
    "most_reported_indicators": ReportCase(
        "list_position type_code", [(1, "FUITES"), (2, "TAUX")]
    ),
    "activity_timeline": ReportCase(
        "period_month regional_lines submitted_lines", [(JAN, 3, 0), (MAR, 0, 1)]
    ),
    "province_activity": ReportCase(
        "pending months_idle is_inactive indicator_types",
        [(2, 2, True, 1), (0, None, True, 0)],
    ),
    "regional_backlog": ReportCase("province_code batches line_count", [("DP1", 1, 1)]),
    "filter_values": ReportCase(
        "choice list_position",
        [("2026", 1), ("2025", 2), ("DP2", 1), ("DP1", 2), ("chief", 1), ("agent", 2)],
        "list_name IN ('audit_year', 'province', 'user')",
    ),
    "batch_comments": ReportCase(
        "stage comment_text is_latest", [("", "é", True), ("", "b", False)]
    ),
    "corrected_lines": ReportCase("line_id corrections", [(2, 2)]),
    "correction_history": ReportCase(
        "correction_position field_label", [(1, "Valeur"), (2, "Nombre")]
    ),
    "correction_sessions": ReportCase(
        "changes change_list rejected_by",
        [(2, ["Coupures, Nombre: 1 -> 2", "Coupures, Valeur: 1 -> 2"], ["Chief"])],
    ),
    "approval_lead_times": ReportCase(
        "stage decided undecided median_days p90_days",
        [("dp", 2, 0, 6.0, 9.2), ("regional", 0, 2, None, None)],
    ),
    "missing_entries": ReportCase(
        "period_month has_batch entered_types regional_types missing_types admin_code",
        [
            *[(JAN, True, 1, 1, ["TAUX"], "chief")] * 2,
            (FEB, False, 0, 0, ["COUPURES"], "chief"),
            (MAR, True, 1, 1, [], "chief"),
        ],
        "has_batch OR (centre_code = 'C2' AND month(period_month) = 2 AND data_type = 'reclamations')",
    ),
}

CASES_BY_NETWORK: dict[Callable[[], dict], dict[str, ReportCase]] = {
    leak_network: LEAK_CASES,
    sensor_network: SENSOR_CASES,
    billing_network: BILLING_CASES,
    entry_network: ENTRY_CASES,
}
CASES = {
    name: (network, case)
    for network, cases in CASES_BY_NETWORK.items()
    for name, case in cases.items()
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool and yield futures of their rows, keyed by query name."""
    input_dirs = {
        network: write_inputs(tmp_path_factory.mktemp("inputs"), network())
        for network in CASES_BY_NETWORK
    }

    def run_case(name: str) -> list:
        network, case = CASES[name]
        return collect_rows(
            QUERIES[name](spark, input_dirs[network])
            .filter(case.where)
            .select(case.columns.split())
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_case, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_results(results, name):
    assert_same_rows(results[name].result(), CASES[name][1].rows)


def test_quality_jobs_persist_the_rows_they_count(spark, inputs_of, warehouse):
    input_dir = inputs_of(
        **sensor_network(),
        billing_export=[make_export_row(None, None)],
        entry_lines=[make_line(7, 9, "soumis")],
    )
    quality.reject_summary(spark, input_dir, warehouse.root)
    quality.duplicate_keys(spark, input_dir, warehouse.root)
    violation_count = sum(
        collect_sorted(
            quality.constraint_violations(spark, input_dir, warehouse.root),
            "violations",
        )
    )
    rejects_df, duplicates_df, violations_df = (
        warehouse.snapshots("quality", stage).read()
        for stage in ("rejects", "repeated_keys", "offending_rows")
    )
    assert collect_sorted(rejects_df, "feed", "raw_value") == [
        ("billing", None),
        *(("readings", value) for value in (1, 3, 5)),
    ]
    assert set(collect_sorted(duplicates_df, "table_name", "copies")) == {
        ("sensor_readings", 2)
    }
    assert violations_df.count() == violation_count and set(
        collect_sorted(violations_df, "table_name")
    ) >= {"entry_lines"}
