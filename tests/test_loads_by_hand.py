"""Tests for loads and their intermediate steps on a small synthetic network, using hand-computed expected rows."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from mainsight.queries.catalog import QUERIES
from tests.building import (
    make_area,
    at,
    make_code,
    make_export_row,
    make_line,
    collect_sorted,
    make_point,
    make_reading,
    make_sheet,
    make_unit,
    write_inputs,
)
from tests.comparing import assert_same_rows

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
HISTORY_HEADERS = [
    "Rendement",
    "NOM_ETAGE",
    "Mois_année",
    "Nombre de clients",
    "Vol Amené",
]
KPI_ROWS = {
    0: ["", "Jan-26", "Recap", "feb_26"],
    1: [" Fuites ", "1,5", 9],
    2: ["Autre", 1],
    23: ["", "jan 26"],
}
TABLES = {
    "measure_points": [make_point(is_active=False)],
    "sensor_readings": [
        make_reading("2026-03-24 23:59", 100),
        make_reading("2026-03-26", -2, channel="DEBIT_02"),
        make_reading("2026-03-26", 8),
        make_reading("2026-03-25", 30, "PRESSION"),
        make_reading("2026-04-02", 50, "PRESSION", is_upstream=True),
        make_reading(
            "2025-12-01", 7, "INDEX", extracted_at=at("2026-04-02 02:00:00.5")
        ),
        make_reading("2026-03-31", float("nan"), extracted_at=at("2026-04-02 02:00")),
    ],
    "billing_export": [
        make_export_row(
            "a",
            "2026-02-10",
            customer_name="Récent",
            end_code="K",
            fitted_date="2022-04-01",
        ),
        make_export_row("a", "2026-01-10", customer_name="Tardif", address="Rue"),
        make_export_row(
            "b", None, customer_name=" Sans date ", sector_no="999", category="G"
        ),
        make_export_row("b", "2026-01-10", end_code="k", sector_no="999"),
    ],
    "service_units": [
        *(
            make_unit(unit_id, "zone", name)
            for unit_id, name in enumerate(["EST", "NORD", "SUD", "ÎLE"], 1)
        ),
        make_area(5, "10_100", NORD="0.25", SUD="0.75"),
        make_area(6, "10_200", SUD="0.5", EST="0.4", NULLE_PART="0.1"),
        make_unit(7, "centre", "C1", province_code="DP1", aliases=["Côte"]),
        make_unit(8, "centre", "C2", province_code="DP9"),
    ],
    "code_lists": [
        make_code("province", "DP1", aliases=["Oued"]),
        make_code("province", "DP2", aliases=["Oued Sud"]),
        make_code("indicator", "FUITES"),
        make_code("complaint", "BRUIT", is_active=False),
        make_code("complaint", "DIVERS_CUSTOM_1", title=" Eau salée ! "),
    ],
    "entry_lines": [make_line(1, 1, "valide_regional", "DIVERS_CUSTOM_1")],
    "workbook_cells": [
        *make_sheet(
            "supply",
            [
                ["", "janv.-26", "total"],
                ["", "m3"],
                [" nord", "1 234,5", 0],
                ["Ile", "-"],
                [" ", 3],
            ],
        ),
        *make_sheet(
            "history",
            [
                HISTORY_HEADERS,
                ["0,8", "île", "Mois 02/2026", 12.9, 100],
                [80, "Ouest", "hiver"],
            ],
        ),
        *make_sheet("kpi", KPI_ROWS | {24: ["bruit", 2]}, "DP OUED  SUD.xlsx", "cote"),
        *make_sheet("kpi", KPI_ROWS, "ailleurs.xlsx"),
    ],
}
CUSTOM_CODE = f"CUSTOM_{hashlib.md5(b'eau salee').hexdigest()[:8].upper()}"
CASES = {
    "latest_readings last_flow flow_quality last_pressure pressure_at last_counter last_volume": [
        (-2, "SUSPECT", 50, at("2026-04-02"), 7, None)
    ],
    "trailing_week_stats mean_flow min_flow max_pressure readings suspect good_pct": [
        (3, -2, 30, 4, 1, 75)
    ],
    "latest_extract_snapshot run_id channel has_value": [
        ("20260402_020000", "DEBIT_01", False),
        ("20260402_020000", "INDEX_01", True),
    ],
    "customer_dimension_load contract_no customer_name address area_code meter_age is_large": [
        ("a", "Récent", None, "10_100", Decimal("4.00"), False),
        ("b", "Sans date", None, None, None, True),
    ],
    "meter_anomaly_load contract_no zone_code billing_month anomaly_type weight": [
        ("a", "NORD", FEBRUARY, 4, Decimal("0.25")),
        ("a", "SUD", FEBRUARY, 4, Decimal("0.75")),
        ("b", "ETAGE_INCONNU", JANUARY, 0, 1),
    ],
    "supply_matrix_rows row_no col_no zone_code period_month supplied reject_reason": [
        (2, 1, "NORD", JANUARY, 1234.5, None),
        (2, 2, "NORD", None, 0, "mois_invalide"),
        (3, 1, None, JANUARY, None, "etage_inconnu"),
    ],
    "efficiency_history_rows row_no zone_code period_month customers supplied billed efficiency reject_reason": [
        (1, "ÎLE", FEBRUARY, 12, 100, None, 0.8, None),
        (2, None, None, None, None, None, 80, "rendement_aberrant_gt_2.0"),
    ],
    "workbook_block_cells row_no col_no province_code item_label period_month cell_text": [
        (1, 1, "DP2", "Fuites", JANUARY, "1,5"),
        (1, 3, "DP2", "Fuites", FEBRUARY, None),
        (2, 1, "DP2", "Autre", JANUARY, "1"),
        (2, 3, "DP2", "Autre", FEBRUARY, None),
        (24, 1, "DP2", "bruit", JANUARY, "2"),
    ],
    "workbook_cell_checks row_no col_no centre_code type_code raw_value outcome": [
        (1, 1, "C1", "FUITES", 1.5, "valide"),
        (1, 3, "C1", "FUITES", None, "vide"),
        (2, 1, "C1", None, 1, "libelle_indicateur_inconnu"),
        (2, 3, "C1", None, None, "libelle_indicateur_inconnu"),
        (24, 1, "C1", "BRUIT", 2, "id_type_reclamation_introuvable"),
    ],
    "kpi_dimensions_reload dimension code title category province_code is_custom": [
        ("centre", "AGREG_DP", None, None, "ALL", False),
        ("centre", "C1", "C1", None, "DP1", False),
        ("complaint", CUSTOM_CODE, "Eau salée !", "Reclamation_Divers", None, True),
        ("complaint", "DIVERS_CUSTOM_1", " Eau salée ! ", None, None, False),
        ("indicator", "FUITES", "Fuites", None, None, False),
    ],
    "linked_zone_groups zone_code group_code group_zones group_areas": [
        *((zone, "EST", 3, 2) for zone in ("EST", "NORD", "SUD")),
        ("ÎLE", "ÎLE", 1, 0),
    ],
}


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("inputs"), TABLES)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(spark, network, case):
    query_name, *columns = case.split()
    assert_same_rows(
        collect_sorted(QUERIES[query_name](spark, network), *columns), CASES[case]
    )
