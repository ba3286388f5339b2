"""Tests for the loads that update the reference tables."""

from datetime import date
from decimal import Decimal

import pytest
from mainsight.plans.reference_data import apply_reference_updates
from mainsight.queries import reference_data
from mainsight.sources.sheets import MissingColumnError
from mainsight.storage.warehouse import Warehouse
from tests.building import (
    make_area,
    make_batch,
    make_export_row,
    collect_sorted,
    make_point,
    make_sheet,
    make_unit,
    write_inputs,
)
from tests.comparing import collect_rows

POINT_TABLES = ("points", "channel_labels", "point_groups", "group_members")
TABLES = ("calendar", *POINT_TABLES, "areas", "area_zones", "zones", "sectors")

SHEETS = {
    "points": [
        [
            "Id PMAC",
            "Point de mesure",
            "Est Debit",
            "Est Reservoir",
            "Est Modulateur",
            "Latitude",
        ],
        [1.0, " Vanne Amont ", True, "true", " OUI ", "12,5"],
        [1, "Listed twice"],
        [2.7, "Nouveau"],
        ["x", "Without id"],
    ],
    "stations": [
        ["Station_ID", "Nom_Station", "Groupe_Mesure"],
        [57, "57 Depart", "Sud"],
        [57, "Listed twice", "Nord"],
        [58, None, "Est"],
    ],
    "labels": [
        ["KeyCanal", "CanalLabel"],
        ["0001 | DEBIT_01", "Entrée"],
        ["no bar", "x"],
    ],
    "allocation": [
        ["loc_sec", "NOM_ETAGE", "Pourcentage"],
        *(["9_1", zone, "50%"] for zone in ("A", "B", "C", "Nowhere")),
        ["10_1", "A", "1%"],
        ["10_100", "B", 0],
    ],
    "zone_lengths": [
        ["NOM_ETAGE", "Lineaire (km)"],
        ["a", 1000],
        ["A", "2 500"],
        ["A", "?"],
        ["Nowhere", 1],
    ],
    "sector_lengths": [["NOM_SEC_HY", "Linéaire (m)"], ["CITE", 1500], ["Nowhere", 1]],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    tables = {
        "workbook_cells": [
            cell for feed, rows in SHEETS.items() for cell in make_sheet(feed, rows)
        ],
        "measure_points": [
            make_point(source_code="PMAC_ARCHIVE", point_group="Ouest", longitude=3)
        ],
        "service_units": [
            *(
                make_unit(unit_id, "zone", name)
                for unit_id, name in enumerate("ABC", start=1)
            ),
            make_unit(4, "sector", "S1", second_name="Cité"),
            make_unit(5, "sector", "S2", unit_name="cité"),
            make_area(6, "10_100", A="0.6", B="0.4"),
        ],
        "entry_batches": [make_batch(1, period_month=date(2019, 5, 1))],
        "billing_export": [make_export_row("c", "2026-01-05", sector_no="1")],
    }
    return write_inputs(tmp_path_factory.mktemp("inputs"), tables)


@pytest.fixture(scope="module")
def loaded(spark, data, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    reference_data.reference_data_load(spark, data, warehouse.root)
    return warehouse


def test_point_upsert_overwrites_attributes_but_preserves_source(loaded):
    columns = [
        "point_code",
        "source_code",
        "point_group",
        "latitude",
        "longitude",
        "is_flow",
        "is_reservoir",
    ]
    assert collect_sorted(
        loaded.read("points"), *columns, "is_regulator", "is_upstream"
    ) == [
        ("0001", "PMAC_ARCHIVE", None, 12.5, None, True, False, True, True),
        ("0002", "PMAC_LIVE", None, None, None, False, False, False, False),
        ("PCWIN_57", "PCWIN", "Sud", None, None, False, True, False, False),
    ]


def test_new_station_is_added_to_every_listed_group(loaded):
    assert collect_sorted(
        loaded.read("point_groups"), "group_name", "display_order"
    ) == [("Est", 1), ("Nord", 2), ("Sud", 3)]
    assert collect_rows(loaded.read("group_members")) == [
        ("Nord", "PCWIN_57", 1),
        ("Sud", "PCWIN_57", 1),
    ]


def test_new_areas_get_ids_in_lexicographic_order_and_are_allocated_to_known_zones(
    loaded,
):
    assert collect_sorted(loaded.read("areas"), "area_id", "area_code") == [
        (6, "10_100"),
        (7, "10_1"),
        (8, "9_1"),
    ]
    assert collect_sorted(
        loaded.read("area_zones"), "area_code", "zone_code", "share", "weight"
    ) == [
        ("10_1", "A", 1.0, 1),
        ("10_100", "A", None, Decimal("0.6")),
        ("10_100", "B", 0.0, None),
        *(("9_1", zone, 0.5, Decimal("0.3333")) for zone in "ABC"),
    ]


def test_lengths_are_updated_and_each_dimension_has_unknown_member(loaded):
    assert collect_sorted(loaded.read("zones"), "zone_id", "length_km") == [
        (0, None),
        (1, 2.5),
        (2, None),
        (3, None),
    ]
    assert collect_sorted(loaded.read("sectors"), "sector_id", "length_km") == [
        (0, None),
        (4, 1.5),
        (5, None),
    ]


def test_calendar_is_extended_to_cover_every_batch(loaded):
    days = dict(
        collect_sorted(loaded.read("calendar"), "calendar_day", "is_entry_period")
    )
    assert (min(days), max(days), len(days)) == (
        date(2019, 1, 1),
        date(2030, 12, 31),
        12 * 365 + 3,
    )
    assert (
        days[date(2019, 5, 1)] and not days[date(2019, 6, 1)] and days[date(2024, 1, 1)]
    )


@pytest.mark.parametrize(
    ("finding", "subject"),
    [
        ("repeated_loggers", "0001"),
        ("repeated_stations", "PCWIN_57"),
        ("members_without_point", "PCWIN_58"),
        ("unknown_allocation_zones", "Nowhere"),
        ("unknown_zones", "Nowhere"),
        ("unknown_sectors", "Nowhere"),
    ],
)
def test_duplicate_keys_and_unmatched_names_are_reported(loaded, finding, subject):
    assert [
        row[0]
        for row in collect_rows(loaded.snapshots("reference_data", finding).read())
    ] == [subject]


def test_reference_data_load_is_idempotent(spark, data, loaded):
    rows_before = {name: collect_rows(loaded.read(name)) for name in TABLES}
    reference_data.reference_data_load(spark, data, loaded.root)
    assert {name: collect_rows(loaded.read(name)) for name in TABLES} == rows_before


@pytest.mark.parametrize(
    ("feed", "missing"), [("stations", "Groupe_Mesure"), ("labels", "CanalLabel")]
)
def test_missing_required_column_fails_load_before_any_write(
    spark, inputs_of, warehouse, feed, missing
):
    cells = make_sheet(feed, [row[:-1] for row in SHEETS[feed]])
    with pytest.raises(MissingColumnError, match=f"{feed}.xlsx lacks {missing}"):
        reference_data.reference_data_load(
            spark, inputs_of(workbook_cells=cells), warehouse.root
        )
    assert not any(warehouse.table(name).exists() for name in TABLES)
