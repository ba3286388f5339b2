"""Tests for billing loads, billing reports and the water balance."""

import logging
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mainsight.operators import billing as billing_operators
from mainsight.plans import billing_loads
from mainsight.plans.runs import REJECTED, Run
from mainsight.queries import balance, billing
from mainsight.queries.defaults import AS_OF
from mainsight.queries.derived import DerivedTables
from mainsight.sources.sheets import build_billing_export_rows
from tests.building import (
    make_area,
    make_export_row,
    collect_sorted,
    make_sheet,
    make_unit,
)
from tests.comparing import assert_same_rows, collect_rows

UNITS = [
    make_unit(1, "zone", "NORD", length_km=5.0, aliases=["Étage Nord"]),
    make_unit(2, "zone", "SUD"),
    make_area(3, "10_100", SUD="0.5", NORD="0.5"),
    make_area(4, "10_200"),
]


def test_thirty_day_consumption_requires_positive_period(spark, inputs_of):
    rows = [
        make_export_row("c", "2026-02-01", start_date="01/01/2026", actual_volume="62"),
        make_export_row("c", "2026-02-01", start_date="2026-02-01", actual_volume="62"),
        make_export_row(
            " NaN ",
            "2026-02-01",
            start_date="2026-02-02",
            actual_volume="62",
            fitted_date="2016-04-01",
        ),
    ]
    typed_df = billing.billing_typed_rows(spark, inputs_of(billing_export=rows))
    assert_same_rows(
        collect_sorted(typed_df, "contract_no", "days", "volume_30d", "meter_age"),
        [
            ("c", 31, 60.0, None),
            ("c", 0, None, None),
            (None, None, None, Decimal("10.00")),
        ],
    )


def test_unknown_area_rejects_consumption_but_keeps_customer_and_anomaly(
    spark, inputs_of, warehouse
):
    rows = [
        make_export_row("lost", "2026-01-05", sector_no="999", end_code="K"),
        make_export_row("unshared", "2026-01-05", sector_no="200"),
        make_export_row(None, "2026-01-05"),
        make_export_row("undated", "NaT"),
    ]
    consumption_df = billing.billing_load(
        spark, inputs_of(billing_export=rows, service_units=UNITS), warehouse.root
    )
    assert collect_sorted(consumption_df, "contract_no", "zone_code", "weight") == [
        ("unshared", "ETAGE_INCONNU", 1)
    ]
    assert collect_sorted(warehouse.read("anomalies"), "contract_no", "zone_code") == [
        ("lost", "ETAGE_INCONNU")
    ]
    assert collect_sorted(warehouse.read("customers"), "contract_no") == [
        "lost",
        "undated",
        "unshared",
    ]
    reject_reasons = collect_sorted(
        warehouse.snapshots("billing", REJECTED).read(), "reject_reason"
    )
    assert reject_reasons == ["loc_sec_inconnu", "mois_invalide", "police_manquante"]


def test_weighted_anomaly_count_rounds_half_up(spark, inputs_of):
    rows = [make_export_row(f"c{i}", "2026-01-05", end_code="P") for i in range(5)]
    zones_df = billing.zone_anomalies(
        spark, inputs_of(billing_export=rows, service_units=UNITS)
    )
    assert collect_sorted(zones_df, "zone_code", "weighted_count", "customers") == [
        ("NORD", 3, 5),
        ("SUD", 3, 5),
    ]


@pytest.mark.parametrize(
    ("prefer_dated", "expected"), [(False, "undated"), (True, "latest")]
)
def test_customer_deduplication_respects_prefer_dated(
    spark, inputs_of, prefer_dated, expected
):
    dates = {"undated": None, "latest": "2026-02-01", "earlier": "2026-01-01"}
    rows = [
        make_export_row("c", day, customer_name=name) for name, day in dates.items()
    ]
    tables = DerivedTables(spark, inputs_of(billing_export=rows))
    customers_df = billing_operators.customers(
        tables.typed_billing, tables.service_units, prefer_dated
    )
    assert collect_sorted(customers_df, "customer_name") == [expected]


def test_incremental_and_interrupted_loads_match_single_full_load(
    spark, small_data, warehouse, monkeypatch
):
    tables = DerivedTables(spark, small_data)

    def load(export_df) -> None:
        billing_loads.load_billing(
            Run(warehouse, "billing"), export_df, tables.service_units, AS_OF.date()
        )

    def raise_interrupted(*_) -> None:
        raise InterruptedError

    load(tables.billing_export.filter(F.col("row_id") < 30))
    initial_ids = collect_sorted(
        warehouse.read("customers"), "contract_no", "customer_id"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(billing_loads, "upsert_anomalies", raise_interrupted)
        load(tables.billing_export.filter(F.col("row_id") >= 30))
    load(tables.billing_export)

    final_ids = collect_sorted(
        warehouse.read("customers"), "contract_no", "customer_id"
    )
    assert set(initial_ids) < set(final_ids) and sorted(
        customer_id for _, customer_id in final_ids
    ) == list(range(1, len(final_ids) + 1))
    assert collect_rows(
        warehouse.read("customers").drop("customer_id")
    ) == collect_rows(tables.customers)
    assert collect_rows(warehouse.read("consumption")) == collect_rows(
        tables.consumption
    )
    assert collect_rows(warehouse.read("anomalies")) == collect_rows(tables.anomalies)


def test_missing_export_column_logs_warning(spark, inputs_of, caplog):
    data_dir = inputs_of(
        billing_export=[make_export_row("c", "2026-01-05", credit="3")]
    )
    path = f"{data_dir}/billing_export.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["credit"]), path)
    with caplog.at_level(logging.WARNING):
        assert collect_sorted(
            billing.billing_typed_rows(spark, data_dir), "contract_no", "credit"
        ) == [("c", None)]
    assert "credit" in caplog.text


def test_converts_billing_workbooks_to_export_rows(spark, inputs_of, caplog):
    cells = make_sheet(
        "billing",
        [[" CONSO", "police", "police"], ["12,5", "c1", "ignored"], [None, "c2"]],
    )
    with caplog.at_level(logging.WARNING):
        export_df = build_billing_export_rows(
            DerivedTables(spark, inputs_of(workbook_cells=cells)).workbook_cells,
            first_row_id=7,
        )
    assert collect_sorted(export_df, "row_id", "contract_no", "actual_volume") == [
        (7, "c1", "12,5"),
        (8, "c2", None),
    ]
    assert "dt_rlv02" in caplog.text


def test_supply_matrix_takes_precedence_over_history(spark, inputs_of, warehouse):
    history = [
        [
            "Rendement",
            "Mois_année",
            "NOM_ETAGE",
            "Vol Amené",
            "Vol Facturé",
            "Nombre de clients ",
        ],
        [0.5, "janv.-26", "étage  nord", 1, 1, 1],
        ["0,70005", "Mois 01/2026", "ÉTAGE NORD", 900, 700, "12,9"],
        [70, "Mois 01/2026", "Étage Nord", 2, 2, 2],
        [0.5, "Feb-26", "Etage Nord"],
    ]
    supply = [
        ["Zone", "Jan-26", "Mar-26", "Cumul"],
        ["", "m3", "m3"],
        ["Étage Nord", "1 000", 0, 5],
        ["Étage Nord", "-"],
    ]
    data_dir = inputs_of(
        workbook_cells=make_sheet("history", history) + make_sheet("supply", supply),
        service_units=UNITS,
    )
    for _ in range(2):
        assert collect_rows(
            balance.water_balance_load(spark, data_dir, warehouse.root)
        ) == [
            (
                "NORD",
                date(2026, 1, 1),
                12,
                1000,
                700,
                300,
                0.7001,
                5,
                2,
                "histo+vol_amene",
            ),
            (
                "NORD",
                date(2026, 3, 1),
                None,
                0,
                None,
                None,
                None,
                5,
                None,
                "vol_amene_seul",
            ),
        ]
    assert collect_sorted(
        warehouse.snapshots("balance", REJECTED).read(), "feed", "reject_reason"
    ) == [
        ("history", "etage_inconnu"),
        ("history", "rendement_aberrant_gt_2.0"),
        ("supply", "mois_invalide"),
    ]
