"""Tests that accepted aliases recover unmatched workbook rows, and that ambiguous or invalid choices are not applied."""

from mainsight.cli import main
from mainsight.operators.reference_data import suggestions
from mainsight.plans.name_choices import REFUSED_CHOICES
from mainsight.queries.reference_data import (
    alias_suggestions_apply,
    zone_lengths_update,
)
from tests.building import make_code, collect_sorted, make_sheet, make_unit
from tests.watching import spy_on_results

NAMES = ["Chateau", "Châteaux", "Zone 13", "Colline C", "Ailleurs", "Zone 12"]
ZONES = {"CHATEAU": "Château", "Z12": "Zone 12", "CA": "Colline A", "CB": "Colline B"}
HISTORY = [[name, f"Mois 0{month}/2026", month] for month, name in enumerate(NAMES, 1)]
TABLES = {
    "workbook_cells": [
        *make_sheet(
            "history", [["NOM_ETAGE", "Mois_année", "Nombre de clients"], *HISTORY]
        ),
        *make_sheet(
            "zone_lengths", [["NOM_ETAGE", "Lineaire (km)"], ["Ailleurs", 2500]]
        ),
        *make_sheet("kpi", [["", "Jan-26"], ["Fuite", 7]], "DP Oued.xlsx", "Cotes"),
    ],
    "service_units": [
        *(
            make_unit(unit_id, "zone", zone, aliases=[name])
            for unit_id, (zone, name) in enumerate(ZONES.items(), 1)
        ),
        make_unit(9, "centre", "C1", province_code="DP1", aliases=["Côte"]),
    ],
    "code_lists": [
        make_code("province", "DP1", aliases=["Oued"]),
        make_code("indicator", "FUITES"),
    ],
}


def test_auto_accepts_typos_but_not_ties_or_different_numbers(
    spark, inputs_of, warehouse
):
    outcomes_df = alias_suggestions_apply(spark, inputs_of(**TABLES), warehouse.root)
    accepted = {
        "chateau": "CHATEAU",
        "chateaux": "CHATEAU",
        "cotes": "C1",
        "fuite": "FUITES",
    }
    unresolved = dict.fromkeys(["zone 13", "colline c", "ailleurs"])
    assert (
        dict(collect_sorted(outcomes_df, "unmatched_name", "accepted_code"))
        == accepted | unresolved
    )
    assert collect_sorted(warehouse.read("balance"), "zone_code", "customers") == [
        ("CHATEAU", 1),
        ("CHATEAU", 2),
        ("Z12", 6),
    ]
    assert collect_sorted(
        warehouse.read("indicators"), "centre_code", "type_code", "raw_value"
    ) == [("C1", "FUITES", 7)]


def test_manual_choices_are_validated_and_applied_to_later_loads(
    spark, inputs_of, warehouse, tmp_path
):
    choices = [
        "zone,AILLEURS,CA",
        "zone,ailleurs,CA",
        "zone,colline c,CA",
        "zone,colline c,CB",
        "zone,zone 12,CA",
    ]
    choices += ["zone,zone 13,Z13", "sector,nord,S1"]
    (choices_path := tmp_path / "choices.csv").write_text(
        "\n".join(["list_name,unmatched_name,suggested_code", *choices])
    )
    input_dir = inputs_of(**TABLES)
    assert (
        main(
            [
                "accept-names",
                "--inputs",
                input_dir,
                "--warehouse",
                warehouse.root,
                str(choices_path),
            ],
            spark,
        )
        == 1
    )
    assert collect_sorted(warehouse.read("balance"), "zone_code", "customers") == [
        ("CA", 5),
        ("Z12", 6),
    ]
    assert collect_sorted(
        warehouse.snapshots("reference_data", REFUSED_CHOICES).read(),
        "unmatched_name",
        "reject_reason",
    ) == [
        *[("colline c", "choix_contradictoires")] * 2,
        ("nord", "liste_sans_alias"),
        ("zone 12", "nom_absent_ou_deja_reconnu"),
        ("zone 13", "code_inconnu"),
    ]
    zone_lengths_update(spark, input_dir, warehouse.root)
    assert collect_sorted(
        warehouse.read("zones").dropna(subset="length_km"), "zone_code", "length_km"
    ) == [("CA", 2.5)]


def test_unmatched_names_are_computed_once_for_suggest_and_accept(
    spark, inputs_of, warehouse, monkeypatch
):
    spy_results = spy_on_results(monkeypatch, suggestions, "unmatched_names")
    outcomes_df = alias_suggestions_apply(spark, inputs_of(**TABLES), warehouse.root)
    assert collect_sorted(
        outcomes_df.dropna(subset="accepted_code"), "unmatched_name"
    ) == ["chateau", "chateaux", "cotes", "fuite"]
    assert len(spy_results) == 1
