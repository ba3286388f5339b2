"""Tests that incremental loads and filesystem reads do not drop late-arriving data or unusually named files."""

from mainsight.cli import main
from mainsight.plans.entry_state import read_stored_entries
from mainsight.plans.reference_data import apply_reference_updates
from mainsight.queries import figures, reference_data, sensor_feeds
from mainsight.sources import workbooks
from mainsight.sources.databases import ScadaDatabase
from mainsight.sources.entry_database import EntryDatabase
from mainsight.sources.inputs import Inputs
from mainsight.sources.sheets import find_missing_columns
from tests.building import (
    at,
    make_batch,
    make_code,
    make_line,
    collect_sorted,
    make_point,
    make_reading,
    make_series_file,
    make_sheet,
    make_unit,
    make_workbook,
)


def test_inventory_includes_empty_and_hidden_files_when_root_path_contains_log(
    spark, tmp_path
):
    root = tmp_path / "log" / "live"
    files = {
        "7.csv": make_series_file(),
        "8.csv": "",
        "_2025/9.csv": make_series_file(),
        "LOG/6.csv": make_series_file(),
    }
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    inventory_df = sensor_feeds.logger_file_inventory(
        spark, str(tmp_path), {str(root): "PMAC_LIVE"}
    )
    assert collect_sorted(inventory_df, "point_code", "line_count") == [
        ("0007", 2),
        ("0008", 0),
        ("0009", 2),
    ]


def test_subsequent_scada_load_reads_full_archive(
    spark, inputs_of, warehouse, tmp_path, monkeypatch
):
    variables = [
        {
            "variable_id": 101,
            "variable_label": "Débit",
            "stations": [{"station_id": 57}],
        }
    ]
    archive = [{"variable_id": 101, "read_at": at("2026-01-02"), "raw_value": 1}]
    input_dir = inputs_of(
        scada_archive=archive,
        scada_variables=variables,
        measure_points=[make_point("PCWIN_57")],
    )
    load_args = [
        "load",
        "--inputs",
        input_dir,
        "--warehouse",
        warehouse.root,
        "--only",
        "scada",
        "--no-checks",
    ]
    assert main([*load_args, "--as-of", "2026-01-03"], spark) == 0

    # Stub the database tables with these rows; the JDBC URL is a placeholder.
    tables = {
        "history": "101 AS numericInformation_id, TIMESTAMP_NTZ '2026-01-20' AS date, 2 AS value",
        "NumericInformations": "101 AS numericInformation_id, 'Débit' AS label, 'm3/h' AS unit",
        "NumericInformationStation": "101 AS numericInformation_id, 57 AS station_id",
        "Stations": "57 AS station_id, 'Nord' AS label",
    }
    monkeypatch.setattr(
        ScadaDatabase,
        "table",
        lambda _, spark, name, **kwargs: spark.sql(f"SELECT {tables[name]}"),
    )
    (tmp_path / "scada.toml").write_text(
        'archive = "history"\n[options]\nurl = "jdbc:none"'
    )
    assert (
        main(
            [
                *load_args,
                "--as-of",
                "2026-04-01",
                "--scada-database",
                str(tmp_path / "scada.toml"),
            ],
            spark,
        )
        == 0
    )
    assert warehouse.table("readings").partitions() == ["2026-01-02", "2026-01-20"]


def test_loads_entry_tables_from_database(
    spark, inputs_of, warehouse, tmp_path, monkeypatch
):
    # Stub the database tables with these rows; the JDBC URL is a placeholder.
    timestamp_sql = "TIMESTAMP_NTZ '2026-02-01'"
    tables = {
        "utilisateurs": "7 id_utilisateur, 'ana' username",
        "ref_periode": "1 id_periode, 2026 annee, 1 mois",
        "ref_type_indicateur": "1 id_type_indicateur, 'FUITES' code_indicateur",
        "ref_type_reclamation": "1 id_type_reclamation, 'AUTRES' code_type",
        "lot_saisie": f"""1 id_lot, 1 id_centre, 1 id_periode, 'indicateurs' type_donnees, 7 cree_par,
            {timestamp_sql} date_creation, {timestamp_sql} date_soumission""",
        "transfert_agent": f"""1 id_transfert, 1 id_lot, 7 id_admin_dp, 'a' commentaire, {timestamp_sql} date_transfert,
            true traite""",
        "demande_modification": f"""1 id_demande, 1 id_lot, 7 id_demandeur, 7 id_destinataire, 'b' commentaire,
            'en_attente' statut, {timestamp_sql} date_demande""",
        "donnee_saisie": f"explode(array(1, 2)) id_donnee, 1 id_lot, 'soumis' statut, {timestamp_sql} date_modification",
        "saisie_indicateur": "1 id_donnee, 1 id_type_indicateur, 4 valeur_indicateur",
        "saisie_reclamation": """2 id_donnee, 1 id_type_reclamation, 1 valeur_brute, 1 nombre_reclamations,
            0 temps_moyen_coupure_h, 0 delai_moyen_traitement_j, 'Odeur' commentaire_autre""",
        "validation": f"""explode(array(9, 3)) id_validation, 1 id_donnee, 'dp' niveau, 'rejete' decision,
            'c' commentaire, 7 valide_par, {timestamp_sql} date_validation""",
        "correction": f"1 id_correction, 9 id_validation, 7 id_utilisateur, {timestamp_sql} date_correction, 'd' commentaire",
        "detail_correction": "1 id_detail, 1 id_correction, 'x' champ_modifie, 3 ancienne_valeur, 4 nouvelle_valeur",
    }
    monkeypatch.setattr(
        EntryDatabase,
        "table",
        lambda _, spark, name: spark.sql(f"SELECT {tables[name]}"),
    )
    (config_path := tmp_path / "entries.toml").write_text(
        '[options]\nurl = "jdbc:none"'
    )
    path_args = ["--inputs", inputs_of(), "--warehouse", warehouse.root]
    assert (
        main(["commands", *path_args, "--entry-database", str(config_path)], spark) == 0
    )
    stored = read_stored_entries(warehouse)
    assert collect_sorted(stored.lines, "type_code", "raw_value", "other_note") == [
        ("AUTRES", 1, "Odeur"),
        ("FUITES", 4, None),
    ]
    assert collect_sorted(
        stored.corrections, "decision_position", "corrected_by", "note", "new_text"
    ) == [(2, "ana", "d", "4")]
    assert collect_sorted(stored.handoffs, "note", "recipient", "is_open") == [
        ("a", None, False),
        ("b", "ana", True),
    ]


def test_centre_changing_province_does_not_create_duplicate_rows(
    spark, inputs_of, warehouse
):
    tables = {
        "entry_batches": [make_batch(1)],
        "entry_lines": [make_line(1, 1, "valide_regional", raw_value=3)],
    }
    codes = [
        make_code("province", "DP1"),
        make_code("province", "DP2"),
        make_code("indicator", "FUITES"),
    ]
    for province in ("DP1", "DP2"):
        input_dir = inputs_of(
            service_units=[make_unit(1, "centre", "C1", province_code=province)],
            code_lists=codes,
            **tables,
        )
        assert collect_sorted(
            figures.approved_entries_load(spark, input_dir, warehouse.root),
            "province_code",
        ) == [province]


def test_new_input_point_is_merged_with_updated_reference_data(
    spark, inputs_of, warehouse
):
    cells = make_sheet("points", [["Id PMAC", "Point de mesure"], [1, "Renommé"]])
    reference_data.logger_points_merge(
        spark,
        inputs_of(measure_points=[make_point()], workbook_cells=cells),
        warehouse.root,
    )
    updated_inputs = apply_reference_updates(
        warehouse,
        Inputs(spark, inputs_of(measure_points=[make_point(), make_point("0002")])),
    )
    assert collect_sorted(
        updated_inputs.measure_points, "point_code", "point_name"
    ) == [("0001", "Renommé"), ("0002", "Point 0002")]


def test_quarantined_readings_load_once_their_point_is_registered(
    spark, inputs_of, warehouse
):
    values = [("0002", 1), ("0002", 2), ("0002", 1e12), ("0003", 4), ("0001", 5)]
    readings = [
        make_reading("2026-01-01", value, point_code=point_code)
        for point_code, value in values
    ]
    cells = make_sheet("points", [["Id PMAC", "Point de mesure"], [2, "Nouveau"]])
    input_dir = inputs_of(
        sensor_readings=readings, measure_points=[make_point()], workbook_cells=cells
    )
    for _ in range(2):
        outcomes = (
            sensor_feeds.quarantine_replay(spark, input_dir, warehouse.root)
            .orderBy("reading_id")
            .collect()
        )
        assert [row[-3:] for row in outcomes] == [
            (None, "superseded", None),
            (None, "loaded", "GOOD"),
            ("valeur_BAD_seuil_absolu", "rejected", None),
            ("point_mesure_introuvable", "rejected", None),
        ]
        assert collect_sorted(warehouse.read("readings"), "flow") == [2, 5]
        assert collect_sorted(warehouse.read("quarantine"), "raw_value") == [4, 1e12]


def test_find_missing_columns_reports_every_affected_sheet(spark, inputs_of):
    cells = [
        cell
        for name in "ABCDEFG"
        for cell in make_sheet("billing", [["police"]], name=name)
    ]
    inputs = Inputs(spark, inputs_of(workbook_cells=cells))
    missing_df = find_missing_columns(
        inputs.workbook_cells, {"a": "police", "b": "loc"}
    )
    assert collect_sorted(missing_df, "sheet_name", "missing") == [
        (name, ["loc"]) for name in "ABCDEFG"
    ]


def test_large_workbook_is_read_in_batches_unless_truncated(
    spark, inputs_of, monkeypatch
):
    monkeypatch.setattr(workbooks, "CELLS_AT_ONCE", 4)
    rows_xml = "<row><c><v>1</v></c></row>" * 10
    # The second workbook's XML is intentionally truncated.
    contents = {
        "workbooks/a.xlsx": make_workbook({"A": rows_xml}),
        "workbooks/b.xlsx": make_workbook({"A": f"{rows_xml}<row"}),
    }
    input_dir = inputs_of(
        landing_files=[
            {"file_path": path, "content": content}
            for path, content in contents.items()
        ]
    )
    cells = collect_sorted(
        figures.workbook_file_cells(spark, input_dir), "file_path", "row_no"
    )
    assert cells == [
        *(("workbooks/a.xlsx", row_no) for row_no in range(10)),
        ("workbooks/b.xlsx", -1),
    ]
