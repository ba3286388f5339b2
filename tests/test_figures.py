"""Test loading workbooks and approved entries into the KPI tables. The corrupt files are synthetic."""

from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq

from mainsight.plans.runs import REJECTED
from mainsight.queries import figures, sql
from tests.building import (
    make_batch,
    make_code,
    make_landed_file,
    make_line,
    collect_sorted,
    make_sheet,
    make_unit,
    make_workbook,
    make_workbook_from_cells,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

UNITS = [
    make_unit(1, "centre", "C1", province_code="DP1", aliases=["Vallée"]),
    make_unit(2, "centre", "C2", province_code="?"),
]
CODES = [
    make_code("province", "DP1", aliases=["Nord"]),
    make_code("province", "DP2", aliases=["Nord Côtier"]),
    make_code("indicator", "FUITES"),
    make_code("indicator", "ANCIEN", is_active=None),
    make_code("complaint", "COUPURES", unit="count"),
    make_code(
        "complaint", "DIVERS_CUSTOM_1", title="Fuite compteur cassé ", unit="count"
    ),
    make_code(
        "complaint", "DIVERS_CUSTOM_2", title="FUITE compteur casse!", unit="count"
    ),
    make_code("complaint", "DIVERS_CUSTOM_3", title="???", unit="count"),
]


def test_parses_all_cell_types(spark, inputs_of):
    shared_strings = '<si><r><t xml:space="preserve"> Mar</t></r><r><t>-24</t></r><rPh><t>x</t></rPh></si>'
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="mmm\\-yy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; m3/day&quot;"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    cells = {
        '<c t="s"><v>0</v></c>': ("text", " Mar-24"),
        '<c t="inlineStr"><is><t>a &amp; b</t></is></c>': ("text", "a & b"),
        '<c t="str"><f>A1</f><v>x</v></c>': ("text", "x"),
        "<c><f>1/8</f><v>1.25E-1</v></c>": ("number", "1.25E-1"),
        '<c s="1"><v>45658.354166666664</v></c>': ("date", "2025-01-01 08:30:00"),
        '<c s="2"><v>59</v></c>': ("date", "1900-02-28 00:00:00"),
        '<c s="3"><v>45658</v></c>': ("number", "45658"),
        '<c t="b"><v>0</v></c>': ("boolean", "false"),
        '<c t="e"><v>#REF!</v></c>': ("error", "#REF!"),
    }
    sheets = {
        "Été": f'<row>{"".join(cells)}<c s="1"/></row>',
        "B": '<row r="12"><c r="AB12"><v>1</v></c></row>',
    }
    content = make_workbook(sheets, shared_strings, styles)
    files = [
        make_landed_file(path, content)
        for path in ("workbooks/a.xlsx", "workbooks/~$a.xlsx", "live/a.xlsx")
    ]
    assert_same_rows(
        collect_rows(
            figures.workbook_file_cells(spark, inputs_of(landing_files=files)).drop(
                "file_path"
            )
        ),
        [
            ("B", 11, 27, "number", "1"),
            *(("Été", 0, col_no, *cell) for col_no, cell in enumerate(cells.values())),
        ],
    )


def test_load_reports_and_skips_corrupt_files_and_files_without_province(
    spark, inputs_of, warehouse
):
    def make_kpi_workbook(value: float) -> bytes:
        return make_workbook_from_cells(
            make_sheet("kpi", [["", "Jan-26"], ["Fuites", value]], name="VALLEE")
        )

    corrupt_files = {
        "cut": make_kpi_workbook(1)[:200],
        "empty": b"",
        "half": make_workbook({"A": "<row><c><v>1</v></c></row><row>"}),
        "outside": make_workbook({"A": '<row r="99999999999"><c><v>1</v></c></row>'}),
    }
    files = [
        make_landed_file(f"workbooks/Nord {name}.xlsx", content)
        for name, content in corrupt_files.items()
    ]
    files += [
        make_landed_file(f"workbooks/{path}.xlsx", make_kpi_workbook(n))
        for n, path in enumerate(["a/Nord", "b/Nord", "Nord/Sud"])
    ]
    input_dir = inputs_of(landing_files=files, service_units=UNITS, code_lists=CODES)
    loaded_df = figures.workbook_files_load(spark, input_dir, warehouse.root)
    assert collect_sorted(loaded_df, "centre_code", "raw_value", "file_name") == [
        ("C1", 1.0, "Nord.xlsx")
    ]
    assert warehouse.snapshots(
        "workbook_files", "unreadable_files"
    ).read().count() == len(corrupt_files)
    missing_province_df = warehouse.snapshots(
        "workbook_files", "files_without_province"
    ).read()
    assert collect_sorted(missing_province_df, "file_path") == [
        "workbooks/Nord/Sud.xlsx"
    ]


def test_workbook_file_load_matches_cell_table_load(spark, small_data, tmp_path):
    cells_by_file = defaultdict(list)
    for cell in pq.read_table(
        f"{small_data}/workbook_cells.parquet", filters=[("feed", "=", "kpi")]
    ).to_pylist():
        cells_by_file[cell["file_name"]].append(cell)
    (tmp_path / "workbooks").mkdir()
    for name, cells in cells_by_file.items():
        (tmp_path / "workbooks" / name).write_bytes(make_workbook_from_cells(cells))
    loaded_df = figures.workbook_files_load(
        spark, small_data, landing_dir=str(tmp_path)
    )
    assert (
        assert_matches_sql(
            loaded_df, connect_duckdb(small_data), sql.statement("workbook_kpi_load")
        )
        > 0
    )


def test_revised_workbook_upserts_without_deleting_values_or_affecting_other_origins(
    spark, inputs_of, warehouse
):
    header = ["", "Jan-26", "Feb-26", "Récap"]
    original_rows = {0: header, 1: ["Fuites", 1, 2, 3], 22: ["Ancien", 4]}
    original_rows |= {23: header, 34: ["Coupures", "2,9"], 35: ["Fuites", 9]}
    cells = make_sheet(
        "kpi", original_rows, "a NORD  cotier.xlsx", "Vallée"
    ) + make_sheet("kpi", original_rows, "Sud.xlsx", "Vallée")
    cells += make_sheet(
        "kpi", [header, ["fuites", 10, "n/d"]], "b Nord Côtier.xlsx", "Vallée"
    )
    cells += make_sheet(
        "kpi", [header[:2], ["Fuites", 5], ["Inconnu", 6]], "Nord.xlsx", "Recap DP"
    )
    entry_tables = {
        "entry_batches": [make_batch(1)],
        "entry_lines": [make_line(1, 1, "valide_regional", raw_value=7)],
    }
    input_dir = inputs_of(
        workbook_cells=cells, service_units=UNITS, code_lists=CODES, **entry_tables
    )
    figures.approved_entries_load(spark, input_dir, warehouse.root)
    for _ in range(2):
        loaded_df = figures.workbook_kpi_load(spark, input_dir, warehouse.root)
        assert collect_sorted(
            loaded_df,
            "province_code",
            "centre_code",
            "type_code",
            "period_month",
            "raw_value",
        ) == [
            ("DP1", "AGREG_DP", "FUITES", date(2026, 1, 1), 5),
            ("DP2", "C1", "COUPURES", date(2026, 1, 1), 2.9),
            ("DP2", "C1", "FUITES", date(2026, 1, 1), 10),
            ("DP2", "C1", "FUITES", date(2026, 2, 1), 2),
        ]
    assert collect_sorted(
        warehouse.read("complaints"), "complaint_count", "outage_hours"
    ) == [(2, None)]
    assert collect_sorted(
        warehouse.read("indicators").filter("origin = 'streamlit'"), "raw_value"
    ) == [7]
    reasons = collect_sorted(
        warehouse.snapshots("workbooks", REJECTED).read(), "reject_reason"
    )
    assert reasons == ["id_type_indicateur_introuvable", "libelle_indicateur_inconnu"]


def test_report_includes_name_of_centre_with_unknown_province(spark, inputs_of):
    cells = make_sheet("kpi", [["", "Jan-26"], ["Fuites", 1]], "Nord.xlsx", "C2")
    report_df = figures.indicator_report(
        spark, inputs_of(workbook_cells=cells, service_units=UNITS, code_lists=CODES)
    )
    assert collect_sorted(report_df, "province_code", "centre_name") == [("DP1", "C2")]


def test_published_lines_and_custom_types_are_retained_after_reopening(
    spark, inputs_of, warehouse
):
    def publish(state: str) -> list:
        lines = [
            make_line(1, 1, state, "DIVERS_CUSTOM_1", complaint_count=1),
            make_line(2, 1, state, "DIVERS_CUSTOM_2", complaint_count=2),
            make_line(3, 1, state, "DIVERS_CUSTOM_3", complaint_count=3),
            make_line(4, 1, state, "COUPURES", raw_value=4),
            make_line(5, 1, state, "FUITES"),
            make_line(6, 2, state, raw_value=6),
            make_line(7, 3, state, raw_value=7),
        ]
        batches = [make_batch(1), make_batch(2, centre_id=2)]
        input_dir = inputs_of(
            entry_batches=batches,
            entry_lines=lines,
            service_units=UNITS,
            code_lists=CODES,
        )
        return collect_sorted(
            figures.approved_entries_load(spark, input_dir, warehouse.root),
            "type_code",
            "complaint_count",
        )

    assert publish("valide_regional") == [("CUSTOM_9FEACA4A", 2)]
    assert collect_sorted(
        warehouse.snapshots("entries", REJECTED).read(), "line_id", "reject_reason"
    ) == [
        (3, "libelle_manquant"),
        (4, "toutes_valeurs_null"),
        (6, "province_inconnue"),
        (7, "lot_introuvable"),
    ]
    assert publish("modif_agent_dp") == [("CUSTOM_9FEACA4A", 2)]
    custom_types_df = warehouse.read("complaint_types").filter("is_custom")
    assert collect_sorted(custom_types_df, "title", "category") == [
        ("Fuite compteur cassé", "Reclamation_Divers")
    ]
