"""Builders for small test inputs. All names, values and files are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from json import dumps
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mainsight.sources.schemas import SCHEMAS
from tests.comparing import collect_rows

_arrival_counter = count(1)


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write `rows` to a Parquet file with the schema of the input table `name`. Omitted columns are null."""
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ),
        path,
    )


def write_inputs(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect a single column as sorted values, or several columns as sorted tuples."""
    rows = collect_rows(df.select(*columns))
    return rows if len(columns) > 1 else [value for (value,) in rows]


def at(iso_string: str | None) -> datetime | None:
    return datetime.fromisoformat(iso_string) if iso_string else None


def make_point(code: str = "0001", **values) -> dict:
    return {
        "point_code": code,
        "point_name": f"Point {code}",
        "source_code": "PMAC_LIVE",
        "is_active": True,
    } | values


def make_reading(
    read_at: str | None, value: float | None, kind: str = "DEBIT", **values
) -> dict:
    """Build an extracted reading. `reading_id` increases with each call to reflect arrival order."""
    return {
        "reading_id": next(_arrival_counter),
        "point_code": "0001",
        "source_code": "PMAC_LIVE",
        "kind": kind,
        "channel": f"{kind}_01",
        "read_at": at(read_at),
        "raw_value": value,
        "is_upstream": False,
        "is_downstream": False,
        "file_name": "0001_01.csv",
        "extracted_at": at("2026-04-01 02:00"),
    } | values


def make_landed_file(
    path: str, content: bytes | str, modified_at: str = "2026-03-01"
) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "modified_at": at(modified_at), "content": data}


def make_series_file(*lines: str, label: str = "Debit 1", unit: str = "m3/hr") -> str:
    return "\n".join(['"Site Name","1/NORD"', "", f'"Time","{label}","{unit}"', *lines])


def make_unit(unit_id: int, unit_type: str, code: str, **values) -> dict:
    row = {
        "unit_id": unit_id,
        "unit_type": unit_type,
        "unit_code": code,
        "unit_name": code.title(),
    }
    return row | {"is_active": True, "aliases": [code]} | values


def make_area(unit_id: int, code: str, **weights: str) -> dict:
    zone_weights = [
        {"zone_code": zone, "weight": Decimal(weight)}
        for zone, weight in weights.items()
    ]
    return make_unit(unit_id, "area", code, zone_weights=zone_weights)


def make_code(list_name: str, value: str, **values) -> dict:
    row = {"code": value, "list_name": list_name, "title": value.title()}
    return row | {"is_active": True, "aliases": [value]} | values


def make_export_row(contract: str | None, end_date: str | None, **values) -> dict:
    row = {
        "row_id": next(_arrival_counter),
        "contract_no": contract,
        "locality": "10",
        "sector_no": "100",
    }
    return (
        row
        | {"end_date": end_date, "end_code": "N", "file_name": "export.xlsx"}
        | values
    )


def make_sheet(
    feed: str,
    rows: Sequence[Sequence] | Mapping[int, Sequence],
    file_name: str = "",
    name: str = "A",
) -> list:
    """Build a sheet's cell records from a sequence of rows or a mapping by row number. `None` cells are omitted."""
    numbered_rows = rows.items() if isinstance(rows, Mapping) else enumerate(rows)
    cell_types = {str: "text", bool: "boolean", datetime: "date"}
    return [
        {
            "file_name": file_name or f"{feed}.xlsx",
            "sheet_name": name,
            "row_no": row_no,
            "col_no": col_no,
            "cell_type": cell_types.get(type(value), "number"),
            "cell_text": str(value).lower() if isinstance(value, bool) else str(value),
            "feed": feed,
        }
        for row_no, values in numbered_rows
        for col_no, value in enumerate(values)
        if value is not None
    ]


def make_batch(batch_id: int, **values) -> dict:
    row = {
        "batch_id": batch_id,
        "centre_id": 1,
        "period_month": date(2026, 1, 1),
        "data_type": "indicateurs",
    }
    return row | {"created_by": "agent"} | values


def make_line(
    line_id: int, batch_id: int, state: str | None, type_code: str = "FUITES", **values
) -> dict:
    return {
        "line_id": line_id,
        "batch_id": batch_id,
        "type_code": type_code,
        "line_state": state,
    } | values


def command(
    action_code: str, user: str | None = "agent", given: Mapping | None = None, **values
) -> dict:
    """Build a pending command. `action_id` increases with each call to reflect queue order."""
    row = {
        "action_id": next(_arrival_counter),
        "action_code": action_code,
        "user_code": user,
        "is_pending": True,
    }
    return (
        row
        | {"details": given and dumps(given), "acted_at": at("2026-03-31 12:00")}
        | values
    )


def make_workbook(
    sheets: Mapping[str, str], shared_strings: str = "", styles: str = ""
) -> bytes:
    """Build an `.xlsx` file from XML fragments for each sheet's rows, the shared strings and the styles."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        **{
            f"worksheets/{index}.xml": (
                "worksheet",
                f"<worksheet {xmlns}><sheetData>{xml}</sheetData></worksheet>",
            )
            for index, xml in enumerate(sheets.values())
        },
        "sharedStrings.xml": ("sharedStrings", f"<sst {xmlns}>{shared_strings}</sst>"),
        "styles.xml": ("styles", f"<styleSheet {xmlns}>{styles}</styleSheet>"),
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{index}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
        for index, (target, (rel_type, _)) in enumerate(parts.items())
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for target, (_, xml) in parts.items():
            archive.writestr(f"xl/{target}", xml)
    return buffer.getvalue()


def make_workbook_from_cells(cells: Sequence[Mapping]) -> bytes:
    """Build an `.xlsx` file from cell records."""
    type_codes = {
        "text": "str",
        "number": "n",
        "date": "d",
        "boolean": "b",
        "error": "e",
    }
    sheets: dict[str, dict[int, str]] = {}
    for cell in sorted(cells, key=lambda cell: (cell["row_no"], cell["col_no"])):
        rows, row_no = sheets.setdefault(cell["sheet_name"], {}), cell["row_no"] + 1
        high, low = divmod(cell["col_no"], 26)
        address = (
            f"{chr(ord('A') + high - 1) if high else ''}{chr(ord('A') + low)}{row_no}"
        )
        xml = f'<c r="{address}" t="{type_codes[cell["cell_type"]]}"><v>{escape(cell["cell_text"])}</v></c>'
        rows[row_no] = rows.get(row_no, "") + xml
    return make_workbook(
        {
            name: "".join(f'<row r="{n}">{xml}</row>' for n, xml in rows.items())
            for name, rows in sheets.items()
        }
    )
