"""Parse Excel workbooks into a DataFrame of cells.

Spark has no `.xlsx` reader, so each task parses its files with the standard library. Only the stored cell values are
extracted; all downstream processing uses regular DataFrame operations on the cells.
"""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.session import repartition_if_small
from mainsight.sources.landing import PathFilter

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_ROOT = "workbooks"
UNREADABLE = "unreadable"
CELLS_AT_ONCE = 200_000

_CELL_COLUMNS = {
    "sheet_name": "string",
    "row_no": "int",
    "col_no": "int",
    "cell_type": "string",
    "cell_text": "string",
}
_SHEET_ROWS = range(2**20)
_SHEET_COLUMNS = range(2**14)
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')


def workbook_files() -> PathFilter:
    """Return a filter that matches `.xlsx` files, excluding lock files."""
    path = F.col("file_path")
    return PathFilter(
        files=path.endswith(".xlsx") & ~F.substring_index(path, "/", -1).startswith("~")
    )


def extract_file_cells(files: DataFrame, root: str = WORKBOOK_ROOT) -> DataFrame:
    """Return one row per non-empty cell in every sheet of the `.xlsx` files under `root`, excluding lock files.

    A file that cannot be parsed yields a single row with `cell_type` set to `UNREADABLE` instead of failing the job.
    """
    workbooks = files.where(
        F.col("file_path").startswith(f"{root}/") & workbook_files().files
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"file_path": "string", **_CELL_COLUMNS}.items()
    )
    return repartition_if_small(
        workbooks.select("file_path", "content"), "file_path"
    ).mapInPandas(_parse_workbook_batches, schema)


def filter_readable_cells(cells: DataFrame) -> DataFrame:
    """Drop the unreadable-file markers from `extract_file_cells` output and add the path's basename as `file_name`."""
    readable = cells.where(F.col("cell_type") != UNREADABLE)
    return readable.withColumn("file_name", F.substring_index("file_path", "/", -1))


def unreadable_files(cells: DataFrame) -> DataFrame:
    """Return the paths of the files that `extract_file_cells` could not read."""
    return cells.where(F.col("cell_type") == UNREADABLE).select("file_path")


def _parse_workbook_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["content"], strict=True):
            cells = _iter_validated_cells(content)
            while chunk := list(islice(cells, CELLS_AT_ONCE)):
                yield pd.DataFrame(chunk, columns=list(_CELL_COLUMNS)).assign(
                    file_path=path
                )


def _iter_validated_cells(content: bytes) -> Iterator[tuple]:
    """Return all cells, or one marker row if any part is corrupt. Large workbooks are parsed twice to limit memory."""
    try:
        cells = _iter_workbook_cells(content)
        first_chunk = list(islice(cells, CELLS_AT_ONCE))
        return (
            _iter_workbook_cells(content)
            if sum(1 for _ in cells)
            else iter(first_chunk)
        )
    except _CORRUPT_FILE_ERRORS:
        return iter([("", -1, -1, UNREADABLE, None)])


def _iter_workbook_cells(content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_xml_part(name: str | None) -> ElementTree.Element:
            return ElementTree.fromstring(archive.read(name) if name else "<absent/>")

        targets = {}
        for rel in read_xml_part("xl/_rels/workbook.xml.rels"):
            target = posixpath.normpath(
                posixpath.join("xl", rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        shared_strings = [
            _join_text_runs(item)
            for item in read_xml_part(targets.get("sharedStrings")).iterfind("{*}si")
        ]
        date_styles = _find_date_styles(read_xml_part(targets.get("styles")))

        for sheet in read_xml_part("xl/workbook.xml").iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            with archive.open(targets[attributes["id"]]) as sheet_xml:
                for row_no, col_no, cell in _iter_sheet_cells(sheet_xml):
                    cell_type, text = _parse_cell_value(
                        cell, shared_strings, date_styles
                    )
                    if text:
                        yield attributes["name"], row_no, col_no, cell_type, text


def _iter_sheet_cells(
    sheet_xml: io.IOBase,
) -> Iterator[tuple[int, int, ElementTree.Element]]:
    """Stream a sheet's cells row by row. A row or cell without a reference is placed after the previous one."""
    row_no = -1
    for _, row in ElementTree.iterparse(sheet_xml):
        if row.tag.rpartition("}")[2] != "row":
            continue
        row_no = int(row.get("r", row_no + 2)) - 1
        col_no = -1
        for cell in row.iterfind("{*}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            col_ordinal = sum(
                (ord(letter) - ord("A") + 1) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            col_no = col_ordinal - 1 if letters else col_no + 1
            if row_no not in _SHEET_ROWS or col_no not in _SHEET_COLUMNS:
                raise ValueError("A cell lies outside the sheet")
            yield row_no, col_no, cell
        row.clear()


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str], date_styles: set[str]
) -> tuple[str, str]:
    """Return a cell's type and text. The text is empty if the cell has no value."""
    raw_value = cell.findtext("{*}v")
    match cell.get("t", "n"):
        case "inlineStr":
            return "text", "".join(map(_join_text_runs, cell.iterfind("{*}is")))
        case _ if not raw_value:
            return "text", ""
        case "s":
            return "text", shared_strings[int(raw_value)]
        case "str":
            return "text", raw_value
        case "b":
            return "boolean", "true" if raw_value in ("1", "true") else "false"
        case "e":
            return "error", raw_value
        case "d":
            return "date", datetime.fromisoformat(raw_value).replace(
                tzinfo=None
            ).isoformat(" ", "seconds")
    if cell.get("s", "0") in date_styles and (
        timestamp := _serial_to_datetime(float(raw_value))
    ):
        return "date", timestamp.isoformat(" ", "seconds")
    return "number", raw_value


def _serial_to_datetime(days: float) -> datetime | None:
    """Convert a serial date in Excel's 1900 system, which counts 29 February 1900 as day 60; `None` if out of range."""
    epoch = datetime(1899, 12, 31 if days < 60 else 30)
    try:
        return epoch + timedelta(seconds=round(days * 86400))
    except OverflowError:
        return None


def _join_text_runs(item: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in placeholders for letter in "dmyhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }
