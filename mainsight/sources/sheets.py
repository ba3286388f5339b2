"""Pivot worksheet cells into records, using each sheet's first row as the header."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import first_match, map_values
from mainsight.functions.text import trim_whitespace
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.sequences import with_global_row_number
from mainsight.session import with_reliable_size_estimate

log = logging.getLogger(__name__)

SHEET_KEY = ("file_name", "sheet_name")
RECORD_ORDER = (*SHEET_KEY, "row_no")
CELL_ORDER = (*RECORD_ORDER, "col_no")

# Maps each output column to its header, or to a sequence of accepted header spellings.
Headers = Mapping[str, str | Sequence[str]]

# Column headers in the billing system's monthly workbook.
BILLING_HEADERS = {
    "contract_no": "police",
    "locality": "loc",
    "sector_no": "sec",
    "route_no": "TRN",
    "route_order": "ORD",
    "category": "CAT",
    "admin_type": "type_part_adm",
    "start_date": "dt_rlv01",
    "end_date": "dt_rlv02",
    "start_index": "idx_01",
    "end_index": "IDX_02",
    "start_code": "AN_01",
    "end_code": "AN_02",
    "actual_volume": "CONSO",
    "billed_volume": "Conso facture",
    "adjustment": "REDRES",
    "credit": "CREDRES",
    "meter_no": "num_cpt",
    "fitted_date": "DT_POSE",
    "reader_no": "mle_lecteur",
    "customer_name": "NOM",
    "address": "ADRESSE",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

_MAX_SHEETS_IN_MESSAGE = 5


class MissingColumnError(ValueError):
    """Raised when a sheet is missing a required column."""


def filter_cells_by_feed(cells: DataFrame, feed: str) -> DataFrame:
    """Return the cells that belong to the given workbook feed."""
    return cells.filter(F.col("feed") == feed).drop("feed")


def pivot_cells_to_records(
    cells: DataFrame, headers: Headers, flags: Sequence[str] = ()
) -> DataFrame:
    """Return one record per data row, with a string column per header. Missing cells and columns are null.

    Columns may appear in any order; if a header is duplicated, the leftmost is used. Columns listed in `flags` are
    booleans instead, true only for a true boolean cell or the word `oui`.
    """
    text = F.col("cell_text")
    is_truthy = ((F.col("cell_type") == "boolean") & (text == "true")) | (
        F.lower(trim_whitespace(text)) == "oui"
    )

    def aggregate_field(name: str) -> Column:
        is_field = F.col("field") == name
        return (
            F.count_if(is_field & is_truthy) > 0
            if name in flags
            else F.max(F.when(is_field, text))
        )

    column_positions = (
        _get_header_cells(cells, headers)
        .groupBy(*SHEET_KEY, "field")
        .agg(F.min("col_no").alias("col_no"))
    )
    data_cells = lookup(
        cells.filter(F.col("row_no") > 0),
        with_reliable_size_estimate(column_positions),
        [*SHEET_KEY, "col_no"],
        spread_by="row_no",
    )
    return data_cells.groupBy(*RECORD_ORDER).agg(
        *(aggregate_field(name).alias(name) for name in headers)
    )


def find_missing_columns(cells: DataFrame, headers: Headers) -> DataFrame:
    """Return the sheets that have missing columns, with those headers listed in `missing`."""
    canonical_headers = {
        name: spellings[0] for name, spellings in _normalize_headers(headers).items()
    }
    missing = F.array_except(
        F.lit(list(canonical_headers.values())),
        F.collect_set(map_values(F.col("field"), canonical_headers)),
    )
    sheets = (
        _with_field_name(cells, headers)
        .groupBy(*SHEET_KEY)
        .agg(missing.alias("missing"))
    )
    return sheets.filter(F.size("missing") > 0)


def require_columns(cells: DataFrame, headers: Headers) -> None:
    """Raise `MissingColumnError`, naming the sheets and headers, if any sheet is missing a column."""
    if message := _describe_missing_columns(cells, headers):
        raise MissingColumnError(message)


def build_billing_export_rows(cells: DataFrame, first_row_id: int = 1) -> DataFrame:
    """Convert billing workbook cells into billing export rows, numbered in sheet order."""
    if message := _describe_missing_columns(cells, BILLING_HEADERS):
        log.warning("%s", message)
    numbered = with_global_row_number(
        pivot_cells_to_records(cells, BILLING_HEADERS),
        "row_id",
        order=RECORD_ORDER,
        start=first_row_id,
    )
    return numbered.select("row_id", *BILLING_HEADERS, "file_name")


def _normalize_headers(headers: Headers) -> dict[str, list[str]]:
    return {
        name: [header] if isinstance(header, str) else list(header)
        for name, header in headers.items()
    }


def _with_field_name(cells: DataFrame, headers: Headers) -> DataFrame:
    """Add `field`, the output column that a header cell maps to. It is null for all other cells."""
    header = F.col("header")
    field = first_match(
        (header.isin(spellings), name)
        for name, spellings in _normalize_headers(headers).items()
    )
    return cells.withColumn(
        "header", F.when(F.col("row_no") == 0, trim_whitespace("cell_text"))
    ).withColumn("field", field)


def _get_header_cells(cells: DataFrame, headers: Headers) -> DataFrame:
    return _with_field_name(cells.filter(F.col("row_no") == 0), headers).filter(
        F.col("field").isNotNull()
    )


def _describe_missing_columns(cells: DataFrame, headers: Headers) -> str | None:
    sheets = find_missing_columns(cells, headers)
    examples = sheets.orderBy(*SHEET_KEY).take(_MAX_SHEETS_IN_MESSAGE)
    if not examples:
        return None
    details = (
        f"sheet {sheet!r} of {file_name} lacks {', '.join(names)}"
        for file_name, sheet, names in examples
    )
    count = sheets.count() if len(examples) == _MAX_SHEETS_IN_MESSAGE else len(examples)
    return f"Columns are missing in {count} sheets, such as: {'; '.join(details)}"
