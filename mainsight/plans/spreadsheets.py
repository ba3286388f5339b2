"""Ingest a folder of spreadsheet files as the `workbook_cells` and `billing_export` input tables."""

from pyspark.sql import functions as F

from mainsight.plans.runs import EXTRACTED, Run
from mainsight.sources.inputs import Inputs
from mainsight.sources.landing import read_files
from mainsight.sources.sheets import (
    BILLING_HEADERS,
    build_billing_export_rows,
    filter_cells_by_feed,
    find_missing_columns,
)
from mainsight.sources.workbooks import (
    WORKBOOK_ROOT,
    extract_file_cells,
    filter_readable_cells,
    unreadable_files,
    workbook_files,
)
from mainsight.storage.warehouse import Warehouse


def with_spreadsheets(run: Run, inputs: Inputs, folder: str) -> Inputs:
    """Return `inputs` with the cells of the `.xlsx` files under `folder`, which has one subfolder per feed.

    The feeds are `kpi`, `history`, `supply`, `billing`, `points`, `stations`, `labels`, `allocation`, `zone_lengths`
    and `sector_lengths`. Each file is parsed only once. Unreadable files and billing sheets with missing columns
    are reported.
    """
    extracted = run.keep(
        EXTRACTED,
        extract_file_cells(
            read_files(inputs.spark, {WORKBOOK_ROOT: folder}, workbook_files())
        ),
    )
    run.report("unreadable_files", unreadable_files(extracted))
    path_parts = F.split("file_path", "/", 3)
    cells = filter_readable_cells(extracted).withColumns(
        {"feed": path_parts[1], "file_name": F.get(path_parts, 2)}
    )
    run.report(
        "billing_sheets_lacking_columns",
        find_missing_columns(filter_cells_by_feed(cells, "billing"), BILLING_HEADERS),
    )
    export = build_billing_export_rows(
        filter_cells_by_feed(cells, "billing"),
        _get_max_billing_row_id(run.warehouse) + 1,
    )
    return inputs.with_tables(
        workbook_cells=cells.drop("file_path"), billing_export=export
    )


def _get_max_billing_row_id(warehouse: Warehouse) -> int:
    """Return the highest `row_id` in the stored billing tables, or 0 if there is none.

    New rows must be numbered above it, because deduplication keeps the later row when two describe the same reading.
    """
    stored_dfs = (
        warehouse.read_if_stored(name)
        for name in ("customers", "consumption", "anomalies", "meter_months")
    )
    return max(
        (
            df.select(F.max("row_id")).first()[0] or 0
            for df in stored_dfs
            if df is not None
        ),
        default=0,
    )
