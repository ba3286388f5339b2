"""Load the indicator and complaint tables. The origin is part of their key, so loads never overwrite each other."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators import lists
from mainsight.operators.core.frames import union_all
from mainsight.operators.entries.tables import EntryTables
from mainsight.operators.figures import approved, dimensions, rules, workbooks
from mainsight.plans.runs import CLEANED, EXTRACTED, REJECTED, Run
from mainsight.session import materialize, together
from mainsight.sources.workbooks import (
    extract_file_cells,
    filter_readable_cells,
    unreadable_files,
)
from mainsight.storage.warehouse import ENTERED_FIGURE_KEY, Warehouse

FIGURE_TABLES = {lists.INDICATORS: "indicators", lists.COMPLAINTS: "complaints"}


def load_workbook_cells(
    run: Run, workbook_cells: DataFrame, service_units: DataFrame, code_lists: DataFrame
) -> None:
    """Load the provinces' workbooks from the table of extracted cells."""
    cells = workbooks.select_indicator_cells(workbook_cells)
    run.together(
        lambda: _load_cells(run, cells, service_units, code_lists),
        lambda: run.trace(EXTRACTED, cells),
    )


def load_workbook_files(
    run: Run, files: DataFrame, service_units: DataFrame, code_lists: DataFrame
) -> None:
    """Load the provinces' workbooks from landed files. Unreadable files are reported without failing the load."""
    extracted = run.keep(EXTRACTED, extract_file_cells(files))
    run.together(
        lambda: _load_cells(
            run, filter_readable_cells(extracted), service_units, code_lists
        ),
        lambda: run.report("unreadable_files", unreadable_files(extracted)),
    )


def load_approved_entries(
    run: Run, entries: EntryTables, service_units: DataFrame, code_lists: DataFrame
) -> None:
    """Publish lines with final approval. Nothing is deleted, so a figure stays published if its line is reopened."""
    validated, _ = run.together(
        lambda: run.keep(
            EXTRACTED,
            approved.validate_approved_lines(entries, service_units, code_lists),
        ),
        lambda: _reload_complaint_types(run.warehouse, entries.lines, code_lists),
    )
    _store_figures(
        run, validated, approved.build_entry_figures(validated), ENTERED_FIGURE_KEY
    )


def reload_dimensions(
    warehouse: Warehouse,
    lines: DataFrame,
    service_units: DataFrame,
    code_lists: DataFrame,
) -> None:
    """Overwrite the centre, indicator type and complaint type dimensions. The figure tables are left unchanged."""
    together(
        warehouse.spark,
        lambda: warehouse.table("centres").replace(
            dimensions.build_centre_dimension(service_units, code_lists)
        ),
        lambda: warehouse.table("indicator_types").replace(
            dimensions.build_indicator_type_dimension(code_lists)
        ),
        lambda: _reload_complaint_types(warehouse, lines, code_lists),
    )


def read_stored_figures(warehouse: Warehouse) -> DataFrame:
    """Return the union of the indicator and complaint tables."""
    return union_all(map(warehouse.read, FIGURE_TABLES.values()))


def _reload_complaint_types(
    warehouse: Warehouse, lines: DataFrame, code_lists: DataFrame
) -> None:
    types = dimensions.complaint_types(
        code_lists, lines, warehouse.read_if_stored("complaint_types")
    )
    warehouse.table("complaint_types").replace(types)


def _load_cells(
    run: Run, cells: DataFrame, service_units: DataFrame, code_lists: DataFrame
) -> None:
    def load_figures() -> None:
        validated = materialize(
            workbooks.validate_cells(cells, service_units, code_lists)
        )
        _store_figures(run, validated, workbooks.build_workbook_figures(validated))

    def report_skipped_files() -> None:
        run.report(
            "files_without_province",
            workbooks.files_without_province(cells, code_lists),
        )

    run.together(load_figures, report_skipped_files)


def _store_figures(
    run: Run, validated: DataFrame, figures: DataFrame, key: Sequence[str] = ()
) -> None:
    cleaned = run.trace(CLEANED, figures)
    upserts = (
        partial(
            run.warehouse.table(table).upsert,
            cleaned.filter(F.col("data_type") == data_type),
            key=key,
        )
        for data_type, table in FIGURE_TABLES.items()
    )
    run.together(*upserts, lambda: run.keep(REJECTED, rules.rejected(validated)))
