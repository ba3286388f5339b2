"""Queries for monthly service indicators and complaints from provincial workbooks and approved entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.operators import lists
from mainsight.operators.core.frames import union_all
from mainsight.operators.figures import dimensions, reports, rules, workbooks
from mainsight.plans import figure_loads
from mainsight.plans.entry_state import resolve_current_entries
from mainsight.plans.runs import Run
from mainsight.queries.derived import DerivedTables
from mainsight.sources.landing import read_landing_folder
from mainsight.sources.sheets import CELL_ORDER
from mainsight.sources.workbooks import (
    WORKBOOK_ROOT,
    extract_file_cells,
    workbook_files,
)
from mainsight.storage.warehouse import Warehouse


def workbook_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cells from the landed spreadsheet files; a corrupt file yields a single `unreadable` row."""
    return extract_file_cells(DerivedTables(spark, data_dir).landing_files)


def workbook_block_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each indicator workbook's two blocks to one row per label and month, with the workbook's province."""
    data = DerivedTables(spark, data_dir)
    cells = workbooks.extract_block_cells(
        workbooks.select_indicator_cells(data.workbook_cells), data.code_lists
    )
    return cells.select(
        *CELL_ORDER,
        "province_code",
        "data_type",
        "item_label",
        "period_month",
        "cell_text"
    )


def workbook_cell_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every figure in the indicator workbooks with its centre, type and validation outcome."""
    return DerivedTables(spark, data_dir).checked_workbook_cells.select(
        *CELL_ORDER,
        "province_code",
        "data_type",
        "period_month",
        "centre_code",
        "type_code",
        "raw_value",
        "outcome"
    )


def workbook_kpi_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the cells extracted from the provincial workbooks; return the stored workbook figures."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run(warehouse, "workbooks")
    figure_loads.load_workbook_cells(
        run, data.workbook_cells, data.service_units, data.code_lists
    )
    return _read_figures_by_origin(warehouse, rules.WORKBOOK_ORIGIN).drop("line_id")


def workbook_files_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load the provincial workbooks from landed files; return the stored workbook figures."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    file_filter = workbook_files()
    files = (
        read_landing_folder(spark, landing_dir, [WORKBOOK_ROOT], file_filter)
        if landing_dir
        else data.landing_files
    )
    figure_loads.load_workbook_files(
        Run(warehouse, "workbook_files"), files, data.service_units, data.code_lists
    )
    return _read_figures_by_origin(warehouse, rules.WORKBOOK_ORIGIN).drop("line_id")


def approved_entries_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the manually entered figures that have final approval; return the stored entry figures."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    entries = resolve_current_entries(warehouse, data)
    figure_loads.load_approved_entries(
        Run(warehouse, "entries"), entries, data.service_units, data.code_lists
    )
    return _read_figures_by_origin(warehouse, rules.ENTRY_ORIGIN).select(
        "period_month",
        "centre_code",
        "type_code",
        "province_code",
        "data_type",
        *rules.VALUE_COLUMNS,
        "origin",
        "line_id"
    )


def kpi_dimensions_reload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the centre, indicator and complaint dimensions, including custom complaint types; return their union."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lines = resolve_current_entries(warehouse, data).lines
    figure_loads.reload_dimensions(
        warehouse, lines, data.service_units, data.code_lists
    )
    dimension_tables = {
        "centre": warehouse.read("centres").withColumnsRenamed(
            {"centre_code": "code", "centre_name": "title"}
        ),
        "indicator": warehouse.read("indicator_types").withColumnRenamed(
            "type_code", "code"
        ),
        "complaint": warehouse.read("complaint_types").withColumnRenamed(
            "type_code", "code"
        ),
    }
    return (
        union_all(
            df.withColumn("dimension", F.lit(name))
            for name, df in dimension_tables.items()
        )
        .fillna(False, "is_custom")
        .select("dimension", "code", "title", "category", "province_code", "is_custom")
    )


def indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly service indicators from workbooks and entries, with province, centre and type names."""
    data = DerivedTables(spark, data_dir)
    centres = lists.get_centres_by_code(data.service_units)
    indicator_types = dimensions.build_indicator_type_dimension(data.code_lists)
    return reports.indicator_report(
        data.figures, centres, lists.get_provinces(data.code_lists), indicator_types
    )


def complaint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly complaints and service delays from workbooks and entries, with custom types flagged."""
    data = DerivedTables(spark, data_dir)
    centres = lists.get_centres_by_code(data.service_units)
    complaint_types = dimensions.complaint_types(data.code_lists, data.entry_lines)
    return reports.complaint_report(data.figures, centres, complaint_types)


def kpi_origin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare workbook figures with approved entries, reporting overlaps and mismatches."""
    return reports.origin_comparison(DerivedTables(spark, data_dir).figures)


def province_kpi_rollup(
    spark: SparkSession, data_dir: str, preferred_origin: str = rules.ENTRY_ORIGIN
) -> DataFrame:
    """Roll up monthly figures by type to province and region level, without double-counting totals or origins."""
    data = DerivedTables(spark, data_dir)
    return reports.province_rollup(
        data.figures, lists.get_figure_types(data.code_lists), preferred_origin
    )


def figure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the coverage of the indicator and complaint tables per origin and province."""
    return reports.figure_coverage(DerivedTables(spark, data_dir).figures)


def most_reported_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten indicator types with the most figures."""
    data = DerivedTables(spark, data_dir)
    return reports.most_reported_indicators(
        data.figures, dimensions.build_indicator_type_dimension(data.code_lists)
    )


def _read_figures_by_origin(warehouse: Warehouse, origin: str) -> DataFrame:
    return figure_loads.read_stored_figures(warehouse).filter(F.col("origin") == origin)
