"""Warehouse-wide jobs: full loads, integrity checks and view publishing."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mainsight.operators.quality.integrity import count_table_rows
from mainsight.plans import (
    balance_loads,
    billing_loads,
    figure_loads,
    full_run,
    references,
    sensor_loads,
)
from mainsight.plans.entry_state import resolve_current_entries
from mainsight.plans.runs import Run
from mainsight.plans.views import (
    LEAK_VIEWS,
    REPORT_VIEWS,
    register_published_views,
    publish_views,
)
from mainsight.queries.defaults import AS_OF, SCADA_SINCE
from mainsight.session import together
from mainsight.sources.inputs import Inputs
from mainsight.storage.warehouse import Warehouse


def warehouse_full_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feeds: Collection[str] = tuple(full_run.FEEDS),
    as_of: datetime = AS_OF,
    since: datetime = SCADA_SINCE,
) -> DataFrame:
    """Load the six feeds into one warehouse and return row and duplicate key counts per feed and table.

    If `feeds` is empty, only the checks run. If a feed fails, the others still load before the error is raised. The
    command `python -m mainsight load` does the same with more options.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    outcomes = full_run.load_feeds(
        warehouse, Inputs(spark, data_dir), as_of, since, feeds
    )
    if failures := [
        f"{outcome.feed} ({outcome.error})"
        for outcome in outcomes
        if outcome.status == full_run.FAILED
    ]:
        raise RuntimeError(f"Feeds failed: {'; '.join(failures)}")
    return full_run.check_tables(warehouse)


def dangling_references(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load readings and billing, then return the keys in any stored rows whose reference data is missing or inactive.

    The command `python -m mainsight check-references` runs the same referential integrity check without loading.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    export = inputs.billing_export
    units = inputs.service_units
    together(
        spark,
        lambda: sensor_loads.load_readings(
            Run(warehouse, "readings"), inputs.sensor_readings, inputs.measure_points
        ),
        lambda: billing_loads.load_billing(
            Run(warehouse, "billing"), export, units, as_of.date()
        ),
    )
    return references.find_dangling_references(warehouse, inputs)


def reporting_views_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the dashboards' source tables, publish the reporting views and return each view's row count."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    cells = inputs.workbook_cells
    units = inputs.service_units
    code_lists = inputs.code_lists
    entries = resolve_current_entries(warehouse, inputs)
    together(
        spark,
        lambda: sensor_loads.load_readings(
            Run(warehouse, "readings"), inputs.sensor_readings, inputs.measure_points
        ),
        lambda: billing_loads.load_billing(
            Run(warehouse, "billing"), inputs.billing_export, units, as_of.date()
        ),
        lambda: balance_loads.load_water_balance(
            Run(warehouse, "balance"), cells, units
        ),
        lambda: figure_loads.load_workbook_cells(
            Run(warehouse, "workbooks"), cells, units, code_lists
        ),
        lambda: figure_loads.load_approved_entries(
            Run(warehouse, "entries"), entries, units, code_lists
        ),
        lambda: publish_views(warehouse, inputs, REPORT_VIEWS),
    )
    return count_table_rows(
        register_published_views(warehouse, REPORT_VIEWS)
    ).withColumnRenamed("table_name", "view_name")


def leak_watchlist_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the readings, publish the leak and fault reports as persistent views and return the leak watchlist."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    together(
        spark,
        lambda: sensor_loads.load_readings(
            Run(warehouse, "readings"), inputs.sensor_readings, inputs.measure_points
        ),
        lambda: publish_views(warehouse, inputs, LEAK_VIEWS),
    )
    return register_published_views(warehouse, LEAK_VIEWS)["leak_watchlist"]
