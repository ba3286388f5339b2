"""Queries for the monthly water balance per pressure zone and the efficiency and loss reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainsight.operators import balance, billing
from mainsight.operators.reference_data import network
from mainsight.plans import balance_loads
from mainsight.plans.runs import Run
from mainsight.queries.defaults import SUMMARY_SINCE
from mainsight.queries.derived import DerivedTables
from mainsight.session import materialize
from mainsight.storage.warehouse import Warehouse


def supply_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone-by-month matrices of supplied volume into typed, validated rows."""
    data = DerivedTables(spark, data_dir)
    return balance.parse_supply_rows(data.workbook_cells, data.service_units)


def efficiency_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the efficiency history sheets, whose headers vary, into one typed, validated table."""
    data = DerivedTables(spark, data_dir)
    return balance.parse_history_rows(data.workbook_cells, data.service_units)


def water_balance_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge history and supply into supplied, billed and lost volume per zone and month; return the balance table."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    balance_loads.load_water_balance(
        Run(warehouse, "balance"), data.workbook_cells, data.service_units
    )
    return warehouse.read("balance")


def monthly_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly efficiency, losses and ratings of each active zone."""
    data = DerivedTables(spark, data_dir)
    return balance.monthly_efficiency(data.balance, data.service_units)


def efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each zone's efficiency rose or fell since its previous month with data."""
    data = DerivedTables(spark, data_dir)
    return balance.efficiency_trend(data.balance, data.service_units)


def loss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's share of the monthly water losses."""
    data = DerivedTables(spark, data_dir)
    return balance.loss_share(materialize(data.balance), data.service_units)


def latest_complete_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's water balance for the latest month with complete data."""
    data = DerivedTables(spark, data_dir)
    return balance.latest_complete_balance(
        materialize(data.balance), data.service_units
    )


def efficiency_summary(
    spark: SparkSession, data_dir: str, since: date = SUMMARY_SINCE
) -> DataFrame:
    """Aggregate the water balance by provenance, by zone and by recent month."""
    return balance.efficiency_summary(
        materialize(DerivedTables(spark, data_dir).balance), since
    )


def billed_volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each zone's billed volume in the balance sheets against the billing export totals."""
    data = DerivedTables(spark, data_dir)
    zone_totals = billing.zone_consumption(
        data.consumption, data.customers, data.service_units
    )
    return balance.billed_volume_reconciliation(
        data.balance, zone_totals, data.service_units
    )


def zone_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly balance of each group of zones that share billing areas.

    Unlike the per-zone balance, the group balance does not depend on how shared areas are allocated.
    """
    data = DerivedTables(spark, data_dir)
    return balance.zone_group_balance(
        data.balance, network.group_linked_zones(data.service_units), data.service_units
    )
