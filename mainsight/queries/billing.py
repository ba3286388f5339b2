"""Queries over the billing exports: customers, consumption, meter anomalies and reports per pressure zone."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from mainsight.operators import billing, meters
from mainsight.operators.models import meter_risk
from mainsight.plans import billing_loads
from mainsight.plans.runs import Run
from mainsight.queries.defaults import AS_OF, FIRST_SCORED_MONTH, LAST_SCORED_MONTH
from mainsight.queries.derived import DerivedTables
from mainsight.storage.warehouse import Warehouse


def billing_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the all-string export into numbers, dates, area keys, period length, 30-day consumption and meter age."""
    return DerivedTables(spark, data_dir).typed_billing.select(
        "row_id",
        "contract_no",
        "area_code",
        "billing_month",
        "start_date",
        "end_date",
        "days",
        "start_index",
        "end_index",
        "actual_volume",
        "billed_volume",
        "volume_30d",
        "adjustment",
        "credit",
        "end_code",
        "fitted_date",
        "meter_age",
        "is_large",
    )


def billing_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the exports into the customer, consumption and anomaly tables; return the consumption table."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    billing_loads.load_billing(
        Run(warehouse, "billing"), data.billing_export, data.service_units, as_of.date()
    )
    return warehouse.read("consumption").drop("row_id")


def customer_dimension_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the current record for each contract; return the customer table."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    billing_loads.upsert_customers(warehouse, data.typed_billing, data.service_units)
    return warehouse.read("customers").select(
        "contract_no",
        "customer_id",
        "row_id",
        "meter_no",
        "customer_name",
        "address",
        "category",
        "area_code",
        "latitude",
        "longitude",
        "fitted_date",
        "meter_age",
        "is_large",
        "status",
    )


def meter_anomaly_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert abnormal meter readings by contract, month, zone and type; return the anomaly table."""
    data = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    billing_loads.upsert_anomalies(warehouse, data.typed_billing, data.service_units)
    return warehouse.read("anomalies").drop("row_id")


def meter_history_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return each contract's meter history, with a validity range in months per meter (SCD Type 2)."""
    warehouse = Warehouse(spark, warehouse_dir)
    billing_loads.update_meter_history(
        warehouse, DerivedTables(spark, data_dir).typed_billing
    )
    return warehouse.read("meter_history")


def zone_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly customer count and weighted consumption of each pressure zone."""
    data = DerivedTables(spark, data_dir)
    return billing.zone_consumption(
        data.consumption_with_customers, None, data.service_units
    )


def zone_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly meter anomalies of each pressure zone, by type and severity."""
    data = DerivedTables(spark, data_dir)
    return billing.zone_anomalies(data.anomalies, data.service_units)


def anomaly_breakdown(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the anomaly type table; return network-wide anomaly and affected customer counts per type."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table("anomaly_types").replace(billing.build_anomaly_types(spark))
    return billing.anomaly_breakdown(
        DerivedTables(spark, data_dir).anomalies, warehouse.read("anomaly_types")
    )


def meter_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check readings against the previous reading and their own indexes, and report how long meters go unread."""
    return billing.meter_reading_audit(DerivedTables(spark, data_dir).typed_billing)


def zone_meter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted mean, minimum and maximum meter age per pressure zone and month."""
    data = DerivedTables(spark, data_dir)
    return billing.zone_meter_age(
        data.consumption_with_customers, None, data.service_units
    )


def zone_meter_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of meter replacements and the age of the meters in service per zone and month."""
    data = DerivedTables(spark, data_dir)
    history = meters.meter_history(meters.meter_months(data.typed_billing))
    return meters.zone_meter_renewal(data.consumption, history, data.service_units)


def customer_main_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their billing area and main pressure zone."""
    data = DerivedTables(spark, data_dir)
    return billing.customer_main_zone(data.customers, data.service_units)


def latest_month_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and weighted billed volume per zone for the latest billing month."""
    return billing.latest_month_billing(DerivedTables(spark, data_dir).consumption)


def meter_fault_risk(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_SCORED_MONTH,
    last_month: date = LAST_SCORED_MONTH,
) -> DataFrame:
    """Predict each meter's risk of being found stuck, broken or reversed in the given months, training on earlier ones."""
    return meter_risk.predict_meter_fault_risk(
        DerivedTables(spark, data_dir).typed_billing, first_month, last_month
    )
