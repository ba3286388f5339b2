"""Monthly load of billing exports."""

from datetime import date

from pyspark.sql import DataFrame

from mainsight.operators import billing, meters
from mainsight.operators.core.sequences import assign_surrogate_keys
from mainsight.plans.runs import CLEANED, EXTRACTED, REJECTED, Run
from mainsight.session import materialize, materialize_as_table
from mainsight.storage.warehouse import Warehouse


def load_billing(
    run: Run, export: DataFrame, service_units: DataFrame, as_of: date
) -> None:
    """Load exports into the customer, consumption and anomaly tables and the meter history.

    Customers are loaded first so that no fact row references a missing customer. Each upsert is idempotent, so a load
    that was interrupted between tables can be completed by rerunning it.
    """
    warehouse = run.warehouse
    parsed, _ = run.together(
        lambda: run.keep(CLEANED, billing.parse_billing_export(export, as_of)),
        lambda: run.trace(EXTRACTED, export),
    )
    run.together(
        lambda: upsert_customers(warehouse, parsed, service_units),
        lambda: run.keep(REJECTED, billing.get_rejected_rows(parsed, service_units)),
    )
    run.together(
        lambda: upsert_consumption(warehouse, parsed, service_units),
        lambda: upsert_anomalies(warehouse, parsed, service_units),
        lambda: update_meter_history(warehouse, parsed),
    )


def upsert_customers(
    warehouse: Warehouse, parsed: DataFrame, service_units: DataFrame
) -> None:
    """Upsert one record per contract. New contracts get the next surrogate keys; id and status are never updated."""
    table = warehouse.table("customers")
    incoming = materialize(billing.customers(parsed, service_units))
    if not table.exists():
        batch = assign_surrogate_keys(
            incoming, "customer_id", order=["contract_no"], taken=None
        )
    else:
        stored = table.live()
        new_contracts = incoming.select("contract_no").join(
            stored, "contract_no", "left_anti"
        )
        new_ids = assign_surrogate_keys(
            new_contracts, "customer_id", order=["contract_no"], taken=stored
        )
        batch = incoming.join(new_ids, "contract_no", "left")
    table.upsert(
        batch,
        insert_only=["customer_id", "status"],
        newer_by=billing.CUSTOMER_PRECEDENCE,
    )


def upsert_consumption(
    warehouse: Warehouse, parsed: DataFrame, service_units: DataFrame
) -> None:
    """Upsert consumption rows. A stored row keeps its area and is only overwritten by a row that arrived later."""
    batch = billing.consumption(parsed, service_units)
    warehouse.table("consumption").upsert(
        batch, insert_only=["area_code"], newer_by=["row_id"]
    )


def upsert_anomalies(
    warehouse: Warehouse, parsed: DataFrame, service_units: DataFrame
) -> None:
    """Upsert anomaly rows. A later normal reading does not delete an existing anomaly."""
    warehouse.table("anomalies").upsert(
        billing.anomalies(parsed, service_units), newer_by=["row_id"]
    )


def update_meter_history(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Upsert each contract's meter per month and rebuild the version history of the contracts in `parsed`.

    Monthly rows are stored as well, because versions alone are not enough to split one when a row arrives late. This
    lets exports be loaded in any order.
    """
    months = warehouse.table("meter_months")
    history = warehouse.table("meter_history")
    batch = materialize_as_table(meters.meter_months(parsed))
    months.upsert(batch, newer_by=["row_id"])
    if not history.exists():
        history.replace(meters.meter_history(months.live()))
        return
    contracts = batch.select("contract_no")
    new_versions = materialize_as_table(
        meters.meter_history(months.live().join(contracts, "contract_no", "left_semi"))
    )
    old_versions = history.live().join(contracts, "contract_no", "left_semi")
    # Months are never deleted, so a contract that loses a version always has another version that changed.
    changed_contracts = materialize_as_table(
        new_versions.subtract(old_versions).select("contract_no").distinct()
    )
    if not changed_contracts.isEmpty():
        history.replace_groups(
            changed_contracts,
            new_versions.join(changed_contracts, "contract_no", "left_semi"),
        )
