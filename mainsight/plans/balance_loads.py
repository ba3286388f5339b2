"""Monthly load of the water balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators import balance
from mainsight.plans.runs import CLEANED, EXTRACTED, REJECTED, Run


def load_water_balance(run: Run, cells: DataFrame, service_units: DataFrame) -> None:
    """Load the efficiency history and the supply matrices into the balance table."""
    validated = run.keep(EXTRACTED, balance.checked_rows(cells, service_units))
    cleaned = balance.compute_water_balance(validated, service_units)
    run.together(
        lambda: run.warehouse.table("balance").upsert(run.trace(CLEANED, cleaned)),
        lambda: run.keep(
            REJECTED, validated.filter(F.col("reject_reason").isNotNull())
        ),
    )
