"""Quarantine for rejected readings, shared by all batch and streaming loads of the readings table.

A reading is often rejected only because its point is not in the reference data yet. The quarantine retains every column
needed to load it later without rereading the source file or the archive.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import month_start
from mainsight.operators.sensors import readings
from mainsight.sensor_rules import DEFAULT_RULES, SensorRules
from mainsight.session import materialize_as_table
from mainsight.storage.warehouse import Warehouse

LOGGER = "logger"
SCADA = "scada"
EXTRACT = "extract"
PRECEDENCE_BY_FEED = {
    LOGGER: readings.LOGGER_PRECEDENCE,
    SCADA: readings.SCADA_PRECEDENCE,
    EXTRACT: readings.EXTRACT_PRECEDENCE,
}

_RETAINED_COLUMNS = (
    "source_code",
    "unit",
    "raw_value",
    "is_upstream",
    "is_downstream",
    "file_name",
    "sent_at",
    "record_id",
)


def add_rejected_readings(warehouse: Warehouse, feed: str, rejected: DataFrame) -> None:
    """Upsert a feed's rejected readings into the quarantine. Reloading a reading does not create a duplicate."""
    rows = rejected.select(
        *readings.READING_KEY, *_RETAINED_COLUMNS, "reject_reason"
    ).distinct()
    warehouse.table("quarantine").upsert(
        rows.withColumns({"feed": F.lit(feed), "period_month": month_start("read_at")})
    )


def read_quarantined(
    warehouse: Warehouse, feeds: Collection[str] = tuple(PRECEDENCE_BY_FEED)
) -> DataFrame:
    """Return the quarantined readings of the given feeds, each with a single `reject_reason`."""
    return warehouse.read("quarantine").filter(F.col("feed").isin(*feeds))


def reprocess_quarantined(
    warehouse: Warehouse,
    points: DataFrame,
    rules: SensorRules = DEFAULT_RULES,
    feeds: Collection[str] = tuple(PRECEDENCE_BY_FEED),
) -> int:
    """Revalidate quarantined readings of any age, load those that now pass, and return how many passed.

    Recovered readings are upserted with their feed's usual precedence, as if they had never been rejected. The rest get
    an updated reject reason. Rows leave the quarantine only after the readings are stored, so the next run completes an
    interrupted one.
    """
    table = warehouse.table("quarantine")
    if not table.exists():
        return 0
    # Skip readings without a value or timestamp: no reference data or rule change can fix them or alter their reason.
    retryable = read_quarantined(warehouse, feeds).filter(
        F.col("raw_value").isNotNull() & F.col("period_month").isNotNull()
    )
    validated = readings.validate_readings(
        retryable.withColumnRenamed("reject_reason", "old_reason"), points, rules
    )
    reason = F.col("reject_reason")
    changed = materialize_as_table(
        validated.filter(~reason.eqNullSafe(F.col("old_reason"))).drop("old_reason")
    )
    recovered_counts = dict(
        changed.groupBy("feed").agg(F.count_if(reason.isNull())).collect()
    )
    for feed in filter(recovered_counts.get, recovered_counts):
        recovered = readings.table_rows(
            changed.filter(F.col("feed") == feed),
            points,
            PRECEDENCE_BY_FEED[feed],
            rules,
        )
        warehouse.table("readings").upsert(recovered, newer_by=PRECEDENCE_BY_FEED[feed])
    if recovered_counts:
        table.replace_groups(
            changed.select(*table.key, table.partition_by),
            changed.filter(reason.isNotNull()),
        )
    return sum(recovered_counts.values())
