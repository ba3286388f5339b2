"""Load readings from reset clocks at their repaired timestamps.

The `moved_readings` table records the timestamp assigned to each one. If late-arriving valid readings fill that gap,
the next run moves the repaired readings again instead of duplicating them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators.sensors import clocks, readings
from mainsight.plans import sensor_loads
from mainsight.plans.runs import LoadCounts, Run
from mainsight.sensor_rules import DEFAULT_RULES, SensorRules
from mainsight.session import materialize_as_table
from mainsight.storage.warehouse import Warehouse

_VERSION_COLUMNS = list(readings.EXTRACT_PRECEDENCE)
_VERSION_KEY = [*readings.READING_KEY, *_VERSION_COLUMNS]


def load_repaired_readings(
    run: Run,
    sensor_readings: DataFrame,
    repairs: DataFrame,
    points: DataFrame,
    rules: SensorRules = DEFAULT_RULES,
) -> LoadCounts:
    """Load extracted readings, using the repaired timestamp for those in `repairs` (see `clocks.repair_timestamps`).

    Their copies at other timestamps are deleted from the reading table. A reading with no feasible shift is quarantined
    for a missing timestamp. Stale rows are deleted before the new keys are recorded, so an interrupted run can be
    completed by rerunning it.
    """
    repair_log = run.warehouse.table("moved_readings")
    timestamp_columns = {"logged_at": F.col("read_at"), "read_at": F.col("repaired_at")}
    repaired = materialize_as_table(
        clocks.propagate_first_repair(repairs).withColumns(timestamp_columns)
    )
    new_keys = readings.normalise_extract(repaired).select(*_VERSION_KEY, "logged_at")

    old_keys = new_keys.withColumn("read_at", F.col("logged_at"))
    if repair_log.exists():
        old_keys = old_keys.unionByName(
            repair_log.read()
            .join(new_keys, _VERSION_COLUMNS, "left_semi")
            .select(new_keys.columns)
        )
    run.warehouse.table("readings").remove(
        old_keys.subtract(new_keys).select(*_VERSION_KEY, readings.reading_day())
    )
    repair_log.upsert(new_keys)

    unaffected = sensor_readings.join(repaired, "reading_id", "left_anti")
    return sensor_loads.load_readings(
        run, unaffected.unionByName(repaired.select(unaffected.columns)), points, rules
    )


def get_readings_with_logged_time(warehouse: Warehouse) -> DataFrame:
    """Return the reading table with `logged_at`: the original timestamp of a repaired reading, otherwise null."""
    return warehouse.read("readings").join(
        warehouse.read("moved_readings"), _VERSION_KEY, "left"
    )
