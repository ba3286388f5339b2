"""Loads for the readings table shared by all sensor feeds, and the stored reports derived from it."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import parse_iso_date
from mainsight.functions.logic import first_match
from mainsight.functions.text import trim_whitespace
from mainsight.operators.core.intervals import END, START
from mainsight.operators.core.ranges import is_large_input
from mainsight.operators.sensors import counters, readings, status
from mainsight.plans import quarantine
from mainsight.plans.runs import CLEANED, EXTRACTED, REJECTED, LoadCounts, Run
from mainsight.sensor_rules import DEFAULT_RULES, SensorRules
from mainsight.session import materialize
from mainsight.sources import logger_files, scada
from mainsight.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_logger_files(
    run: Run, files: DataFrame, points: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> LoadCounts:
    """Load landed logger files. A stored reading is replaced only by one from a file that is at least as new."""
    extracted = run.keep(
        EXTRACTED,
        readings.normalise_logger_lines(logger_files.parse_file_readings(files, rules)),
    )
    cleaned = readings.table_rows(extracted, points, readings.LOGGER_PRECEDENCE, rules)
    validated = readings.validate_readings(extracted, points, rules)
    return _store_and_quarantine(
        run,
        quarantine.LOGGER,
        extracted,
        validated,
        cleaned,
        newer_by=readings.LOGGER_PRECEDENCE,
    )


def load_scada_archive(
    run: Run,
    archive: DataFrame,
    variables: DataFrame,
    points: DataFrame,
    since: datetime,
    rules: SensorRules = DEFAULT_RULES,
    is_partial: bool = False,
) -> LoadCounts:
    """Load SCADA archive values from `since` onward.

    The archive is the source of truth, so its values overwrite stored ones. If `is_partial` is set, as for a streaming
    micro-batch, a stored value may outrank the incoming one, so key conflicts are resolved by precedence instead.
    """
    archive_readings = scada.extract_archive_readings(archive, variables, since, rules)
    extracted = run.keep(EXTRACTED, readings.normalise_scada_values(archive_readings))
    cleaned = readings.table_rows(extracted, points, readings.SCADA_PRECEDENCE, rules)
    validated = readings.validate_readings(extracted, points, rules)
    newer_by = readings.SCADA_PRECEDENCE if is_partial else ()
    return _store_and_quarantine(
        run, quarantine.SCADA, extracted, validated, cleaned, newer_by
    )


def load_readings(
    run: Run,
    sensor_readings: DataFrame,
    points: DataFrame,
    rules: SensorRules = DEFAULT_RULES,
) -> LoadCounts:
    """Load already extracted readings, keeping the latest extraction of each regardless of load order."""
    extracted = readings.normalise_extract(sensor_readings)
    cleaned = readings.table_rows(extracted, points, rules=rules)
    validated = readings.validate_readings(extracted, points, rules)
    return _store_and_quarantine(
        run,
        quarantine.EXTRACT,
        extracted,
        validated,
        cleaned,
        newer_by=readings.EXTRACT_PRECEDENCE,
    )


def merge_nightly_runs(
    run: Run,
    sensor_readings: DataFrame,
    points: DataFrame,
    rules: SensorRules = DEFAULT_RULES,
) -> LoadCounts:
    """Upsert nightly extracts: insert late-arriving rows and apply corrections, preserving the original `source_code`."""
    extracted = readings.normalise_extract(sensor_readings)
    cleaned = readings.table_rows_of_runs(extracted, points, rules)
    validated = readings.validate_readings(extracted, points, rules)
    newer_by = readings.EXTRACT_PRECEDENCE
    return _store_and_quarantine(
        run,
        quarantine.EXTRACT,
        extracted,
        validated,
        cleaned,
        newer_by,
        insert_only=["source_code"],
    )


def store_clock_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Store repaired readings with their original and corrected timestamps, and store unrepairable ones separately."""
    repairs = materialize(repairs)
    is_repaired = F.col("repaired_at").isNotNull()
    warehouse.table("repaired_readings").replace(repairs.filter(is_repaired))
    warehouse.table("unrepaired_readings").replace(repairs.filter(~is_repaired))


def refresh_point_status(
    warehouse: Warehouse, loaded: DataFrame, points: DataFrame, as_of: datetime
) -> None:
    """Recompute and atomically replace `point_status`. Readers see the previous version until the write completes."""
    warehouse.table("point_status").replace(status.point_status(loaded, points, as_of))


def refresh_period_balance(run: Run, periods: DataFrame | None = None) -> int:
    """Rebuild the `period_balance` table from the stored readings and return the number of rejected periods.

    `periods` may have any number of rows, with `period_start` and `period_end` as dates or strings like `2026-01-31`.
    A period that has a missing or invalid date, or ends before it starts, is reported with a `reject_reason`.
    """
    if periods is not None:
        start, end = (
            parse_iso_date(trim_whitespace(F.col(name).cast("string")))
            for name in (START, END)
        )
        reject_rules = [
            (start.isNull() | end.isNull(), "date_invalide"),
            (start > end, "periode_inversee"),
        ]
        run.report(
            REJECTED,
            periods.withColumn("reject_reason", first_match(reject_rules)).dropna(
                subset="reject_reason"
            ),
        )
        periods = periods.select(start.alias(START), end.alias(END))
    run.warehouse.table("period_balance").replace(
        counters.period_balance(run.warehouse.read("readings"), periods)
    )
    return run.row_counts.get(REJECTED, 0)


def _store_and_quarantine(
    run: Run,
    feed: str,
    extracted: DataFrame,
    validated: DataFrame,
    cleaned: DataFrame,
    newer_by: Sequence[str],
    insert_only: Sequence[str] = (),
) -> LoadCounts:
    """Upsert the cleaned readings and quarantine the rejected ones."""
    table = run.warehouse.table("readings")
    rejected = validated.filter(F.col("reject_reason").isNotNull())
    # Rows read back from an audit trail snapshot are no longer range-partitioned.
    in_ranges = is_large_input(extracted) and not run.full_trail
    options = {"newer_by": newer_by, "insert_only": insert_only, "in_ranges": in_ranges}
    loaded, _, total = run.together(
        lambda: table.upsert(run.trace(CLEANED, cleaned), **options),
        lambda: quarantine.add_rejected_readings(
            run.warehouse, feed, run.keep(REJECTED, rejected)
        ),
        extracted.count,
    )
    rejected_count = run.row_counts[REJECTED]
    counts = LoadCounts(
        extracted=total,
        rejected=rejected_count,
        duplicates=total - rejected_count - loaded,
        loaded=loaded,
    )
    log.info("%s run %s: %s", run.job, run.run_id, counts)
    return counts
