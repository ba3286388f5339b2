"""Nightly incremental load of the sensor feeds into an existing warehouse.

Load state is recorded only after the readings and rejects are stored, and every write is idempotent. A run that fails
at any point can therefore be completed by rerunning it, and repeating a successful run changes no rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import timestamp_ntz_literal
from mainsight.operators.sensors.readings import reading_day
from mainsight.plans import full_run, quarantine, reference_data, sensor_loads
from mainsight.plans.runs import LoadCounts, Run, new_run_id
from mainsight.sensor_rules import DEFAULT_RULES, SensorRules
from mainsight.session import materialize_as_table, together
from mainsight.sources import logger_files, scada
from mainsight.sources.inputs import Inputs
from mainsight.sources.landing import list_files, with_content
from mainsight.storage.tables import Table
from mainsight.storage.warehouse import Warehouse

_FILE_IDENTITY_COLUMNS = ("file_path", "modified_ms", "length")
_ZERO_COUNTS = LoadCounts(0, 0, 0, 0)


@dataclass(frozen=True)
class NightlyResult:
    """Load counts per feed, the number of readings recovered from quarantine, and the `full_run.check_tables` results."""

    logger: LoadCounts
    scada: LoadCounts
    recovered: int
    checks: DataFrame


def run_nightly_load(
    warehouse: Warehouse,
    inputs: Inputs,
    scada_since: datetime = datetime.min,
    rules: SensorRules = DEFAULT_RULES,
    roots: Mapping[str, str] | None = None,
) -> NightlyResult:
    """Upsert the points from their sheets, reprocess quarantined readings, load new data, and run the table checks.

    Logger files are read from the `roots` directories if given, otherwise from the `landing_files` input table.
    """
    run_id = new_run_id()
    reference_data.upsert_points(Run(warehouse, "reference_data", run_id), inputs)
    points = warehouse.read("points")
    # Reprocess before loading, so that current archive values overwrite the older ones recovered from quarantine.
    recovered_count = quarantine.reprocess_quarantined(warehouse, points, rules)

    def load_logger() -> LoadCounts:
        run = Run(warehouse, quarantine.LOGGER, run_id)
        if roots:
            return load_new_folder_files(run, roots, points, rules)
        return load_new_table_files(run, inputs.landing_files, points, rules)

    def load_scada() -> LoadCounts:
        run = Run(warehouse, quarantine.SCADA, run_id)
        return load_changed_archive_days(
            run,
            inputs.scada_archive,
            inputs.scada_variables,
            points,
            scada_since,
            rules,
        )

    load_counts = together(warehouse.spark, load_logger, load_scada)
    return NightlyResult(
        *load_counts,
        recovered_count,
        full_run.check_tables(warehouse, [quarantine.LOGGER, quarantine.SCADA])
    )


def load_new_folder_files(
    run: Run,
    roots: Mapping[str, str],
    points: DataFrame,
    rules: SensorRules = DEFAULT_RULES,
) -> LoadCounts:
    """Load logger files under `roots` that are new or whose modification time or size differs from `loaded_files`."""
    file_listing = list_files(
        run.warehouse.spark, roots, logger_files.build_path_filter(rules)
    )
    return _load_new_files(run, file_listing, with_content, points, rules)


def load_new_table_files(
    run: Run, files: DataFrame, points: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> LoadCounts:
    """Load new or changed logger files from a table of files, detecting changes by modification time only.

    The content scan skips row groups that contain only older files.
    """
    modified_ms = F.unix_millis(F.col("modified_at").cast("timestamp")).alias(
        "modified_ms"
    )
    file_listing = files.select(
        "file_path",
        "modified_at",
        modified_ms,
        F.lit(None).cast("bigint").alias("length"),
    )

    def read_contents(new_files: DataFrame) -> DataFrame:
        oldest = new_files.select(F.min("modified_at")).first()[0] or datetime.max
        return files.filter(F.col("modified_at") >= timestamp_ntz_literal(oldest)).join(
            new_files, "file_path", "left_semi"
        )

    return _load_new_files(run, file_listing, read_contents, points, rules)


def load_changed_archive_days(
    run: Run,
    archive: DataFrame,
    variables: DataFrame,
    points: DataFrame,
    since: datetime,
    rules: SensorRules = DEFAULT_RULES,
) -> LoadCounts:
    """Load the archive days from `since` onward whose values have changed since they were last loaded.

    Archive rows have no ingestion timestamp, and a high-water mark would miss late-arriving rows. Instead, a single
    scan computes a checksum per day without shuffling the raw rows. This also detects variables that have been mapped
    to a station since the last load.
    """
    state_table = run.warehouse.table("loaded_archive_days")
    archive_readings = scada.extract_archive_readings(archive, variables, since, rules)
    digest = F.sum(
        F.xxhash64("point_code", "variable_id", "read_at", "raw_value").cast(
            "decimal(28,0)"
        )
    )
    changed_digests = _filter_not_loaded(
        archive_readings.groupBy(reading_day()).agg(digest.alias("digest")), state_table
    )
    changed_days = [day for (day,) in changed_digests.select("reading_day").collect()]
    if state_table.exists() and not changed_days:
        return _ZERO_COUNTS
    start = max(since, datetime.combine(min(changed_days, default=since), time.min))
    rows_to_load = archive.filter(reading_day().isin(changed_days))
    counts = sensor_loads.load_scada_archive(
        run, rows_to_load, variables, points, start, rules
    )
    state_table.upsert(changed_digests)
    return counts


def _load_new_files(
    run: Run,
    file_listing: DataFrame,
    read_contents: Callable[[DataFrame], DataFrame],
    points: DataFrame,
    rules: SensorRules,
) -> LoadCounts:
    state_table = run.warehouse.table("loaded_files")
    new_files = _filter_not_loaded(file_listing, state_table)
    if state_table.exists() and new_files.isEmpty():
        return _ZERO_COUNTS
    counts = sensor_loads.load_logger_files(
        run, read_contents(new_files), points, rules
    )
    state_table.upsert(new_files.select(*_FILE_IDENTITY_COLUMNS))
    return counts


def _filter_not_loaded(df: DataFrame, state_table: Table) -> DataFrame:
    """Return the rows of `df` with no match in `state_table`, using a null-safe anti join on all the table's columns."""
    if state_table.exists():
        loaded_df = state_table.read()
        df = df.join(
            loaded_df,
            [df[name].eqNullSafe(loaded_df[name]) for name in loaded_df.columns],
            "left_anti",
        )
    return materialize_as_table(df)
