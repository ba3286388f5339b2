"""Queries that load logger files, the SCADA archive and extracted readings into the readings table."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.functions.dates import format_compact_timestamp, timestamp_ntz_literal
from mainsight.functions.numbers import has_value
from mainsight.operators.core.frames import union_all
from mainsight.operators.sensors import clocks, readings
from mainsight.operators.sensors.readings import READING_KEY, MEASURE_COLUMNS
from mainsight.plans import clock_repairs, quarantine, reference_data, sensor_loads
from mainsight.plans.runs import EXTRACTED, REJECTED, Run
from mainsight.queries.defaults import SCADA_SINCE
from mainsight.sensor_rules import DEFAULT_RULES, SCADA_SOURCE
from mainsight.sources import logger_files, scada
from mainsight.sources.inputs import Inputs
from mainsight.sources.landing import read_files, read_landing_folder
from mainsight.storage.snapshots import RUN_ID
from mainsight.storage.warehouse import Warehouse


def logger_file_inventory(
    spark: SparkSession, data_dir: str, roots: Mapping[str, str] | None = None
) -> DataFrame:
    """List the logger files eligible for loading, with the point, channel and text encoding of each.

    `roots` maps directories to source codes. If given, these directories are scanned instead of `landing_files`.
    """
    if roots is None:
        return logger_files.build_file_inventory(Inputs(spark, data_dir).landing_files)
    rules = replace(DEFAULT_RULES, logger_roots=roots)
    files = read_files(
        spark, {root: root for root in roots}, logger_files.build_path_filter(rules)
    )
    return logger_files.build_file_inventory(files, rules)


def logger_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded lines of the logger files, so that files with different encodings can be searched."""
    return logger_files.extract_file_lines(Inputs(spark, data_dir).landing_files)


def logger_file_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement kind, unit and regulator side parsed from each logger file's header."""
    return logger_files.extract_file_channels(Inputs(spark, data_dir).landing_files)


def logger_file_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parseable line of the logger series and counter files."""
    parsed_readings = logger_files.parse_file_readings(
        Inputs(spark, data_dir).landing_files
    )
    return parsed_readings.select(
        "file_path", "line_no", "read_at", "raw_value", "site_name"
    )


def scada_variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kind, channel, display class, nature, granularity and sides of each SCADA variable."""
    return scada.build_variable_catalog(Inputs(spark, data_dir).scada_variables)


def logger_files_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load landed logger files into the readings table, quarantining bad rows; return the stored logger readings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    roots = DEFAULT_RULES.logger_roots
    path_filter = logger_files.build_path_filter()
    files = (
        read_landing_folder(spark, landing_dir, roots, path_filter)
        if landing_dir
        else inputs.landing_files
    )
    sensor_loads.load_logger_files(
        Run(warehouse, "logger"), files, inputs.measure_points
    )
    logger_readings = warehouse.read("readings").filter(
        F.col("source_code") != SCADA_SOURCE
    )
    return logger_readings.withColumnRenamed("file_name", "file_path").select(
        "point_code",
        "channel",
        "read_at",
        "kind",
        "source_code",
        "unit",
        "quality",
        *MEASURE_COLUMNS,
        "file_path"
    )


def scada_archive_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = SCADA_SINCE,
) -> DataFrame:
    """Load the SCADA archive from `since` onwards into the readings table and return the stored SCADA readings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sensor_loads.load_scada_archive(
        Run(warehouse, "scada"),
        inputs.scada_archive,
        inputs.scada_variables,
        inputs.measure_points,
        since,
    )
    scada_readings = warehouse.read("readings").filter(
        F.col("source_code") == SCADA_SOURCE
    )
    return scada_readings.withColumnRenamed("record_id", "variable_id").select(
        "point_code",
        "channel",
        "read_at",
        "kind",
        "variable_id",
        "unit",
        "quality",
        *MEASURE_COLUMNS
    )


def readings_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate, quality-flag, deduplicate and store both feeds' extracted readings; return the readings table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sensor_loads.load_readings(
        Run(warehouse, "readings"), inputs.sensor_readings, inputs.measure_points
    )
    return warehouse.read("readings").select(
        *READING_KEY, "source_code", "unit", "quality", *MEASURE_COLUMNS, "file_name"
    )


def readings_nightly_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill earlier nightly extracts in one batch, then merge the latest extract and return the readings table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    extracted = inputs.sensor_readings
    latest_extracted_at = timestamp_ntz_literal(
        extracted.select(F.max("extracted_at")).first()[0] or datetime.max
    )
    for batch_filter in (
        F.col("extracted_at") < latest_extracted_at,
        F.col("extracted_at") == latest_extracted_at,
    ):
        sensor_loads.merge_nightly_runs(
            Run(warehouse, "nightly_merge"),
            extracted.filter(batch_filter),
            inputs.measure_points,
        )
    return warehouse.read("readings").select(
        *READING_KEY,
        "source_code",
        "raw_value",
        "quality",
        "unit",
        "file_name",
        F.col("sent_at").alias("loaded_at")
    )


def reading_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the extracted readings that fail validation, each with one reject reason."""
    inputs = Inputs(spark, data_dir)
    run = Run(Warehouse(spark, warehouse_dir), "readings")
    rejected = readings.rejected(inputs.sensor_readings, inputs.measure_points)
    return run.keep(REJECTED, readings.normalise_extract(rejected)).select(
        F.col("record_id").alias("reading_id"),
        "reject_reason",
        "point_code",
        "source_code",
        "channel",
        "read_at",
        "raw_value",
        "file_name",
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the readings, upsert the points, then reprocess the quarantined readings and return their outcomes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run(warehouse, "readings")
    run.together(
        lambda: sensor_loads.load_readings(
            run, inputs.sensor_readings, inputs.measure_points
        ),
        lambda: reference_data.upsert_points(Run(warehouse, "reference_data"), inputs),
    )
    feeds = [quarantine.EXTRACT]
    quarantined_before = quarantine.read_quarantined(warehouse, feeds)
    quarantine.reprocess_quarantined(warehouse, warehouse.read("points"), feeds=feeds)
    return readings.classify_quarantine_outcomes(
        quarantined_before,
        quarantine.read_quarantined(warehouse, feeds),
        warehouse.read("readings"),
    )


def clock_fault_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    faulty_before: datetime = clocks.CLOCK_FAULT_CUTOFF,
    max_delay_days: int = clocks.MAX_DELAY_DAYS,
) -> DataFrame:
    """Estimate the correct timestamps of readings logged after a clock reset; return repaired and unrepaired rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sensor_loads.store_clock_repairs(
        warehouse,
        clocks.repair_timestamps(
            _union_reading_inputs(inputs), faulty_before, max_delay_days
        ),
    )
    return union_all(
        map(warehouse.read, ("repaired_readings", "unrepaired_readings"))
    ).select(
        "source_table",
        "reading_id",
        *READING_KEY,
        "extracted_at",
        "raw_value",
        "spacing_seconds",
        "shift_days",
        "repaired_at"
    )


def repaired_readings_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    faulty_before: datetime = clocks.CLOCK_FAULT_CUTOFF,
    max_delay_days: int = clocks.MAX_DELAY_DAYS,
) -> DataFrame:
    """Load the extracted readings with clock-reset timestamps repaired, and return the readings table.

    Survey readings are used to detect gaps in a series, but are not loaded.
    """
    inputs = Inputs(spark, data_dir)
    run = Run(Warehouse(spark, warehouse_dir), "readings")
    repairs = clocks.repair_timestamps(
        _union_reading_inputs(inputs), faulty_before, max_delay_days
    )
    sensor_repairs = repairs.filter(F.col("source_table") == "sensor_readings")
    clock_repairs.load_repaired_readings(
        run, inputs.sensor_readings, sensor_repairs, inputs.measure_points
    )
    stored_readings = clock_repairs.get_readings_with_logged_time(run.warehouse)
    return stored_readings.select(
        *READING_KEY,
        "logged_at",
        "source_code",
        "raw_value",
        "unit",
        "quality",
        "file_name"
    )


def latest_extract_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each nightly extract as a separate, unvalidated snapshot and return the latest one."""
    snapshots = Warehouse(spark, warehouse_dir).snapshots("readings", EXTRACTED)
    extracted = Inputs(spark, data_dir).sensor_readings
    snapshots.store_runs(
        extracted.withColumn(RUN_ID, format_compact_timestamp(F.col("extracted_at")))
    )
    return snapshots.read().select(
        "reading_id",
        RUN_ID,
        "point_code",
        "source_code",
        "channel",
        "read_at",
        has_value("raw_value").alias("has_value"),
        "file_name",
    )


def _union_reading_inputs(inputs: Inputs) -> DataFrame:
    table_names = ("sensor_readings", "survey_readings")
    return union_all(
        getattr(inputs, name).withColumn("source_table", F.lit(name))
        for name in table_names
    )
