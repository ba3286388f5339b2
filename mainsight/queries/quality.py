"""Data quality checks and profiles for the feeds, the readings table and the reference data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.operators import billing
from mainsight.operators.core.frames import union_all
from mainsight.operators.figures import rules
from mainsight.operators.quality import distributions, integrity, profiles, sensors
from mainsight.operators.sensors import readings
from mainsight.plans.runs import Run
from mainsight.queries.derived import DerivedTables
from mainsight.session import materialize
from mainsight.sources.schemas import SCHEMAS
from mainsight.storage.warehouse import Warehouse

MAX_UNKNOWN_POINTS_LISTED = 20
MAX_UNKNOWN_AREAS_LISTED = 10
# For each table, the column that identifies a row's extract run or source file.
DELIVERY_COLUMNS = {
    "sensor_readings": "extracted_at",
    "survey_readings": "extracted_at",
    "billing_export": "file_name",
    "workbook_cells": "file_name",
}


def reject_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the rejected rows from all feeds to one table; return counts by feed and reason."""
    data = DerivedTables(spark, data_dir)
    rejects = union_all(
        [
            readings.rejected(data.sensor_readings, data.measure_points).withColumn(
                "feed", F.lit("readings")
            ),
            billing.get_rejected_rows(
                data.typed_billing, data.service_units
            ).withColumn("feed", F.lit("billing")),
            rules.rejected(data.checked_workbook_cells).withColumn(
                "feed", F.lit("kpi")
            ),
            data.checked_balance_rows.filter(F.col("reject_reason").isNotNull()),
        ]
    )
    return integrity.reject_summary(
        _create_run(spark, warehouse_dir).keep("rejects", rejects)
    )


def unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent point and billing area codes that are missing from the reference data."""
    data = DerivedTables(spark, data_dir)
    rejected = readings.rejected(data.sensor_readings, data.measure_points)
    unknown_point_readings = rejected.filter(
        F.col("reject_reason") == readings.UNKNOWN_POINT_REASON
    )
    billing_with_area = billing.flag_known_areas(
        data.typed_billing, data.service_units
    ).filter(F.col("area_code").isNotNull())
    rankings = {
        "point": integrity.find_most_frequent_keys(
            unknown_point_readings, "point_code", MAX_UNKNOWN_POINTS_LISTED
        ),
        "area": integrity.find_most_frequent_keys(
            billing_with_area.filter(~F.col("is_known_area")),
            "area_code",
            MAX_UNKNOWN_AREAS_LISTED,
        ),
    }
    return union_all(
        keys.select(F.lit(key_type).alias("key_type"), "*")
        for key_type, keys in rankings.items()
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the duplicate keys found in the input tables; return a histogram of row counts per key."""
    data = DerivedTables(spark, data_dir)
    duplicates = integrity.find_duplicate_keys_by_table(
        {
            "sensor_readings": (data.sensor_readings, readings.READING_KEY),
            "scada_archive": (data.scada_archive, ("variable_id", "read_at")),
            "billing_export": (data.typed_billing, ("contract_no", "billing_month")),
            "entry_lines": (data.entry_lines, ("batch_id", "type_code")),
        }
    )
    return integrity.build_duplicate_histogram(
        _create_run(spark, warehouse_dir).keep("repeated_keys", duplicates)
    )


def constraint_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the rows that violate a warehouse constraint; return every constraint with its violation count."""
    data = DerivedTables(spark, data_dir)
    constraints = integrity.build_input_constraints(data)
    violations = _create_run(spark, warehouse_dir).keep(
        "offending_rows", integrity.offending_rows(constraints)
    )
    row_counts = integrity.count_table_rows(
        {table.table_name: getattr(data, table.table_name) for table in constraints}
    )
    return integrity.count_violations(constraints, violations, row_counts)


def reading_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logger readings that share a point, kind and time, with the files, channels and values involved."""
    return sensors.reading_collisions(DerivedTables(spark, data_dir).sensor_readings)


def collision_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each logger's readings have key collisions, and how often their values conflict."""
    return sensors.collision_hotspots(DerivedTables(spark, data_dir).sensor_readings)


def collision_file_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether logger key collisions occur within a single file or across overlapping files."""
    return sensors.collision_file_histogram(
        DerivedTables(spark, data_dir).sensor_readings
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival latency of readings in days, per source."""
    data = DerivedTables(spark, data_dir)
    return sensors.late_arrivals(
        readings.filter_valid_readings(
            readings.normalise_extract(data.sensor_readings), data.measure_points
        )
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's outages of a day or more, which leave gaps in the daily reports."""
    return sensors.reading_gaps(DerivedTables(spark, data_dir).readings)


def unclassified_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header labels that match no classification rule, with hints about what they measure."""
    return sensors.unclassified_labels(DerivedTables(spark, data_dir).sensor_readings)


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of the extracted values per kind and unit."""
    return sensors.value_profile(DerivedTables(spark, data_dir).sensor_readings)


def value_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast, approximate quartiles of the extracted values per channel."""
    return sensors.value_profile_approx(DerivedTables(spark, data_dir).sensor_readings)


def figure_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact value distribution of each indicator and complaint type per origin, to reveal unit errors."""
    figures = materialize(
        DerivedTables(spark, data_dir).figures.select(
            "type_code", "origin", "raw_value"
        )
    )
    return distributions.compute_distribution(
        figures, ["type_code", "origin"], "raw_value"
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each input column per file or run, to detect columns dropped upstream."""
    data = DerivedTables(spark, data_dir)
    return distributions.column_completeness(
        {name: getattr(data, name) for name in SCHEMAS}, DELIVERY_COLUMNS
    )


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings table by source and kind: row count, time range, populated measures and quality shares."""
    return sensors.reading_coverage(DerivedTables(spark, data_dir).readings)


def point_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top points by reading count, suspect reading count and channel count."""
    return sensors.point_rankings(DerivedTables(spark, data_dir).readings)


def billing_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast, approximate distinct counts of contracts, meters and areas per billing export and overall."""
    return profiles.billing_profile_approx(DerivedTables(spark, data_dir).typed_billing)


def billing_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the consumption table by month and customer category: row count, customer count and billed volume."""
    data = DerivedTables(spark, data_dir)
    return profiles.billing_breakdown(data.consumption, data.customers)


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reference data: labelled loggers, group sizes, areas per zone and shared areas."""
    data = DerivedTables(spark, data_dir)
    return profiles.reference_audit(data.measure_points, data.service_units)


def _create_run(spark: SparkSession, warehouse_dir: str | None) -> Run:
    return Run(Warehouse(spark, warehouse_dir), "quality")
