"""Reports on leaks, volumes, pressures and point status, built from the valid, deduplicated readings."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mainsight.operators import billing, lists
from mainsight.operators.core.intervals import END, START
from mainsight.operators.models import flow_profiles, volume_forecast
from mainsight.operators.reference_data import network, points
from mainsight.operators.sensors import (
    counters,
    faults,
    flow,
    leaks,
    readings,
    series,
    status,
)
from mainsight.plans import sensor_loads
from mainsight.queries.defaults import AS_OF, CUSTOM_PERIODS, FORECAST_FROM
from mainsight.queries.derived import DerivedTables
from mainsight.session import materialize_as_table
from mainsight.storage.warehouse import Warehouse


def daily_min_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's daily minimum flow with its mean flow, as a leak indicator."""
    tables = DerivedTables(spark, data_dir)
    return flow.daily_min_flow(tables.readings, tables.measure_points)


def min_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each channel's daily minimum flow to detect growing leaks."""
    return flow.min_flow_trend(daily_min_flow(spark, data_dir))


def night_flow(
    spark: SparkSession, data_dir: str, recent_days: int = 7, alarm_factor: float = 1.5
) -> DataFrame:
    """Flag bursts by comparing each channel's minimum flow from 02:00 to 04:00 with that of recent nights."""
    tables = DerivedTables(spark, data_dir)
    return flow.night_flow(
        tables.readings, tables.measure_points, recent_days, alarm_factor
    )


def burst_episodes(
    spark: SparkSession, data_dir: str, recent_days: int = 7, alarm_factor: float = 1.5
) -> DataFrame:
    """Group consecutive night-flow alarms of fixed and survey loggers into bursts, with lost volume and recovery."""
    tables = DerivedTables(spark, data_dir)
    night_flows = flow.judged_nights(
        tables.readings_with_surveys, tables.measure_points, recent_days, alarm_factor
    )
    return leaks.burst_episodes(materialize_as_table(night_flows), alarm_factor)


def sector_leak_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors within each month by night flow per kilometre of pipe, to prioritise leak searches."""
    tables = DerivedTables(spark, data_dir)
    cells = tables.workbook_cells
    units = tables.service_units
    points_with_sector = network.with_sector_code(
        points.deduplicate_point_records(points.parse_logger_records(cells)), units
    )
    sectors = network.update_lengths(
        lists.sectors(units),
        network.parse_sector_length_records(cells, units),
        "sector_code",
    )
    night_flows = flow.judged_nights(tables.readings, tables.measure_points)
    return leaks.sector_leak_ranking(
        night_flows, points_with_sector.select("point_code", "sector_code"), sectors
    )


def flow_counter_agreement(
    spark: SparkSession, data_dir: str, min_hours: float = 20, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile each point's daily flow integral with its counter volume to detect meter drift and wrong units."""
    tables = DerivedTables(spark, data_dir)
    return faults.flow_counter_agreement(
        tables.readings, tables.measure_points, min_hours, tolerance
    )


def flatline_periods(
    spark: SparkSession, data_dir: str, min_hours: float = 6, max_gap_hours: float = 2
) -> DataFrame:
    """Find periods of constant flow or pressure (stuck sensors, closed valves), which distort the leak indicators."""
    tables = DerivedTables(spark, data_dir)
    thresholds = timedelta(hours=min_hours), timedelta(hours=max_gap_hours)
    return faults.flatline_periods(tables.readings, tables.measure_points, *thresholds)


def pseudo_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly network efficiency downstream of each reservoir from its minimum and mean outflow."""
    tables = DerivedTables(spark, data_dir)
    return flow.pseudo_efficiency(tables.readings, tables.measure_points)


def flow_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flow channels into at most four groups by their daily flow profile."""
    return flow_profiles.cluster_flow_profiles(DerivedTables(spark, data_dir).readings)


def counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter readings of active points, with each point's name and group."""
    tables = DerivedTables(spark, data_dir)
    return counters.counter_readings(tables.readings, tables.measure_points)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's daily volume as the difference between consecutive morning readings."""
    tables = DerivedTables(spark, data_dir)
    return counters.daily_volume(tables.readings, tables.measure_points)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast each counter's daily volume for two weeks, including the actual volume where available."""
    return volume_forecast.forecast_daily_volume(
        daily_volume(spark, data_dir), first_day
    )


def monthly_counter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly volume of reservoirs and large consumers from each month's first counter reading."""
    tables = DerivedTables(spark, data_dir)
    return counters.monthly_counter_volume(tables.readings, tables.measure_points)


def period_balance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    custom_periods: Sequence[tuple[date, date]] = CUSTOM_PERIODS,
) -> DataFrame:
    """Store and return the volume through each point per month, week and custom period, with meter resets flagged."""
    table = Warehouse(spark, warehouse_dir).table("period_balance")
    periods = pa.table(
        pa.array(custom_periods, pa.struct({START: pa.date32(), END: pa.date32()}))
    )
    table.replace(
        counters.period_balance(
            DerivedTables(spark, data_dir).readings, spark.createDataFrame(periods)
        )
    )
    return table.read()


def billing_period_balance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Store and return each reservoir's volume per period. `periods` defaults to the meter-reading periods."""
    tables = DerivedTables(spark, data_dir)
    output_table = Warehouse(spark, warehouse_dir).table("billing_period_balance")
    periods = (
        billing.get_reading_periods(tables.typed_billing)
        if periods is None
        else periods
    )
    reservoir_readings = readings.filter_by_points(
        tables.readings, tables.measure_points.filter("is_reservoir")
    )
    output_table.replace(counters.period_volumes(reservoir_readings, periods))
    return output_table.read()


def daily_sensor_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the daily statistics, counter volume, completeness and quality per point and kind."""
    table = Warehouse(spark, warehouse_dir).table("daily_sensor_summary")
    table.replace(series.daily_sensor_summary(DerivedTables(spark, data_dir).readings))
    return table.read()


def reading_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings of active points for charting, with a single value column and the previous flow."""
    tables = DerivedTables(spark, data_dir)
    return series.reading_series(tables.readings, tables.measure_points)


def regulator_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream and downstream pressure readings of each regulator, per channel."""
    tables = DerivedTables(spark, data_dir)
    return series.regulator_readings(tables.readings, tables.measure_points)


def regulator_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regulator's upstream pressure, downstream pressure and pressure drop as separate columns."""
    tables = DerivedTables(spark, data_dir)
    return series.regulator_pressures(tables.readings, tables.measure_points)


def regulator_side_alignment(
    spark: SparkSession, data_dir: str, tolerance_minutes: float = 30
) -> DataFrame:
    """Compute the pressure drop at regulators whose sides log at different times, matching on nearest timestamp."""
    tables = DerivedTables(spark, data_dir)
    return series.regulator_side_alignment(
        tables.readings, tables.measure_points, timedelta(minutes=tolerance_minutes)
    )


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the readings of each point group per timestamp, weighted by signed coefficients."""
    tables = DerivedTables(spark, data_dir)
    return series.group_totals(tables.readings, tables.measure_points)


def sample_readings(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 42
) -> DataFrame:
    """Return a small, reproducible random sample of readings for manual inspection."""
    tables = DerivedTables(spark, data_dir)
    return series.sample_readings(tables.readings, tables.measure_points, size, seed)


def point_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active measuring points with their type, map icon, channel labels and groups."""
    return status.point_catalog(DerivedTables(spark, data_dir).measure_points)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest flow, pressure, counter and volume readings for each point."""
    return status.latest_readings(DerivedTables(spark, data_dir).readings)


def trailing_week_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute flow, pressure and data quality statistics for each point over the last seven days."""
    return status.trailing_week_stats(DerivedTables(spark, data_dir).readings, as_of)


def point_status_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store and return the map data for measuring points: latest values, weekly statistics and activity status."""
    tables = DerivedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sensor_loads.refresh_point_status(
        warehouse, tables.readings, tables.measure_points, as_of
    )
    return warehouse.read("point_status")
