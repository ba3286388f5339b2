"""Test approximate profiles against exact statistics and evaluate the models on held-out data."""

import math
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from mainsight.operators.models import meter_risk, volume_forecast
from mainsight.queries import billing, quality, sensor_reports, sql
from mainsight.queries.defaults import (
    FIRST_SCORED_MONTH,
    FORECAST_FROM,
    LAST_SCORED_MONTH,
)
from mainsight.queries.derived import DerivedTables
from tests.building import make_export_row, collect_sorted, make_point, make_reading
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows


def over(input_dir: str, statement_name: str, query: str) -> list[tuple]:
    """Run `query` in DuckDB with the named SQL statement available as CTE `t`, and return the rows."""
    return (
        connect_duckdb(input_dir)
        .sql(f"WITH t AS ({sql.statement(statement_name)}) {query}")
        .fetchall()
    )


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, medium_data):
    values_sql = "SELECT point_code, channel, list(raw_value ORDER BY raw_value) FROM sensor_readings"
    exact = (
        connect_duckdb(medium_data)
        .sql(f"{values_sql} WHERE NOT isnan(raw_value) GROUP BY ALL")
        .fetchall()
    )
    profiles = {
        row[:2]: row[2:]
        for row in collect_rows(quality.value_profile_approx(spark, medium_data))
    }
    assert len(profiles) == len(exact)
    for point_code, channel, values in exact:
        count, min_value, *quartiles, max_value = profiles[point_code, channel]
        assert (count, min_value, max_value) == (
            len(values),
            values[0],
            values[-1],
        ) and quartiles == sorted(quartiles)
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_approximate_counts_are_within_five_percent(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    counts_sql = """
        SELECT coalesce(file_name, 'ALL'), count(*),
            count(DISTINCT contract_no), count(DISTINCT meter_no), count(DISTINCT area_code)
        FROM t GROUP BY ROLLUP (file_name)"""
    exact = over(input_dir, "billing_values", counts_sql)
    estimates = {
        name: counts
        for name, *counts in collect_rows(
            quality.billing_profile_approx(spark, input_dir)
        )
    }
    assert len(estimates) == len(exact)
    for name, row_count, *distinct_counts in exact:
        assert estimates[name][0] == row_count and estimates[name][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, medium_data):
    hourly_medians_sql = """
        SELECT point_code, channel, list(flow ORDER BY hour)
        FROM (SELECT point_code, channel, hour(read_at) AS hour, median(flow) AS flow
              FROM t WHERE quality = 'GOOD' GROUP BY ALL)
        GROUP BY ALL HAVING count(flow) = 24 AND sum(flow) > 0"""
    medians = {
        (code, channel): values
        for code, channel, values in over(
            medium_data, "readings_load", hourly_medians_sql
        )
    }
    rows = collect_rows(sensor_reports.flow_profile_clusters(spark, medium_data))
    assert [row[:2] for row in rows] == sorted(medians) and len(rows) >= 20

    profiles = np.array(
        [np.array(medians[row[:2]]) / np.mean(medians[row[:2]]) for row in rows]
    )
    clusters, peak_hours, distances = map(np.array, list(zip(*rows, strict=True))[2:])
    centroids = {
        cluster_id: profiles[clusters == cluster_id].mean(axis=0)
        for cluster_id in set(clusters)
    }
    assert set(clusters) <= {0, 1, 2, 3} and list(peak_hours) == list(
        profiles.argmax(axis=1)
    )
    assert distances == pytest.approx(
        np.linalg.norm(
            profiles - [centroids[cluster_id] for cluster_id in clusters], axis=1
        )
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert np.mean(distances <= min_distances + 1e-9) >= 0.95
    assert np.sum(distances**2) <= np.sum((profiles - profiles.mean(axis=0)) ** 2) / 2


@pytest.mark.parametrize(("hours", "expected"), [(24, [(0, 5, 0.0)]), (23, [])])
def test_clustering_handles_zero_or_one_profile(spark, inputs_of, hours, expected):
    readings = [
        make_reading(f"2026-01-01 {hour:02d}:00", 2 if hour in (5, 9) else 1)
        for hour in range(hours)
    ]
    input_dir = inputs_of(sensor_readings=readings, measure_points=[make_point()])
    clusters_df = sensor_reports.flow_profile_clusters(spark, input_dir)
    assert (
        collect_sorted(clusters_df, "cluster_no", "peak_hour", "distance") == expected
    )


def test_forecast_ignores_spikes_resets_and_future_data(spark):
    def get_volume(day: date) -> float:
        outliers = {date(2026, 3, 2): 1e9, date(2026, 3, 3): -1e9}
        return (
            1e6
            if day >= FORECAST_FROM
            else outliers.get(day, 50.0 if day.weekday() >= 5 else 100.0)
        )

    days = [FORECAST_FROM + timedelta(days=offset) for offset in range(-40, 5)]
    rows = [("A", "1", day, get_volume(day)) for day in days] + [
        ("B", "1", day, 0.0) for day in days
    ]
    rows += [("too short", "1", day, 1.0) for day in days[13:]]
    volumes_df = spark.createDataFrame(
        rows, "point_code string, channel string, reading_day date, day_volume double"
    )
    forecast_df = volume_forecast.forecast_daily_volume(volumes_df, FORECAST_FROM)
    assert set(
        collect_rows(
            forecast_df.select(
                "point_code", F.weekday("reading_day") >= 5, "predicted_volume"
            )
        )
    ) == {
        ("A", False, 100),
        ("A", True, 50),
        ("B", False, 0),
        ("B", True, 0),
    }


def test_fault_risk_ranks_faulty_readings_above_normal_readings(spark, medium_data):
    rows = collect_rows(billing.meter_fault_risk(spark, medium_data))
    labels_sql = f"""
        SELECT contract_no, billing_month, arg_max(coalesce(end_code IN ('K', 'P', 'E'), false), row_id) FROM t
        WHERE contract_no IS NOT NULL AND billing_month IN ('{FIRST_SCORED_MONTH}', '{LAST_SCORED_MONTH}')
        GROUP BY ALL"""
    assert_same_rows(
        [(*row[:2], row[3]) for row in rows],
        over(medium_data, "billing_typed_rows", labels_sql),
    )
    faulty_scores, normal_scores = (
        np.array([risk for *_, risk, is_fault in rows if is_fault == label])
        for label in (True, False)
    )
    assert len(faulty_scores) >= 30 and all(0 <= row[2] <= 1 for row in rows)
    roc_auc = (
        np.mean(np.sign(np.subtract.outer(faulty_scores, normal_scores))) + 1
    ) / 2
    assert roc_auc >= 0.7


def test_features_have_no_target_leakage(spark, small_data):
    billing_df = DerivedTables(spark, small_data).typed_billing
    overrides = {"end_code": "K", "fitted_date": date(1999, 1, 1), "actual_volume": 0.0}
    is_target_month_or_later = F.col("billing_month") >= LAST_SCORED_MONTH
    altered_df = billing_df.withColumns(
        {
            column: F.when(is_target_month_or_later, value).otherwise(F.col(column))
            for column, value in overrides.items()
        }
    )
    before, after = (
        collect_rows(
            meter_risk.build_monthly_features(df)
            .filter(F.col("billing_month") <= LAST_SCORED_MONTH)
            .drop("is_fault")
        )
        for df in (billing_df, altered_df)
    )
    assert before == after


def test_risk_is_zero_when_training_data_has_no_faults(spark, inputs_of):
    rows = [
        make_export_row("c", "2026-01-05"),
        make_export_row("c", "2026-02-05", end_code="K"),
    ]
    assert collect_sorted(
        billing.meter_fault_risk(spark, inputs_of(billing_export=rows)),
        "risk",
        "is_fault",
    ) == [(0.0, True)]
