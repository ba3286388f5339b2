"""Tests for the sensor reports, against hand-calculated results."""

from datetime import date

import pytest
from mainsight.queries import sensor_reports, sql
from tests.building import at, collect_sorted, make_point, make_reading
from tests.comparing import assert_same_rows, connect_duckdb


def test_daily_min_flow_requires_ten_readings_and_breaks_ties_by_earliest_time(
    spark, inputs_of
):
    flows = [5, 1, 1, 4, 5, 6, 7, 8, 9, 9, -3]
    readings = [
        make_reading(f"2026-01-01 {hour:02d}:00", flow)
        for hour, flow in enumerate(flows)
    ]
    readings += [
        make_reading(f"2026-01-02 {min(hour, 8):02d}:00", 1) for hour in range(12)
    ]
    readings += [make_reading(f"2026-01-03 {hour:02d}:00", 0) for hour in range(10)]
    daily_df = sensor_reports.daily_min_flow(
        spark, inputs_of(sensor_readings=readings, measure_points=[make_point()])
    )
    assert collect_sorted(
        daily_df, "min_at", "readings", "min_flow", "mean_flow", "min_pct"
    ) == [
        (at("2026-01-01 01:00"), 10, 1.0, 5.5, pytest.approx(18.1818, abs=1e-4)),
        (at("2026-01-03 00:00"), 10, 0.0, 0.0, None),
    ]


def test_pseudo_efficiency_weights_days_by_total_flow_reading_count(spark, inputs_of):
    flows = {"01 01:00": 2, "01 02:00": 4, "01 03:00": 0, "02 01:00": 10, "03 01:00": 0}
    readings = [make_reading(f"2026-01-{ts}", flow) for ts, flow in flows.items()]
    input_dir = inputs_of(
        sensor_readings=readings,
        measure_points=[make_point(is_reservoir=True, is_active=None)],
    )
    monthly_rows = collect_sorted(
        sensor_reports.pseudo_efficiency(spark, input_dir),
        "mean_min_flow",
        "mean_flow",
        "pseudo_efficiency",
    )
    assert monthly_rows == [(4.0, 4.75, pytest.approx(15.789, abs=1e-3))]


def test_volumes_are_null_across_gaps_and_preserve_counter_resets(spark, inputs_of):
    counters = {
        "01 08:00": 100,
        "02 08:14": 131,
        "02 08:05": 130,
        "03 08:15": 150,
        "04 08:00": 200,
        "05 08:00": 5,
    }
    readings = [
        make_reading(f"2026-01-{ts}", value, "INDEX") for ts, value in counters.items()
    ]
    input_dir = inputs_of(sensor_readings=readings, measure_points=[make_point()])
    volumes = collect_sorted(
        sensor_reports.daily_volume(spark, input_dir), "reading_day", "day_volume"
    )
    assert [(day.day, volume) for day, volume in volumes] == [
        (1, 30),
        (2, None),
        (4, -195),
        (5, None),
    ]
    periods_df = sensor_reports.period_balance(
        spark, input_dir, custom_periods=[(date(2026, 1, 2), date(2026, 1, 3))]
    )
    assert collect_sorted(
        periods_df, "period_type", "period_start", "days", "period_volume", "is_valid"
    ) == [
        ("CUSTOM", date(2026, 1, 2), 2, 20, True),
        ("MOIS", date(2026, 1, 1), 31, -95, False),
        ("SEMAINE", date(2025, 12, 29), 7, 100, True),
        ("SEMAINE", date(2026, 1, 5), 7, 0, True),
    ]


def test_previous_flow_spans_long_gaps_and_skips_superseded_readings(spark, inputs_of):
    flows = [
        ("2000-01-01", 1),
        ("2026-01-01", 9),
        ("2026-01-01", 2),
        ("2026-02-01", 1e9),
        ("2026-03-01", 3),
    ]
    input_dir = inputs_of(
        sensor_readings=[make_reading(*flow) for flow in flows],
        measure_points=[make_point()],
    )
    pairs = collect_sorted(
        sensor_reports.reading_series(spark, input_dir),
        "measure_value",
        "previous_flow",
    )
    assert_same_rows(pairs, [(1.0, None), (2.0, 1.0), (3.0, 2.0)])


def test_point_status_is_based_on_latest_activity(spark, inputs_of):
    last_seen = {
        "A": "2026-03-31 22:01",
        "B": "2026-03-31 22:00",
        "C": "2026-03-31 00:00",
        "D": "2026-03-25 00:00",
    }
    readings = [make_reading(ts, 7, point_code=code) for code, ts in last_seen.items()]
    readings.append(make_reading("2026-03-31 23:59", 7, "VOLUME", point_code="E"))
    points = [
        make_point(code, latitude=90, longitude=-180, point_group="Nord")
        for code in "ABCDEF"
    ]
    points += [make_point("G", latitude=91, longitude=0), make_point("H")]
    status_df = sensor_reports.point_status_refresh(
        spark, inputs_of(sensor_readings=readings, measure_points=points)
    )
    assert collect_sorted(status_df, "point_code", "status", "readings") == [
        ("A", "ACTIF", 1),
        ("B", "RECENT", 1),
        ("C", "ANCIEN", 1),
        ("D", "INACTIF", 1),
        ("E", "INACTIF", 1),
        ("F", "INACTIF", None),
    ]
    assert (
        collect_sorted(status_df, "tooltip")[0] == "Point A\nGroupe : Nord\nDébit : 7.0"
    )
