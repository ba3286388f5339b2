"""Tests for the query plan properties that keep reports fast on a large network."""

import re

import pytest
from mainsight.queries import (
    balance,
    billing,
    entries,
    figures,
    quality,
    sensor_feeds,
    sensor_reports,
)
from mainsight.queries.derived import DerivedTables
from mainsight.session import fits_broadcast
from tests.building import collect_sorted, make_point, make_reading

# HotSpot interprets, rather than compiles, any method with more bytecode than this.
MAX_COMPILED_METHOD_BYTES = 8000


def capture_explain(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        sensor_feeds.logger_file_readings,
        sensor_reports.reading_series,
        sensor_reports.group_totals,
        billing.zone_consumption,
        balance.efficiency_trend,
        figures.workbook_cell_checks,
        entries.province_activity,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, small_data, without_broadcast, capsys, query
):
    plan = capture_explain(query(spark, small_data), capsys)
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan)


def test_daily_min_flow_scans_only_flows_and_deduplicates_before_shuffle(
    spark, small_data, capsys
):
    plan = capture_explain(sensor_reports.daily_min_flow(spark, small_data), capsys)
    assert (
        re.search(r"PushedFilters: .*EqualTo\(kind,DEBIT\)", plan)
        and "file_name" not in plan
    )
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_points_above_broadcast_threshold_add_no_readings_shuffle(
    spark, inputs_of, without_broadcast, capsys
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    readings = [
        make_reading("2026-01-01", 1),
        make_reading("2026-01-01", 1, point_code="unknown"),
    ]
    data = DerivedTables(
        spark,
        inputs_of(
            sensor_readings=readings,
            measure_points=[make_point(f"{n:04d}") for n in range(9000)],
        ),
    )
    assert not fits_broadcast(data.measure_points.select("point_code"))
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                capture_explain(data.readings, capsys),
                re.MULTILINE,
            )
        )
        == 1
    )
    assert collect_sorted(data.readings, "point_code") == ["0001"]


def test_trailing_week_filter_is_pushed_down(spark, small_data, capsys):
    plan = capture_explain(
        sensor_reports.trailing_week_stats(spark, small_data), capsys
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(read_at,2026-03-25", plan)


def test_readings_are_never_shuffled_by_point_alone(
    spark, small_data, without_broadcast, capsys
):
    plan = capture_explain(sensor_reports.reading_series(spark, small_data), capsys)
    shuffle_keys = re.findall(
        r"Input .*read_at.*\nArguments: hashpartitioning\((.*)", plan
    )
    assert len(shuffle_keys) > 3 and all(
        re.search("read_at|_block|_salt", keys) for keys in shuffle_keys
    )


def test_typed_billing_codegen_stays_under_jit_method_limit(spark, small_data, capsys):
    typed_df = DerivedTables(spark, small_data).typed_billing
    # An adaptive plan has no generated code until it has been executed.
    typed_df.collect()
    code = capture_explain(typed_df, capsys, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.mark.parametrize("query", [billing.zone_consumption, billing.zone_meter_age])
def test_zone_report_scans_billing_export_once(spark, small_data, capsys, query):
    assert (
        len(
            re.findall(
                r"Location: .*billing_export",
                capture_explain(query(spark, small_data), capsys),
            )
        )
        == 1
    )


def test_logger_file_content_is_scanned_once(spark, small_data, capsys):
    assert (
        capture_explain(
            sensor_feeds.logger_file_readings(spark, small_data), capsys
        ).count("ReadSchema")
        == 1
    )


def test_monthly_efficiency_scans_each_feed_body_once_without_full_outer_join(
    spark, small_data, capsys
):
    plan = capture_explain(balance.monthly_efficiency(spark, small_data), capsys)
    scans = re.findall(r"PushedFilters: .*EqualTo\(feed,.*", plan)
    assert sorted("EqualTo(row_no,0)" in scan for scan in scans) == [
        False,
        False,
        True,
        True,
    ]
    assert "FullOuter" not in plan


def test_audit_year_filter_is_pushed_down(spark, small_data, capsys):
    plan = capture_explain(entries.audit_search(spark, small_data), capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(acted_at,2025-01-01.*LessThan\(acted_at,2026-01-01",
        plan,
    )


def test_low_cardinality_group_counts_are_broadcast_regardless_of_input_size(
    spark, medium_data, without_broadcast, capsys
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert "_salt" not in capture_explain(
        quality.value_profile(spark, medium_data), capsys
    )


def test_reading_series_scans_and_deduplicates_flows_once(spark, small_data):
    series_df = sensor_reports.reading_series(spark, small_data)
    series_df.toArrow()
    final_plan = (
        series_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        len(re.findall(r"FileScan parquet .*raw_value", final_plan)) == 2
        and "ReusedExchange" in final_plan
    )
