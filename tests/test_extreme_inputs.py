"""Test queries on heavily skewed and empty input tables."""

from datetime import datetime, timedelta

import pytest

from mainsight.queries import entries, quality, reference_data, sql
from mainsight.queries.warehouse import warehouse_full_run
from tests.building import (
    make_batch,
    make_line,
    collect_sorted,
    make_point,
    make_reading,
    make_unit,
    write_inputs,
)
from tests.comparing import assert_matches_sql, connect_duckdb

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> str:
    """Write skewed inputs: readings on one channel (a third duplicate one key), batches in one province, lines in one batch."""
    timestamps = [
        datetime(2026, 1, 1) + timedelta(minutes=10 * step) for step in range(ROW_COUNT)
    ]
    readings = [
        make_reading(timestamp.isoformat(), step % 997)
        for step, timestamp in enumerate(timestamps)
    ]
    tables = {
        "measure_points": [make_point()],
        "sensor_readings": readings
        + [
            make_reading("2026-01-05 08:00", step % 7) for step in range(ROW_COUNT // 2)
        ],
        "service_units": [make_unit(1, "centre", "C1", province_code="DP1")],
        "entry_batches": [
            make_batch(batch_id, created_at=timestamps[batch_id % 3])
            for batch_id in range(ROW_COUNT)
        ],
        "entry_lines": [
            make_line(line_id, 1, "rejete_dp", decisions=[{"verdict": "rejete"}])
            for line_id in range(ROW_COUNT)
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("inputs"), tables)


@pytest.mark.parametrize(
    "query", [quality.value_profile, quality.reading_collisions, quality.duplicate_keys]
)
def test_quality_queries_match_sql_on_skewed_data(
    spark, lopsided, without_broadcast, many_partitions, query
):
    assert (
        assert_matches_sql(
            query(spark, lopsided),
            connect_duckdb(lopsided),
            sql.statement(query.__name__),
        )
        > 0
    )


def test_full_run_reports_zero_counts_for_empty_feeds(spark, inputs_of):
    assert (
        collect_sorted(
            warehouse_full_run(spark, inputs_of()), "row_count", "repeated_keys"
        )
        == [(0, 0)] * 10
    )


def test_all_constraints_are_reported_for_empty_inputs(spark, inputs_of):
    assert (
        collect_sorted(
            quality.constraint_violations(spark, inputs_of()),
            "checked_rows",
            "violations",
        )
        == [(0, 0)] * 10
    )


def test_totals_are_reported_for_empty_inputs(spark, inputs_of):
    assert collect_sorted(
        quality.billing_profile_approx(spark, inputs_of()), "file_name", "contracts"
    ) == [("ALL", 0)]
    assert collect_sorted(
        quality.reading_coverage(spark, inputs_of()), "kind", "readings"
    ) == [("ALL", 0)]


def test_empty_reference_data_still_loads_calendar_and_unknown_members(
    spark, inputs_of
):
    row_counts = collect_sorted(
        reference_data.reference_data_load(spark, inputs_of()),
        "table_name",
        "row_count",
    )
    assert [row for row in row_counts if row[1]] == [
        ("calendar", 4018),
        ("sectors", 1),
        ("zones", 1),
    ]
