"""Tests that large inputs are deduplicated in bounded range partitions, with the same results as small inputs."""

import pytest
from pyspark.sql import functions as F

from mainsight.operators.core import ranges
from mainsight.operators.core.selection import keep_last
from mainsight.operators.sensors import readings
from mainsight.sources.inputs import Inputs
from tests.building import make_point, make_reading
from tests.comparing import collect_rows
from tests.watching import get_physical_plan


def test_range_partitions_stay_bounded_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 1000)
    df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.shiftright("id", 1)).alias("key")
    )
    reducer_inputs = []

    def deduplicate(input_df):
        reducer_inputs.append(input_df)
        return keep_last(input_df, ["key"], ["id"])

    assert collect_rows(
        ranges.reduce_by_key_range(df, ["key"], deduplicate)
    ) == collect_rows(keep_last(df, ["key"], ["id"]))
    partition_sizes = [
        size
        for _, size in reducer_inputs[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2000


@pytest.mark.parametrize(
    "table_rows", [readings.table_rows, readings.table_rows_of_runs]
)
def test_large_input_is_not_sorted_before_range_partitioning(
    spark, inputs_of, monkeypatch, table_rows
):
    duplicates = [
        make_reading(f"2026-01-0{n % 3 + 1} 0{n % 4}:00", None if n % 7 == 0 else n)
        for n in range(40)
    ]
    inputs = Inputs(
        spark,
        inputs_of(
            sensor_readings=[*duplicates, make_reading(None, 1)],
            measure_points=[make_point()],
        ),
    )
    input_dfs = (
        readings.normalise_extract(inputs.sensor_readings),
        inputs.measure_points,
    )
    small_df = table_rows(*input_dfs)
    monkeypatch.setattr(ranges, "BULKY_BYTES", 0)
    large_df = table_rows(*input_dfs)
    _, shuffle, upstream_plan = get_physical_plan(large_df).partition(
        "Exchange rangepartitioning"
    )
    assert shuffle and "Sort" not in upstream_plan
    assert large_df.dtypes == small_df.dtypes and collect_rows(
        large_df
    ) == collect_rows(small_df)


def test_large_input_is_sampled_without_validation(spark, inputs_of, monkeypatch):
    rejects = [make_reading("2026-01-01 01:00", None) for _ in range(150)]
    raw_readings = [
        make_reading("2026-01-01 01:00", 1),
        make_reading("2026-01-01 02:00", 2),
        make_reading(None, 3),
        *rejects,
    ]
    inputs = Inputs(
        spark, inputs_of(sensor_readings=raw_readings, measure_points=[make_point()])
    )
    monkeypatch.setattr(ranges, "BULKY_BYTES", 0)
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 400)
    plans = []
    original_sample = type(inputs.sensor_readings).sample

    def sample_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(inputs.sensor_readings), "sample", sample_spy)
    result_df = readings.table_rows(
        readings.normalise_extract(inputs.sensor_readings), inputs.measure_points
    )
    assert sorted(row.raw_value for row in result_df.collect()) == [1, 2]
    assert len(plans) == 1 and "Join" not in plans[0] and "raw_value" not in plans[0]
