"""Tests that the number of rows per task stays bounded, regardless of how many readings a report covers."""

import re

import pytest
from pyspark.sql import functions as F

from mainsight.operators.core import ranges
from mainsight.operators.sensors import readings
from mainsight.sources.inputs import Inputs
from tests.building import make_point, make_reading
from tests.watching import get_physical_plan

# Spark's default `spark.shuffle.sort.bypassMergeThreshold`.
BYPASS_MERGE_THRESHOLD = 200


def partitions_of(df, partitioning: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            rf"Exchange {partitioning}.*, (\d+)\), REPARTITION", get_physical_plan(df)
        )
    ]


@pytest.fixture
def one_long_split(spark, inputs_of):
    """Return 45,000 readings, each appearing twice, in a single input split, along with their measure point."""
    geolocated_point = make_point(latitude=34, longitude=-6)
    inputs = Inputs(
        spark,
        inputs_of(
            sensor_readings=[make_reading("2026-03-01 00:00", 1)],
            measure_points=[geolocated_point],
        ),
    )
    reading_id = F.col("reading_id")
    exploded_df = inputs.sensor_readings.withColumn(
        "reading_id", F.explode(F.sequence(F.lit(0), F.lit(89_999)))
    )
    column_overrides = {
        "read_at": F.timestamp_add("MINUTE", reading_id % 45_000, "read_at"),
        "raw_value": reading_id % 97 - 3.0,
    }
    return (
        readings.normalise_extract(exploded_df.withColumns(column_overrides)),
        inputs.measure_points,
    )


def test_range_partitions_stay_small_when_input_splits_are_small(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 400)
    df = spark.range(0, 100_000, numPartitions=250)
    assert partitions_of(
        ranges.reduce_by_key_range(df, ["id"], lambda partition_df: partition_df),
        "rangepartitioning",
    ) == [250]
