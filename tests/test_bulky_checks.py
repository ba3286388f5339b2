"""Tests that the duplicate-key check on a large table compares only keys with colliding hashes."""

from pyspark.sql import functions as F

from mainsight.operators.core import ranges
from mainsight.plans import checks
from tests.building import collect_sorted
from tests.watching import spy_on_results


def test_only_rows_with_colliding_hashes_are_grouped_by_key(
    spark, warehouse, monkeypatch
):
    unique_df = spark.range(100).select(
        F.col("id").cast("string").alias("point_code"), F.lit("a").alias("channel")
    )
    # The last two rows have different keys but the same hash, because the hash function skips nulls.
    colliding_df = spark.createDataFrame(
        [("7", "a"), ("7", "a"), ("x", None), (None, "x")], unique_df.columns
    )
    warehouse.table("channel_labels").replace(unique_df.union(colliding_df))
    monkeypatch.setattr(ranges, "BULKY_BYTES", 0)
    splits = spy_on_results(monkeypatch, checks, "_by_shared_hash")
    result_df = checks.check_partitions(
        warehouse, {"channel_labels": {"all": "true", "blank": "channel IS NULL"}}
    )
    assert collect_sorted(result_df, "feed", "row_count", "repeated_keys") == [
        ("all", 104, 1),
        ("blank", 1, 0),
    ]
    assert [shared_hash_df.count() for shared_hash_df, _ in splits] == [5]
