"""Test the sampling, join and expression helpers shared by the corpus operators."""

from itertools import accumulate

from pyspark.sql import functions as F

from mainsight.llm import distribution
from mainsight.llm.distribution import bounded_sample, filter_by_ids, skew_join
from mainsight.llm.expressions import prefix_scan, text_or_empty


def test_prefix_scan_computes_running_sums_for_any_array_length(spark):
    arrays = spark.range(0, 20).select(
        F.slice(F.sequence(F.lit(1), F.lit(20)), 1, F.col("id").cast("int")).alias("a")
    )
    for values, sums in arrays.select(
        "a", prefix_scan(F.col("a"), lambda acc, x: acc + x)
    ).collect():
        assert sums == list(accumulate(values))


def test_invalid_utf8_bytes_are_replaced(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    assert (
        spark.sql("SELECT cast(X'61FF' AS string) AS text")
        .select(text_or_empty())
        .first()[0]
        == "a\ufffd"
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(0, 5000, numPartitions=n), 50, "id", seed=3
        ).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(20), 50, "id", seed=3).count() == 20


def test_skew_join_spreads_hot_key_without_losing_rows(
    spark, without_broadcast, many_partitions
):
    skewed_df = spark.range(30_000).withColumn(
        "k", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("k"), (F.col("id") + 1).alias("value")
    )
    joined = (
        skew_join(skewed_df, lookup_df, "k", "left", spread_by="id")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert len(joined) == 30_000 and joined["value"].null_count == 5000
    assert max(joined["task"].value_counts().field("counts").to_pylist()) < 12_000


def test_filter_by_ids_skips_broadcast_above_id_limit(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_IDS", 3)
    filtered_df = filter_by_ids(
        spark.range(9).toDF("doc_id"), spark.range(5).toDF("doc_id"), "left_anti"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [5, 6, 7, 8]
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
