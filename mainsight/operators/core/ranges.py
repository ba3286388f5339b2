"""Reduce very large inputs to one row per key, using range partitioning to minimise the rows held per task.

Spark normally runs a map-side reduction in each scan task, which sorts the task's entire input split. This saves
nothing when few rows share a key, and a split of highly compressed files expands to gigabytes of rows. Here the rows
are range-partitioned by key first, and only each range is sorted. Adjacent keys also compress well, and the result can
be written without repartitioning.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.session import estimate_source_bytes, get_bypass_merge_threshold

ROWS_PER_RANGE = 400_000
BULKY_BYTES = 8 << 20
SOURCE_BYTES_PER_TASK = 16 << 20

_SAMPLES_PER_RANGE = 400


def is_large_input(rows: DataFrame) -> bool:
    """Return whether the source of `rows` is large enough to justify the sampling scans of `reduce_by_key_range`."""
    return estimate_source_bytes(rows) > BULKY_BYTES


def reduce_by_key_range(
    rows: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    superset: DataFrame | None = None,
) -> DataFrame:
    """Apply `reduce_fn`, a window or aggregation by `key`, over range partitions of about `ROWS_PER_RANGE` rows.

    A sample determines the number of ranges and detects hot keys, meaning those that would fill a quarter of a range.
    Hot keys are reduced separately, before the shuffle. Sampling affects only partitioning, never the result. If given,
    `superset` is sampled instead: a cheaper DataFrame that includes `rows`, such as the input before validation.

    Fewer, larger ranges are used if the partition count would make each scan task buffer an even larger input split.
    """
    key_hash = F.xxhash64(*key)
    row_count = F.col("count")
    population_df = rows if superset is None else superset
    sample_df = population_df.select(*key).sample(
        min(_SAMPLES_PER_RANGE / ROWS_PER_RANGE, 1.0), seed=0
    )
    hashed_df = sample_df.select(
        key_hash.alias("hash"), F.spark_partition_id().alias("split")
    )
    counts_df = hashed_df.groupingSets([["hash"], ["split"]], "hash", "split").count()
    split_size = F.when(F.col("split").isNotNull(), row_count)
    hot_hashes_expr = F.collect_list(
        F.when(row_count > _SAMPLES_PER_RANGE // 4, F.col("hash"))
    )
    sample_size, max_split_size, hot_hashes = counts_df.select(
        F.sum(split_size), F.max(split_size), hot_hashes_expr
    ).first()
    num_ranges = _estimate_range_count(
        rows.sparkSession, sample_size or 0, max_split_size or 0
    )
    if not hot_hashes:
        return reduce_fn(rows.repartitionByRange(num_ranges, *key))
    is_hot_key = key_hash.isin(hot_hashes)
    return reduce_fn(
        rows.filter(~is_hot_key).repartitionByRange(num_ranges, *key)
    ).unionByName(reduce_fn(rows.filter(is_hot_key)))


def repartition_by_source_size(
    summary_df: DataFrame, key: Sequence[str], source: DataFrame
) -> DataFrame:
    """Repartition `summary_df` by `key`, scaling the partition count with the size of its `source`.

    By default Spark sizes partitions by compressed bytes, which underestimates the wide, sparse rows of a summary.
    """
    spark = summary_df.sparkSession
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        get_bypass_merge_threshold(spark),
    )
    num_partitions = min(
        estimate_source_bytes(source) // SOURCE_BYTES_PER_TASK, max_partitions
    )
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return summary_df.repartition(*key)
    return summary_df.repartition(num_partitions, *key)


def _estimate_range_count(spark: SparkSession, sampled: int, fullest_split: int) -> int:
    """Estimate the number of range partitions from the sample.

    Above the bypass merge threshold a task buffers its entire split, which pays off only if ranges would be larger.
    """
    num_cores = spark.sparkContext.defaultParallelism
    bypass_threshold = get_bypass_merge_threshold(spark)
    target_count = max(ceil(sampled / _SAMPLES_PER_RANGE), num_cores)
    return (
        min(target_count, bypass_threshold)
        if num_cores <= bypass_threshold and sampled < bypass_threshold * fullest_split
        else target_count
    )
