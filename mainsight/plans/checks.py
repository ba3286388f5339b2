"""Incremental checks of the stored tables, whose cost scales with what changed since the last check.

A row's key determines its partition (a subfolder of the table), so duplicates of a key are always co-located and each
partition can be checked independently. Results are cached with the table version that holds the partition. A partition
is rescanned only when that version changes; until then its cached results are reported.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators.core.frames import create_single_row_df, union_all
from mainsight.operators.core.ranges import is_large_input
from mainsight.session import materialize_as_table
from mainsight.storage.tables import Table
from mainsight.storage.warehouse import Warehouse

# Table name -> feed name -> SQL predicate that selects the feed's rows.
FeedFiltersByTable = Mapping[str, Mapping[str, str]]
# Takes a table and a possibly empty list of its subfolders, and returns at least one row per `subfolder`.
SummaryFunction = Callable[[Table, Sequence[str]], DataFrame]

# Results that grow with the fact tables are partitioned the same way, with values such as `readings_2026-03-31`.
SOURCE_PARTITION = "source_partition"

_PARTITION_LIST_SCHEMA = pa.schema(
    {"table_name": pa.string(), "subfolder": pa.string(), "held_by": pa.int64()}
)
_COUNT_COLUMNS = ("row_count", "repeated_keys")
_HASHES_PER_TASK = 1_000_000


def check_partitions(
    warehouse: Warehouse, feed_filters: FeedFiltersByTable, from_scratch: bool = False
) -> DataFrame:
    """Return `row_count` and `repeated_keys` (the number of duplicate keys) per table, `subfolder` and feed.

    Set `from_scratch` to ignore cached results, for example after files were modified outside the library.
    """
    summaries = {
        name: partial(_count_rows_and_duplicates, feeds=feeds)
        for name, feeds in feed_filters.items()
    }
    return summarise_partitions_incrementally(
        warehouse, "piece_checks", summaries, from_scratch
    )


def summarise_partitions_incrementally(
    warehouse: Warehouse,
    cache_table: str,
    summaries: Mapping[str, SummaryFunction],
    from_scratch: bool = False,
) -> DataFrame:
    """Return every partition's summary with its `table_name`, computing only those not current in `cache_table`."""
    results = warehouse.table(cache_table)
    current = {
        (name, *entry)
        for name in summaries
        for entry in warehouse.table(name).contents().subfolders.items()
    }
    cached = set()
    if results.exists():
        previous_results = results.read().filter(F.col("table_name").isin(*summaries))
        cached = set(
            map(
                tuple,
                previous_results.select(_PARTITION_LIST_SCHEMA.names)
                .distinct()
                .collect(),
            )
        )
    up_to_date = set() if from_scratch else cached & current

    if up_to_date != cached | current or not results.exists():
        to_compute = _build_partition_list(results, current - up_to_date)
        new_results = union_all(
            summarise(
                warehouse.table(name),
                [folder for table, folder, _ in current - up_to_date if table == name],
            )
            .withColumn("table_name", F.lit(name))
            .join(to_compute, ["table_name", "subfolder"])
            for name, summarise in summaries.items()
        )
        to_replace = _build_partition_list(
            results, (cached | current) - up_to_date
        ).drop("held_by")
        results.replace_groups(
            to_replace,
            new_results if results.partition_by else new_results.repartition(1),
        )
    return results.read().filter(F.col("table_name").isin(*summaries)).drop("held_by")


def aggregate_checks_by_feed(
    pieces: DataFrame, feed_filters: FeedFiltersByTable
) -> DataFrame:
    """Sum the output of `check_partitions` per feed and table, with zeros where nothing is stored."""
    zeros = dict.fromkeys(_COUNT_COLUMNS, 0)
    defaults = (
        create_single_row_df(pieces.sparkSession, feed=f, table_name=name, **zeros)
        for name in feed_filters
        for f in feed_filters[name]
    )
    return (
        union_all([pieces, *defaults])
        .groupBy("feed", "table_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def _build_partition_list(results: Table, pieces: set[tuple]) -> DataFrame:
    rows = [
        dict(zip(_PARTITION_LIST_SCHEMA.names, entry, strict=True)) for entry in pieces
    ]
    partitions = results.spark.createDataFrame(
        pa.Table.from_pylist(rows, _PARTITION_LIST_SCHEMA)
    )
    partition_name = F.concat_ws(
        "_", "table_name", F.regexp_extract("subfolder", "=([^/]*)", 1)
    )
    return (
        partitions.withColumn(SOURCE_PARTITION, partition_name)
        if results.partition_by
        else partitions
    )


def _count_rows_and_duplicates(
    table: Table, subfolders: Sequence[str], feeds: Mapping[str, str]
) -> DataFrame:
    if not subfolders:
        zeros = dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("bigint"))
        return create_single_row_df(table.spark, subfolder="", feed="", **zeros).limit(
            0
        )
    rows = table.read(subfolders)
    subfolder = table.subfolder().alias("subfolder")
    feed_counts = [F.count_if(F.expr(feeds[feed])).alias(feed) for feed in feeds]
    unique_counts = []
    if is_large_input(rows):
        rows, unique_rows = _by_shared_hash(rows, table.key)
        unique_counts = [
            unique_rows.groupBy(subfolder).agg(F.lit(1).alias("copies"), *feed_counts)
        ]
    counts = union_all(
        [
            rows.groupBy(subfolder, *table.key).agg(
                F.count("*").alias("copies"), *feed_counts
            ),
            *unique_counts,
        ]
    )
    per_feed = (
        F.struct(
            F.lit(feed).alias("feed"),
            F.sum(feed).alias("row_count"),
            F.count_if((F.col(feed) > 0) & (F.col("copies") > 1)).alias(
                "repeated_keys"
            ),
        )
        for feed in feeds
    )
    return (
        counts.groupBy("subfolder")
        .agg(F.array(*per_feed).alias("found"))
        .select("subfolder", F.inline("found"))
    )


def _by_shared_hash(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into the few that share a key hash and the rest, which are unique. Only the hashes are shuffled."""
    key_hash = F.xxhash64(*key)
    num_tasks = max(
        rows.count() // _HASHES_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    hash_counts = (
        rows.select(key_hash.alias("_hash"))
        .repartition(num_tasks, "_hash")
        .groupBy("_hash")
        .count()
    )
    shared_hashes = materialize_as_table(hash_counts.filter("count > 1").drop("count"))
    hash_matches = key_hash == F.col("_hash")
    return rows.join(shared_hashes, hash_matches, "left_semi"), rows.join(
        shared_hashes, hash_matches, "left_anti"
    )
