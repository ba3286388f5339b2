"""Sampling and join helpers for large, skewed corpora where a single key may account for a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.session import fits_broadcast, materialize_as_table

# About 64 MB as a hash table, which is worth broadcasting to avoid shuffling all document text.
MAX_BROADCAST_IDS = 2_000_000

_HASH_RANGE = 2**53
_MIN_HOT_KEY_ROWS = 256


def bounded_sample(
    rows: DataFrame, size: int, key: str, seed: int, population: int | None = None
) -> DataFrame:
    """Sample at most `size` rows by a seeded hash of `key`, so the result does not depend on partitioning.

    Pass the total row count as `population` if it is already known or cheaper to compute elsewhere.
    """
    population = rows.count() if population is None else population
    key_hash = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_HASH_RANGE))
    fraction = min(1.0, 2 * size / max(population, 1))
    return (
        rows.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *rows.columns)
        .limit(size)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the documents whose `doc_id` is in `ids`, or exclude them if `how` is `left_anti`.

    Triggers a count of the IDs. Up to `MAX_BROADCAST_IDS` are broadcast; above that, the documents are shuffled.
    """
    ids = materialize_as_table(ids.select("doc_id").distinct())
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Column | str,
    size: str | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to `lookup_df`, which has one row per key and may be nearly as large.

    A key is hot if it alone would fill half of an average shuffle partition, so there are at most two hot keys per
    partition and the hot key list can be broadcast. Only hot keys are salted, in proportion to their row counts.
    `size` optionally names a column of `lookup_df` with each key's row count, which avoids counting `rows`.
    Both inputs are read more than once and should be materialized.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), on, how)
    key_counts = (
        lookup_df.select(on, F.col(size).alias("count"))
        if size
        else rows.groupBy(on).count()
    )
    total_rows = (
        (key_counts.select(F.sum("count")).first()[0] or 0) if size else rows.count()
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(total_rows // (2 * num_partitions), _MIN_HOT_KEY_ROWS)
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > rows_per_salt).select(
            on, F.ceil(F.col("count") / rows_per_salt).alias("_salt")
        )
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    salted_df = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")
