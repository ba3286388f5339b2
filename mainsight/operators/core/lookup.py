"""Skew-safe joins from a large table to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.session import (
    estimate_size_bytes,
    fits_broadcast,
    materialize_as_table,
    estimate_source_bytes,
)

MIN_SALT_BUCKETS = 8


def lookup(
    rows: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str
) -> DataFrame:
    """Join `rows` to the much smaller lookup table `members`; `how` is inner, left, left_semi or left_anti.

    `members` is broadcast only if it is within the session's broadcast threshold. Otherwise the join key is salted
    with a hash of `spread_by`, a column that varies among rows with the same key. This splits hot keys, and because
    the result is not partitioned by the unsalted key, adaptive query execution can split them further and a downstream
    aggregation cannot inherit a skewed partition. `members` is replicated once per salt bucket, so the bucket count is
    chosen to keep the replicas smaller than `rows`, up to one bucket per shuffle partition.
    """
    join_keys = _as_column_list(on)
    if fits_broadcast(members):
        return rows.join(F.broadcast(members), join_keys, how)
    num_buckets = max(
        min(
            estimate_source_bytes(rows) // max(estimate_size_bytes(members), 1),
            _get_shuffle_partitions(rows),
        ),
        MIN_SALT_BUCKETS,
    )
    replicated_df = members.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return (
        _add_salt(rows, spread_by, num_buckets)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_few(
    rows: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str
) -> DataFrame:
    """Join like `lookup` when `rows` references few keys of a very large table, e.g. queued commands to all batches.

    If even the referenced rows of `members` are too large to broadcast, each is replicated only for the salt values
    that occur with its key. Hot keys are still split, and there are never more replicas than joined rows.
    """
    join_keys = _as_column_list(on)
    if not fits_broadcast(members):
        members = materialize_as_table(
            members.join(rows.select(join_keys).distinct(), join_keys, "left_semi")
        )
    if fits_broadcast(members):
        return rows.join(F.broadcast(members), join_keys, how)
    salted_df = _add_salt(
        rows, spread_by, max(_get_shuffle_partitions(rows), MIN_SALT_BUCKETS)
    )
    replicated_df = members.join(
        salted_df.select(*join_keys, "_salt").distinct(), join_keys
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def flag_known_keys(
    rows: DataFrame, members: DataFrame, on: str, flag_col: str, *, spread_by: str
) -> DataFrame:
    """Add `flag_col`, which is true if the row's `on` value exists in `members`. `on` must be unique in `members`.

    Unmatched keys are usually few, however large the lookup table is. If it is too large to broadcast, the unmatched
    keys are found first with a single-column anti join and looked up instead, which avoids shuffling the full rows.
    """
    keys_df = members.select(on)
    if fits_broadcast(keys_df):
        is_known = F.col(flag_col).isNotNull()
    else:
        keys_df = materialize_as_table(
            rows.select(on).distinct().join(keys_df, on, "left_anti").hint("rebalance")
        )
        is_known = F.col(flag_col).isNull() & F.col(on).isNotNull()
    return lookup(
        rows, keys_df.withColumn(flag_col, F.lit(True)), on, spread_by=spread_by
    ).withColumn(flag_col, is_known)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(rows: DataFrame, spread_by: str, num_buckets: int) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_buckets)))


def _as_column_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
