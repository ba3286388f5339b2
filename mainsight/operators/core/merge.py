"""Key-based upserts, merges and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import first_match

CHANGE_TYPE = "change_type"
SOURCE_ROW = "source_row"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def merge_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    insert_only: Sequence[str] = (),
    newer_by: Sequence[str] = (),
    differs: str | None = None,
) -> DataFrame:
    """Upsert `batch` into `stored`. Both must have one row per key. No rows are deleted.

    New keys are inserted. For existing keys, batch values overwrite stored values, including with null. Columns in
    `insert_only` and columns missing from the batch are left unchanged. With `newer_by`, a batch row that sorts before
    the stored row by these columns is ignored, so batches may arrive out of order.

    The result has the columns of `stored` plus `change_type`: inserted, updated or kept. If given, `differs` names an
    extra boolean column that is true when the row is new or any of its values changed.
    """
    old_df = stored.withColumn("_present", F.lit(True)).alias("old")
    new_df = batch.withColumn("_present", F.lit(True)).alias("new")
    joined_df = old_df.join(
        new_df,
        [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in key],
        "full",
    )

    is_inserted = F.col("old._present").isNull()
    is_updated = F.col("new._present").isNotNull()
    if newer_by:
        old_version, new_version = (
            F.struct(*(f"{side}.{name}" for name in newer_by))
            for side in ("old", "new")
        )
        is_updated &= new_version >= old_version
    joined_df = joined_df.withColumn(
        CHANGE_TYPE, first_match([(is_inserted, INSERTED), (is_updated, UPDATED)], KEPT)
    )
    is_upserted = F.col(CHANGE_TYPE) != KEPT

    def merge_column(name: str) -> Column:
        if name not in batch.columns:
            return F.col(f"old.{name}")
        use_new_value = is_inserted if name in insert_only else is_upserted
        return F.when(use_new_value, F.col(f"new.{name}")).otherwise(
            F.col(f"old.{name}")
        )

    merged_cols = [merge_column(name).alias(name) for name in stored.columns]
    old_values = F.struct(*(f"old.{name}" for name in stored.columns))
    flag_cols = (
        [(is_inserted | (F.struct(*merged_cols) != old_values)).alias(differs)]
        if differs
        else []
    )
    return joined_df.select(*merged_cols, CHANGE_TYPE, *flag_cols)


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each key of two snapshots with its `change_type` and its non-key columns as the structs `old` and `new`.

    A struct is null if the key is missing from that snapshot. A row is updated if any of `compare_cols` (by default,
    all non-key columns) differs under null-safe comparison. Keys must be unique and non-null.
    """
    value_cols = [name for name in old_df.columns if name not in key]
    joined_df = old_df.select(*key, F.struct(*value_cols).alias("old")).join(
        new_df.select(*key, F.struct(*value_cols).alias("new")), list(key), "full"
    )
    before, after = (
        F.struct(*(f"{side}.{name}" for name in compare_cols or value_cols))
        for side in ("old", "new")
    )
    change_rules = [
        (F.col("old").isNull(), INSERTED),
        (F.col("new").isNull(), DELETED),
        (before != after, UPDATED),
    ]
    return joined_df.withColumn(CHANGE_TYPE, first_match(change_rules, KEPT))


def with_source_row(
    revised_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the matching source row to each row of a revised copy as the struct `source_row`, or null if unmatched."""
    source_rows_df = source_df.select(F.struct("*").alias(SOURCE_ROW))
    return revised_df.join(
        source_rows_df,
        [F.col(name).eqNullSafe(F.col(SOURCE_ROW)[name]) for name in key],
        "left",
    )


def merge_source_changes(
    revised_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Three-way merge a revised copy with its current source, using the snapshot from `with_source_row` as the base.

    Values changed in the source since the snapshot overwrite the revised values, including with null. New keys are
    inserted and no rows are deleted. If the copy had a key before the source did, non-null source values take precedence.
    """
    source_rows_df = source_df.select(F.struct("*").alias("_now"))
    joined_df = revised_df.join(
        source_rows_df,
        [F.col(name).eqNullSafe(F.col("_now")[name]) for name in key],
        "full",
    )

    def merge_column(name: str) -> Column:
        source_value = F.col("_now")[name]
        has_changed = F.col("_now").isNotNull() & ~source_value.eqNullSafe(
            F.col(SOURCE_ROW)[name]
        )
        return F.when(has_changed, source_value).otherwise(F.col(name)).alias(name)

    return joined_df.select(*map(merge_column, revised_df.drop(SOURCE_ROW).columns))


def update_rows(
    stored: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update `stored` with the non-key columns of `updates_df`, which has one row per key. No rows are inserted."""
    update_cols = [name for name in updates_df.columns if name not in key]
    joined_df = stored.join(
        updates_df.select(*key, F.struct(*update_cols).alias("_new")), list(key), "left"
    )
    merged_values = F.coalesce("_new", F.struct(*update_cols))
    return joined_df.withColumns(
        {name: merged_values[name] for name in update_cols}
    ).select(*stored.columns)


def insert_missing(
    stored: DataFrame, candidates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append the rows of `candidates_df` whose key is not already in `stored`."""
    missing_df = candidates_df.join(stored.select(*key), list(key), "left_anti")
    return stored.unionByName(missing_df, allowMissingColumns=True)
