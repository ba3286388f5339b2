"""Running totals, row numbers and previous values within groups of any size.

A window over an entire group runs in a single task. To avoid that, each group is split into consecutive blocks and
each block is aggregated to one summary. The combined summary of all preceding blocks is then prepended to each block
as a carry row, so that per-block windows give the same result as a window over the entire group.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainsight.operators.core.frames import union_all
from mainsight.session import materialize

AggregateFunction = Callable[[str], Column]

_BLOCK_COLUMN = "_block"
_IS_CARRY_COLUMN = "_is_carry"
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


def with_previous_value(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    group: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add column `name` with the last non-null `value` before each row in its group.

    `block` must be non-decreasing in `order`, e.g. the date of a timestamp.
    """
    return _aggregate_preceding_rows(
        df.withColumns({name: value, _BLOCK_COLUMN: block}),
        group,
        [order],
        summaries=[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order))).alias(name)
        ],
        folds={name: lambda column: F.last(column, ignorenulls=True)},
    )


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    name: str,
    value: Column,
    *,
    on: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """As-of join `events_df`, adding column `name` with the `value` of the latest preceding event matching `on`."""
    combined_df = union_all(
        [
            df.withColumn("_is_row", F.lit(True)),
            events_df.select(*on, order, value.alias(name)),
        ]
    )
    return (
        with_previous_value(
            combined_df, name, F.col(name), group=on, order=order, block=block
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def with_preceding_aggregates(
    df: DataFrame,
    folds: Mapping[str, tuple[AggregateFunction, Column]],
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add a column per `name: (agg_fn, value)` with the value's `sum`, `min` or `max` over the group's preceding rows."""
    return _aggregate_preceding_rows(
        df.withColumns(
            {
                **{name: value for name, (_, value) in folds.items()},
                _BLOCK_COLUMN: block,
            }
        ),
        group,
        order,
        summaries=[agg_fn(name).alias(name) for name, (agg_fn, _) in folds.items()],
        folds={name: agg_fn for name, (agg_fn, _) in folds.items()},
    )


def assign_balanced_blocks(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add column `name` with a block ID, for rows without a natural one. `order` must start with the group columns.

    Block boundaries are sampled, so the result is materialized to ensure that retried tasks see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(name, F.spark_partition_id())
    )


def with_preceding_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add column `name` with the sum of the integer `amount` over the group's preceding rows. `order` must not have ties."""
    totals_df = with_preceding_aggregates(
        df,
        {name: (F.sum, amount.cast("bigint"))},
        group=group,
        order=order,
        block=block,
    )
    return totals_df.withColumn(name, F.coalesce(name, F.lit(0)))


def with_group_row_number(
    df: DataFrame,
    name: str,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None = None,
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group. Without `block`, balanced blocks are assigned."""
    if block is None:
        df = assign_balanced_blocks(df, _BLOCK_COLUMN, [*group, *order])
        block = F.col(_BLOCK_COLUMN)
    numbered_df = with_preceding_sum(
        df, name, F.lit(1), group=group, order=order, block=block
    )
    return numbered_df.withColumn(name, F.col(name) + 1)


def with_global_row_number(
    df: DataFrame, name: str, *, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Add column `name` with a consecutive row number across all rows.

    Each range partition is numbered independently and materialized. Only the partition sizes are collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _BLOCK_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = dict(partitioned_df.groupBy(_BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(block, 0)
            for block in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = F.lit(np.fromiter(offsets, dtype="int64"))[F.col(_BLOCK_COLUMN)]
    return partitioned_df.withColumn(
        name, partition_offset + F.col(name) % _IDS_PER_TASK
    ).drop(_BLOCK_COLUMN)


def assign_surrogate_keys(
    df: DataFrame, name: str, *, order: Sequence[str], taken: DataFrame | None
) -> DataFrame:
    """Assign consecutive keys in column `name`, starting after the maximum key in `taken` and never below 1."""
    max_key = (
        0
        if taken is None
        else taken.select(F.greatest(F.max(name), F.lit(0))).first()[0]
    )
    return with_global_row_number(df, name, order=order, start=max_key + 1)


def _aggregate_preceding_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    summaries: Sequence[Column],
    folds: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Replace each column named in `folds` with its aggregate over the group's preceding rows."""
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*group).orderBy(_BLOCK_COLUMN).rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(*group, _BLOCK_COLUMN)
        .orderBy(F.desc(_IS_CARRY_COLUMN), *order)
        .rowsBetween(*preceding_frame)
    )
    carry_df = (
        df.groupBy(*group, _BLOCK_COLUMN)
        .agg(*summaries, F.lit(True).alias(_IS_CARRY_COLUMN))
        .withColumns(
            {name: agg_fn(name).over(block_window) for name, agg_fn in folds.items()}
        )
    )
    return (
        df.withColumn(_IS_CARRY_COLUMN, F.lit(False))
        .unionByName(carry_df, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(row_window) for name, agg_fn in folds.items()}
        )
        .filter(~F.col(_IS_CARRY_COLUMN))
        .drop(_BLOCK_COLUMN, _IS_CARRY_COLUMN)
    )
