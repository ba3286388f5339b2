"""Exact quantiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.sequences import (
    assign_balanced_blocks,
    with_preceding_sum,
)
from mainsight.session import with_reliable_size_estimate


def compute_exact_quantiles(
    df: DataFrame, group: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per named quantile, interpolating linearly between adjacent values.

    Spark's `percentile` holds all distinct values of a group in one task's memory. This instead counts each distinct
    value, ranks the values across tasks, and keeps only those at the required ranks. The group columns and `value_col`
    must not be null.
    """
    value_counts_df = assign_balanced_blocks(
        df.groupBy(*group, value_col).agg(F.count("*").alias("_copies")),
        "_range",
        [*group, value_col],
    )
    group_sizes_df = with_reliable_size_estimate(
        value_counts_df.groupBy(*group).agg(F.sum("_copies").alias("_size"))
    )
    ranked_df = with_preceding_sum(
        value_counts_df,
        "_first_rank",
        F.col("_copies"),
        group=group,
        order=[value_col],
        block=F.col("_range"),
    )

    def get_value_at_rank(rank: Column) -> Column:
        offset = rank - F.col("_first_rank")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("_copies")), F.col(value_col))
        )

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("_size") - 1) * probability
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (rank - F.floor(rank))
        )

    return (
        lookup(ranked_df, group_sizes_df, group, "inner", spread_by=value_col)
        .groupBy(*group, "_size")
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
        .drop("_size")
    )
