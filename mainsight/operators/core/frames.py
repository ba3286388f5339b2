"""Small helpers for building and reshaping DataFrames."""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown. Use for expensive filter or join expressions.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse the same string
    several times. Filters on a generator's output are not pushed down, so these columns are computed once per row.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(columns_struct))
    )


def explode_structs(
    df: DataFrame, array_col: str, position_col: str, *context_cols: str
) -> DataFrame:
    """Explode `array_col` into one row per struct, with `context_cols`, a 1-based `position_col` and its fields."""
    exploded_df = df.select(
        *context_cols, F.posexplode(array_col).alias("_index", "_item")
    )
    return exploded_df.select(
        *context_cols, (F.col("_index") + 1).alias(position_col), "_item.*"
    )


def create_single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame of literals. A generator emits them so that joins on them remain equi-joins."""
    row = F.struct(*(F.lit(value).alias(name) for name, value in values.items()))
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(row)))
