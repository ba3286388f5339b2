"""Row selection: optional filters, deduplication by key, and top-N."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def apply_optional_filters(df: DataFrame, *filters: tuple[Column, Any]) -> DataFrame:
    """Apply an equality filter for each `(column, value)` pair, skipping those whose value is `None`."""
    for column, value in filters:
        if value is not None:
            df = df.filter(column == value)
    return df


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first row (or `count` rows) per key in the given order.

    Spark applies the limit in each map task before the shuffle, so heavily duplicated keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= count)
        .drop("_position")
    )


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest values in the `order` columns. Nulls sort lowest."""
    return keep_first(df, key, [F.desc(name) for name in order])


def take_top_n(df: DataFrame, count: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top `count` rows with a 1-based `list_position`. Only these rows are moved to a single partition."""
    return (
        df.orderBy(*order)
        .limit(count)
        .withColumn("list_position", F.row_number().over(Window.orderBy(*order)))
    )
