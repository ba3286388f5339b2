"""Generic table profiling: numeric distributions and column completeness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.numbers import has_value, percent
from mainsight.functions.text import trim_whitespace, placeholders_to_null
from mainsight.operators.core.frames import union_all
from mainsight.operators.core.quantiles import compute_exact_quantiles

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
# Placeholder strings that exports use for missing values (case-insensitive).
NULL_PLACEHOLDERS = ("nan", "none", "nat")

# The relative rank error of an approximate quartile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 500


def compute_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per group.

    The grouping columns must be non-null. Null and NaN values are excluded.
    """
    valid_rows = df.filter(has_value(value_col))
    summary_stats = valid_rows.groupBy(*group_cols).agg(
        *_count_min_max_aggregates(value_col),
        F.avg(value_col).alias("mean_value"),
        F.stddev_samp(value_col).alias("std_dev")
    )
    return summary_stats.join(
        compute_exact_quantiles(valid_rows, group_cols, value_col, QUARTILES),
        list(group_cols),
    ).select(
        *group_cols,
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def compute_approximate_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per group in one pass, using bounded-size sketches."""
    approx_quartiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), _SKETCH_ACCURACY
    )
    summary_stats = (
        df.filter(has_value(value_col))
        .groupBy(*group_cols)
        .agg(*_count_min_max_aggregates(value_col), approx_quartiles.alias("quartiles"))
    )
    quartile_cols = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return summary_stats.select(
        *group_cols, "value_count", "min_value", *quartile_cols, "max_value"
    )


def column_completeness(
    tables: Mapping[str, DataFrame], delivery_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the count and percentage of populated rows for every column, in one pass per table.

    Null, NaN, blank strings, placeholders, empty arrays and empty binary values count as missing. `delivery_cols`
    maps a table to the column that identifies its source file or run. Each delivery is profiled separately so that
    a column missing from one is not masked by the others.
    """

    def count_populated_values(table_name: str, df: DataFrame) -> DataFrame:
        delivery = (
            F.col(delivery_cols[table_name])
            if table_name in delivery_cols
            else F.lit(None)
        )
        populated_counts = (
            F.count_if(_is_populated(column, dtype)).alias(column)
            for column, dtype in df.dtypes
        )
        totals = df.groupBy(delivery.cast("string").alias("delivery")).agg(
            F.count("*").alias("row_count"), *populated_counts
        )
        column_counts = totals.unpivot(
            ["delivery", "row_count"], df.columns, "column_name", "filled"
        )
        return column_counts.withColumn("table_name", F.lit(table_name))

    counts = union_all(
        count_populated_values(table_name, df) for table_name, df in tables.items()
    )
    filled_pct = percent(F.col("filled"), F.col("row_count"))
    return counts.select(
        "table_name",
        "delivery",
        "column_name",
        "row_count",
        "filled",
        filled_pct.alias("filled_pct"),
    )


def _is_populated(column: str, dtype: str) -> Column:
    if dtype == "string":
        return placeholders_to_null(
            trim_whitespace(column), NULL_PLACEHOLDERS
        ).isNotNull()
    if dtype.startswith("array"):
        return F.size(column) > 0
    if dtype == "binary":
        return F.length(column) > 0
    return has_value(column) if dtype == "double" else F.col(column).isNotNull()


def _count_min_max_aggregates(value_col: str) -> list[Column]:
    return [
        F.count("*").alias("value_count"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    ]
