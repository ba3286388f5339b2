"""Column expressions shared by the corpus operators. They all run in the JVM."""

import json
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Coalesce null text to an empty string and replace invalid UTF-8 bytes so that Python can decode it."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def numeric_array_literal(values: Sequence | np.ndarray, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, whereas `lit` makes one call per element."""
    return F.from_json(
        F.lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )


def resize_vector(vector: Column, length: int) -> Column:
    """Cast the vector to doubles and truncate or zero-pad it to `length`."""
    padding = F.array_repeat(F.lit(0.0), length - F.size(vector))
    return F.slice(F.concat(vector.cast("array<double>"), padding), 1, length)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise do so per reference and array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative `combine`, in log n passes of doubling stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.size(items) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add or replace one column per field of an expensive struct expression.

    The struct goes through `explode`, which stops the optimizer from inlining its expression into downstream filters.
    """
    temp_col = unique_column_name(df)
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct_expr)))
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def pack_other_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except `excluded_cols` into a struct to avoid collisions with temporary columns."""
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_cols
    )
    return F.struct(*(F.col(f"`{name}`") for name in escaped_names))
