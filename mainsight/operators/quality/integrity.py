"""Data integrity checks that find and count duplicate keys, constraint violations and rejected rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import map_values, true_condition_names
from mainsight.functions.text import trim_whitespace
from mainsight.operators import lists
from mainsight.operators.core.frames import union_all
from mainsight.operators.core.lookup import flag_known_keys
from mainsight.operators.core.selection import take_top_n
from mainsight.operators.entries.states import LINE_STATES
from mainsight.operators.reference_data.calendar import FIRST_YEAR, LAST_YEAR
from mainsight.operators.sensors.readings import has_known_source
from mainsight.sources.inputs import Inputs

MAX_ADDRESS_LENGTH = 500


class TableConstraints(NamedTuple):
    """A table's rows and its rules, each mapping a rule name to a condition that is true for violating rows."""

    table_name: str
    rows: DataFrame
    rules: Mapping[str, Column]


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as `copies`. Rows with a null in any key column are ignored."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def find_duplicate_keys_by_table(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Apply `repeated_keys` to each (DataFrame, key columns) pair, serialising the key as JSON in `repeated_key`."""
    return union_all(
        repeated_keys(df, key).select(
            F.lit(table_name).alias("table_name"),
            F.to_json(F.struct(*key)).alias("repeated_key"),
            "copies",
        )
        for table_name, (df, key) in tables.items()
    )


def build_duplicate_histogram(duplicate_keys: DataFrame) -> DataFrame:
    """Count the duplicate keys and resulting surplus rows per table and number of copies."""
    histogram = duplicate_keys.groupBy("table_name", "copies").agg(
        F.count("*").alias("key_count")
    )
    return histogram.withColumn(
        "surplus_rows", F.col("key_count") * (F.col("copies") - 1)
    )


def build_input_constraints(inputs: Inputs) -> list[TableConstraints]:
    """Build the warehouse's not-null, foreign key, allowed-value and length constraints for the input tables."""
    is_unknown_key = ~F.col("is_known")
    centres = lists.get_centres(inputs.service_units)
    lines = inputs.entry_lines.drop("decisions")
    lines = flag_known_keys(
        lines, inputs.entry_batches, "batch_id", "has_batch", spread_by="line_id"
    )
    return [
        TableConstraints(
            "sensor_readings",
            flag_known_keys(
                inputs.sensor_readings,
                inputs.measure_points,
                "point_code",
                "is_known",
                spread_by="reading_id",
            ),
            {
                "reading_time": F.col("read_at").isNull(),
                "reading_calendar": ~F.year("read_at").between(FIRST_YEAR, LAST_YEAR),
                "reading_point": is_unknown_key,
                "reading_source": ~has_known_source(),
            },
        ),
        TableConstraints(
            "scada_archive",
            flag_known_keys(
                inputs.scada_archive,
                inputs.scada_variables,
                "variable_id",
                "is_known",
                spread_by="read_at",
            ),
            {"archive_variable": is_unknown_key},
        ),
        TableConstraints(
            "billing_export",
            inputs.billing_export,
            {
                "address_length": F.length(trim_whitespace("address"))
                > MAX_ADDRESS_LENGTH
            },
        ),
        TableConstraints(
            "entry_batches",
            flag_known_keys(
                inputs.entry_batches,
                centres,
                "centre_id",
                "is_known",
                spread_by="batch_id",
            ),
            {"batch_centre": is_unknown_key},
        ),
        TableConstraints(
            "entry_lines",
            flag_known_keys(
                lines,
                lists.get_figure_types(inputs.code_lists),
                "type_code",
                "is_known",
                spread_by="line_id",
            ),
            {
                "line_batch": ~F.col("has_batch"),
                "line_type": is_unknown_key,
                "line_state": ~F.col("line_state").isin(*LINE_STATES),
            },
        ),
    ]


def offending_rows(constraints: Sequence[TableConstraints]) -> DataFrame:
    """Return one row per source row and violated rule, with the source row serialised as JSON."""
    return union_all(
        df.filter(F.greatest(F.lit(False), *rules.values())).select(
            F.lit(table_name).alias("table_name"),
            F.to_json(F.struct(*df.columns)).alias("offending_row"),
            F.explode(true_condition_names(rules)).alias("rule_name"),
        )
        for table_name, df, rules in constraints
    )


def count_violations(
    constraints: Sequence[TableConstraints],
    violations: DataFrame,
    row_counts: DataFrame,
) -> DataFrame:
    """Return every rule with its violation count, including 0, and its table's row count from `count_table_rows`."""
    rule_names = map_values(
        F.col("table_name"),
        {table.table_name: F.lit(list(table.rules)) for table in constraints},
    )
    checked_rules = row_counts.select(
        F.explode(rule_names).alias("rule_name"),
        F.col("row_count").alias("checked_rows"),
    )
    violation_counts = violations.groupBy("rule_name").agg(
        F.count("*").alias("violations")
    )
    return checked_rules.join(violation_counts, "rule_name", "left").fillna(
        0, "violations"
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each table in a single job."""
    return union_all(
        df.select(
            F.lit(table_name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table_name, df in tables.items()
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Count rejected rows and their distinct source files per feed and reject reason."""
    return rejects.groupBy("feed", "reject_reason").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_name").alias("file_count"),
    )


def find_most_frequent_keys(df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent `key` values as `unknown_key`, to prioritise additions to a reference list."""
    frequencies = df.groupBy(F.col(key).alias("unknown_key")).agg(
        F.count("*").alias("row_count")
    )
    return take_top_n(frequencies, top_n, [F.desc("row_count"), "unknown_key"])
