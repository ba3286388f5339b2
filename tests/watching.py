"""Test helpers for inspecting Spark jobs, physical plans, function results and table files."""

import re
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    spark_context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    return len(spark_context.statusTracker().getJobIdsForGroup(job_group_id))


def spy_on_results(monkeypatch, target: object, name: str) -> list:
    """Patch the function `name` on a module or object and return a list that records its return values."""
    results, original_func = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        results.append(original_func(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, name, wrapper)
    return results


def get_physical_plan(rows: DataFrame) -> str:
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_keys(rows: DataFrame) -> list[str]:
    """Return the partitioning keys of each shuffle in the physical plan, with expression IDs stripped."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"\bExchange \w+\((.*), \d+\)", get_physical_plan(rows))
    ]


def compares_all_pairs(rows: DataFrame) -> bool:
    return bool(re.search("CartesianProduct|NestedLoop", get_physical_plan(rows)))


def list_table_files(root: str, table: str = "") -> set[Path]:
    """Return the Parquet files of the given table, or of all warehouse tables if none is given."""
    return set(Path(root, "tables", table).rglob("*.parquet"))
