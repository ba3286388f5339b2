"""Spark session setup, the shared scratch directory and execution tuning helpers."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load generates more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("mainsight").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor reaches, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="mainsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the scratch directory so that the result survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Use instead of `materialize` when size estimates matter, as in loops.

    Spark takes a table's size from its files, whereas a checkpoint inherits the size estimate of its plan. Plan
    estimates ignore filters and multiply with every join, until they are meaningless and slow to compute.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate (input file sizes scaled by the projected columns) without running a job."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def estimate_source_bytes(df: DataFrame) -> int:
    """Return `estimate_size_bytes` capped at the total source size, because Spark multiplies sizes in a join."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return min(
        estimate_size_bytes(df),
        sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_bypass_merge_threshold(spark: SparkSession) -> int:
    """Return the maximum partition count for bypass-merge shuffle writes. Above it, tasks buffer rows in memory."""
    return int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def row_count_fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Like `fits_broadcast`, but estimate from `row_count` and the schema's default row size. Assumes short values."""
    return row_count * df._jdf.schema().defaultSize() <= get_broadcast_threshold(
        df.sparkSession
    )


def with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it already fits a broadcast. Spark estimates an aggregate to be as large as its input."""
    return df if fits_broadcast(df) else materialize_as_table(df.hint("rebalance"))


def is_below_split_per_core(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is less than one full input split per core."""
    spark = df.sparkSession
    return (
        estimate_size_bytes(df)
        < spark.sparkContext.defaultParallelism * spark._jconf.filesMaxPartitionBytes()
    )


def has_file_per_core(df: DataFrame) -> bool:
    """Return whether `df` has at least one input file per core, so that the scan is already fully parallel."""
    return len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` to parallelise expensive parsing when it is less than one full split per core.

    A larger input is returned unchanged, without a shuffle.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
        if is_below_split_per_core(df)
        else df
    )
