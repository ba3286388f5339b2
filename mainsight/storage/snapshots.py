"""Per-run snapshots, which allow any run to be inspected or resumed."""

import re

from pyspark.sql import DataFrame, SparkSession

from mainsight.storage.tables import TableNotFoundError, Table

RUN_ID = "run_id"


class SnapshotStore:
    """Stores one snapshot per run ID. Run IDs sort chronologically, e.g. `20260401_020000`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = Table(spark, path, partition_by=RUN_ID)

    def run_ids(self) -> list[str]:
        """Return the stored run IDs, oldest first."""
        return self._table.partitions()

    def store(self, run_id: str, df: DataFrame) -> DataFrame:
        """Overwrite only this run's snapshot with `df`, even if it is empty, and return it as read from storage."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
            raise ValueError(
                f"A run id holds only letters, digits, '_' and '-', unlike {run_id!r}"
            )
        return self._table.replace_partition(run_id, df)

    def store_runs(self, df: DataFrame) -> None:
        """Write the snapshots of all runs in the `run_id` column in a single pass."""
        self._table.replace_partitions(df)

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the snapshot of a run, defaulting to the latest run."""
        run_ids = self.run_ids()
        if not run_ids:
            raise TableNotFoundError(f"No snapshot is stored at {self._path}")
        if run_id is not None and run_id not in run_ids:
            raise TableNotFoundError(
                f"No snapshot of run {run_id} at {self._path}; the latest is {run_ids[-1]}"
            )
        return self._table.read([run_id or run_ids[-1]])

    def read_all(self) -> DataFrame:
        """Read the snapshots of all runs."""
        return self._table.read()
