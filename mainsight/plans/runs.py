"""Job runs and the audit trail they write to the warehouse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mainsight.functions.dates import timestamp_ntz_literal
from mainsight.session import together
from mainsight.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

EXTRACTED = "extracted"
CLEANED = "cleaned"
REJECTED = "rejected"
RUN_AT = "run_at"


class Run:
    """A single execution of `job`. The run ID defaults to the start time; pass an earlier ID to repeat that run.

    Rejected rows and findings are always stored. With `full_trail`, the extracted and cleaned rows of every
    load are stored too, at the cost of an extra write.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        run_id: str | None = None,
        full_trail: bool = False,
    ):
        self.warehouse = warehouse
        self.job = job
        self.started_at = datetime.now()
        self.run_id = run_id or new_run_id()
        self.full_trail = full_trail
        self.row_counts: dict[str, int] = {}

    def keep(self, stage: str, df: DataFrame) -> DataFrame:
        """Store `df` with the run timestamp as this run's snapshot of `stage`, and return it as read back from storage.

        Using the returned DataFrame in the next stage avoids recomputing the rows or reading an older run's snapshot.
        """
        snapshots = self.warehouse.snapshots(self.job, stage)
        observation = Observation()
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        stored = snapshots.store(
            self.run_id,
            observed.withColumn(RUN_AT, timestamp_ntz_literal(self.started_at)),
        )
        self.row_counts[stage] = observation.get["rows"]
        log.info(
            "%s run %s: %d %s rows",
            self.job,
            self.run_id,
            self.row_counts[stage],
            stage,
        )
        return stored.drop(RUN_AT)

    def trace(self, stage: str, df: DataFrame) -> DataFrame:
        """Snapshot `df` with `keep` if `full_trail` is enabled; otherwise return it unchanged."""
        return self.keep(stage, df) if self.full_trail else df

    def report(self, finding: str, df: DataFrame) -> None:
        """Store rows that need manual review, and log a warning if there are any."""
        self.keep(finding, df)
        if self.row_counts[finding]:
            log.warning(
                "%s run %s found %d %s",
                self.job,
                self.run_id,
                self.row_counts[finding],
                finding,
            )

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps concurrently."""
        return together(self.warehouse.spark, *steps)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load, where extracted = rejected + duplicates + loaded.

    A duplicate is a row superseded by another row with the same key, either from the same load or a newer stored one.
    """

    extracted: int
    rejected: int
    duplicates: int
    loaded: int


def new_run_id() -> str:
    """Return a run ID from the current time, in UTC so that IDs sort chronologically across daylight saving changes."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")
