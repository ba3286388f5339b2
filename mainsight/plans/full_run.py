"""Load all six feeds into one warehouse, then check the stored tables."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators.core.frames import create_single_row_df, union_all
from mainsight.operators.figures.rules import ENTRY_ORIGIN, WORKBOOK_ORIGIN
from mainsight.plans import (
    balance_loads,
    billing_loads,
    checks,
    figure_loads,
    quarantine,
    sensor_loads,
)
from mainsight.plans.entry_state import sync_from_export
from mainsight.plans.runs import Run, new_run_id
from mainsight.sensor_rules import DEFAULT_RULES, SCADA_SOURCE, SensorRules
from mainsight.session import together
from mainsight.sources.inputs import Inputs
from mainsight.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
_JOB, _SUMMARY = "full_run", "summary"


class Feed(NamedTuple):
    """A feed's target tables and the SQL predicate that distinguishes its rows from those of other feeds."""

    tables: tuple[str, ...]
    own_rows: str = "true"


FEEDS = {
    "workbooks": Feed(("indicators", "complaints"), f"origin = '{WORKBOOK_ORIGIN}'"),
    "entries": Feed(("indicators", "complaints"), f"origin = '{ENTRY_ORIGIN}'"),
    "logger": Feed(("readings",), f"source_code != '{SCADA_SOURCE}'"),
    "scada": Feed(("readings",), f"source_code = '{SCADA_SOURCE}'"),
    "balance": Feed(("balance",)),
    "billing": Feed(("customers", "consumption", "anomalies")),
}


@dataclass(frozen=True)
class FeedOutcome:
    """The result of one feed in a run. `stages` lists the completed stages with row counts; `error` may be empty."""

    feed: str
    status: str
    seconds: float = 0.0
    stages: str = ""
    error: str = ""


def load_feeds(
    warehouse: Warehouse,
    inputs: Inputs,
    as_of: datetime,
    scada_since: datetime,
    feeds: Collection[str] = tuple(FEEDS),
    rules: SensorRules = DEFAULT_RULES,
) -> list[FeedOutcome]:
    """Load `feeds` concurrently, then store and return an outcome for each of the six feeds.

    A failing feed stops at the failed stage while the others keep running. Rerun it to complete its load.
    """
    if unknown := set(feeds) - FEEDS.keys():
        raise ValueError(f"Unknown feeds: {', '.join(sorted(unknown))}")
    run_id = new_run_id()
    loaders = _build_feed_loaders(inputs, as_of, scada_since, rules)

    def run_feed(feed: str) -> FeedOutcome:
        if feed not in feeds:
            return FeedOutcome(feed, SKIPPED)
        run = Run(warehouse, feed, run_id, full_trail=True)
        start_time = time.monotonic()
        status = SUCCEEDED
        error = ""
        try:
            loaders[feed](run)
        except Exception as exc:
            log.exception("The %s feed of run %s failed", feed, run_id)
            status, error = FAILED, f"{type(exc).__name__}: {exc}".splitlines()[0]
        stages = ", ".join(
            f"{count} {stage}" for stage, count in run.row_counts.items()
        )
        return FeedOutcome(
            feed, status, round(time.monotonic() - start_time, 1), stages, error
        )

    outcomes = together(warehouse.spark, *(partial(run_feed, feed) for feed in FEEDS))
    summary = union_all(
        create_single_row_df(warehouse.spark, **asdict(outcome)) for outcome in outcomes
    )
    Run(warehouse, _JOB, run_id).keep(_SUMMARY, summary.coalesce(1))
    return outcomes


def check_tables(
    warehouse: Warehouse,
    feeds: Collection[str] = tuple(FEEDS),
    from_scratch: bool = False,
) -> DataFrame:
    """Return the stored row count and the number of duplicate keys per feed and table.

    Only partitions written since the last check are scanned, unless `from_scratch` is set.
    """
    tables = dict.fromkeys(table for feed in feeds for table in FEEDS[feed].tables)
    feed_filters = {
        table: {
            name: feed.own_rows for name, feed in FEEDS.items() if table in feed.tables
        }
        for table in tables
    }
    totals = checks.aggregate_checks_by_feed(
        checks.check_partitions(warehouse, feed_filters, from_scratch), feed_filters
    )
    return totals.filter(F.col("feed").isin(*feeds))


def _build_feed_loaders(
    inputs: Inputs, as_of: datetime, scada_since: datetime, rules: SensorRules
) -> dict[str, Callable[[Run], object]]:
    """Build one loader per feed. Inputs are opened lazily, so a missing table fails only the feeds that need it."""

    def load_logger(run: Run) -> None:
        quarantine.reprocess_quarantined(
            run.warehouse, inputs.measure_points, rules, [quarantine.LOGGER]
        )
        sensor_loads.load_logger_files(
            run, inputs.landing_files, inputs.measure_points, rules
        )

    def load_scada(run: Run) -> None:
        points = inputs.measure_points
        quarantine.reprocess_quarantined(
            run.warehouse, points, rules, [quarantine.SCADA]
        )
        sensor_loads.load_scada_archive(
            run,
            inputs.scada_archive,
            inputs.scada_variables,
            points,
            scada_since,
            rules,
        )

    return {
        "workbooks": lambda run: figure_loads.load_workbook_cells(
            run, inputs.workbook_cells, inputs.service_units, inputs.code_lists
        ),
        "entries": lambda run: figure_loads.load_approved_entries(
            run,
            sync_from_export(run.warehouse, inputs),
            inputs.service_units,
            inputs.code_lists,
        ),
        "logger": load_logger,
        "scada": load_scada,
        "balance": lambda run: balance_loads.load_water_balance(
            run, inputs.workbook_cells, inputs.service_units
        ),
        "billing": lambda run: billing_loads.load_billing(
            run, inputs.billing_export, inputs.service_units, as_of.date()
        ),
    }
