"""Streaming queries that keep the readings table, point status and leak indicator up to date.

No watermark is used, because readings are accepted however late they arrive. Each micro-batch is a run named after its
batch ID and goes through the same load as a nightly run: duplicate keys are resolved by content rather than arrival
order, and rejected rows go to the same quarantine table. Results therefore do not depend on batch order or boundaries,
and replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mainsight.functions.dates import month_start
from mainsight.functions.logic import is_true
from mainsight.operators.core.frames import union_all
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.sieve import sieve
from mainsight.operators.sensors import flow, readings, status
from mainsight.plans import nightly, sensor_loads
from mainsight.plans.runs import Run
from mainsight.sensor_rules import DEFAULT_RULES, SensorRules
from mainsight.session import materialize_as_table
from mainsight.sources.schemas import SCHEMAS
from mainsight.storage.tables import Table
from mainsight.storage.warehouse import Warehouse

_POINT_DAY = ["point_code", "reading_day"]
_CHANNEL = list(status.CHANNEL)
# By default Spark ignores files a week older than the newest, such as copies that preserve their modification time.
_UNLIMITED_AGE = "36500d"


def read_input_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the declared schema of the input table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", _UNLIMITED_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


def ingest_logger_files(
    warehouse: Warehouse,
    files: DataFrame,
    points: DataFrame,
    every: str | None = None,
    rules: SensorRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load a stream of logger files.

    Like every query in this module, it processes the available data and stops, unless `every` sets a trigger interval
    (e.g. `"10 minutes"`). When restarted on the same warehouse, it resumes from its checkpoint.
    """

    def load_batch(run: Run, batch: DataFrame) -> None:
        sensor_loads.load_logger_files(run, batch, points, rules)

    return _start_stream(warehouse, "logger_stream", files, every, load_batch)


def watch_logger_folders(
    warehouse: Warehouse,
    roots: Mapping[str, str],
    points: DataFrame,
    every: str | None = None,
    rules: SensorRules = DEFAULT_RULES,
    ticks_apart: Mapping[str, int] | None = None,
) -> StreamingQuery:
    """Poll the root folders and load new logger files, including files redelivered to the same path.

    Spark's file source reads each path only once. Instead, each timer tick lists the folders and reads the files whose
    modification time or size does not match the `loaded_files` table. Files are recorded there once they are loaded.

    `ticks_apart` reduces polling of a large root that rarely changes: with `{"archive": 36}` it is listed on the first
    tick and then on every 36th, counted across restarts. Its files are delayed accordingly, but none are missed.
    """
    poll_intervals = dict.fromkeys(roots, 1) | dict(ticks_apart or {})
    if poll_intervals.keys() != roots.keys() or any(
        interval < 1 for interval in poll_intervals.values()
    ):
        raise ValueError(
            f"Listings are at least one tick apart, and the roots are: {', '.join(roots)}"
        )

    def poll_folders(run: Run, tick: DataFrame) -> None:
        tick_no = tick.first().value
        if due_roots := {
            name: folder
            for name, folder in roots.items()
            if tick_no % poll_intervals[name] == 0
        }:
            nightly.load_new_folder_files(run, due_roots, points, rules)

    return _start_stream(
        warehouse,
        "logger_folders",
        _create_tick_stream(warehouse.spark),
        every,
        poll_folders,
    )


def ingest_scada_archive(
    warehouse: Warehouse,
    archive: DataFrame,
    variables: DataFrame,
    points: DataFrame,
    since: datetime,
    every: str | None = None,
    rules: SensorRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load new SCADA archive rows as they arrive."""

    def load_batch(run: Run, batch: DataFrame) -> None:
        sensor_loads.load_scada_archive(
            run, batch, variables, points, since, rules, is_partial=True
        )

    return _start_stream(warehouse, "scada_stream", archive, every, load_batch)


def maintain_point_status(
    warehouse: Warehouse,
    sensor_readings: DataFrame,
    points: DataFrame,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
    rules: SensorRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load extracted readings and write the point status as of `clock()` after each micro-batch.

    Spark's state store tracks the latest reading per channel and emits the channels that a batch updates. These updates
    are unioned with the readings into a single stream, so that the state and the tables stay in sync. Weekly metrics
    come from aggregates per point and day, and each batch recomputes only the ones it affects.
    """
    channel_states = status.newest_per_channel(
        readings.grade_valid_readings(
            readings.normalise_extract(sensor_readings), rules
        )
    )
    stream = union_all(
        [sensor_readings, channel_states.select(F.struct("*").alias("state"))]
    )

    def refresh(run: Run, batch: DataFrame) -> None:
        batch = materialize_as_table(batch)
        is_state = F.col("state").isNotNull()
        as_of = clock()
        new_readings = batch.filter(~is_state).drop("state")
        since = status.week_start(as_of)
        _load_and_recompute_days(
            run, new_readings, points, rules, "point_days", status.day_digests, since
        )
        _upsert_latest_readings(warehouse, batch.filter(is_state).select("state.*"))
        _write_point_status(warehouse, points, as_of)

    return _start_stream(warehouse, "point_status_stream", stream, every, refresh)


def refresh_point_status_on_timer(
    warehouse: Warehouse,
    points: DataFrame,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the point status on a timer. Run it alongside `maintain_point_status` to detect when all feeds stop."""

    def refresh(*_) -> None:
        if warehouse.table("channel_newest").exists():
            _write_point_status(warehouse, points, clock())

    return _start_stream(
        warehouse,
        "point_status_clock",
        _create_tick_stream(warehouse.spark),
        every,
        refresh,
    )


def maintain_daily_min_flow(
    warehouse: Warehouse,
    sensor_readings: DataFrame,
    points: DataFrame,
    every: str | None = None,
    rules: SensorRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load extracted readings and update the leak indicator for the affected days, however old they are.

    A correction can raise a day's minimum or leave too few readings, so each affected day is fully recomputed.
    """

    def refresh(run: Run, batch: DataFrame) -> None:
        _load_and_recompute_days(
            run,
            batch,
            points,
            rules,
            "daily_min_flow",
            partial(flow.daily_min_flow, points=points),
        )

    return _start_stream(
        warehouse, "daily_min_flow_stream", sensor_readings, every, refresh
    )


def _write_point_status(
    warehouse: Warehouse, points: DataFrame, as_of: datetime
) -> None:
    point_days = warehouse.read("point_days")
    channels = warehouse.read("channel_newest")
    warehouse.table("point_status").replace(
        status.point_status_from_digests(point_days, channels, points, as_of)
    )


def _upsert_latest_readings(warehouse: Warehouse, state_updates: DataFrame) -> None:
    """Upsert state updates into `channel_newest`. The first call backfills it from all previously loaded readings."""
    latest_table = warehouse.table("channel_newest")
    readings_table = warehouse.table("readings")
    if not latest_table.exists():
        latest_table.replace(
            status.newest_per_channel(readings_table.read()).drop("emptied_at")
        )
        return
    existing_df = latest_table.read().join(state_updates, _CHANNEL, "left_semi")
    max_exprs = (F.max(name).alias(name) for name in ("newest", "emptied_at"))
    channels = materialize_as_table(
        union_all([state_updates, existing_df]).groupBy(_CHANNEL).agg(*max_exprs)
    )
    may_be_stale = is_true(F.col("emptied_at") >= F.col("newest.read_at"))
    if not (recheck_df := channels.filter(may_be_stale)).isEmpty():
        channels = union_all(
            [
                channels.filter(~may_be_stale),
                _lookup_latest_stored_readings(readings_table, recheck_df),
            ]
        )
    latest_table.upsert(channels.drop("emptied_at"))


def _lookup_latest_stored_readings(
    readings_table: Table, channels: DataFrame
) -> DataFrame:
    """Look up the latest stored reading per channel. Other days are scanned only if the day of `newest` has none."""

    def get_latest_readings(df: DataFrame, keys: DataFrame) -> DataFrame:
        latest_df = status.newest_per_channel(
            lookup(df, keys, keys.columns, "left_semi", spread_by="read_at")
        )
        return materialize_as_table(latest_df.filter(F.col("newest").isNotNull()))

    channel_days = channels.select(
        *_CHANNEL, F.col("newest.read_at").cast("date").alias("reading_day")
    )
    latest_df = get_latest_readings(
        readings_table.read(readings_table.partitions_of(channel_days)), channel_days
    )
    if not (
        unmatched_channels := channels.select(_CHANNEL).join(
            latest_df, _CHANNEL, "left_anti"
        )
    ).isEmpty():
        latest_df = latest_df.unionByName(
            get_latest_readings(readings_table.read(), unmatched_channels)
        )
    return channels.select(_CHANNEL).join(latest_df, _CHANNEL, "left")


def _create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )


def _start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    every: str | None,
    handler: Callable[[Run, DataFrame], object],
) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(Run(warehouse, name, f"batch_{batch_id:010d}"), batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    ).start()


def _load_and_recompute_days(
    run: Run,
    batch: DataFrame,
    points: DataFrame,
    rules: SensorRules,
    table_name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    since: date | None = None,
) -> None:
    """Load a batch, then recompute the affected (point, day) rows of `table_name` by aggregating the stored readings.

    The first call backfills the table from all stored readings. After that, only this stream's batches update it. Days
    before `since` are skipped. The `sieve` prefilter keeps or drops each (point, day) group as a whole, so the readings
    can be aggregated before the join and only the aggregates are joined.
    """
    readings_table = run.warehouse.table("readings")
    summary_table = run.warehouse.table(table_name)
    load_batch = partial(sensor_loads.load_readings, run, batch, points, rules)
    in_date_range = F.col("reading_day") >= since if since else F.lit(True)
    if not summary_table.exists():
        load_batch()
        summary_table.replace(
            _with_period_month(aggregate(readings_table.read().filter(in_date_range)))
        )
        return
    point_days = readings.filter_valid_readings(
        readings.normalise_extract(batch), points, rules
    ).select("point_code", readings.reading_day())
    _, affected_days = run.together(
        load_batch,
        lambda: materialize_as_table(point_days.filter(in_date_range).distinct()),
    )
    if subfolders := readings_table.partitions_of(affected_days):
        candidate_df, _ = sieve(readings_table.read(subfolders), affected_days)
        recomputed_df = aggregate(candidate_df).join(
            affected_days, _POINT_DAY, "left_semi"
        )
        summary_table.replace_groups(
            _with_period_month(affected_days), _with_period_month(recomputed_df)
        )


def _with_period_month(df: DataFrame) -> DataFrame:
    return df.withColumn("period_month", month_start("reading_day"))
