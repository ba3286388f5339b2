"""Warehouse table definitions, including their keys and partitioning."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mainsight.operators.core.merge import SOURCE_ROW
from mainsight.session import new_scratch_path
from mainsight.storage.buckets import BucketedTable
from mainsight.storage.snapshots import SnapshotStore
from mainsight.storage.tables import Table


class TableLayout(NamedTuple):
    """A table's unique key and partition column. The key determines the partition, so rows never change partition."""

    key: tuple[str, ...]
    partition_by: str | None = None
    is_bucketed: bool = False


# Province-level totals all share the same centre, so `province_code` is needed to distinguish them.
ENTERED_FIGURE_KEY = ("period_month", "centre_code", "type_code", "origin")
_FIGURE_KEY = (*ENTERED_FIGURE_KEY, "province_code")
# All duplicates of a rejected reading are kept, so the key includes every column that distinguishes them in any feed.
_REJECT_KEY = (
    "point_code",
    "read_at",
    "feed",
    "file_name",
    "sent_at",
    "record_id",
    "raw_value",
)

PIECES_SETTING = "spark.mainsight.pieces"
BUCKETS_SETTING = "spark.mainsight.buckets"
_CORES_PER_BUCKET = 16

LAYOUTS = {
    # Facts
    "readings": TableLayout(
        ("point_code", "kind", "channel", "read_at"), "reading_day"
    ),
    "consumption": TableLayout(
        ("contract_no", "billing_month", "zone_code"), "billing_month", is_bucketed=True
    ),
    "anomalies": TableLayout(
        ("contract_no", "billing_month", "zone_code", "anomaly_type"), "billing_month"
    ),
    "balance": TableLayout(("zone_code", "period_month"), "period_month"),
    "indicators": TableLayout(_FIGURE_KEY, "period_month"),
    "complaints": TableLayout(_FIGURE_KEY, "period_month"),
    # Job state. `entries` holds several logical tables and has many rows per batch.
    "entries": TableLayout(("batch_id",), "part"),
    "loaded_files": TableLayout(("file_path",), is_bucketed=True),
    "loaded_archive_days": TableLayout(("reading_day",)),
    "quarantine": TableLayout(_REJECT_KEY, "period_month"),
    "moved_readings": TableLayout(("record_id", "sent_at")),
    "meter_months": TableLayout(
        ("contract_no", "billing_month"), "billing_month", is_bucketed=True
    ),
    "piece_checks": TableLayout(("table_name", "subfolder", "feed")),
    "piece_references": TableLayout(
        ("subfolder", "table_name", "column_name", "code"), "source_partition"
    ),
    "views": TableLayout(("view_name",)),
    # Materialized reports
    "daily_sensor_summary": TableLayout(("point_code", "reading_day", "kind")),
    "period_balance": TableLayout(
        ("point_code", "period_type", "period_start", "period_end")
    ),
    "billing_period_balance": TableLayout(("point_code", "period_start", "period_end")),
    "repaired_readings": TableLayout(("source_table", "reading_id")),
    "unrepaired_readings": TableLayout(("source_table", "reading_id")),
    "point_status": TableLayout(("point_code",)),
    "point_days": TableLayout(("point_code", "reading_day"), "reading_day"),
    "channel_newest": TableLayout(("point_code", "kind", "channel")),
    "daily_min_flow": TableLayout(
        ("point_code", "source_code", "channel", "reading_day"), "period_month"
    ),
    # Dimensions and bridges
    "calendar": TableLayout(("calendar_day",)),
    "customers": TableLayout(("contract_no",), is_bucketed=True),
    "meter_history": TableLayout(("contract_no", "version_no"), is_bucketed=True),
    "points": TableLayout(("point_code",)),
    "channel_labels": TableLayout(("point_code", "channel")),
    "point_groups": TableLayout(("group_name",)),
    "group_members": TableLayout(("group_name", "point_code")),
    "areas": TableLayout(("area_code",)),
    "area_zones": TableLayout(("area_code", "zone_code")),
    "zones": TableLayout(("zone_code",)),
    "sectors": TableLayout(("sector_code",)),
    "centres": TableLayout(("centre_code",)),
    "indicator_types": TableLayout(("type_code",)),
    "complaint_types": TableLayout(("type_code",)),
    "anomaly_types": TableLayout(("anomaly_type",)),
    "accepted_aliases": TableLayout(("list_name", "alias")),
    # Input reference tables with local revisions applied, used by the views
    "measure_points": TableLayout(("point_code",)),
    "service_units": TableLayout(("unit_id",)),
    "code_lists": TableLayout(("code",)),
}


class Warehouse:
    """The tables and run snapshots under `root`, which defaults to a new, empty folder in shared scratch storage.

    `PIECES_SETTING` sets the number of pieces (hash sub-partitions) per partition of a new table, by default one per
    16 cores. A new bucketed table inherits the bucket count of the existing ones. The first uses `BUCKETS_SETTING`, by
    default one bucket per core.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return the named table. The instance is cached so that concurrent loads share its write lock."""
        if name not in self._tables:
            key, partition_by, is_bucketed = LAYOUTS[name]
            table_cls, pieces = (
                (BucketedTable, self._buckets())
                if is_bucketed
                else (Table, self._pieces(partition_by))
            )
            self._tables.setdefault(
                name, table_cls(self.spark, self._path(name), key, partition_by, pieces)
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the current table version, without the source-row column kept by revised reference tables."""
        return self.table(name).read().drop(SOURCE_ROW)

    def live(self, name: str) -> DataFrame:
        """Read the table through the catalog, so that it reflects later writes and Spark can use its bucketing."""
        return self.table(name).live()

    def read_if_stored(self, name: str) -> DataFrame | None:
        return self.read(name) if self.table(name).exists() else None

    def snapshots(self, job: str, stage: str) -> SnapshotStore:
        """Return the per-run snapshot store for one stage of a job, such as the rejected rows of the logger feed."""
        return SnapshotStore(self.spark, f"{self.root}/runs/{job}/{stage}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/streams/{name}"

    def _path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _pieces(self, partition_by: str | None) -> int:
        default_pieces = max(
            self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET, 1
        )
        return (
            int(self.spark.conf.get(PIECES_SETTING, str(default_pieces)))
            if partition_by
            else 1
        )

    def _buckets(self) -> int:
        manifests = (
            Table(self.spark, self._path(name)).contents()
            for name in LAYOUTS
            if LAYOUTS[name].is_bucketed
        )
        default_buckets = int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )
        return next(
            (manifest.pieces for manifest in manifests if manifest.version),
            default_buckets,
        )
