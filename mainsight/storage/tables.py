"""Versioned, copy-on-write Parquet tables. Each write creates a new folder and never overwrites an existing one.

    readings/version=1/reading_day=2026-03-31/piece=0/
    readings/version=1/reading_day=2026-03-31/piece=1/     superseded by
    readings/version=2/reading_day=2026-03-31/piece=1/

A partition can be split into hash sub-partitions, called pieces. A write rewrites only the pieces in which an existing
row changes, and appends to those that only receive inserts. Each committed version has a manifest listing the versions
that hold each piece, so readers open only those. As a result, a job can read the table it is writing to, a failed write
has no effect, and a running query never loses its files. Only one application may write to a table at a time.
"""

import hashlib
import json
import threading
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainsight.operators.core.merge import CHANGE_TYPE, KEPT, UPDATED, merge_rows
from mainsight.operators.core.sieve import sieve
from mainsight.session import materialize, row_count_fits_broadcast
from mainsight.storage.catalog import NULL_PARTITION, BucketSpec, ExternalTable
from mainsight.storage.folders import Folder

# A piece spread over this many folders is compacted on its next change, to limit the number of small files.
MAX_FOLDERS_PER_PIECE = 16

_VERSION, _PIECE = "version", "piece"
_VERSION_PREFIX = f"{_VERSION}="
_SCHEMA_FILE = "_schema.json"
_CONTENTS_FILE = "_contents.json"
_FINISHED_FILE = "_FINISHED"
_IS_CHANGED = "_differs"

# Catalog tables registered by this process, which refreshes them whenever it writes to them.
_registered_tables: set[str] = set()
_registration_lock = threading.Lock()


class TableNotFoundError(LookupError):
    """Raised when the requested table or snapshot has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another application modifies a table during a write. The write is aborted and can be retried."""


class Manifest(NamedTuple):
    """Maps each subfolder of a committed version, e.g. `day=2026-03-31/piece=1`, to the last version that wrote to it.

    If that write was an append, `earlier` lists the versions that hold the remaining rows.
    """

    version: int
    pieces: int
    subfolders: dict[str, int]
    earlier: dict[str, list[int]] = {}

    def holders(self, subfolder: str) -> list[int]:
        """Return all versions that contain current rows of a subfolder."""
        return (
            [*self.earlier.get(subfolder, ()), self.subfolders[subfolder]]
            if subfolder in self.subfolders
            else []
        )

    def paths(self, subfolders: Iterable[str]) -> list[str]:
        return [
            _path(version, name)
            for name in subfolders
            for version in self.holders(name)
        ]


class Table:
    """A versioned table with one row per `key`, optionally partitioned by the date or name column `partition_by`.

    `pieces` only takes effect on the first write. Rows are assigned to pieces by hashing the first non-partition key
    column, so late-arriving rows for the same point or contract land in the same piece.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        pieces: int = 1,
    ):
        self.spark = spark
        self.key = tuple(key)
        self.partition_by = partition_by
        self._unwritten = Manifest(0, pieces, {})
        self._folder = Folder(spark, path)
        self._writing = threading.Lock()
        table_name = (
            f"mainsight_{hashlib.sha256(self._folder.uri.encode()).hexdigest()[:16]}"
        )
        self._entry = ExternalTable(spark, table_name, self._folder.uri)

    def contents(self) -> Manifest:
        """Return the manifest of the latest committed version, or of version 0 before the first commit."""
        for version in reversed(self._started()):
            if self._folder.has(_path(version, _FINISHED_FILE)):
                return Manifest(
                    **json.loads(self._folder.read_text(_path(version, _CONTENTS_FILE)))
                )
        return self._unwritten

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.contents().version > 0

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return (
            sorted(set(map(_parse_partition_value, self.contents().subfolders)))
            if self.partition_by
            else []
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the subfolders (partition pieces) that `rows` belong to, for passing to `read`."""
        return list(self._tally(rows, self.contents()))

    def subfolder(self) -> Column:
        """Return an expression for the name of each row's subfolder."""
        return self._subfolder(self.contents())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally only from the given partitions. Later writes do not affect the result."""
        manifest = self.contents()
        schema = self._schema(manifest.version)
        requested = set(manifest.subfolders if partitions is None else partitions)
        selected = (
            name
            for name in sorted(manifest.subfolders)
            if name in requested or _parse_partition_value(name) in requested
        )
        paths = (f"{self._folder.uri}/{path}" for path in manifest.paths(selected))
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.uri)
            .parquet(*paths)
            .select(schema.names)
        )

    def live(self) -> DataFrame:
        """Return a catalog-backed DataFrame that reflects this session's later writes, for use in views.

        A query planned while a write is swapping its pieces in the catalog may miss those pieces.
        """
        return self._through_catalog(with_size=True)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        with self._writing:
            base = self.contents()
            self._write(base, self._balanced(rows, base), cleared=base.subfolders)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. Only for tables that are not split into pieces."""
        with self._writing:
            base = self.contents()
            self._write(base, self._balanced(rows, base))

    def replace_partition(self, value: str, rows: DataFrame) -> DataFrame:
        """Overwrite partition `value` with `rows`, which omit the partition column, and return them from storage."""
        subfolder = f"{self.partition_by}={value}"
        schema = StructType(list(rows.schema)).add(self.partition_by, "string")
        with self._writing:
            path = self._add_version(
                self.contents(),
                schema,
                lambda path: rows.write.parquet(f"{path}/{subfolder}"),
            )
        return self.spark.read.schema(rows.schema).parquet(f"{path}/{subfolder}")

    def replace_groups(self, group_keys: DataFrame, rows: DataFrame) -> None:
        """Delete the existing rows that match `group_keys` on all of its columns, and insert `rows` instead.

        Every row in `rows` must belong to one of these groups or to a new partition.
        """
        with self._writing:
            base = self.contents()
            if base.version:
                subfolder_counts = self._tally(group_keys, base)
                self._write(
                    base,
                    self._rewritten(base, subfolder_counts, group_keys, rows),
                    cleared=subfolder_counts,
                )
            else:
                self._write(base, self._balanced(rows, base))

    def upsert(
        self,
        batch: DataFrame,
        *,
        key: Sequence[str] = (),
        insert_only: Sequence[str] = (),
        newer_by: Sequence[str] = (),
        in_ranges: bool = False,
    ) -> int:
        """Upsert a batch with unique keys using `merge_rows`, and return the number of rows inserted or updated.

        Only the pieces affected by the batch are read, and only those in which an existing value changes are
        rewritten. A batch of new keys is therefore simply appended, and reloading the same rows writes nothing. `key`
        can be a subset of the table's key if that is enough to match this batch.

        Set `in_ranges` if the batch is deterministic and range-partitioned, so that each task holds a bounded range
        ordered by table partition. New partitions are then written directly, without a shuffle.
        """
        key = list(key or self.key)
        with self._writing:
            base, new_partition_df = self.contents(), None
            if in_ranges and self.partition_by and base.pieces == 1:
                if not base.version:
                    self._write(base, batch)
                    return self.read().count()
                partition_exists = self._subfolder(base).isin(list(base.subfolders))
                batch, new_partition_df = batch.filter(partition_exists), batch.filter(
                    ~partition_exists
                )
            elif not base.version:
                # Count after the last shuffle so that retried tasks are not counted twice.
                metrics = Observation()
                self._write(
                    base,
                    self._balanced(batch, base).observe(
                        metrics, F.count(F.lit(1)).alias("rows")
                    ),
                )
                return metrics.get["rows"]

            batch = materialize(batch)
            batch, subfolder_counts, new_key_df = self._contested(batch, key, base)
            existing_df = self._matching(
                subfolder_counts, batch.select(key), "left_semi"
            )
            merge = partial(
                merge_rows,
                key=key,
                insert_only=insert_only,
                newer_by=newer_by,
                differs=_IS_CHANGED,
            )
            upserted_df = materialize(
                merge(existing_df, batch).filter(F.col(CHANGE_TYPE) != KEPT)
            )
            if new_key_df is not None:
                upserted_df = upserted_df.unionByName(
                    merge(self.read([]).limit(0), new_key_df)
                )
            count_exprs = (
                F.count("*"),
                F.count_if(_IS_CHANGED),
                F.count_if(F.col(_IS_CHANGED) & (F.col(CHANGE_TYPE) == UPDATED)),
            )
            merge_stats = (
                upserted_df.groupBy(self._subfolder(base)).agg(*count_exprs).collect()
            )
            update_counts = {
                subfolder: updated
                for subfolder, _, changed, updated in merge_stats
                if changed
            }
            if update_counts or (
                new_partition_df is not None
                and not new_partition_df.select(self.partition_by).isEmpty()
            ):
                self._write_changes(
                    base,
                    upserted_df.filter(_IS_CHANGED).drop(_IS_CHANGED),
                    key,
                    update_counts,
                    new_partition_df,
                )
            new_row_count = (
                0
                if new_partition_df is None
                else self.read(
                    self.contents().subfolders.keys() - base.subfolders
                ).count()
            )
            return new_row_count + sum(upserted for _, upserted, *_ in merge_stats)

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows that match `keys` on all of its columns. Nothing is written if no row matches."""
        with self._writing:
            base = self.contents()
            if base.version:
                matched_keys = materialize(
                    self._matching(self._tally(keys, base), keys, "left_semi").select(
                        keys.columns
                    )
                )
                if subfolder_counts := self._tally(matched_keys, base):
                    self._write(
                        base,
                        self._rewritten(
                            base, subfolder_counts, matched_keys, self.read([])
                        ),
                        cleared=subfolder_counts,
                    )

    def superseded_folders(self) -> list[str]:
        """List the folders that no new reader needs, for a retention job to expire. This library never deletes them."""
        manifest = self.contents()
        active_versions, superseded = {
            version
            for name in manifest.subfolders
            for version in manifest.holders(name)
        }, []
        for version in (
            version for version in self._started() if version < manifest.version
        ):
            names = (
                self._subfolders_in(version, manifest)
                if version in active_versions
                else [""]
            )
            superseded += [
                _path(version, name)
                for name in names
                if version not in manifest.holders(name)
            ]
        return [f"{self._folder.uri}/{folder}" for folder in superseded]

    def _started(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self._folder.find(f"{_VERSION_PREFIX}*")
        )

    def _schema(self, version: int) -> StructType:
        if not version:
            raise TableNotFoundError(f"Nothing is stored at {self._folder.uri}")
        return StructType.fromJson(
            json.loads(self._folder.read_text(_path(version, _SCHEMA_FILE)))
        )

    def _through_catalog(self, with_size: bool = False) -> DataFrame:
        """Sync the catalog table's partitions with the current subfolders, then read it."""
        with _registration_lock:
            manifest = self.contents()
            schema = self._schema(manifest.version)
            self._entry.declare(
                schema, [_VERSION, *self._levels(manifest)], self._buckets(manifest)
            )
            self._entry.show_only(manifest.paths(manifest.subfolders))
            _registered_tables.add(self._entry.name)
            if with_size:
                self._entry.measure()
            return self._entry.read().select(schema.names)

    def _levels(self, manifest: Manifest) -> dict[str, Column]:
        """Return the physical partition columns that make up a subfolder path."""
        partition_cols = (
            {self.partition_by: F.col(self.partition_by)} if self.partition_by else {}
        )
        if manifest.pieces > 1:
            partition_cols[_PIECE] = F.pmod(self._piece_hash(), F.lit(manifest.pieces))
        return partition_cols

    def _piece_hash(self) -> Column:
        return F.xxhash64(next(name for name in self.key if name != self.partition_by))

    def _buckets(self, manifest: Manifest) -> BucketSpec | None:
        return None

    def _subfolder(self, manifest: Manifest) -> Column:
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(NULL_PARTITION)),
            )
            for name, value in self._levels(manifest).items()
        )
        return F.concat_ws("/", *path_segments)

    def _tally(self, rows: DataFrame, manifest: Manifest) -> dict[str, int]:
        """Count the rows per subfolder."""
        return dict(rows.groupBy(self._subfolder(manifest)).count().collect())

    def _subfolders_in(self, version: int, manifest: Manifest) -> list[str]:
        if not (pattern := "/".join(f"{name}=*" for name in self._levels(manifest))):
            return [""]
        return [
            path.partition("/")[2]
            for path in self._folder.find(_path(version, pattern))
        ]

    def _balanced(self, rows: DataFrame, manifest: Manifest) -> DataFrame:
        """Rebalance by subfolder to avoid small files while still spreading a large subfolder over many tasks."""
        partition_cols = self._levels(manifest)
        return (
            rows.withColumns(partition_cols).hint("rebalance", *partition_cols)
            if partition_cols
            else rows
        )

    def _rows_of(self, subfolders: Iterable[str]) -> DataFrame:
        return self.read(subfolders)

    def _same_key(self, names: Sequence[str]) -> Column:
        return reduce(
            and_,
            (
                F.col(f"stored.{name}").eqNullSafe(F.col(f"keys.{name}"))
                for name in names
            ),
        )

    def _contested(
        self, batch: DataFrame, key: Sequence[str], base: Manifest
    ) -> tuple[DataFrame, dict[str, int], DataFrame | None]:
        """Return the rows to merge, their counts per subfolder, and the pure inserts if enough can skip the join.

        A row cannot match if no existing row shares its first key column, e.g. when a feed has its own set of points.
        That column has lower cardinality than the full key, so a `sieve` prefilter on it stays selective even when one
        on the full key would be saturated.
        """
        subfolder_counts = self._tally(batch, base)
        key_cols = [name for name in key if name != self.partition_by]
        if len(key_cols) > 1 and not row_count_fits_broadcast(
            batch.select(*key), sum(subfolder_counts.values())
        ):
            candidate_df, unmatched_df = sieve(
                batch, self.read(subfolder_counts).select(key_cols[0])
            )
            candidate_counts = self._tally(candidate_df, base)
            if 2 * sum(candidate_counts.values()) < sum(subfolder_counts.values()):
                return candidate_df, candidate_counts, unmatched_df
        return batch, subfolder_counts, None

    def _matching(
        self, subfolder_counts: dict[str, int], keys: DataFrame, how: str
    ) -> DataFrame:
        """Run a null-safe semi or anti join of the existing rows with `keys`.

        Small key sets are broadcast to avoid a shuffle. Otherwise, only rows that pass a key prefilter are shuffled.
        """
        existing_df = self._rows_of(subfolder_counts)
        join_condition = self._same_key(keys.columns)
        if row_count_fits_broadcast(keys, sum(subfolder_counts.values())):
            return existing_df.alias("stored").join(
                F.broadcast(keys).alias("keys"), join_condition, how
            )
        candidate_df, unmatched_df = sieve(existing_df, keys)
        joined_df = candidate_df.alias("stored").join(
            keys.alias("keys"), join_condition, how
        )
        return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df

    def _rewritten(
        self,
        base: Manifest,
        subfolder_counts: dict[str, int],
        keys: DataFrame,
        rows: DataFrame,
    ) -> DataFrame:
        """Return the data of the given subfolders with `rows` replacing the matches of `keys`, ready to write."""
        retained_df = self._matching(subfolder_counts, keys, "left_anti")
        return self._balanced(
            retained_df.unionByName(rows, allowMissingColumns=True), base
        )

    def _write_changes(
        self,
        base: Manifest,
        changes: DataFrame,
        key: list[str],
        update_counts: dict[str, int],
        new_partition_df: DataFrame | None,
    ) -> None:
        """Write inserts and updates. `update_counts` has the number of updates for every subfolder with either.

        `new_partition_df` holds the rows of new partitions, which are written to the same version without a shuffle.
        """
        to_rewrite = {
            name: count
            for name, count in update_counts.items()
            if count or len(base.holders(name)) >= MAX_FOLDERS_PER_PIECE
        }
        rows = changes.drop(CHANGE_TYPE)
        updated_keys = changes.filter(F.col(CHANGE_TYPE) == UPDATED).select(key)
        balanced_df = (
            self._rewritten(base, to_rewrite, updated_keys, rows)
            if to_rewrite
            else self._balanced(rows, base)
        )
        output_dfs = [balanced_df] if update_counts else []
        if new_partition_df is not None:
            output_dfs.append(new_partition_df.to(self.read([]).schema))

        def write_data(path: str) -> None:
            for df in output_dfs:
                self._fill(base, df, path)

        self._add_version(
            base,
            balanced_df.drop(_PIECE).schema,
            write_data,
            appended=update_counts.keys() - to_rewrite.keys(),
        )

    def _write(
        self,
        base: Manifest,
        balanced_df: DataFrame,
        cleared: Iterable[str] = (),
        appended: Iterable[str] = (),
    ) -> None:
        self._add_version(
            base,
            balanced_df.drop(_PIECE).schema,
            partial(self._fill, base, balanced_df),
            cleared,
            appended,
        )

    def _fill(self, base: Manifest, rows: DataFrame, path: str) -> None:
        writer = rows.write
        if partition_cols := list(self._levels(base)):
            writer = rows.sortWithinPartitions(
                *partition_cols, *self.key
            ).write.partitionBy(*partition_cols)
        writer.mode("append").parquet(path)

    def _add_version(
        self,
        base: Manifest,
        schema: StructType,
        write_data: Callable[[str], None],
        cleared: Iterable[str] = (),
        appended: Iterable[str] = (),
    ) -> str:
        """Write and commit the next version, and return its path.

        Its subfolders replace older ones unless listed in `appended`. Existing data in `cleared` is always dropped.
        """
        version = max(self._started(), default=0) + 1
        # An empty version has no data to infer a schema from. Creating this file fails if the version is already taken.
        self._folder.create_file(_path(version, _SCHEMA_FILE), schema.json())
        write_data(path := f"{self._folder.uri}/{_path(version)}")
        if self.contents().version != base.version:
            raise ConcurrentWriteError(
                f"Another application wrote to {self._folder.uri} in the meantime"
            )
        retained = {
            name: base.subfolders[name]
            for name in base.subfolders.keys() - set(cleared)
        }
        written = dict.fromkeys(self._subfolders_in(version, base), version)
        earlier = {
            name: versions
            for name, versions in base.earlier.items()
            if name in retained and name not in written
        }
        earlier |= {name: base.holders(name) for name in appended if name in retained}
        manifest = Manifest(version, base.pieces, retained | written, earlier)
        self._folder.create_file(
            _path(version, _CONTENTS_FILE), json.dumps(manifest._asdict())
        )
        self._folder.create_file(_path(version, _FINISHED_FILE))
        if self._entry.name in _registered_tables:
            self._through_catalog()
        return path


def _path(version: int, below: str = "") -> str:
    return f"{_VERSION_PREFIX}{version}/{below}".rstrip("/")


def _parse_partition_value(subfolder: str) -> str:
    return subfolder.partition("/")[0].partition("=")[2]
