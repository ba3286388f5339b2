"""Read landing folders into a DataFrame of `file_path`, `modified_at`, `content` and `is_oversized`.

Spark's reader skips empty files and names that start with `_` or `.`, collects the whole listing on the driver, and
cannot read only the files selected by a join. The executors therefore list and read the folders directly through
`pyarrow.fs`. The traversal is breadth-first: the folders found at each depth are repartitioned before they are listed,
so the work is spread across tasks wherever the tree branches. A `PathFilter` prunes the traversal, so backup folders
are never listed and excluded files are never read.
"""

import logging
import sys
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mainsight.operators.core.frames import create_single_row_df, union_all
from mainsight.session import materialize_as_table
from mainsight.sources.schemas import SCHEMAS
from mainsight.storage.folders import Folder

log = logging.getLogger(__name__)

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files above this size are too large to parse in a single task.
OVERSIZED = "is_oversized"
OVERSIZED_BYTES = 16 * 2**20

_ENTRY_SCHEMA = (
    "root string, uri string, below string, length bigint, modified_ms bigint"
)
_BYTES_PER_BATCH = 16 * 2**20
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 128 * 2**20
_FILES_PER_TASK = 2_000
_FOLDERS_PER_TASK = 200


class HiddenFilesError(OSError):
    """Raised when a folder that only Spark's reader can open contains files that the reader would skip."""


class PathFilter(NamedTuple):
    """Predicates on `file_path`: which `files` to include and which `folders` under a root to traverse."""

    files: Column | bool = True
    folders: Column | bool = True


ALL_FILES = PathFilter()


def build_landing_roots(folder: str, subfolders: Iterable[str]) -> dict[str, str]:
    """Map each subfolder name to its path under the landing folder."""
    return {name: f"{str(folder).rstrip('/')}/{name}" for name in subfolders}


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    subfolders: Iterable[str],
    only: PathFilter = ALL_FILES,
) -> DataFrame:
    """Read the files under the given subfolders, with paths relative to `folder`."""
    return read_files(spark, build_landing_roots(folder, subfolders), only)


def read_files(
    spark: SparkSession, roots: Mapping[str, str], only: PathFilter = ALL_FILES
) -> DataFrame:
    """Read the matching files under several roots, in any location. A missing root only logs a warning.

    `roots` maps a short name to a folder, and `file_path` is that name followed by the path relative to the folder.
    Files are never skipped silently: if `pyarrow.fs` cannot open a root and Spark's reader would skip some of its
    files, `HiddenFilesError` is raised.
    """
    uris = _filter_existing_roots(spark, roots)
    listable_roots = {name: uri for name, uri in uris.items() if _is_listable(uri)}
    dfs = [
        _read_with_spark(spark, name, uris[name]).filter(F.lit(only.files))
        for name in uris
        if name not in listable_roots
    ]
    if listable_roots:
        dfs.append(with_content(list_files(spark, listable_roots, only)))
    return (
        union_all(dfs) if dfs else spark.createDataFrame([], SCHEMAS["landing_files"])
    )


def list_files(
    spark: SparkSession, roots: Mapping[str, str], only: PathFilter = ALL_FILES
) -> DataFrame:
    """List the matching files with `file_path`, `modified_at`, `length` and the location columns `with_content` needs.

    Each depth is materialized as it is listed, so the result does not change when new files arrive. Each folder is
    listed by a single task, because file systems cannot split a listing.
    """
    uris = _filter_existing_roots(spark, roots)
    if not uris:
        raise FileNotFoundError(
            f"None of the folders exists: {', '.join(map(str, roots.values()))}"
        )
    null_bigint = F.lit(None).cast("bigint")
    is_folder = F.col("length").isNull()
    frontier = union_all(
        create_single_row_df(
            spark,
            root=name,
            uri=uri,
            below="",
            length=null_bigint,
            modified_ms=null_bigint,
        )
        for name, uri in uris.items()
    )
    file_dfs, n_folders = [], len(uris)
    while n_folders:
        listing = _repartition_entries(
            frontier, n_folders, n_folders // _FOLDERS_PER_TASK
        ).mapInArrow(_list_folder_entries, _ENTRY_SCHEMA)
        is_selected = F.when(is_folder, only.folders).otherwise(only.files)
        listing = (
            listing.withColumn("file_path", F.concat("root", "below"))
            .filter(is_selected)
            .drop("file_path")
        )
        entries = materialize_as_table(
            listing.observe(
                observation := Observation(), F.count_if(is_folder).alias("folders")
            )
        )
        file_dfs.append(entries.filter(~is_folder))
        frontier = entries.filter(is_folder)
        n_folders = observation.get["folders"]
    return union_all(file_dfs).withColumns(
        {
            "file_path": F.concat("root", "below"),
            "modified_at": F.timestamp_millis("modified_ms").cast("timestamp_ntz"),
        }
    )


def with_content(listed: DataFrame) -> DataFrame:
    """Read the content of the files returned by `list_files`, omitting any deleted since they were listed.

    The listing is repartitioned before the files are opened. With a filter on `is_oversized`, only the matching files
    are opened.
    """
    is_oversized = F.col("length") > OVERSIZED_BYTES
    size_stats = listed.groupBy(is_oversized).agg(
        F.count("*"), F.sum("length")
    ).collect() or [(False, 1, 0)]
    return union_all(
        _repartition_entries(
            listed.filter(is_oversized == flag),
            n_files,
            max(n_bytes // _BYTES_PER_TASK, n_files // _FILES_PER_TASK),
        )
        .mapInArrow(_read_contents, SCHEMAS["landing_files"])
        .withColumn(OVERSIZED, F.lit(flag))
        for flag, n_files, n_bytes in size_stats
    )


def _repartition_entries(
    entries: DataFrame, n_entries: int, min_partitions: int
) -> DataFrame:
    return entries.repartition(
        min(
            n_entries,
            max(min_partitions, entries.sparkSession.sparkContext.defaultParallelism),
        )
    )


def _read_with_spark(spark: SparkSession, name: str, uri: str) -> DataFrame:
    """Read from a file system that only Hadoop supports, using Hadoop's file count to detect files that Spark skips."""
    n_files = Folder(spark, uri).file_count()
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(uri)
    )
    if (n_hidden := n_files - files.count()) > 0:
        raise HiddenFilesError(
            f"{n_hidden} files below {uri} are empty or have a path with a name starting _ or ."
        )
    return files.select(
        F.concat(F.lit(name), F.substr("path", F.lit(len(uri) + 1))).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
        (F.col("length") > OVERSIZED_BYTES).alias(OVERSIZED),
    )


def _filter_existing_roots(
    spark: SparkSession, roots: Mapping[str, str]
) -> dict[str, str]:
    existing = {}
    for name, path in roots.items():
        folder = Folder(spark, path)
        if folder.exists():
            existing[name] = folder.uri
        else:
            log.warning("The %s folder is missing and is skipped: %s", name, folder.uri)
    return existing


def _is_listable(uri: str) -> bool:
    try:
        _resolve_filesystem(uri)
    except (pa.ArrowException, OSError) as exc:
        log.info("Spark's own reader takes over below %s: %s", uri, exc)
        return False
    return True


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _list_folder_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each folder. Subfolders have a null length; pipes and broken links are skipped."""
    for batch in batches:
        roots = {
            uri: _resolve_filesystem(uri) for uri in batch["uri"].unique().to_pylist()
        }
        for folder in batch.to_pylist():
            fs, root = roots[folder["uri"]]
            file_infos = fs.get_file_info(
                FileSelector(root + folder["below"], allow_not_found=True)
            )
            file_infos = [
                info
                for info in file_infos
                if info.type in (FileType.File, FileType.Directory)
            ]
            for start in range(0, len(file_infos), _ENTRIES_PER_BATCH):
                entries = [
                    folder
                    | {"below": f"{folder['below']}/{info.base_name}"}
                    | (
                        {"length": info.size, "modified_ms": info.mtime_ns // 10**6}
                        if info.is_file
                        else {}
                    )
                    for info in file_infos[start : start + _ENTRIES_PER_BATCH]
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = batch.select(["file_path", "modified_at"]).schema.append(
            pa.field("content", pa.binary())
        )
        roots = {
            uri: _resolve_filesystem(uri) for uri in batch["uri"].unique().to_pylist()
        }
        buffer, buffered_bytes = [], 0
        for entry in batch.to_pylist():
            fs, root = roots[entry["uri"]]
            try:
                with fs.open_input_file(root + entry["below"]) as stream:
                    buffer.append(entry | {"content": stream.read()})
            except FileNotFoundError:
                continue
            if (buffered_bytes := buffered_bytes + entry["length"]) > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)
