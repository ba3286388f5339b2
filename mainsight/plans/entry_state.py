"""Maintain the current state of the entry tables: the latest export with all commands applied.

The five tables are stored as partitions of the `entries` table, alongside the last export's change markers, tombstones
for records deleted by exports, and logs of the processed exports and commands. A single write updates them atomically,
so an interrupted job changes nothing. Each write replaces only the rows of the affected batches.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import timestamp_ntz_literal
from mainsight.operators.core.frames import create_single_row_df, union_all
from mainsight.operators.entries import exports, states
from mainsight.operators.entries.tables import EntryTables
from mainsight.plans.runs import Run, new_run_id
from mainsight.session import materialize_as_table
from mainsight.sources.inputs import Inputs
from mainsight.sources.schemas import SCHEMAS
from mainsight.storage.warehouse import Warehouse

COMMANDS = "commands"
EXPORTED = "exported"
TOMBSTONES = "tombstones"

_TABLE, _PART = "entries", "part"
# Each stored export adds a partition named `delivery_<previous table version>_<file fingerprint>`.
_DELIVERY, _UNKNOWN_FILES = "delivery", "unknown"


def sync_from_export(warehouse: Warehouse, inputs: Inputs) -> EntryTables:
    """Merge the export into the stored state, initialising it if needed, and return the tables read back from storage.

    Records missing from a full export are deleted; `inputs.is_partial_export` marks one that lists only some records.
    See `exports.merge_export` for the merge rules. An export that was already loaded writes nothing, and is not even
    read if its files are unchanged. An export that looks truncated raises `IncompleteExportError` unless
    `inputs.confirms_deletions` is set.
    """
    exported = EntryTables.from_export(inputs.entry_batches, inputs.entry_lines)
    table = warehouse.table(_TABLE)
    if not table.exists():
        store_changes(warehouse, inputs, exported, exported, exported.batches, {})
        return read_stored_entries(warehouse)

    before = read_stored_entries(warehouse)
    if _is_delivery_already_loaded(warehouse, inputs):
        return before
    previous_marks = table.read([EXPORTED]).select(*exports.MARK_COLUMNS)
    tombstones = read_log(warehouse, TOMBSTONES).select("batch_id", "line_id")
    changes = materialize_as_table(
        exports.export_changes(
            previous_marks,
            _get_export_marks(inputs),
            tombstones,
            inputs.is_partial_export,
        )
    )
    if changes.isEmpty():
        return before
    if not inputs.confirms_deletions:
        exports.require_plausible_deletions(before.lines, changes)
    merged = exports.merge_export(
        before,
        exported,
        previous_marks,
        changes,
        lambda: get_used_ids(warehouse, inputs),
    )
    run = Run(warehouse, "workflow")
    run.together(
        lambda: run.report("outdated_exported_rows", merged.outdated),
        lambda: run.report(
            "twin_batches", exports.twin_batches(merged.entries.batches, changes)
        ),
    )
    logs = {
        TOMBSTONES: merged.deleted.withColumn(
            "changed_at", timestamp_ntz_literal(datetime.now())
        )
    }
    store_changes(
        warehouse,
        inputs,
        before,
        merged.entries,
        merged.touched,
        logs,
        exports.marks_after(previous_marks, changes),
    )
    return read_stored_entries(warehouse)


def resolve_current_entries(warehouse: Warehouse, inputs: Inputs) -> EntryTables:
    """Return the entry tables for a job that writes: `sync_from_export`, or the export itself if no state is stored."""
    if warehouse.table(_TABLE).exists():
        return sync_from_export(warehouse, inputs)
    return EntryTables.from_export(inputs.entry_batches, inputs.entry_lines)


def read_stored_entries(warehouse: Warehouse, is_live: bool = False) -> EntryTables:
    """Read the stored entry tables, including each batch's `batch_state`. Nothing is written."""
    table = warehouse.table(_TABLE)
    rows = table.live() if is_live else table.read()
    empty_inputs = (
        warehouse.spark.createDataFrame([], SCHEMAS[name])
        for name in ("entry_batches", "entry_lines")
    )
    columns = {
        name: df.columns
        for name, df in vars(EntryTables.from_export(*empty_inputs)).items()
    }
    columns["batches"].append("batch_state")
    return EntryTables(
        **{
            name: rows.filter(F.col(_PART) == name).select(columns[name])
            for name in columns
        }
    )


def read_tombstones(warehouse: Warehouse) -> DataFrame:
    """Return every batch and line deleted by an export, with its last stored state and deletion time."""
    return exports.keyed(read_log(warehouse, TOMBSTONES)).select(
        *exports.RECORD,
        "batch_id",
        F.coalesce("line_state", "batch_state").alias("last_state"),
        F.col("changed_at").alias("deleted_at"),
    )


def store_changes(
    warehouse: Warehouse,
    inputs: Inputs,
    before: EntryTables,
    after: EntryTables,
    affected_batches: DataFrame,
    logs: Mapping[str, DataFrame],
    marks: DataFrame | None = None,
) -> None:
    """Overwrite `affected_batches` in the changed tables and append to the logs. The first write stores everything."""
    table = warehouse.table(_TABLE)
    changed, lines = dict(vars(after)), after.lines
    if table.exists():
        affected_batches = materialize_as_table(
            affected_batches.select("batch_id").distinct().hint("rebalance")
        )
        changed_names = {
            name for name in changed if changed[name] is not getattr(before, name)
        }
        changed_names |= {"batches"} if "lines" in changed_names else set()
        changed = {name: changed[name] for name in sorted(changed_names)} | (
            {} if marks is None else {EXPORTED: marks}
        )
        changed = {
            name: df.join(affected_batches, "batch_id", "left_semi")
            for name, df in changed.items()
        }
        lines = lines.join(affected_batches, "batch_id", "left_semi")
    else:
        changed[EXPORTED] = _get_export_marks(inputs)
    if "batches" in changed:
        batches = changed["batches"].drop("batch_state")
        changed["batches"] = states.with_batch_state(batches, lines).select(
            *batches.columns, "batch_state"
        )

    partitions = changed | {f"{name}_{new_run_id()}": df for name, df in logs.items()}
    if EXPORTED in changed:
        delivery_record = create_single_row_df(
            warehouse.spark, changed_at=timestamp_ntz_literal(datetime.now())
        )
        partitions[
            f"{_DELIVERY}_{table.contents().version:012d}_{_get_delivery_fingerprint(inputs)}"
        ] = delivery_record
    rows = union_all(
        df.withColumn(_PART, F.lit(name)) for name, df in partitions.items()
    )
    if table.exists():
        table.replace_groups(
            affected_batches.withColumn(_PART, F.explode(F.lit(list(changed)))), rows
        )
    else:
        table.replace(rows)


def read_log(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Return all rows of a log, such as `COMMANDS` or `TOMBSTONES`, or `None` if no state is stored yet."""
    table = warehouse.table(_TABLE)
    return (
        table.read(part for part in table.partitions() if part.startswith(f"{name}_"))
        if table.exists()
        else None
    )


def get_used_ids(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return every `batch_id` and `line_id` ever exported, stored or referenced by an action. These are never reused."""
    tables = [
        inputs.entry_batches,
        inputs.entry_lines,
        inputs.app_actions,
        warehouse.read_if_stored(_TABLE),
    ]
    return union_all(df for df in tables if df is not None).select(
        "batch_id", "line_id"
    )


def _is_delivery_already_loaded(warehouse: Warehouse, inputs: Inputs) -> bool:
    deliveries = [
        part
        for part in warehouse.table(_TABLE).partitions()
        if part.startswith(f"{_DELIVERY}_")
    ]
    last_fingerprint = (
        deliveries[-1].rpartition("_")[2] if deliveries else _UNKNOWN_FILES
    )
    return (
        last_fingerprint != _UNKNOWN_FILES
        and last_fingerprint == _get_delivery_fingerprint(inputs)
    )


def _get_delivery_fingerprint(inputs: Inputs) -> str:
    """Fingerprint the export files. The same files count as a new delivery if declared full instead of partial."""
    digest = inputs.files_digest("entry_batches", "entry_lines")
    return (
        _UNKNOWN_FILES
        if digest is None
        else f"{'partial' if inputs.is_partial_export else 'whole'}-{digest}"
    )


def _get_export_marks(inputs: Inputs) -> DataFrame:
    return exports.export_marks(inputs.entry_batches, inputs.entry_lines)
