"""Test syncing successive entry application exports: deletes, preserved rows and conflict resolution."""

from datetime import date

import pytest
from mainsight.plans.entry_state import sync_from_export
from mainsight.sources.entry_database import EntryDatabase
from mainsight.sources.inputs import Inputs
from tests.building import (
    at,
    make_batch,
    command,
    make_line,
    collect_sorted,
    write_table,
)
from tests.test_entry_commands import REFERENCE_TABLES

HISTORY = [{"verdict": "rejete", "corrections": [{"note": "Vu"}]}]
HANDOFFS = {
    "transfers": [{"is_done": False}],
    "change_requests": [{"request_state": "en_attente"}],
}


@pytest.fixture
def export(spark, inputs_of):
    def make_export(batches, lines, commands=(), is_partial=False) -> Inputs:
        input_dir = inputs_of(
            entry_batches=batches,
            entry_lines=lines,
            app_actions=commands,
            **REFERENCE_TABLES
        )
        return Inputs(spark, input_dir, is_partial)

    return make_export


def test_only_full_export_deletes_or_restores_rows(warehouse, export):
    batches = [make_batch(1), make_batch(2)]
    lines = [
        make_line(1, 1, "soumis"),
        make_line(2, 1, "soumis"),
        make_line(3, 2, "brouillon"),
    ]

    def sync_and_get_ids(*args, **kwargs) -> tuple:
        entry_tables = sync_from_export(warehouse, export(*args, **kwargs))
        return collect_sorted(entry_tables.batches, "batch_id"), collect_sorted(
            entry_tables.lines, "line_id"
        )

    sync_from_export(warehouse, export(batches, lines))
    assert sync_and_get_ids(
        [make_batch(3)], [make_line(4, 9, "soumis")], is_partial=True
    ) == ([1, 2, 3], [1, 2, 3, 4])
    # Line 3 is still in this export, but deleting its batch cascades to it.
    assert sync_and_get_ids(batches[:1], [lines[0], lines[2]]) == ([1], [1])
    assert sync_and_get_ids(batches, lines, is_partial=True) == ([1], [1])
    assert sync_and_get_ids(batches, lines) == ([1, 2], [1, 2, 3])


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    # Stub the database reads; the JDBC URL is a placeholder.
    bounds_df = spark.sql("VALUES (3, 90)")
    monkeypatch.setattr(
        EntryDatabase,
        "read",
        lambda *_, **options: bounds_df if "query" in options else options,
    )
    assert EntryDatabase({"url": "jdbc:none"}, connections=4).table(
        spark, "validation"
    ) == {
        "dbtable": "app_staging.validation",
        "partitionColumn": "id_validation",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
