"""End-to-end CLI tests, from a failed first nightly run to SQL over the published views."""

import shutil

import pytest

from mainsight.cli import main
from mainsight.operators.entries.batches import batch_status
from mainsight.operators.quality.integrity import repeated_keys
from mainsight.plans import full_run
from mainsight.plans.runs import CLEANED, EXTRACTED, REJECTED
from mainsight.queries import sql
from mainsight.queries.catalog import QUERIES
from mainsight.storage.warehouse import Warehouse
from tests.building import (
    at,
    collect_sorted,
    make_point,
    make_reading,
    make_sheet,
    make_unit,
    make_workbook_from_cells,
    write_table,
)
from tests.comparing import connect_duckdb


@pytest.fixture(scope="module")
def nights(spark, small_data, tmp_path_factory):
    """Return the warehouse and exit codes after two loads: one missing the SCADA archive, then a full rerun."""
    base_dir = tmp_path_factory.mktemp("nights")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    incomplete_dir = shutil.copytree(
        small_data,
        base_dir / "inputs",
        ignore=shutil.ignore_patterns("scada_archive.*"),
    )
    options = [
        "--warehouse",
        warehouse.root,
        "--as-of",
        "2026-04-01",
        "--scada-since",
        "2026-01-01",
    ]
    exit_codes = [
        main(
            [
                "load",
                "--inputs",
                str(incomplete_dir),
                *options,
                "--skip",
                "billing",
                "--no-checks",
            ],
            spark,
        ),
        main(["load", "--inputs", small_data, *options], spark),
    ]
    return warehouse, exit_codes


def test_failed_feed_is_reported_without_blocking_other_feeds(nights):
    warehouse, exit_codes = nights
    summaries = warehouse.snapshots("full_run", "summary")
    first_run, second_run = (
        dict(collect_sorted(summaries.read(run_id), "feed", "status"))
        for run_id in summaries.run_ids()
    )
    assert exit_codes == [1, 0]
    assert second_run == dict.fromkeys(full_run.FEEDS, "succeeded")
    assert first_run == second_run | {"scada": "failed", "billing": "skipped"}


@pytest.mark.parametrize("stage", [EXTRACTED, CLEANED, REJECTED])
def test_each_feed_writes_stage_snapshots_per_run(nights, stage):
    run_counts = {
        feed: len(nights[0].snapshots(feed, stage).run_ids()) for feed in full_run.FEEDS
    }
    assert run_counts == dict.fromkeys(full_run.FEEDS, 2) | {"scada": 1, "billing": 1}


def test_checks_only_skips_load_and_detects_duplicate_key(
    spark, nights, small_data, warehouse, capsys
):
    balance_df = nights[0].read("balance")
    warehouse.table("balance").replace(balance_df.union(balance_df.limit(1)))
    assert (
        main(
            [
                "load",
                "--inputs",
                small_data,
                "--warehouse",
                warehouse.root,
                "--checks-only",
            ],
            spark,
        )
        == 1
    )
    assert (
        "1 repeated keys" in capsys.readouterr().out
        and not warehouse.table("readings").exists()
    )


def test_only_option_loads_single_feed(spark, small_data, warehouse):
    assert (
        main(
            [
                "load",
                "--inputs",
                small_data,
                "--warehouse",
                warehouse.root,
                "--only",
                "balance",
            ],
            spark,
        )
        == 0
    )
    assert (
        warehouse.table("balance").exists() and not warehouse.table("readings").exists()
    )
    summary_df = warehouse.snapshots("full_run", "summary").read()
    assert collect_sorted(summary_df.filter("status = 'succeeded'"), "feed") == [
        "balance"
    ]


def test_refresh_status_uses_stored_readings(spark, nights, small_data):
    path_args = ["--inputs", small_data, "--warehouse", nights[0].root]
    assert main(["refresh-status", *path_args, "--as-of", "2026-04-01"], spark) == 0
    assert (
        not nights[0].read("point_status").filter("last_activity IS NOT NULL").isEmpty()
    )


def test_spreadsheets_update_reference_data_and_override_earlier_exports(
    spark, inputs_of, warehouse, tmp_path
):
    path_args = [
        "--inputs",
        inputs_of(service_units=[make_unit(1, "zone", "NORD")]),
        "--warehouse",
        warehouse.root,
    ]

    def run_with_spreadsheet(folder: str, feed: str, rows: list, *command: str) -> None:
        (tmp_path / folder / feed).mkdir(parents=True)
        (tmp_path / folder / feed / "a.xlsx").write_bytes(
            make_workbook_from_cells(make_sheet(feed, rows))
        )
        assert (
            main(
                [*command, *path_args, "--spreadsheets", str(tmp_path / folder)], spark
            )
            == 0
        )

    run_with_spreadsheet(
        "lists",
        "allocation",
        [["loc_sec", "NOM_ETAGE"], ["1_2", "nord"]],
        "reference-data",
    )
    for month, volumes in {"january": [1, 2, 3], "february": [4]}.items():
        rows = [
            ["police", "loc", "sec", "dt_rlv02", "CONSO"],
            *(["c", 1, 2, at("2026-01-05"), v] for v in volumes),
        ]
        run_with_spreadsheet(month, "billing", rows, "load", "--only", "billing")
        assert collect_sorted(
            warehouse.read("consumption"), "zone_code", "actual_volume"
        ) == [("NORD", volumes[-1])]


def test_superseded_lists_only_unreferenced_directories(spark, nights, capsys):
    assert main(["superseded", "--warehouse", nights[0].root], spark) == 0
    superseded_dirs = [
        line.partition("/tables/")[2] + "/"
        for line in capsys.readouterr().out.splitlines()
    ]
    active_files = [
        path
        for table in ("readings", "balance", "indicators")
        for path in nights[0].read(table).inputFiles()
    ]
    assert superseded_dirs and not any(
        directory in path for directory in superseded_dirs for path in active_files
    )


def test_stream_processes_available_files_and_terminates(
    spark, inputs_of, warehouse, tmp_path
):
    (tmp_path / "arrivals").mkdir()
    readings = [
        make_reading(f"2026-01-01 {hour:02d}:00", hour + 3) for hour in range(10)
    ]
    write_table(tmp_path / "arrivals" / "night.parquet", "sensor_readings", readings)
    path_args = [
        "--inputs",
        inputs_of(measure_points=[make_point()]),
        "--warehouse",
        warehouse.root,
    ]
    assert (
        main(["stream", *path_args, "min-flow", str(tmp_path / "arrivals")], spark) == 0
    )
    assert collect_sorted(warehouse.read("daily_min_flow"), "min_flow") == [3]


def test_queries_are_listed_and_run_by_name(spark, small_data, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["query", "--inputs", small_data, "point_catalog"], spark) == 0
    assert "point_type" in capsys.readouterr().out


def test_period_balance_reads_csv_and_rejects_invalid_periods(
    spark, inputs_of, warehouse, tmp_path
):
    counter_readings = [
        make_reading(f"2026-01-0{day} 08:00", 10 * day * day, "INDEX")
        for day in range(1, 5)
    ]
    QUERIES["readings_load"](
        spark,
        inputs_of(sensor_readings=counter_readings, measure_points=[make_point()]),
        warehouse.root,
    )
    periods = [
        "2026-01-01,2026-01-03",
        " 2026-01-02,2026-02-01",
        "2026-01-03,2026-01-02",
        "2026-01-01,2026-02-30",
    ]
    (path := tmp_path / "periods.csv").write_text(
        "\n".join(["period_start,period_end", *periods, periods[0]])
    )
    assert (
        main(["period-balance", "--warehouse", warehouse.root, str(path)], spark) == 1
    )
    volumes = collect_sorted(
        warehouse.read("period_balance"), "period_type", "period_volume"
    )
    assert sorted(volumes) == [
        ("CUSTOM", 80),
        ("CUSTOM", 120),
        ("MOIS", 150),
        ("SEMAINE", 150),
    ]
    rejected_df = warehouse.snapshots("period_balance", REJECTED).read()
    assert collect_sorted(rejected_df, "reject_reason") == [
        "date_invalide",
        "periode_inversee",
    ]
