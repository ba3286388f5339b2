"""Command-line interface with one subcommand per scheduled or manual job."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.plans import (
    entry_commands,
    figure_loads,
    full_run,
    name_choices,
    nightly,
    quarantine,
    reference_data,
    references,
    sensor_loads,
)
from mainsight.plans.entry_state import resolve_current_entries
from mainsight.plans.runs import REJECTED, Run
from mainsight.plans.spreadsheets import with_spreadsheets
from mainsight.plans.views import register_published_views, publish_views
from mainsight.queries.catalog import QUERIES
from mainsight.sensor_rules import DEFAULT_RULES, read_rules
from mainsight.session import build_session, materialize_as_table
from mainsight.sources import logger_files
from mainsight.sources.databases import ScadaDatabase, read_scada_database
from mainsight.sources.entry_database import EntryDatabase, read_entry_database
from mainsight.sources.inputs import Inputs
from mainsight.sources.landing import build_landing_roots, read_landing_folder
from mainsight.storage.warehouse import LAYOUTS, Warehouse
from mainsight.streaming import sensors as streams


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if a feed or check failed, or a name or period was rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mainsight").setLevel(logging.INFO)
    if args.command is _list_queries:
        return _list_queries()
    return args.command(spark or build_session(args.master), args) or 0


def _run_full_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the six feeds into the warehouse and run data quality checks."""
    warehouse, inputs = _open_warehouse(spark, args)
    feeds = [
        feed
        for feed in ([args.only] if args.only else full_run.FEEDS)
        if feed not in args.skip
    ]
    failed = False
    if not args.checks_only:
        inputs = _with_spreadsheets(warehouse, inputs, args)
        if args.landing:
            roots = args.rules.logger_roots
            path_filter = logger_files.build_path_filter(args.rules)
            inputs = inputs.with_tables(
                landing_files=read_landing_folder(
                    spark, args.landing, roots, path_filter
                )
            )
        if args.scada_database and "scada" in feeds:
            inputs = inputs.with_tables(
                **read_scada_database(
                    spark, args.scada_database, args.scada_since, args.as_of
                )
            )
        for result in full_run.load_feeds(
            warehouse, inputs, args.as_of, args.scada_since, feeds, args.rules
        ):
            print(
                f"{result.feed:<10} {result.status:<10} {result.seconds:>7.1f} s  {result.error or result.stages}"
            )
            failed |= result.status == full_run.FAILED
        publish_views(warehouse, Inputs(spark, args.inputs))
    if feeds and not args.no_checks:
        failed |= _has_check_failures(
            full_run.check_tables(warehouse, feeds, args.recheck)
        )
    return int(failed)


def _run_nightly_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update points, reprocess quarantined readings, incrementally load logger and SCADA data, and run checks."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Inputs(spark, args.inputs)
    roots = (
        build_landing_roots(args.landing, args.rules.logger_roots)
        if args.landing
        else None
    )
    inputs = _with_spreadsheets(warehouse, inputs, args)
    result = nightly.run_nightly_load(
        warehouse, inputs, args.scada_since, args.rules, roots
    )
    print(
        f"logger     {result.logger}\nscada      {result.scada}\nquarantine {result.recovered} recovered"
    )
    publish_views(warehouse, inputs)
    return int(_has_check_failures(result.checks))


def _has_check_failures(checks_df: DataFrame) -> bool:
    results = sorted(checks_df.collect())
    for feed, table, row_count, duplicate_key_count in results:
        print(
            f"{feed:<10} {table:<12} {row_count:>12} rows, {duplicate_key_count} repeated keys"
        )
    return any(check.repeated_keys for check in results)


def _check_references(spark: SparkSession, args: argparse.Namespace) -> int:
    """List references from stored rows to unknown or inactive points, zones, areas, centres and provinces."""
    dangling_df = materialize_as_table(
        references.find_dangling_references(
            *_open_warehouse(spark, args), from_scratch=args.recheck
        )
    )
    _write_or_show(dangling_df.orderBy(F.desc("problem"), F.desc("row_count")), args)
    return int(
        not dangling_df.filter(F.col("problem") == references.UNLISTED).isEmpty()
    )


def _load_reference_data(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or update the calendar and the reference tables for points, areas, zones, sectors, centres and types."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = _build_inputs(spark, args)
    inputs = _with_spreadsheets(warehouse, inputs, args)
    reference_data.load_all(Run(warehouse, "reference_data"), inputs, args.as_of.date())
    entry_lines = resolve_current_entries(warehouse, inputs).lines
    figure_loads.reload_dimensions(
        warehouse, entry_lines, inputs.service_units, inputs.code_lists
    )
    publish_views(warehouse, inputs)


def _accept_name_suggestions(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add manually approved name suggestions as aliases and load the workbook rows that now match."""
    warehouse = Warehouse(spark, args.warehouse)
    run = Run(warehouse, "reference_data")
    inputs = _with_spreadsheets(warehouse, Inputs(spark, args.inputs), args)
    rejected_count = name_choices.accept_choices(
        run, inputs, spark.read.csv(args.choices, header=True, escape='"')
    )
    name_choices.reload_workbooks(run, inputs)
    if rejected_count:
        warehouse.snapshots(run.job, name_choices.REFUSED_CHOICES).read().show(
            100, truncate=False
        )
    return int(rejected_count > 0)


def _apply_commands(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply pending commands from the data entry application's queue in arrival order."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = _build_inputs(spark, args)
    entry_commands.replay_queue(warehouse, inputs)
    publish_views(warehouse, inputs)
    rejections = entry_commands.refused_commands(warehouse).groupBy(
        "action_code", "refuse_reason"
    )
    rejections.agg(F.count("*").alias("refused_so_far")).orderBy(
        "action_code", "refuse_reason"
    ).show(100, truncate=False)


def _refresh_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the status map from the stored readings."""
    warehouse, inputs = _open_warehouse(spark, args)
    sensor_loads.refresh_point_status(
        warehouse, warehouse.read("readings"), inputs.measure_points, args.as_of
    )


def _recompute_period_volumes(spark: SparkSession, args: argparse.Namespace) -> int:
    """Recompute counter volumes from stored readings for every month, week and custom period in an optional CSV."""
    run = Run(Warehouse(spark, args.warehouse), "period_balance")
    periods_df = (
        spark.read.csv(args.periods, header=True, escape='"') if args.periods else None
    )
    rejected_count = sensor_loads.refresh_period_balance(run, periods_df)
    if rejected_count:
        run.warehouse.snapshots(run.job, REJECTED).read().show(100, truncate=False)
    return int(rejected_count > 0)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess quarantined readings, then stream new files from a folder, resuming from the last checkpoint."""
    warehouse, inputs = _open_warehouse(spark, args)
    points = inputs.measure_points
    options = {"every": args.every, "rules": args.rules}
    quarantine.reprocess_quarantined(warehouse, points, args.rules)

    def read_stream(table: str) -> DataFrame:
        return streams.read_input_stream(spark, args.folder, table)

    match args.stream:
        case "logger":
            roots = build_landing_roots(args.folder, args.rules.logger_roots)
            scan_intervals = {root: int(ticks) for root, ticks in args.ticks_apart}
            query = streams.watch_logger_folders(
                warehouse, roots, points, ticks_apart=scan_intervals, **options
            )
        case "scada":
            archive_df = read_stream("scada_archive")
            since = args.scada_since
            query = streams.ingest_scada_archive(
                warehouse, archive_df, inputs.scada_variables, points, since, **options
            )
        case "point-status":
            query = streams.maintain_point_status(
                warehouse, read_stream("sensor_readings"), points, **options
            )
            if args.every:
                streams.refresh_point_status_on_timer(
                    warehouse, points, every=args.every
                )
        case _:
            query = streams.maintain_daily_min_flow(
                warehouse, read_stream("sensor_readings"), points, **options
            )
    query.awaitTermination()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a read-only SQL statement against the published dashboard views."""
    register_published_views(
        Warehouse(spark, args.warehouse),
        re.findall(r"\w+", args.statement.lower()),
        args.as_of.date(),
    )
    _write_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the input tables."""
    query = QUERIES[args.name]
    writes_to_warehouse = "warehouse_dir" in inspect.signature(query).parameters
    _write_or_show(
        (
            query(spark, args.inputs, warehouse_dir=args.warehouse)
            if writes_to_warehouse
            else query(spark, args.inputs)
        ),
        args,
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the table folders that a retention job may expire once no running query reads them."""
    warehouse = Warehouse(spark, args.warehouse)
    for table_name in LAYOUTS:
        for folder in warehouse.table(table_name).superseded_folders():
            print(folder)


def _list_queries() -> int:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:<30} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    entry_tables = (
        read_entry_database(spark, args.entry_database) if args.entry_database else {}
    )
    return Inputs(
        spark, args.inputs, args.partial_export, args.confirm_deletions, **entry_tables
    )


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, Inputs]:
    warehouse = Warehouse(spark, args.warehouse)
    return warehouse, reference_data.apply_reference_updates(
        warehouse, _build_inputs(spark, args)
    )


def _with_spreadsheets(
    warehouse: Warehouse, inputs: Inputs, args: argparse.Namespace
) -> Inputs:
    return (
        with_spreadsheets(Run(warehouse, "spreadsheets"), inputs, args.spreadsheets)
        if args.spreadsheets
        else inputs
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    spark_opts = argparse.ArgumentParser(add_help=False)
    spark_opts.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    input_opts = argparse.ArgumentParser(add_help=False, parents=[spark_opts])
    input_opts.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="local time of now",
    )
    write_opts = argparse.ArgumentParser(
        add_help=False, parents=[input_opts, warehouse_opts]
    )
    write_opts.add_argument(
        "--partial-export",
        action="store_true",
        help="the entry export lacks rows; delete none",
    )
    write_opts.add_argument(
        "--confirm-deletions",
        action="store_true",
        help="take an entry export that looks cut off",
    )
    write_opts.add_argument(
        "--entry-database",
        type=EntryDatabase.from_toml,
        help="TOML file: JDBC source of the entries",
    )
    load_opts = argparse.ArgumentParser(add_help=False, parents=[write_opts])
    load_opts.add_argument(
        "--spreadsheets",
        help="folder of .xlsx files by feed, read instead of the extracted tables",
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output",
        help="new folder to write the whole result to, instead of showing some rows",
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="mainsight", description="The data warehouse of a water utility."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _run_full_load, load_opts)
    load_parser.add_argument(
        "--only", choices=full_run.FEEDS, help="load just this feed"
    )
    load_parser.add_argument(
        "--skip",
        choices=full_run.FEEDS,
        nargs="+",
        default=[],
        help="leave these feeds out",
    )
    load_parser.add_argument(
        "--scada-database",
        type=ScadaDatabase.from_toml,
        help="TOML file naming a JDBC source for SCADA",
    )
    checks_group = load_parser.add_mutually_exclusive_group()
    checks_group.add_argument(
        "--checks-only",
        action="store_true",
        help="load nothing, only check what is stored",
    )
    checks_group.add_argument(
        "--no-checks", action="store_true", help="load without checking"
    )
    load_parser.add_argument(
        "--recheck",
        action="store_true",
        help="check also the pieces that have not changed",
    )
    nightly_parser = add_command("night", _run_nightly_load, load_opts)
    for batch_parser in (load_parser, nightly_parser):
        batch_parser.add_argument(
            "--landing",
            help="folder with live/ and archive/, read instead of the table of files",
        )

    check_parser = add_command(
        "check-references", _check_references, write_opts, output_opts
    )
    check_parser.add_argument(
        "--recheck",
        action="store_true",
        help="read also the pieces that have not changed",
    )

    add_command("reference-data", _load_reference_data, load_opts)
    accept_parser = add_command("accept-names", _accept_name_suggestions, load_opts)
    accept_parser.add_argument(
        "choices",
        help="CSV file with the columns list_name, unmatched_name and suggested_code",
    )
    add_command("commands", _apply_commands, write_opts)
    add_command("refresh-status", _refresh_status, write_opts)
    balance_parser = add_command(
        "period-balance", _recompute_period_volumes, spark_opts, warehouse_opts
    )
    balance_parser.add_argument(
        "periods", nargs="?", help="CSV file with the dates period_start and period_end"
    )

    stream_parser = add_command("stream", _run_stream, write_opts)
    stream_parser.add_argument(
        "stream", choices=["logger", "scada", "point-status", "min-flow"]
    )
    stream_parser.add_argument(
        "folder",
        help="landing folder for the logger stream, else a folder of arriving Parquet files",
    )
    stream_parser.add_argument(
        "--every", help="keep running and look this often, like '10 minutes'"
    )
    stream_parser.add_argument(
        "--ticks-apart",
        nargs=2,
        action="append",
        default=[],
        metavar=("ROOT", "N"),
        help="list ROOT every Nth time",
    )
    for sensor_parser in (load_parser, nightly_parser, stream_parser):
        sensor_parser.add_argument(
            "--scada-since",
            type=datetime.fromisoformat,
            default=datetime.min,
            help="skip SCADA values before this",
        )
        sensor_parser.add_argument(
            "--rules",
            type=read_rules,
            default=DEFAULT_RULES,
            help="TOML file of sensor rules",
        )

    add_command("sql", _run_sql, spark_opts, warehouse_opts, output_opts).add_argument(
        "statement"
    )
    query_parser = add_command("query", _run_query, input_opts, output_opts)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--warehouse",
        help="where a job that writes does so; without it, the job is a trial run",
    )
    add_command("queries", _list_queries)
    add_command("superseded", _list_superseded, spark_opts).add_argument(
        "--warehouse", required=True
    )
    return parser
