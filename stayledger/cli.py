"""Load, validate, audit and report on hotel stays."""

from __future__ import annotations

import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators.stacking import union_with_label
from stayledger.plans import csv_jobs, publish, reload, replay, sql_access
from stayledger.plans.catch_up import catch_up
from stayledger.plans.load import LoadOptions, get_last_run_time, run_load
from stayledger.plans.masters import refresh_stays
from stayledger.plans.outcomes import compare_final_tables
from stayledger.plans.staging import read_entity_lines, build_export_feeds
from stayledger.queries import catalogue
from stayledger.reports import daily
from stayledger.runtime.session import build_session
from stayledger.schemas import ENTITIES
from stayledger.sources import csv_lines
from stayledger.sources.exports import STAY_RECORD_SCHEMA, STAY_UPDATE_SCHEMA, Exports
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming import boards, loads
from stayledger.streaming.runner import StreamJob, watch_parquet

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

# Maps each Parquet stream to its schema and a job factory that takes the streaming DataFrame and the static exports.
_STAY_STREAM_JOBS = {
    "upsert": (
        STAY_RECORD_SCHEMA,
        lambda df, exports: loads.upsert_stays(df, exports.guests, exports.rooms),
    ),
    "audit": (
        STAY_UPDATE_SCHEMA,
        lambda df, exports: loads.audit_deliveries(df, exports.stays),
    ),
    "quality": (
        STAY_UPDATE_SCHEMA,
        lambda df, exports: loads.count_quality_issues(
            df, exports.guests, exports.rooms
        ),
    ),
    "arrivals": (STAY_RECORD_SCHEMA, lambda df, _: boards.track_arrivals(df)),
    "in-house": (
        STAY_RECORD_SCHEMA,
        lambda df, exports: boards.track_in_house(df, exports.rooms),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, printing results to stdout and logging progress. Raises on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayledger").setLevel(logging.INFO)
    start_time = time.monotonic()
    args.command(SparkSession.getActiveSession() or build_session(args.master), args)
    log.info("done in %.1f s", time.monotonic() - start_time)


def _inspect_csv(spark: SparkSession, args: Namespace) -> None:
    """Report header drift, rejected lines and unparseable cells in CSV files, worst first, without loading them."""
    file_reports, cell_reports = {}, {}
    for entity in ENTITIES:
        lines_df = read_entity_lines(
            spark, args.input, entity, csv_lines.ColumnBinding.BY_NAME
        )
        file_reports[entity.name] = csv_lines.build_file_report(
            lines_df, csv_lines.rejected_lines(lines_df), entity
        )
        cell_reports[entity.name] = csv_lines.build_cell_report(lines_df, entity)
    _write_or_show(
        union_with_label("kind", file_reports).orderBy(
            "rejected_lines", ascending=False
        ),
        args,
        "/files",
    )
    _write_or_show(
        union_with_label("kind", cell_reports).orderBy("bad_cells", ascending=False),
        args,
        "/cells",
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files by header name, quarantine invalid stays, upsert, audit and write the summary reports."""
    last_run = (
        get_last_run_time(Warehouse(spark, args.warehouse).snapshot())
        if args.incremental
        else args.since
    )
    summary = csv_jobs.load_from_csv(
        spark,
        args.input,
        args.warehouse,
        args.run_time,
        last_run,
        _build_load_options(args),
        dialect=csv_lines.Dialect(tuple(args.date_format), args.multiline),
        list_lines=args.list_lines,
    )
    print(summary.to_json())


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files by column position, keep every stay, merge, backfill the audit log and write all reports."""
    summary = csv_jobs.reload_from_csv(
        spark, args.input, args.warehouse, args.run_time, args.stages
    )
    print(json.dumps(summary))


def _load_incremental(spark: SparkSession, args: Namespace) -> None:
    """Load pending nightly Parquet exports, first bootstrapping a new warehouse from the full export."""
    exports = Exports(spark, args.exports)
    warehouse = Warehouse(spark, args.warehouse)
    if get_last_run_time(warehouse.snapshot()) is None:
        if args.taken_at is None:
            raise SystemExit(
                "the warehouse has had no load yet: say with --taken-at when the full export was taken"
            )
        full_export = build_export_feeds(exports, exports.stays)
        print(
            run_load(
                warehouse, full_export, args.taken_at, options=_build_load_options(args)
            ).to_json()
        )
    for summary in catch_up(warehouse, exports.updates, _build_load_options(args)):
        print(summary.to_json())


def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load quarantined stays whose guest and room now exist, unless the stored stay is newer."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.exports:
        summaries = replay.replay_exports(
            warehouse, Exports(spark, args.exports).master_updates
        )
    else:
        with warehouse.transaction() as transaction:
            summaries = [replay.replay_quarantine(transaction, args.run_time)]
    for summary in summaries:
        print(json.dumps(summary._asdict(), default=datetime.isoformat))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply nightly master data exports to the staged master tables and the guest and room details of stored stays."""
    refreshed_count = refresh_stays(
        _open_existing_warehouse(spark, args),
        Exports(spark, args.exports).master_updates,
        args.run_time,
    )
    print(json.dumps({"stays_refreshed": refreshed_count}))


def _compare(spark: SparkSession, args: Namespace) -> None:
    """List stays that differ between the final tables of a warehouse and a bulk-loaded warehouse."""
    snapshots = (
        _open_existing_warehouse(spark, args, path_arg).snapshot()
        for path_arg in ("warehouse", "bulk")
    )
    _write_or_show(compare_final_tables(*snapshots), args)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Append the entries needed to reconcile the audit log with the final table."""
    reload.reconcile_audit(_open_existing_warehouse(spark, args), args.run_time)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table into one folder, with a bucket count based on its size, to speed up reads."""
    with _open_existing_warehouse(spark, args).transaction() as transaction:
        for table in transaction.tables.values():
            transaction.compact(table)


def _list_unused_files(spark: SparkSession, args: Namespace) -> None:
    """List files and folders used only by old versions and failed runs, without deleting them."""
    for path in _open_existing_warehouse(spark, args).unused_paths(max(args.keep, 1)):
        print(path)


def _write_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the six business reports for a date and show their control totals."""
    output_dir = args.output or csv_jobs.get_reports_folder(args.warehouse)
    publish.export_report_pack(
        _open_existing_warehouse(spark, args), args.date, output_dir
    ).show(truncate=False)


def _print_kpis(spark: SparkSession, args: Namespace) -> None:
    """Print occupancy and revenue KPIs as JSON for a date, or for each day in a date range."""
    stays_df, rooms_df = publish.read_report_inputs(
        _open_existing_warehouse(spark, args).snapshot()
    )
    if args.until:
        kpis_df = daily.compute_kpis_by_day(
            stays_df, rooms_df, args.date, args.until
        ).orderBy("run_date")
    else:
        kpis_df = (daily.ARRIVAL_KPIS if args.arrivals else daily.IN_HOUSE_KPIS).on(
            stays_df, rooms_df, args.date
        )
    for row in daily.with_json_record(kpis_df).collect():
        print(row.record)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the stored tables and KPI functions."""
    sql_access.publish_to_session(
        _open_existing_warehouse(spark, args).snapshot(args.version), args.header_names
    )
    _write_or_show(spark.sql(args.statement), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the stored tables and KPI functions in the session's catalog for all its SQL users."""
    sql_access.publish_to_catalog(
        _open_existing_warehouse(spark, args).snapshot(),
        args.database,
        args.header_names,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of Parquet exports."""
    _write_or_show(catalogue()[args.name](spark, args.exports), args)


def _watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Stage each stay CSV file once as it arrives."""
    _run_stream(
        loads.stage_csv_files(spark, args.inbox), Warehouse(spark, args.warehouse), args
    )


def _watch_parquet(spark: SparkSession, args: Namespace) -> None:
    """Update a table or live dashboard as Parquet files of stay records arrive."""
    schema, build_job = _STAY_STREAM_JOBS[args.job]
    job = build_job(
        watch_parquet(spark, args.inbox, schema), Exports(spark, args.exports)
    )
    _run_stream(job, Warehouse(spark, args.warehouse), args)


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        args.take_late_rows,
        args.max_dropped,
        require_readable=not args.allow_unreadable,
    )


def _parse_date_or_datetime(text: str) -> datetime | date:
    return datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)


def _open_existing_warehouse(
    spark: SparkSession, args: Namespace, path_arg: str = "warehouse"
) -> Warehouse:
    """Open the warehouse, exiting if it has no commits so that a mistyped path is not treated as an empty dataset."""
    warehouse = Warehouse(spark, getattr(args, path_arg))
    if not warehouse.latest_version():
        raise SystemExit(f"nothing has been loaded into {warehouse.root}")
    return warehouse


def _run_stream(job: StreamJob, warehouse: Warehouse, args: Namespace) -> None:
    job.start(warehouse, args.every).awaitTermination()


def _write_or_show(df: DataFrame, args: Namespace, subfolder: str = "") -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(
            args.output + subfolder
        )
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stayledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, path_args: Sequence[str], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=f"the {path_arg} folder")
        return subparser

    # Parent parsers for options shared by several commands.
    load_opts, run_time_opts, date_opts, stream_opts, naming_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    load_opts.add_argument(
        "--take-late-rows",
        action="store_true",
        help="also late rows, unless the stay is newer",
    )
    load_opts.add_argument(
        "--max-dropped",
        type=float,
        default=1.0,
        help="fail if a larger share of rows is faulty",
    )
    load_opts.add_argument(
        "--allow-unreadable",
        action="store_true",
        help="go on if all files of a kind give no row",
    )
    run_time_opts.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="local; default: now",
    )
    date_opts.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    stream_opts.add_argument(
        "--every", help="keep running and look for files this often, as in '1 minute'"
    )
    naming_opts.add_argument(
        "--header-names",
        action="store_true",
        help="spell columns as CSV headers do, like TotalAmount",
    )
    output_opts.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its start",
    )
    output_opts.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    add_command("inspect", _inspect_csv, ["input"], output_opts)

    load_parser = add_command(
        "load", _load, ["input", "warehouse"], run_time_opts, load_opts
    )
    load_parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further spelling, like 'dd.MM.yyyy HH:mm'",
    )
    load_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )
    load_parser.add_argument(
        "--list-lines",
        action="store_true",
        help="also report what became of every stay line",
    )
    watermark_group = load_parser.add_mutually_exclusive_group()
    watermark_group.add_argument(
        "--since",
        type=_parse_date_or_datetime,
        help="load only stays changed after this day or time",
    )
    watermark_group.add_argument(
        "--incremental",
        action="store_true",
        help="load only stays changed after the last run",
    )

    stages = csv_jobs.RELOAD_STAGES
    reload_parser = add_command(
        "reload", _reload, ["input", "warehouse"], run_time_opts
    )
    reload_parser.add_argument(
        "--stages", nargs="+", choices=stages, default=stages, help="default: all"
    )

    catch_up_parser = add_command(
        "catch-up", _load_incremental, ["exports", "warehouse"], load_opts
    )
    catch_up_parser.add_argument(
        "--taken-at", type=datetime.fromisoformat, help="when the full export was taken"
    )

    add_command(
        "replay", _replay_quarantine, ["warehouse"], run_time_opts
    ).add_argument("--exports", help="apply these master exports in turn")
    add_command("refresh", _refresh, ["exports", "warehouse"], run_time_opts)
    add_command("compare", _compare, ["warehouse", "bulk"], output_opts)
    add_command("reconcile", _reconcile, ["warehouse"], run_time_opts)
    add_command("compact", _compact, ["warehouse"])
    add_command("unused", _list_unused_files, ["warehouse"]).add_argument(
        "--keep", type=int, default=1, help="versions still needed"
    )
    add_command("reports", _write_reports, ["warehouse"], date_opts).add_argument(
        "--output", help="default: the warehouse's reports"
    )

    kpi_mode_group = add_command(
        "kpis", _print_kpis, ["warehouse"], date_opts
    ).add_mutually_exclusive_group()
    kpi_mode_group.add_argument(
        "--until", type=date.fromisoformat, help="one record per day up to this date"
    )
    kpi_mode_group.add_argument(
        "--arrivals",
        action="store_true",
        help="the revenue of arrivals, not of stays in house",
    )

    sql_parser = add_command("sql", _run_sql, ["warehouse"], naming_opts, output_opts)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--version", type=int, help="read the tables as of this earlier commit"
    )
    add_command("publish", _publish, ["warehouse"], naming_opts).add_argument(
        "database"
    )

    query_parser = add_command("query", _run_query, ["exports"], output_opts)
    query_parser.add_argument(
        "name", choices=sorted(catalogue()), metavar="name", help="one of %(choices)s"
    )

    add_command("watch-csv", _watch_csv, ["inbox", "warehouse"], stream_opts)
    add_command(
        "watch", _watch_parquet, ["inbox", "exports", "warehouse"], stream_opts
    ).add_argument("job", choices=_STAY_STREAM_JOBS)
    return parser
