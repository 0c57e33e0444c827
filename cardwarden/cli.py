"""Load a card-transaction warehouse and report suspected fraud."""

import argparse
import inspect
import json
import time
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from cardwarden.catalog import discover_jobs
from cardwarden.model import ACCOUNTS, CARDS, CLIENTS, WATERMARKS, REPORT
from cardwarden.plans.inbox.branches import load_inbox
from cardwarden.plans.warehouse.head_office import HELD_DAYS, run_drops
from cardwarden.plans.warehouse.loader import Warehouse, default_report, literal_report
from cardwarden.plans.warehouse.publishing import (
    get_export_folder,
    publish_export,
    stage_export,
)
from cardwarden.plans.warehouse.recovery import recover_late_days
from cardwarden.plans.warehouse.stored import count_table_rows
from cardwarden.session import build_session
from cardwarden.sources.database import Database, DatabaseTable
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.export import EXPORT_FORMATS
from cardwarden.sources.store import Store
from cardwarden.streaming.loads import ingest_drops

REPORT_MODES = {"default": default_report, "literal": literal_report}


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    if args.legacy_dates and args.mode != "literal":
        raise SystemExit("--legacy-dates needs --mode literal")
    report_options = REPORT_MODES[args.mode], args.legacy_dates, args.format
    return Warehouse(
        build_session(), args.warehouse, *report_options, export_dir=args.export
    )


def _print_progress(store: Store) -> None:
    snapshot = store.snapshot()
    print(f"loaded through: {snapshot.progress.get('loaded_through', 'nothing yet')}")
    if folder := get_export_folder(snapshot):
        print(f"report export: {folder}")
    for day, reason in snapshot.control_rows(HELD_DAYS):
        print(f"held: {day} ({reason})")


def _run(args: argparse.Namespace) -> None:
    """Load all pending days, or a single day, from a folder of Parquet deliveries."""
    warehouse = _build_warehouse(args)
    deliveries = Deliveries(warehouse.store.spark, args.data)
    if args.day is None:
        warehouse.catch_up(deliveries)
    elif args.day not in deliveries.days():
        raise SystemExit(f"nothing was delivered for {args.day}")
    elif (
        oldest := min(warehouse.pending_days(deliveries), default=args.day)
    ) < args.day:
        raise SystemExit(f"{oldest} must be run before {args.day}")
    elif args.day not in warehouse.late_days(deliveries):
        warehouse.run_day(deliveries.inputs(args.day))
    _print_progress(warehouse.store)
    if late_days := warehouse.late_days(deliveries):
        raise SystemExit(
            f"never loaded: {', '.join(map(str, late_days))}; run 'recover'"
        )


def _recover(args: argparse.Namespace) -> None:
    """Backfill late-arriving days and show the changes to the report."""
    warehouse = _build_warehouse(args)
    recover_late_days(warehouse, Deliveries(warehouse.store.spark, args.data)).show()
    _print_progress(warehouse.store)


def _run_drops(args: argparse.Namespace) -> None:
    """Load the daily files in the inbox, reading dimensions from the live source database."""
    warehouse = _build_warehouse(args)
    settings = json.loads(args.database.read_text("utf-8"))
    database = Database(**settings["connection"])
    sources = {
        dimension: DatabaseTable(
            warehouse.store.spark, database, settings[name], dimension.source
        )
        for name, dimension in {
            "cards": CARDS,
            "accounts": ACCOUNTS,
            "clients": CLIENTS,
        }.items()
    }
    held_days = run_drops(warehouse, args.inbox, args.archive, lambda day: sources)
    _print_progress(warehouse.store)
    if held_days:
        raise SystemExit(f"{min(held_days)} is held: {held_days[min(held_days)]}")


def _load_branches(args: argparse.Namespace) -> None:
    """Load the days that are ready in each branch folder and archive their files."""
    days_df = load_inbox(
        Store(build_session(), args.warehouse), args.inbox, args.archive
    )
    days_df.groupBy("status").count().show()


def _watch(args: argparse.Namespace) -> None:
    """Ingest transaction files as they land in a folder tree."""
    store = Store(build_session(), args.warehouse)
    ingest_drops(store, args.inbox, args.archive)
    while args.every:
        time.sleep(args.every)
        ingest_drops(store, args.inbox, args.archive)


def _export(args: argparse.Namespace) -> None:
    """Re-export the cumulative report."""
    txn = Store(build_session(), args.warehouse).begin()
    stage_export(txn, txn.read(REPORT), args.format, args.export)
    _print_progress(publish_export(txn.commit()).store)


def _print_status(args: argparse.Namespace) -> None:
    """Show a warehouse's load progress, table row counts and watermarks."""
    store = Store(build_session(), args.warehouse)
    if args.unused:
        print(*store.unused_folders(), sep="\n")
        return
    _print_progress(store)
    count_table_rows(store.snapshot()).show(truncate=False)
    store.read(WATERMARKS).show(truncate=False)


def _run_job(args: argparse.Namespace) -> None:
    """Run a job by name, or list the available jobs."""
    jobs = discover_jobs()
    if args.name is None:
        for name, job in sorted(jobs.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.name not in jobs or not (args.data or args.root):
        raise SystemExit(
            "give --data or --root, and one of the names that 'job' alone lists"
        )
    job = jobs[args.name]
    accepts_root = "root" in inspect.signature(job).parameters
    result_df = job(
        build_session(), args.data, **({"root": args.root} if accepts_root else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    store_opts, file_opts, export_opts, report_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store_opts.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    file_opts.add_argument(
        "--inbox", required=True, help="folder in which files are dropped"
    )
    file_opts.add_argument(
        "--archive", required=True, help="folder for files that have been loaded"
    )
    export_opts.add_argument(
        "--format", choices=EXPORT_FORMATS, default="csv", help="of the export"
    )
    export_opts.add_argument(
        "--export", help="folder that always holds the latest export"
    )
    report_opts.add_argument(
        "--mode", choices=REPORT_MODES, default="default", help="of the report"
    )
    report_opts.add_argument(
        "--legacy-dates", action="store_true", help="date history the old way"
    )

    parser = argparse.ArgumentParser(prog="cardwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, store_opts, export_opts, report_opts)
    run.add_argument("--data", required=True, help="folder of Parquet deliveries")
    run.add_argument(
        "--day", type=date.fromisoformat, help="run only this day, as YYYY-MM-DD"
    )
    recover = add_command("recover", _recover, store_opts, export_opts, report_opts)
    recover.add_argument("--data", required=True, help="folder of Parquet deliveries")
    drops = add_command(
        "run-drops", _run_drops, store_opts, file_opts, export_opts, report_opts
    )
    drops.add_argument(
        "--database", required=True, type=Path, help="JSON file of settings"
    )
    add_command("load-branches", _load_branches, store_opts, file_opts)
    watch = add_command("watch", _watch, store_opts, file_opts)
    watch.add_argument(
        "--every", type=int, help="keep running, and look every so many seconds"
    )
    add_command("export", _export, store_opts, export_opts)
    status = add_command("status", _print_status, store_opts)
    status.add_argument(
        "--unused", action="store_true", help="list the folders no longer in use"
    )
    job = add_command("job", _run_job)
    job.add_argument("name", nargs="?")
    job.add_argument("--data", help="folder of Parquet input tables")
    job.add_argument("--root", help="the job's store, or a loaded warehouse to analyse")
    job.add_argument(
        "--output", help="new folder for the result, which is otherwise shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.action(args)
