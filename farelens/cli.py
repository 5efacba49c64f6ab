"""Clean taxi trip records, and publish and maintain reports on them."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from inspect import getdoc, signature

from pyspark.sql import SparkSession

from farelens import catalog
from farelens.config import DEFAULT_RULES, CleaningRules, InputError, Period, WeekStyle
from farelens.plans import datasets, export, month_load, reissue
from farelens.plans.stored_reports import MonthlyReport, WeeklyReport
from farelens.plans.trip_store import TARGET_FILE_BYTES, TripStore
from farelens.quality import saved_reports
from farelens.schema import ARCHIVE_SCHEMA, TRIP_SCHEMA
from farelens.session import build_session
from farelens.sources.mixed_files import read_all, read_rejected_files
from farelens.sources.monthly_files import load_period, read_months
from farelens.sources.report_files import read_lines
from farelens.sources.tables import read_table_or_empty, overwrite_table
from farelens.streaming import monitors
from farelens.streaming.inbox import FILES_PER_BATCH, Inbox
from farelens.streaming.trips import into_report, stream_to_table

_STORED_REPORTS = {"weekly": WeeklyReport, "monthly": MonthlyReport}
_MONITORS = {
    "rule_violations": monitors.rule_violations,
    "borough_demand": monitors.borough_demand,
    "busy_spells": monitors.busy_spells,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Unusable parameters or files give a one-line message and exit status 2."""
    options = _parser().parse_args(argv)
    try:
        return options.run(options) or 0
    except InputError as error:
        print(f"farelens: {error}", file=sys.stderr)
        return 2


def _build_rules(options: Namespace) -> CleaningRules:
    period = Period.parse(options.start, options.end, options.include_end_day)
    return CleaningRules(
        period, options.min_seconds, options.max_mph, options.max_amount
    )


def _open_store(options: Namespace) -> TripStore:
    rules = _build_rules(options)
    return TripStore(build_session(), options.store, rules, options.buckets)


def _export(options: Namespace) -> None:
    """Publish the weekly file and the three monthly files of a period."""
    rules = _build_rules(options)
    export.export_reports(
        build_session(),
        options.input,
        options.output,
        rules,
        WeekStyle(options.week_style),
    )


def _clean(options: Namespace) -> None:
    """Store the clean trips of a period."""
    rules = _build_rules(options)
    datasets.store_clean_trips(
        load_period(build_session(), options.input, rules.period), options.output, rules
    )


def _load(options: Namespace) -> None:
    """Load a period's monthly files into a trip store, resuming where an earlier load stopped."""
    store = _open_store(options)
    months = store.rules.period.months
    month_load.load_months(
        store, months, lambda month: read_months(store.spark, options.input, [month])
    )
    month_load.read_ledger(store).orderBy("source_month").show(len(months))


def _deliver(options: Namespace) -> None:
    """Merge one batch of records into a trip store and update its stored report."""
    store = _open_store(options)
    _STORED_REPORTS[options.report](store).apply(
        read_all(store.spark, [options.records], TRIP_SCHEMA), options.batch
    )


def _watch(options: Namespace) -> None:
    """Merge the files that have arrived in a folder since the last run, and update a stored report."""
    store = _open_store(options)
    inbox = Inbox(store.spark, options.inbox, options.files_per_batch)
    into_report(inbox, _STORED_REPORTS[options.report](store)).awaitTermination()
    _warn_rejected_files(store.spark, store.folder)


def _compact(options: Namespace) -> None:
    """Merge a trip store's small files, and list the folders that it no longer reads."""
    store = _open_store(options)
    for month, (before, after) in store.compact(options.target_bytes).items():
        print(f"{month}: {before.files} files, now {after.files}")
    for folder in store.table.superseded():
        print(f"superseded: {folder}")


def _monitor(options: Namespace) -> None:
    """Add the files that have arrived in a folder since the last run to a monitor's table."""
    rules = _build_rules(options)
    spark = build_session()
    job = _MONITORS[options.name]
    if job is monitors.borough_demand:
        if options.zones is None:
            raise InputError(f"{options.name} needs --zones")
        job = partial(job, zones=spark.read.parquet(options.zones))
    job(
        Inbox(spark, options.inbox, options.files_per_batch),
        folder=options.output,
        rules=rules,
    ).awaitTermination()
    _warn_rejected_files(spark, options.output)


def _ingest(options: Namespace) -> None:
    """Load the files that have arrived in a folder since the last run into one table, whoever wrote them."""
    spark = build_session()
    stream_to_table(
        Inbox(spark, options.inbox, options.files_per_batch), options.output
    ).awaitTermination()
    _warn_rejected_files(spark, options.output)


def _warn_rejected_files(spark: SparkSession, folder: str) -> None:
    if refused := read_rejected_files(spark, folder).count():
        print(
            f"farelens: {folder}/quarantine lists {refused} refused file(s)",
            file=sys.stderr,
        )


def _reissue(options: Namespace) -> None:
    """Swap republished monthly files into an archive and store how the monthly report changes."""
    rules = _build_rules(options)
    spark = build_session()
    reissued = spark.read.parquet(options.records)
    if options.store is not None:
        archive = read_table_or_empty(spark, options.archive, ARCHIVE_SCHEMA)
        reissue.apply_to_store(
            reissued, archive, TripStore(spark, options.store, rules)
        )
    overwrite_table(
        reissue.replace_months(reissued, options.archive, rules),
        options.output,
        "report_changes",
    )


def _compare(options: Namespace) -> int:
    """Compare two weekly files by header, length and figures. The exit status is 1 if they differ."""
    spark = build_session()
    baseline, candidate = (
        read_lines(spark, vars(options)[side], 1, side) for side in saved_reports.SIDES
    )
    lines = baseline.unionByName(candidate)
    verdict = saved_reports.compare_files(lines)
    differences = saved_reports.reconcile_files(lines)
    difference_count = differences.count()
    verdict.drop("run_id").show()
    print(f"{difference_count} differences")
    differences.drop("run_id").orderBy("year_week", "column_name").show(
        options.show, truncate=False
    )
    return int(difference_count > 0 or verdict.filter("verdict = 'match'").isEmpty())


def _query(options: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and store or show its result."""
    query = catalog.get_all_queries()[options.name]
    arguments = (
        {"rules": _build_rules(options)}
        if "rules" in signature(query).parameters
        else {}
    )
    result = query(build_session(), options.data, **arguments)
    if options.output is None:
        result.show(truncate=False)
    else:
        overwrite_table(result, options.output, options.name)


def _list(_options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.get_all_queries().items():
        print(f"{name}: {getdoc(query).splitlines()[0]}")


def _rule_options(period_required: bool) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    period = DEFAULT_RULES.period
    options.add_argument(
        "--start",
        required=period_required,
        default=str(period.start),
        help="YYYY-MM-DD",
    )
    options.add_argument(
        "--end", required=period_required, default=str(period.end), help="YYYY-MM-DD"
    )
    options.add_argument(
        "--include-end-day",
        action="store_true",
        help="end at 24:00 of --end, not at 00:00",
    )
    options.add_argument(
        "--min-seconds",
        type=float,
        default=DEFAULT_RULES.min_seconds,
        help="shortest trip",
    )
    options.add_argument(
        "--max-mph",
        type=float,
        default=DEFAULT_RULES.max_mph,
        help="highest mean speed",
    )
    options.add_argument(
        "--max-amount",
        type=float,
        default=DEFAULT_RULES.max_amount,
        help="highest total",
    )
    return options


def _inbox_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    options.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="most files in one batch",
    )
    return options


def _store_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--store", required=True, help="the trip store's folder")
    options.add_argument(
        "--buckets",
        type=int,
        help="for a new store; allow one for two million trips a month",
    )
    return options


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Namespace], int | None], *parents: ArgumentParser, **paths: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        options.set_defaults(run=run)
        for name, meaning in paths.items():
            options.add_argument(f"--{name}", required=True, help=meaning)
        return options

    rules = _rule_options(period_required=True)
    store = _store_options()
    template = "path with {month} for YYYY-MM"
    output = "folder for the results"

    exporting = command(_export, rules, input=template, output=output)
    exporting.add_argument(
        "--week-style", choices=[style.value for style in WeekStyle], default="iso"
    )
    command(_clean, rules, input=template, output=output)
    command(_load, rules, store, input=template)

    delivering = command(_deliver, rules, store, records="Parquet file or folder")
    delivering.add_argument(
        "--batch",
        required=True,
        help="the delivery's date, or 'archive' for the first load",
    )
    delivering.add_argument("--report", choices=_STORED_REPORTS, default="weekly")

    watching = command(_watch, rules, store, _inbox_options())
    watching.add_argument("--report", choices=_STORED_REPORTS, default="weekly")

    compacting = command(_compact, rules, store)
    compacting.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of a merged file",
    )

    command(
        _ingest,
        _inbox_options(),
        output="folder for the table, the quarantine list and the progress",
    )

    monitoring = command(
        _monitor,
        rules,
        _inbox_options(),
        output="folder for the monitor's table and progress",
    )
    monitoring.add_argument("name", choices=_MONITORS)
    monitoring.add_argument("--zones", help="Parquet table with each zone's borough")

    archive = "folder with one Parquet source per source_month"
    records = "republished records with their source_month"
    reissuing = command(
        _reissue, rules, records=records, archive=archive, output=output
    )
    reissuing.add_argument(
        "--store",
        help="a trip store that was loaded from the archive and should follow it",
    )

    comparing = command(
        _compare, baseline="a published weekly file", candidate="another version of it"
    )
    comparing.add_argument(
        "--show", type=int, default=100, help="how many of the differences to print"
    )

    querying = command(
        _query,
        _rule_options(period_required=False),
        data="folder with one NAME.parquet per table",
    )
    querying.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    querying.add_argument(
        "--output", help="folder for the result; without it, the first rows are shown"
    )
    command(_list)
    return parser
