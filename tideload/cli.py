"""The command line that a scheduler or an operator calls, bound to the insurance warehouse."""

from __future__ import annotations

import argparse
import getpass
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload import insurance
from tideload.errors import FOREIGN_MARK, LoadError
from tideload.jobs.append import AppendLoader
from tideload.jobs.control import ControlTable
from tideload.jobs.copies import CopyRefresh
from tideload.jobs.facts import build_summary
from tideload.jobs.feed import FeedLoad
from tideload.jobs.fetch import KeyedSources, fetch_staged_rows
from tideload.jobs.history import HistoryLoad
from tideload.jobs.incremental import IncrementalLoad, RunReport, run_batches
from tideload.jobs.key_extraction import KeyExtraction
from tideload.jobs.process import Process
from tideload.jobs.readiness import should_run
from tideload.jobs.repair import repair_by_reload
from tideload.jobs.requests import RequestQueue
from tideload.jobs.staging import SourceStaging, clean_staging
from tideload.jobs.statistics import StoredStatistics
from tideload.operators import runs
from tideload.operators.dictionary import describe_columns
from tideload.plans.catalog import get_all_plans
from tideload.sources.archive import DayArchive
from tideload.sources.logs import AuditLog, follow_log
from tideload.sources.schemas import CONTROL, OWNED_AUDIT_LOG, REQUEST_LOG, REQUESTS
from tideload.sources.tables import ParquetTables
from tideload.sources.warehouse import Warehouse
from tideload.streaming.deadlines import (
    DAILY_READINESS_RESULTS,
    evaluate_daily_readiness,
)
from tideload.streaming.facts import (
    HANDLED_REQUESTS,
    follow_feed,
    serve_requests,
    versioned_fact_table,
)
from tideload.streaming.monitoring import (
    PROCESS_STATUS,
    track_processes,
    track_readiness,
)
from tideload.streaming.parents import match_parents
from tideload.streaming.sinks import UNTIL_CAUGHT_UP, Trigger
from tideload.streaming.staging import (
    change_staging_table,
    late_versions_table,
    parent_staging_table,
    stage_changes,
    stage_parents,
)

SOURCES = {source.name: source for source in insurance.NIGHTLY_LOAD.sources}
FACT_TABLES = [fact.table for fact in insurance.WAREHOUSE_LOAD.facts]
STREAM_TABLES = (
    versioned_fact_table(insurance.POLICY_FACT),
    change_staging_table(insurance.POLICY_FEED),
    late_versions_table(insurance.POLICY_FEED),
    parent_staging_table(insurance.CLAIM_SOURCE),
    HANDLED_REQUESTS,
    PROCESS_STATUS,
    DAILY_READINESS_RESULTS,
    insurance.ACTIVITY_MATCH.matches,
)
DERIVED_TABLES = (
    insurance.SALES_SUMMARY.table,
    insurance.POLICY_PERIODS.table,
    insurance.MONTHLY_VERSIONS,
)
TABLES = {
    table.name: table
    for table in (CONTROL, REQUESTS, *FACT_TABLES, *DERIVED_TABLES, *STREAM_TABLES)
}
REPORTS = {
    "runs": runs.run_history,
    "outages": runs.outages,
    "gaps": runs.coverage_gaps,
}
STAGING_MODES = {
    "shared": KeyExtraction.replace_shared,
    "cumulative": KeyExtraction.accumulate_shared,
    "typed": KeyExtraction.accumulate_typed,
    "typed-by-source": KeyExtraction.accumulate_typed_by_source,
    "cascading": partial(
        KeyExtraction.accumulate_cascading, foreign_keys=insurance.FOREIGN_KEYS
    ),
}
STREAMS = ("changes", "parents", "matches", "fact", "requests", "readiness", "status")
COMMAND_PROCESSES = {
    "copy-sources": insurance.SOURCE_COPY,
    "load-feed": insurance.FEED_LOAD,
    "load-history": insurance.PERIOD_LOAD,
    "stage-keys": insurance.KEY_EXTRACT,
}
MAX_DISPLAY_ROWS = 1000


class Call:
    """One call's arguments, and whatever its command needs, made on first use."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        builder = SparkSession.builder.appName("tideload").config(
            "spark.ui.enabled", "false"
        )
        return SparkSession.getActiveSession() or builder.getOrCreate()

    @cached_property
    def now(self) -> datetime:
        return self.clock()

    def clock(self) -> datetime:
        return self.args.now or self.spark.sql("SELECT localtimestamp()").first()[0]

    @cached_property
    def tables(self) -> ParquetTables:
        return ParquetTables(self.spark, self._folder("tables"), strict=True)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._folder("warehouse"))

    @cached_property
    def load(self) -> IncrementalLoad:
        tables = self.tables
        model = insurance.WAREHOUSE_LOAD
        options = self.load_options
        if getattr(self.args, "from_copies", False):
            copies = KeyedSources(
                self.warehouse, (insurance.POLICY_SOURCE, insurance.CLAIM_SOURCE)
            )
            refresh = CopyRefresh(tables, copies, insurance.SOURCE_COPY, self.args.user)
            tables = refresh.refreshed_reader(self.now)
        return IncrementalLoad(
            tables, self.warehouse, model, self.args.process, **options
        )

    @property
    def load_options(self) -> dict:
        return {"user": self.args.user, "served_only": not self.args.complete_all}

    @property
    def own_process(self) -> str:
        """The process of a command that moves a mark without loading every fact."""
        if self.args.process in insurance.FACT_PROCESSES:
            raise LoadError(
                FOREIGN_MARK, f"{self.args.process} tells how far the facts are loaded"
            )
        return self.args.process

    @property
    def trigger(self) -> Trigger:
        return (
            {"processingTime": self.args.every} if self.args.every else UNTIL_CAUGHT_UP
        )

    def _folder(self, option: str) -> str:
        if not getattr(self.args, option):
            raise SystemExit(f"this command needs --{option}")
        return getattr(self.args, option)


def attach(call: Call) -> None:
    """Add existing parquet files to a warehouse table, without copying them."""
    call.warehouse.attach(TABLES[call.args.table], call.args.path)


def compact(call: Call) -> None:
    """Write a table that has grown by many small loads anew, in few folders."""
    call.warehouse.rewrite(TABLES[call.args.table], lambda rows: rows)


def configure(call: Call) -> None:
    """Set a process's mode, or register it with a first mark."""
    process = Process(call.warehouse, call.args.process, call.args.user)
    process.configure(call.args.chunk_days, call.now, call.args.first_mark)


def run(call: Call) -> None:
    """Run the whole load once: open, extract, merge both facts, close."""
    _print_run_report(call.load.run(call.now))


def backfill(call: Call) -> None:
    """Run the load chunk by chunk until the mark reaches now."""
    for report in call.load.catch_up(call.now):
        _print_run_report(report)


def batches(call: Call) -> None:
    """Run every batch under a mark of its own."""
    model = insurance.WAREHOUSE_LOAD
    options = call.load_options
    for report in run_batches(
        call.tables, call.warehouse, model, call.now, **options
    ).values():
        _print_run_report(report)


def open_run(call: Call) -> None:
    """Step 1: freeze the window and empty staging."""
    window = call.load.open(call.now).window
    print(f"{window.extract_from} to {window.extract_to}")


def extract(call: Call) -> None:
    """Step 2: stage one batch's changed and requested keys."""
    for source, keys in call.load.extract(call.args.batch).items():
        print(f"{source}: {keys.count} keys")


def merge(call: Call) -> None:
    """Step 3: upsert the staged rows into the facts."""
    for fact in call.load.model.facts:
        print(f"{fact.table.name}: {call.load.merge(fact, call.now).affected} rows")


def close_run(call: Call) -> None:
    """Step 4: move the mark and complete the requests."""
    print(call.load.close(call.now))


def abandon(call: Call) -> None:
    """Give up an open run and leave the mark where it is."""
    Process(call.warehouse, call.args.process, call.args.user).abandon(call.now)


def restore_marks(call: Call) -> None:
    """Set every process's mark from the audit log."""
    entries = AuditLog(call.warehouse).by_owner()
    ControlTable(call.warehouse, call.args.user).restore_marks(entries, call.now)


def repair(call: Call) -> None:
    """Queue a reload of every missing or stale policy, and run the load."""
    outcomes = repair_by_reload(
        call.load, insurance.POLICY_FACT, call.now, call.args.user
    )
    outcomes.groupBy("queued", "repaired").count().show()


def load_feed(call: Call) -> None:
    """Load the policy fact from the change feed, with invalid versions set aside.

    It has a mark of its own, which starts where the nightly load stands.
    """
    policies = (insurance.POLICY_FEED, insurance.POLICY_FACT, insurance.POLICY_RULES)
    nightly = Process(call.warehouse, insurance.DELTA_MAIN).find()
    options = {
        "user": call.args.user,
        "first_mark": nightly and nightly.last_success_run,
    }
    load = FeedLoad(call.tables, call.warehouse, *policies, call.own_process, **options)
    print(f"{load.run(call.now).affected} rows")


def load_history(call: Call) -> None:
    """Carry the feed's new commits into the periods of each policy's premium, status and agent."""
    history = insurance.POLICY_PERIODS
    user = call.args.user
    report = HistoryLoad(
        call.tables, call.warehouse, history, call.own_process, user
    ).run(call.now)
    print(f"{report.periods} periods of {report.keys} policies")


def summarise(call: Call) -> None:
    """Build the sales summary from the whole policy fact; every merge then keeps it current."""
    build_summary(call.warehouse, insurance.POLICY_FACT, insurance.SALES_SUMMARY)


def statistics(call: Call) -> None:
    """Refresh the column statistics of a partitioned table from what changed, and report them."""
    table = TABLES[call.args.table]
    histogram = call.args.histogram
    amounts = [
        name for name, kind in table.columns.items() if kind.startswith("decimal")
    ]
    stored = StoredStatistics(call.warehouse, table, amounts)
    print("refreshed:", *stored.refresh(call.now).partitions)
    _write_or_show(call, stored.read(histogram))


def stream(call: Call) -> None:
    """Start or resume a stream, until it has caught up or, with --every, for good."""
    tables, warehouse = call.tables, call.warehouse
    feed = insurance.POLICY_FEED
    fact = insurance.POLICY_FACT
    rule = insurance.MART_READINESS
    parent = insurance.CLAIM_SOURCE
    child = insurance.ACTIVITIES_BY_CLAIM_SOURCE
    stores = (tables, warehouse)
    completions = insurance.COMPLETIONS
    log = AuditLog(warehouse)
    start, follow, *arguments = {
        "changes": (stage_changes, partial(tables.stream, feed.table), warehouse, feed),
        "parents": (
            stage_parents,
            partial(tables.stream, child.table),
            *stores,
            parent,
            child,
        ),
        "matches": (_match_claims, partial(tables.stream, child.table), call),
        "fact": (
            follow_feed,
            partial(tables.stream, feed.table),
            warehouse,
            feed,
            fact,
        ),
        "requests": (
            serve_requests,
            partial(follow_log, warehouse, REQUEST_LOG),
            *stores,
            fact,
        ),
        "readiness": (
            track_readiness,
            partial(tables.stream, completions),
            warehouse,
            rule,
        ),
        "status": (track_processes, log.follow_by_owner, warehouse),
    }[call.args.name]
    start(follow(), *arguments, trigger=call.trigger).awaitTermination()


def deadlines(call: Call) -> None:
    """Follow the completions, and store every process's readiness verdict as each day ends."""
    completions = call.tables.stream(insurance.COMPLETIONS)
    rule = insurance.MART_READINESS
    processes = call.warehouse.read(CONTROL).select("process_name")
    evaluate_daily_readiness(
        completions,
        processes,
        call.warehouse,
        rule,
        call.args.first_day,
        call.trigger,
        call.clock,
    ).awaitTermination()


def stage_keys(call: Call) -> None:
    """Stage the changed keys of several sources, and move the extraction's own mark."""
    mode, user = call.args.staging, call.args.user
    sources = insurance.LINKED_SOURCES if mode == "cascading" else insurance.KEY_SOURCES
    extraction = KeyExtraction(
        call.tables, call.warehouse, sources, call.own_process, user=user
    )
    STAGING_MODES[mode](extraction, call.now)


def copy_sources(call: Call) -> None:
    """Make or refresh the copies of the sources, clustered by key, for fetch --from-copies."""
    copies = KeyedSources(call.warehouse, insurance.KEY_SOURCES)
    refresh = CopyRefresh(call.tables, copies, call.args.process, call.args.user)
    for source, rows in refresh.run(call.now, call.args.verify).items():
        print(f"{source}: {rows} rows written")


def fetch(call: Call) -> None:
    """Deliver the source rows of the keys in typed staging, into one table per source."""
    sources = insurance.KEY_SOURCES
    tables = (
        KeyedSources(call.warehouse, sources) if call.args.from_copies else call.tables
    )
    for source, rows in fetch_staged_rows(tables, call.warehouse, sources).items():
        print(f"{source}: {rows} rows")


def request(call: Call) -> None:
    """Ask for keys of a source to be loaded again."""
    keys = call.spark.range(1).select(F.explode(F.lit(call.args.keys)))
    source = SOURCES[call.args.source]
    queued = RequestQueue(call.warehouse).enqueue(
        keys, source, call.now, call.args.user
    )
    for row in queued.rejected.collect():
        print(f"{row.record_id} is already in the queue")


def seed(call: Call) -> None:
    """Stage the keys in a column of a parquet table, for a seeded run."""
    keys = call.spark.read.parquet(call.args.path).select(call.args.column)
    staging = SourceStaging(
        call.warehouse, SOURCES[call.args.source], call.args.process
    )
    print(f"{staging.seed(keys, call.now)} keys")


def clean(call: Call) -> None:
    """Empty a process's staging tables, unless it has a run in progress."""
    clean_staging(call.warehouse, call.args.process, guarded=not call.args.force)


def append(call: Call) -> None:
    """Append the sources of all targets, or of one; fails if any target did."""
    loader = AppendLoader(call.tables, call.warehouse, insurance.APPEND_TARGETS)
    loader.run(call.args.target, started_at=call.now).raise_failures()


def ready(call: Call) -> None:
    """Print T if a waiting process's consumer should run, N if not, and B on an error."""
    day = call.args.day or call.now.date()
    rule = insurance.MART_READINESS
    print(should_run(call.tables, insurance.COMPLETIONS, rule, call.args.process, day))


def columns(call: Call) -> None:
    """Show or write the dictionary's report on one table."""
    report = describe_columns(call.tables.read(insurance.DICTIONARY))
    own = (F.col("owner_name") == call.args.owner) & (
        F.col("table_name") == call.args.table
    )
    _write_or_show(call, report.filter(own).drop("owner_name", "table_name"))


def audit(call: Call) -> None:
    """Report on the warehouse's own audit log: runs, outages, coverage gaps or steps' progress."""
    log, args = AuditLog(call.warehouse), call.args
    if args.report in REPORTS:
        _write_or_show(call, REPORTS[args.report](log.by_owner(args.since)))
    else:
        _write_or_show(call, runs.get_step_progress(log.read(args.since)))


def archive(call: Call) -> None:
    """Archive the audit log's finished days into one folder each."""
    entries = AuditLog(call.warehouse).read()
    finished = entries.filter(F.col("run_timestamp").cast("date") < call.now.date())
    days = DayArchive(call.spark, call.args.root, OWNED_AUDIT_LOG, "run_timestamp")
    report = days.add_missing_days(finished)
    print("created:", *report.created)
    print("skipped:", *report.skipped)


def unused(call: Call) -> None:
    """List the warehouse's folders that no table uses any more."""
    for path in call.warehouse.unused():
        print(path)


def plan(call: Call) -> None:
    """Run a ready-made plan and show or write its result; without a name, list the plans."""
    if not call.args.name:
        for name, function in get_all_plans().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return
    _write_or_show(
        call, get_all_plans()[call.args.name](call.spark, call.tables.folder)
    )


def build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--tables", help="the folder of the source tables")
    shared.add_argument("--warehouse", help="the warehouse's folder")
    shared.add_argument(
        "--now", type=datetime.fromisoformat, help="default: the session's clock"
    )
    shared.add_argument("--user", default=getpass.getuser())
    parser = argparse.ArgumentParser("tideload", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function: Callable[[Call], None], *positional: str
    ) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        text = function.__doc__
        summary = text.splitlines()[0]
        own = commands.add_parser(
            name, help=summary, description=text, parents=[shared]
        )
        own.add_argument(
            "--process", default=COMMAND_PROCESSES.get(name, insurance.DELTA_MAIN)
        )
        own.set_defaults(command=function)
        for argument in positional:
            own.add_argument(
                argument, choices=SOURCES if argument == "source" else None
            )
        return own

    for step in (run, backfill, batches, open_run, extract, merge, close_run, repair):
        own = command(step, "batch") if step is extract else command(step)
        own.add_argument(
            "--complete-all", action="store_true", help="also unserved requests"
        )
        if step in (run, backfill, merge):
            own.add_argument(
                "--from-copies", action="store_true", help="refresh them, then fetch"
            )
    for plain in (load_feed, load_history, summarise, abandon, restore_marks, unused):
        command(plain)
    command(copy_sources).add_argument(
        "--verify", action="store_true", help="compare all rows"
    )
    command(fetch).add_argument(
        "--from-copies", action="store_true", help="see copy-sources"
    )
    gathered = command(statistics)
    partitioned = [name for name, table in TABLES.items() if table.partitioning]
    gathered.add_argument("--table", choices=partitioned, required=True)
    gathered.add_argument(
        "--histogram", help="an amount whose equal-height buckets to report"
    )
    for own in (command(attach, "path"), command(compact)):
        own.add_argument("--table", choices=TABLES, required=True)
    reports = command(audit)
    reports.add_argument("report", choices=[*REPORTS, "progress"])
    reports.add_argument("--since", type=date.fromisoformat, default=date.min)
    own = command(configure)
    own.add_argument(
        "--chunk-days", type=int, required=True, help="0: delta, -1: seeded"
    )
    own.add_argument("--first-mark", type=datetime.fromisoformat)
    own = command(stream)
    own.add_argument("name", choices=STREAMS)
    verdicts = command(deadlines)
    verdicts.add_argument("first_day", type=date.fromisoformat)
    for each in (own, verdicts):
        each.add_argument("--every", help='for example "5 minutes"')
    command(stage_keys).add_argument("staging", choices=STAGING_MODES)
    command(request, "source").add_argument("keys", type=int, nargs="+")
    command(seed, "source", "path", "column")
    command(clean).add_argument(
        "--force", action="store_true", help="even during a run"
    )
    command(append).add_argument("target", nargs="?")
    command(ready).add_argument("--day", type=date.fromisoformat, help="default: today")
    command(archive, "root")
    own = command(plan)
    own.add_argument("name", nargs="?", choices=get_all_plans(), metavar="name")
    for each in (own, reports, gathered, command(columns, "owner", "table")):
        each.add_argument(
            "--output", help=f"a folder for all rows; else {MAX_DISPLAY_ROWS} are shown"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A refusal ends the program with its message and a failing status."""
    args = build_parser().parse_args(arguments)
    try:
        args.command(Call(args))
    except LoadError as refusal:
        raise SystemExit(str(refusal)) from refusal


def _match_claims(
    activities: DataFrame, call: Call, trigger: Trigger
) -> StreamingQuery:
    claims = call.tables.stream(insurance.CLAIMS)
    return match_parents(
        activities, claims, call.warehouse, insurance.ACTIVITY_MATCH, trigger
    )


def _print_run_report(report: RunReport) -> None:
    print(f"{report.window.extract_from} to {report.window.extract_to}")
    for table, merged in report.merges.items():
        print(f"  {table}: {merged.inserted} inserted, {merged.updated} updated")


def _write_or_show(call: Call, rows: DataFrame) -> None:
    if call.args.output:
        rows.write.parquet(call.args.output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
