"""Incremental load: open a run, stage keys, merge facts, and only then advance the watermark.

Each step is a separate entry point that depends only on persisted tables, so a scheduler can run
the steps as separate applications. A failure leaves the watermark unchanged. To recover, rerun
from the open step: the keyed upsert makes reprocessing idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload import __version__
from tideload.functions.keys import NUMBER, get_key_kind
from tideload.functions.times import OVERLAP, TimeWindow
from tideload.jobs.facts import MergeReport, merge_keys
from tideload.jobs.process import DEFAULT_USER, Process, WatermarkPurpose, Run
from tideload.jobs.staging import SourceStaging, prepare_staging_upsert
from tideload.operators.changes import keys_to_refresh
from tideload.operators.facts import Fact
from tideload.operators.joins import SizedFrame
from tideload.operators.requests import (
    ROUTING_COLUMNS,
    complete_requests,
    complete_served,
    get_requests_as_of,
    route_keys,
)
from tideload.session import map_concurrently
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import (
    CLEAR_STAGING,
    COMPLETED,
    IN_PROGRESS,
    MERGE_FACT,
    OPEN_RUN,
    REQUESTS,
    RUN_BATCH,
    SUCCESS,
    WARNING,
    extract_step_name,
    name_partition,
)
from tideload.sources.tables import Source, TableReader, require_fresh
from tideload.sources.warehouse import PendingWrite, Snapshot, Warehouse

# Audit log name for fact merges. Extractions are logged under their batch name.
FACT_LOADER = "LOAD_FACT"

READ_WINDOW_STEP = "READ WINDOW"
SKIP_BATCH_STEP = "SKIP BATCH"

SEEDED_RUN_MESSAGE = "Seeded run: staging is kept and nothing is extracted."


@dataclass(frozen=True)
class LoadModel:
    """The sources of a load, grouped into batches, and the fact tables they feed."""

    sources: tuple[Source, ...]
    facts: tuple[Fact, ...] = ()

    def __post_init__(self) -> None:
        if not all(source.batch for source in self.sources):
            raise ValueError("every source of a load needs a batch")
        if not all(fact.source in self.sources for fact in self.facts):
            raise ValueError(
                "every fact of a load must be driven by one of its sources"
            )

    @property
    def batches(self) -> list[str]:
        return list(dict.fromkeys(source.batch for source in self.sources))

    def of_batch(self, batch: str) -> LoadModel:
        """Return a model limited to one batch's sources and the facts they feed."""
        if batch not in self.batches:
            raise ValueError(f"{batch} is not one of {', '.join(self.batches)}")
        return LoadModel(
            tuple(source for source in self.sources if source.batch == batch),
            tuple(fact for fact in self.facts if fact.source.batch == batch),
        )


@dataclass(frozen=True)
class RunReport:
    """A run's extraction window and its merge reports, keyed by fact table name."""

    window: TimeWindow
    merges: dict[str, MergeReport]


class IncrementalLoad:
    """Incremental load for one process, with a single window shared by all batches.

    A run picks up the pending requests submitted by the time it opened, or by ``requests_until``
    if set. Closing the run completes the requests whose keys it staged. If ``served_only`` is
    false, all requests are picked up and completed whether or not they were served, so any request
    that arrives during the load is lost.
    """

    checks_clock = True

    def __init__(
        self,
        tables: TableReader,
        warehouse: Warehouse,
        model: LoadModel,
        process: str,
        *,
        user: str = DEFAULT_USER,
        overlap: timedelta = OVERLAP,
        served_only: bool = True,
        requests_until: datetime | None = None,
    ):
        self.tables = tables
        self.warehouse = warehouse
        self.model = model
        self.process = Process(warehouse, process, user)
        self.overlap = overlap
        self.served_only = served_only
        self.requests_until = requests_until
        self.audit = AuditLog(warehouse, process)
        self._settled_queue: tuple[str, ...] = ()

    def staging(self, source: Source) -> SourceStaging:
        return SourceStaging(self.warehouse, source, self.process.name)

    def run(self, now: datetime) -> RunReport:
        """Execute one run end to end: open, extract, merge and close."""
        report = self.load(self.open(now), now)
        self.close(now)
        return report

    def catch_up(self, now: datetime) -> list[RunReport]:
        """Backfill from the stored watermark to ``now``, committing one chunk at a time."""
        control_row = self.process.row()
        if control_row.seeded:
            raise ValueError(
                f"{control_row.process_name} is in seeded mode, which never catches up"
            )
        watermark = control_row.last_success_run
        reports = []
        while watermark < now:
            reports.append(self.run(now))
            watermark = reports[-1].window.extract_to
        return reports

    def open(self, now: datetime) -> Run:
        """Persist the run's window with status IN_PROGRESS, and clear staging unless seeded."""
        name = self.process.name
        message = f"tideload {__version__}"
        with self.audit.failures(name, OPEN_RUN):
            self.process.claim(WatermarkPurpose.FACT_LOAD)
            run = self.process.open(now, self.overlap, self.checks_clock)
        self.audit.record(
            name, OPEN_RUN, IN_PROGRESS, window=run.window, message=message
        )
        if run.seeded:
            self.audit.record(name, OPEN_RUN, WARNING, message=SEEDED_RUN_MESSAGE)
        else:
            self._prepare_staging(run)
        return run

    def load(self, run: Run, now: datetime) -> RunReport:
        """Extract all batches of an open run concurrently, then merge all facts."""
        staged_keys = self.extract_all(run)

        def merge_fact(fact: Fact) -> tuple[str, MergeReport]:
            return fact.table.name, self.merge(
                fact, now, run, staged_keys.get(fact.source.name)
            )

        merge_reports = map_concurrently(
            self.warehouse.spark, merge_fact, self.model.facts
        )
        return RunReport(run.window, dict(merge_reports))

    def extract_all(self, run: Run | None = None) -> dict[str, SizedFrame]:
        """Extract all batches concurrently."""
        run = run or self._active_run(self.process.name, READ_WINDOW_STEP)
        batch_results = map_concurrently(
            self.warehouse.spark,
            lambda batch: self.extract(batch, run),
            self.model.batches,
        )
        return {
            name: keys
            for batch_keys in batch_results
            for name, keys in batch_keys.items()
        }

    def extract(self, batch: str, run: Run | None = None) -> dict[str, SizedFrame]:
        """Overwrite staging for each source in a batch with its changed and requested keys.

        Returns the staged keys by source name. Rows are timestamped with the window's upper bound
        rather than the current time, so rerunning the extraction produces the same rows.
        """
        run = run or self._active_run(batch, READ_WINDOW_STEP)
        if run.seeded:
            self.audit.record(
                batch, SKIP_BATCH_STEP, COMPLETED, 0, run.window, SEEDED_RUN_MESSAGE
            )
            return {}
        self.audit.record(batch, RUN_BATCH, IN_PROGRESS, window=run.window)
        staged_keys, total = {}, 0
        for source in self.model.of_batch(batch).sources:
            with self.audit.failures(batch, extract_step_name(source), run.window):
                count, staged_keys[source.name] = self._stage(source, run)
            self.audit.record(
                batch, extract_step_name(source), SUCCESS, count, run.window
            )
            total += count
        self.audit.record(batch, RUN_BATCH, COMPLETED, total, run.window)
        return {name: keys for name, keys in staged_keys.items() if keys}

    def merge(
        self,
        fact: Fact,
        now: datetime,
        run: Run | None = None,
        keys: SizedFrame | None = None,
    ) -> MergeReport:
        """Upsert the current source rows for the staged keys into a fact table."""
        run = run or self._active_run(FACT_LOADER, MERGE_FACT)
        self.audit.record(
            FACT_LOADER, MERGE_FACT, IN_PROGRESS, 0, run.window, fact.table.name
        )
        with self.audit.failures(FACT_LOADER, MERGE_FACT, run.window):
            for source in (fact.source, *fact.source.children):
                require_fresh(self.tables, source.table, run.opened_at)
            keys = keys or self.staging(fact.source).keys()
            report = merge_keys(self.tables, self.warehouse, fact, keys, now)
        self.audit.record(
            FACT_LOADER,
            MERGE_FACT,
            COMPLETED,
            report.affected,
            run.window,
            fact.table.name,
        )
        return report

    def close(self, now: datetime) -> datetime:
        """Atomically advance the watermark, set status COMPLETED and complete the requests.

        Returns the new watermark.
        """
        return self.process.close(now, self._draft_completed_requests)

    def _prepare_staging(self, run: Run) -> None:
        with self.audit.failures(self.process.name, CLEAR_STAGING, run.window):
            tables = (self.staging(source).table for source in self.model.sources)
            snapshots = map(self.warehouse.snapshot, tables)
            self.warehouse.publish(*(snapshot.draft_clear() for snapshot in snapshots))
        self.audit.record(self.process.name, CLEAR_STAGING, SUCCESS, window=run.window)

    def _stage(self, source: Source, run: Run) -> tuple[int, SizedFrame | None]:
        """Stage a source's keys and return their count and, if known, all keys now in staging."""
        keys = self.staging(source).replace(
            self._keys(source, run), run.window.extract_to
        )
        return keys.count, keys

    def _active_run(self, audit_name: str, step: str) -> Run:
        with self.audit.failures(audit_name, step):
            return self.process.active_run(self.overlap)

    def _keys(self, source: Source, run: Run) -> DataFrame:
        requests_df = self._open_queue().rows
        if self.served_only:
            requests_df = get_requests_as_of(
                requests_df, self.requests_until or run.opened_at
            )
        return keys_to_refresh(self.tables, source, run.window, requests_df)

    def _open_queue(self) -> Snapshot:
        """Return a snapshot of the request queue partitions for this load's batches.

        The snapshot is empty if they are unchanged since a close that left no pending requests.
        """
        batch_partitions = map(name_partition, self.model.batches)
        queue = self.warehouse.snapshot(REQUESTS).partitions(batch_partitions)
        return (
            replace(queue, folders=())
            if {*queue.folders} <= {*self._settled_queue}
            else queue
        )

    def _draft_completed_requests(self) -> PendingWrite:
        queue = self._open_queue()
        if not queue.folders:
            return PendingWrite(REQUESTS.name)
        if not self.served_only:
            pending_write = queue.draft_replace(
                complete_requests(queue.rows, self.model.batches)
            )
            self._settled_queue = pending_write.added
            return pending_write
        staged_dfs = (
            route_keys(self.staging(source).read().select("record_id"), source)
            for source in self.model.sources
            if get_key_kind(source.key_type) == NUMBER
        )
        empty_df = queue.rows.select(*ROUTING_COLUMNS).filter(F.lit(False))
        served_df = reduce(DataFrame.unionByName, staged_dfs, empty_df).distinct()
        cutoff = self.requests_until or self.process.row().updated_at
        return queue.draft_replace(complete_served(queue.rows, served_df, cutoff))


class BatchLoad(IncrementalLoad):
    """Incremental load for one batch with its own watermark and chunk size.

    ``process`` is the batch name. Staging is never cleared: keys accumulate across runs, and each
    fact merge loads all of them.
    """

    checks_clock = False

    def _prepare_staging(self, run: Run) -> None:
        pass

    def _stage(self, source: Source, run: Run) -> tuple[int, SizedFrame | None]:
        table = self.staging(source).table
        keys_df = self._keys(source, run)
        upsert = prepare_staging_upsert(
            self.warehouse, table, keys_df, run.window.extract_to
        )
        self.warehouse.publish(upsert.draft)
        return upsert.keys, None


def run_batches(
    tables: TableReader,
    warehouse: Warehouse,
    model: LoadModel,
    now: datetime,
    **options,
) -> dict[str, RunReport]:
    """Run each batch concurrently as a :class:`BatchLoad`. A failure does not stop the others."""

    def run_batch(batch: str) -> tuple[str, RunReport]:
        return batch, BatchLoad(
            tables, warehouse, model.of_batch(batch), batch, **options
        ).run(now)

    return dict(map_concurrently(warehouse.spark, run_batch, model.batches))
