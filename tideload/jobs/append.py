"""Append loader: load full source tables into targets using a column mapping, and log the run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tideload.errors import RULE_BROKEN, LoadError
from tideload.operators.quality import QualityRule, find_constraint_violations
from tideload.sources.logs import LoadLog, format_error
from tideload.sources.schemas import FAILURE, INFO, SUCCESS
from tideload.sources.tables import Table, TableReader
from tideload.sources.warehouse import Warehouse

# Placeholder target names in the load log for run-level entries and fatal errors.
RUN_LEVEL_PLACEHOLDER = "N/A"
FATAL = "FATAL"


@dataclass(frozen=True)
class AppendTarget:
    """A table loaded from ``source``. ``mapping`` maps each column to a source SQL expression."""

    table: Table
    source: Table
    mapping: Mapping[str, str]
    rules: tuple[QualityRule, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name.upper()

    def rows(self, tables: TableReader) -> DataFrame:
        select_exprs = (
            f"{expr} AS `{column}`" for column, expr in self.mapping.items()
        )
        return self.table.conform(tables.read(self.source).selectExpr(*select_exprs))


class AppendLoader:
    """Appends every source row without overwriting. Not idempotent: a rerun adds duplicates."""

    def __init__(
        self, tables: TableReader, warehouse: Warehouse, targets: Sequence[AppendTarget]
    ):
        self.tables = tables
        self.warehouse = warehouse
        self.targets = targets

    def run(
        self,
        target_name: str | None = None,
        *,
        precondition: Callable[[], bool] | None = None,
        started_at: datetime | None = None,
    ) -> LoadLog:
        """Load all targets in order, or only ``target_name`` (case-insensitive); return the log.

        A failed target commits no rows and does not stop the others. Target failures, an unknown
        target name and an unmet ``precondition`` are logged as FAILURE rather than raised.
        """
        log = LoadLog(self.warehouse, started_at or datetime.now())
        log.record(RUN_LEVEL_PLACEHOLDER, INFO, message="Load started.")
        try:
            if precondition and not precondition():
                log.record(
                    RUN_LEVEL_PLACEHOLDER,
                    FAILURE,
                    message="The precondition does not hold.",
                )
                return log
            selected_targets = [
                t
                for t in self.targets
                if not target_name or t.name == target_name.upper()
            ]
            if target_name and not selected_targets:
                log.record(
                    target_name, FAILURE, message="There is no target of this name."
                )
            for target in selected_targets:
                self._load(target, log)
        except Exception as error:
            log.record(FATAL, FAILURE, message=format_error(error))
            raise
        log.record(RUN_LEVEL_PLACEHOLDER, INFO, message="Load finished.")
        return log

    def _load(self, target: AppendTarget, log: LoadLog) -> None:
        try:
            df = target.rows(self.tables)
            _enforce_rules(df, target.rules)
            appended_count = self.warehouse.append(target.table, df)
        except Exception as error:
            log.record(target.name, FAILURE, message=format_error(error))
        else:
            log.record(target.name, SUCCESS, appended_count)


def _enforce_rules(df: DataFrame, rules: Sequence[QualityRule]) -> None:
    """Raise on a rule violation before anything is written. Scans only the validated columns."""
    violation = find_constraint_violations(df, rules).first() if rules else None
    if violation:
        raise LoadError(
            RULE_BROKEN, f"{violation.rule_name} rejects {violation.bad_value!r}"
        )
