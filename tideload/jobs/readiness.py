"""Readiness check that a scheduler runs before starting a downstream consumer."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import functions as F

from tideload.operators.readiness import (
    BROKEN,
    WAIT,
    ReadinessRule,
    compute_readiness_for_day,
    get_day_window,
)
from tideload.sources.tables import Table, TableReader

logger = logging.getLogger(__name__)


def should_run(
    tables: TableReader,
    completions: Table,
    rule: ReadinessRule,
    waiting_process: str,
    day: date,
) -> str:
    """Return the readiness flag for a waiting process and day: T (ready), N (wait) or B (error).

    Errors are logged rather than raised. The process and day filters are pushed down to the scan,
    and nothing is written.
    """
    try:
        completions_df = tables.read(completions).filter(
            (F.col("waiting_process") == waiting_process)
            & get_day_window(day).contains("finished_at")
        )
        readiness = compute_readiness_for_day(completions_df, rule, day).first()
    except Exception:
        logger.exception(
            "could not tell whether %s is ready on %s", waiting_process, day
        )
        return BROKEN
    return readiness.flag if readiness else WAIT
