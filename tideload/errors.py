"""Error codes and exceptions for load failures.

Bulk operators report these codes in an ``error`` column; jobs raise them as :class:`LoadError`.
"""

NO_ACTIVE_RUN = "NO_ACTIVE_RUN"
MISSING_WATERMARK = "MISSING_WATERMARK"
DUPLICATE_WATERMARK = "DUPLICATE_WATERMARK"
INVALID_CLOSE = "INVALID_CLOSE"
CLOCK_BEHIND = "CLOCK_BEHIND"
RUN_ACTIVE = "RUN_ACTIVE"
DUPLICATE_KEY = "DUPLICATE_KEY"
RULE_BROKEN = "RULE_BROKEN"
LOAD_FAILED = "LOAD_FAILED"
CHECKPOINT_LOST = "CHECKPOINT_LOST"
FOREIGN_MARK = "FOREIGN_MARK"
STALE_COPY = "STALE_COPY"


class LoadError(Exception):
    """A load failure identified by one of the error codes above."""

    def __init__(self, code: str, detail: str):
        super().__init__(f"{code}: {detail}")
        self.code = code


class WriteConflict(Exception):
    """A concurrent writer changed a table after it was read and before its replacement was published."""
