"""Exceptions raised by cupel jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class CupelError(Exception):
    """Base class for errors caused by data or stored state."""


class TableNotFoundError(CupelError):
    """A table was read before anything was published to it."""


class SourceNotFoundError(CupelError):
    """A streaming job's source folder does not exist."""


class FullRefreshRequiredError(CupelError):
    """Stored state is incompatible with a job's inputs or settings, so an incremental run would be incorrect."""


class HistoryExpiredError(CupelError):
    """A job needs the full change history, but events from before a log compaction are no longer retained."""


class ConvergenceError(CupelError):
    """An iterative method reached its iteration limit before converging to the required tolerance."""


class CriticalRuleViolationError(CupelError):
    """Rows violated a critical rule in fail mode."""

    def __init__(self, table: str, rules: Sequence[str], row_count: int, example: str):
        super().__init__(
            f"{row_count} row(s) for {table} break {', '.join(rules)}, for example {example}"
        )
        self.table = table
        self.rules = list(rules)
        self.row_count = row_count
        self.example = example


class UpdateFailedError(CupelError):
    """A logged update ended with at least one failed table."""

    def __init__(self, update_id: str, causes: Mapping[str, BaseException]):
        lines = [
            f"update {update_id} failed",
            *(f"  {table}: {error}" for table, error in causes.items()),
        ]
        super().__init__("\n".join(lines))
        self.update_id = update_id
        self.causes = dict(causes)

    @property
    def by_rules_alone(self) -> bool:
        """Whether every failure was a critical rule violation rather than a job or storage error."""
        return bool(self.causes) and all(
            isinstance(cause, CriticalRuleViolationError)
            for cause in self.causes.values()
        )


class ChecksFailedError(CupelError):
    """A report contains at least one failed check."""
