"""Write job progress to the namespace's event log, in the format the run reports expect."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Lock
from types import TracebackType
from typing import Any

from cupel.errors import CriticalRuleViolationError, UpdateFailedError
from cupel.operators.frames import create_small_df
from cupel.sources.event_log import (
    FLOW_DEFINITION,
    FLOW_PROGRESS,
    LOG_SCHEMA,
    UPDATE_PROGRESS,
)
from cupel.sources.tables import Namespace

EVENT_LOG_TABLE = "run_event_log"

# Throttle flushes so long updates report progress as tables finish, while short ones avoid writing a file per table.
SECONDS_BETWEEN_SAVES = 60


def new_update_id() -> str:
    """Generate an update ID that is unique across all deployments."""
    return str(uuid.uuid4())


@dataclass(frozen=True)
class WriteResult:
    """Row count of a written table, plus data quality metrics if rules were applied."""

    rows: int
    dropped_records: int | None = None
    expectations: Sequence[Mapping[str, Any]] = ()


class PipelineUpdate:
    """Context manager that logs a single job run. The namespace's directory name identifies the deployment.

    ``lineage`` maps each target table to its input tables. The start event is flushed immediately, so a killed run
    appears as unfinished. If the block fails, tables that were never started are logged as skipped and
    :class:`~cupel.errors.UpdateFailedError` is raised. Failures are not retried.
    """

    def __init__(self, namespace: Namespace, lineage: Mapping[str, Sequence[str]]):
        self.namespace = namespace
        self.update_id = new_update_id()
        self._lineage = lineage
        self._reached: set[str] = set()
        self._failures: dict[str, BaseException] = {}
        self._unsaved: list[dict[str, Any]] = []
        self._last_event_id = 0
        self._saved_at = time.monotonic()
        self._lock = Lock()

    def __enter__(self) -> PipelineUpdate:
        self._log(UPDATE_PROGRESS, None, state="RUNNING")
        for table, inputs in self._lineage.items():
            self._log(FLOW_DEFINITION, table, input_datasets=list(inputs))
        self._save()
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        for table in self._lineage:
            if table not in self._reached:
                self._log(FLOW_PROGRESS, table, status="SKIPPED")
        failed = isinstance(error, Exception)
        self._log(
            UPDATE_PROGRESS,
            None,
            state="COMPLETED" if error is None else "FAILED" if failed else "CANCELED",
        )
        self._save()
        if failed:
            raise UpdateFailedError(self.update_id, self._failures) from error

    def flow(self, table: str, write_fn: Callable[[], WriteResult]) -> None:
        """Run a table's write step and log its outcome. May be called from multiple threads."""
        self._reached.add(table)
        self._log(FLOW_PROGRESS, table, status="STARTING")
        try:
            result = write_fn()
        except Exception as error:
            self._failures[table] = error
            violation = (
                {"rules": ", ".join(error.rules), "rows": error.row_count}
                if isinstance(error, CriticalRuleViolationError)
                else None
            )
            self._log(
                FLOW_PROGRESS,
                table,
                status="FAILED",
                error=str(error),
                violation=violation,
            )
            raise
        data_quality = {
            "dropped_records": result.dropped_records,
            "expectations": result.expectations,
        }
        metrics = {"num_output_rows": result.rows}
        self._log(
            FLOW_PROGRESS,
            table,
            status="COMPLETED",
            metrics=metrics,
            data_quality=data_quality,
        )
        if time.monotonic() - self._saved_at >= SECONDS_BETWEEN_SAVES:
            self._save()

    def _log(self, event_type: str, table: str | None, **details: Any) -> None:
        with self._lock:
            self._last_event_id = max(self._last_event_id + 1, time.time_ns())
            event = {
                "event_id": self._last_event_id,
                "event_time": datetime.now(UTC).replace(tzinfo=None).isoformat(),
                "event_type": event_type,
                "origin": {
                    "deployment": self.namespace.root.name,
                    "update_id": self.update_id,
                    "flow_name": table,
                },
                "details": json.dumps({event_type: details}),
            }
            self._unsaved.append(event)

    def _save(self) -> None:
        with self._lock:
            if self._unsaved:
                events = create_small_df(
                    self.namespace.spark, self._unsaved, LOG_SCHEMA
                )
                self.namespace.table(EVENT_LOG_TABLE).append(
                    events, f"{self._last_event_id}-{self.update_id}"
                )
                self._unsaved, self._saved_at = [], time.monotonic()
