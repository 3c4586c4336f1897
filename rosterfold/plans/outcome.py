"""Job results and step tracking."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

_log = logging.getLogger(__name__)


@dataclass
class Outcome:
    """A job's output rows, summary metrics and failure reasons, if any.

    Data quality failures are reported rather than raised, so callers can still inspect the output.
    """

    rows: DataFrame | None = None
    figures: dict[str, Any] = field(default_factory=dict)
    failures: list[str] = field(default_factory=list)

    def fail_if(self, condition: object, reason: str) -> Outcome:
        """Record ``reason`` as a failure if ``condition`` is truthy."""
        if condition:
            self.failures.append(reason)
        return self

    def rows_with_warnings(self) -> DataFrame:
        """Log failures as warnings and return the rows, for callers that use them as a report."""
        for failure in self.failures:
            _log.warning("%s", failure)
        return self.rows

    def rows_or_raise(self) -> DataFrame:
        """Return the rows, or raise ``RuntimeError`` if the job failed."""
        if self.failures:
            raise RuntimeError("; ".join(self.failures))
        return self.rows


class StepTracker:
    """Runs a job's steps and records failures and durations per step."""

    def __init__(self, fail_fast: bool):
        self._fail_fast = fail_fast
        self.failures: list[str] = []
        self.seconds: dict[str, float] = {}

    def run(self, name: str, step_fn: Callable[..., Any], *inputs: Any) -> Any:
        """Return ``step_fn(*inputs)``, or ``None`` if the step fails or is skipped.

        A step is skipped if any input is ``None``, or after any failure when ``fail_fast`` is set.
        """
        if (self._fail_fast and self.failures) or any(
            value is None for value in inputs
        ):
            _log.warning("skipped: %s", name)
            return None
        start_time = time.monotonic()
        try:
            return step_fn(*inputs)
        except Exception as error:
            _log.exception("failed: %s", name)
            self.failures.append(f"{name}: {error}")
            return None
        finally:
            self.seconds[name] = round(time.monotonic() - start_time, 1)
