"""Retry logic for failed mart runs, and fault injection to test it.

Runs publish atomically, so recovery only requires a retry.
"""

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from semestra.sources.namespace import Tables

RETRY_DELAY = timedelta(minutes=5)

log = logging.getLogger(__name__)


def retry_once[Result](
    job: Callable[[], Result], delay: timedelta = RETRY_DELAY
) -> Result:
    """Call ``job``, retrying once after ``delay`` if it fails. A second failure propagates."""
    try:
        return job()
    except Exception as exc:
        log.warning("run failed, retrying in %s: %s", delay, exc)
    time.sleep(delay.total_seconds())
    return job()


class SimulatedFailure(RuntimeError):
    """A failure injected into a run to test recovery."""


class FailOnceAudit:
    """An audit hook that fails on its first call, after the write and before publishing."""

    def __init__(self) -> None:
        self._has_stopped = False

    def __call__(self, staged_tables: Tables) -> None:
        if not self._has_stopped:
            self._has_stopped = True
            raise SimulatedFailure(
                f"stopped before publishing {', '.join(staged_tables)}"
            )
