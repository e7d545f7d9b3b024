"""Context managers that time named job steps and report which step failed."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

EXIT_OK = 0
EXIT_GATE_CLOSED = 1
EXIT_FAILED = 2

log = logging.getLogger("plumbline")


class StepFailed(RuntimeError):
    """Raised when a job fails in `step`. The original exception is chained."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"{step} failed: {cause}")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the block's duration and wrap any exception it raises in `StepFailed`."""
    start_time = time.monotonic()
    with blamed_on(name):
        yield
    log.info("%s took %.1f s", name, time.monotonic() - start_time)


@contextmanager
def blamed_on(name: str) -> Iterator[None]:
    """Wrap any exception from the block in `StepFailed`, unless a nested step has already wrapped it."""
    try:
        yield
    except StepFailed:
        raise
    except Exception as error:
        raise StepFailed(name, error) from error
