"""Retry logic for failures that Spark's own task retries do not cover."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")

MAX_RETRIES = 2
FIRST_PAUSE_SECONDS = 1.0

log = logging.getLogger(__name__)


def with_retries(step: Callable[[], T]) -> T:
    """Run an idempotent step, retrying with exponential backoff. The final failure propagates."""
    for attempt in range(MAX_RETRIES):
        try:
            return step()
        except Exception as exc:
            log.warning(
                "attempt %d of %d failed: %s", attempt + 1, MAX_RETRIES + 1, exc
            )
            time.sleep(FIRST_PAUSE_SECONDS * 2**attempt)
    return step()
