"""Bounded retries for idempotent operations."""

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

log = logging.getLogger(__name__)


def run_with_retries(
    action: Callable[[], None], max_retries: int, delay_s: float
) -> None:
    """Run ``action``, retrying up to ``max_retries`` times on Spark errors. The final failure propagates."""
    for attempt in range(1, max_retries + 1):
        try:
            return action()
        except (PySparkException, Py4JJavaError):
            log.exception(
                "attempt %d of %d failed; next in %s s",
                attempt,
                max_retries + 1,
                delay_s,
            )
            time.sleep(delay_s)
    return action()
