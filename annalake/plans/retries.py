"""Retry pipeline steps after transient failures."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from annalake.errors import DataError

log = logging.getLogger(__name__)

MAX_RETRIES = 2
PAUSE_SECONDS = 1.0

Result = TypeVar("Result")


def run_with_retries(step: Callable[[int], Result]) -> Result:
    """Call `step` with the 1-based attempt number, retrying up to `MAX_RETRIES` times except on `DataError`."""
    for try_number in range(1, MAX_RETRIES + 1):
        try:
            return step(try_number)
        except DataError:
            raise
        except Exception:
            log.warning("Try %d failed; trying again.", try_number, exc_info=True)
            time.sleep(PAUSE_SECONDS * try_number)
    return step(MAX_RETRIES + 1)
