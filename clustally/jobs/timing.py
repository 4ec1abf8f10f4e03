"""Wall-clock timing for jobs that report step durations."""

from __future__ import annotations

import time


class Stopwatch:
    """Timer for consecutive steps. The first lap starts when the instance is created."""

    def __init__(self) -> None:
        self._mark = time.perf_counter()

    def lap(self) -> int:
        """Return the current lap's elapsed time in milliseconds and start a new lap."""
        previous, self._mark = self._mark, time.perf_counter()
        return round(1000 * (self._mark - previous))
