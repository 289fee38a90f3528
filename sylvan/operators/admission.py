"""Running jobs side by side only as far as their cached rows fit into memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession


def free_cache_bytes(spark: SparkSession) -> int:
    """Memory that the session's executors have left for cached rows."""
    status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().iterator()
    free = 0
    while status.hasNext():
        free += int(status.next()._2())
    return free


class MemoryGate:
    """Lets work begin while the bytes that all running work asked for stay within ``total``.

    Work that asks for more than that runs alone.
    """

    def __init__(self, total: int):
        self.total, self.held = total, 0
        self._changed = Condition()

    @contextmanager
    def holding(self, size: int) -> Iterator[None]:
        size = min(size, self.total)
        with self._changed:
            self._changed.wait_for(lambda: self.held + size <= self.total)
            self.held += size
        try:
            yield
        finally:
            with self._changed:
                self.held -= size
                self._changed.notify_all()
