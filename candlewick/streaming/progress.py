"""Run counters of streaming queries: rows per micro-batch and records per second."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

PROGRESS_SCHEMA = ("query string, batch_id bigint, input_rows bigint, input_rows_per_sec double, "
                   "processed_rows_per_sec double, duration_ms bigint, rows_dropped_by_watermark bigint, "
                   "state_rows bigint, undecoded bigint, without_time bigint")


class ProgressLog(StreamingQueryListener):
    """Keeps the counters of every micro-batch as it ends. Spark's own history of a query
    drops older ones."""

    def __init__(self) -> None:
        self._batches: dict[str, list[tuple]] = defaultdict(list)
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._batches[str(event.progress.runId)].append(progress_row(event.progress))

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def table(self, spark: SparkSession, queries: list[StreamingQuery]) -> DataFrame:
        """Run counters of finished queries, one row per micro-batch."""
        for q in queries:
            if not self._ended[str(q.runId)].wait(60):
                raise RuntimeError(f"Spark did not report the end of streaming query {q.name}")
        return spark.createDataFrame([r for q in queries for r in self._batches[str(q.runId)]], PROGRESS_SCHEMA)


@contextmanager
def progress_log(spark: SparkSession) -> Iterator[ProgressLog]:
    """Log the micro-batches of all queries that run inside the block."""
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        yield log
    finally:
        spark.streams.removeListener(log)


def progress_row(p: StreamingQueryProgress) -> tuple:
    """The counters of one micro-batch."""
    state = p.stateOperators or []
    observed = (p.observedMetrics or {}).get("decode") or {}
    return (p.name or str(p.id), int(p.batchId), int(p.numInputRows or 0), float(p.inputRowsPerSecond or 0.0),
            float(p.processedRowsPerSecond or 0.0), int((p.durationMs or {}).get("triggerExecution") or 0),
            int(sum(s.numRowsDroppedByWatermark or 0 for s in state)), int(sum(s.numRowsTotal or 0 for s in state)),
            _metric(observed, "undecoded"), _metric(observed, "without_time"))


def _metric(observed, name: str) -> int | None:
    """An observed metric of one batch; None when the batch reported none."""
    try:
        value = observed[name]
    except (KeyError, TypeError, IndexError, ValueError):
        return None
    return None if value is None else int(value)
