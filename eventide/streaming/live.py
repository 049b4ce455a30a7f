"""Windows of the live clock, closed by timers.

A window of arrival time ends when the clock says so, also if its sensor has fallen silent. Each sensor keeps
one map entry per open window and one timer per entry; a reading touches only its own window's entry.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventide.session import scratch_path
from eventide.sources.parsing import decode_value, parse_sensor_messages
from eventide.streaming.runner import batch_writer, ensure_table, feed_stream, read_batches, run_available

# Input per micro-batch. A limit in files would make as many batches as the topic has files, however small.
BATCH_BYTES = 64 << 20

LIVE = "id string, window_end bigint, cnt bigint, avg_temp double"


class LiveWindows(StatefulProcessor):
    """Count and mean of a sensor's readings per window of ``size_ms`` of processing time."""

    def __init__(self, size_ms: int):
        self.size_ms = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState("windows", "window_end long", "cnt long, total double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        count, total = 0, 0.0
        for row in rows:
            count += 1
            total += row.temp
        end = (timerValues.getCurrentProcessingTimeInMs() // self.size_ms + 1) * self.size_ms
        known = self.windows.getValue((end,)) if self.windows.containsKey((end,)) else None
        if known is None:
            self.handle.registerTimer(end)
        else:
            count, total = count + known[0], total + known[1]
        self.windows.updateValue((end,), (count, total))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        count, total = self.windows.getValue((end,))
        self.windows.removeKey((end,))
        yield Row(id=key[0], window_end=end, cnt=count, avg_temp=total / count)

    def close(self) -> None:
        pass


def live_windows(readings: DataFrame, size_ms: int) -> DataFrame:
    """Per sensor and window of the live clock, the number of readings and their mean temperature."""
    return readings.select("id", "temp").groupBy("id").transformWithState(
        LiveWindows(size_ms), LIVE, "append", "processingTime")


def sensor_live_windows(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    """The sensor topic counted in windows of the live clock while it streams in, in batches of bounded size. The job stops
    once the topic has been read and all of its windows have been closed by the clock."""
    root = scratch_path(spark, "live-windows")
    readings, rejects = parse_sensor_messages(decode_value(feed_stream(spark, base_dir, "sensor_feed", maxBytesPerTrigger=BATCH_BYTES)))
    ensure_table(spark, f"{root}/out", LIVE)
    run_available(rejects.select("partition", "offset", "value"), f"{root}/rejects_checkpoint", batch_writer(f"{root}/rejects"))
    query = run_available(live_windows(readings, size_ms), f"{root}/checkpoint", batch_writer(f"{root}/out"),
                          trigger={"processingTime": "1 second"})
    try:
        # Timers need a batch per trigger, so batches go on without input. The first of them tells that the
        # feed has been read, and one that begins after the last window's end that its timers have fired.
        _wait_for_batch(query, lambda batch: batch["numInputRows"] == 0)
        end = (time.time() * 1000 // size_ms + 1) * size_ms
        _wait_for_batch(query, lambda batch: _began_ms(batch) > end)
    finally:
        query.stop()
    return read_batches(spark, f"{root}/out").select("id", "window_end", "cnt", "avg_temp")


def _began_ms(batch: dict) -> float:
    return datetime.fromisoformat(batch["timestamp"]).timestamp() * 1000


def _wait_for_batch(query: StreamingQuery, condition: Callable[[dict], bool]) -> None:
    """Return after the first finished batch that meets the condition; a failed query raises its error."""
    while not (query.lastProgress and condition(query.lastProgress)):
        if query.awaitTermination(0.5):
            raise RuntimeError("the query was stopped from outside")
