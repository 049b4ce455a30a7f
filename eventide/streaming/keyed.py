"""Per-key user logic with state and event-time timers on a stream.

:class:`KeyedProcessor` is the user's side: ``process(key, rows, state)`` sees a key's
new rows of a micro-batch and may emit rows, keep any picklable value (a list, a dict)
in ``state.value`` and set an event-time timer; ``on_timer(key, state)`` runs once the
watermark passes the timer and may emit rows and clear the state. The runner maps this
onto ``applyInPandasWithState`` with an event-time timeout, so state lives in Spark's
checkpointed state store and is spread by key over the tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class KeyState:
    """The state of one key during one call: a picklable ``value`` and a timer."""

    def __init__(self, value: Any = None):
        self.value = value
        self.timer_ms: int | None = None
        self.cleared = False

    def set_timer(self, event_ms: int) -> None:
        self.timer_ms = int(event_ms)

    def clear(self) -> None:
        self.value = None
        self.cleared = True


class KeyedProcessor:
    """Base class of per-key logic; override :meth:`process` and :meth:`on_timer`."""

    def process(self, key: tuple, rows: pd.DataFrame, state: KeyState) -> list[dict]:
        return []

    def on_timer(self, key: tuple, state: KeyState) -> list[dict]:
        return []


_STATE_SCHEMA = T.StructType(
    [T.StructField("blob", T.BinaryType()), T.StructField("timer", T.LongType())]
)


def keyed_process(
    stream: DataFrame,
    keys: Sequence[str],
    processor: KeyedProcessor,
    output_schema: T.StructType,
    output_mode: str = "append",
    timeout: str = "EventTimeTimeout",
) -> DataFrame:
    """Run ``processor`` per key over a stream. With the default event-time timeout the
    stream must carry a watermark; ``timeout="NoTimeout"`` runs logic without timers.

    A timer that is due when its key gets new rows fires before these are processed."""
    names = output_schema.fieldNames()
    timed = timeout == "EventTimeTimeout"

    def step(key: tuple, batches: Iterator[pd.DataFrame], group_state) -> Iterator[pd.DataFrame]:
        value, timer = None, None
        if group_state.exists:
            blob, timer = group_state.get
            value = pickle.loads(blob) if blob is not None else None
        state = KeyState(value)
        now = group_state.getCurrentWatermarkMs() if timed else None
        if group_state.hasTimedOut:
            out = processor.on_timer(key, state)
        else:
            out = []
            if timer is not None and timer <= now:
                # Spark calls a key with new rows only for these rows, not for its timer.
                out += processor.on_timer(key, state)
                state = KeyState(state.value)
            else:
                state.timer_ms = timer
            rows = pd.concat(list(batches), ignore_index=True)
            out += processor.process(key, rows, state)
        while state.timer_ms is not None and state.timer_ms <= now:
            # A timer set in the past is due at once; Spark would refuse it.
            state.timer_ms = None
            out += processor.on_timer(key, state)
        if state.cleared and state.value is None:
            group_state.remove()
        else:
            group_state.update((pickle.dumps(state.value), state.timer_ms))
            if state.timer_ms is not None:
                group_state.setTimeoutTimestamp(state.timer_ms)
        yield pd.DataFrame(out, columns=names)

    return stream.groupBy(*keys).applyInPandasWithState(
        step, output_schema, _STATE_SCHEMA, output_mode, timeout
    )
