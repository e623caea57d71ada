"""Event-time ordering inside keyed state.

Spark hands a key's rows to ``applyInPandasWithState`` unsorted and spread
over micro-batches. Patterns defined on event-time order keep the rows in
state until the watermark passes them; at that point no earlier row can
still arrive on time, so the rows behind the watermark are released in
(ts, seq) order. Rows arriving behind what was already released are late
and dropped, as Spark drops late rows elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql.streaming.state import GroupState

Event = tuple  # (t_us, seq, *fields)


def add_rows(pending: list[Event], frames: Iterable[pd.DataFrame], columns: list[str], frontier: tuple | None) -> None:
    """Appends the frames' rows (``t_us``, ``seq`` then ``columns``) to
    ``pending``, skipping rows at or before the released ``frontier``."""
    for pdf in frames:
        for row in zip(pdf["event_us"], pdf["seq"], *[pdf[c] for c in columns]):
            t, s = int(row[0]), int(row[1])
            if frontier is None or (t, s) > frontier:
                pending.append((t, s, *row[2:]))


def release(pending: list[Event], watermark_us: int) -> tuple[list[Event], list[Event]]:
    """Splits pending rows into those strictly behind the watermark, in
    (ts, seq) order, and those still waiting (also in order)."""
    ordered = sorted(pending, key=lambda e: (e[0], e[1]))
    ready = [e for e in ordered if e[0] < watermark_us]
    waiting = [e for e in ordered if e[0] >= watermark_us]
    return ready, waiting


def settle(state: GroupState, values: tuple, timers: list[int]) -> None:
    """Keeps a key's state until the earliest of ``timers`` (microseconds,
    not behind the watermark). Without timers nothing in the state can matter
    again, as Spark drops rows behind the watermark, so it is removed."""
    if timers:
        state.update(values)
        state.setTimeoutTimestamp(min(timers) // 1000 + 1)
    elif state.exists:
        state.remove()


def columns_of(events: list[Event], width: int) -> list[list]:
    """Events as ``width`` parallel lists, for array columns of state."""
    return [[e[i] for e in events] for i in range(width)]


def events_of(columns: list[list] | tuple) -> list[Event]:
    """Parallel lists back to events."""
    cols = [list(c or []) for c in columns]
    return list(zip(*cols)) if cols and cols[0] else []
