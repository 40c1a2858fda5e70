"""Closing rules for anchored batches, evaluated on one sorted block of timestamps at a time.

All times are epoch microseconds. `pulseward.operators.anchored` runs this inside Spark tasks.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pulseward.functions.times import seconds_to_micros

WINDOW_SECONDS = 3.0
TICK_SECONDS = 0.5

_IDLE = -(2**62)


class BatchingState(NamedTuple):
    """A patient's batching state. The fields may be arrays, with one element per state.

    Attributes:
        due: The open batch's deadline, or a sentinel far in the past if no batch is open.
        batches: The number of batches opened so far.
        open_size: The number of rows in the open batch.
        opener: The record id of the open batch's first row. Only tracked by `Passage`.
    """

    due: int = _IDLE
    batches: int = 0
    open_size: int = 0
    opener: int = 0


@dataclass(frozen=True)
class ClosingRule:
    """A batching rule: each batch opens at its first reading and has a deadline one window later.

    A timer closes the batch on the first tick at or after the deadline. A reading that arrives at or
    after the deadline but before that tick is appended to the batch and closes it.
    """

    window: int
    tick: int | None

    def __post_init__(self):
        if self.window < 0 or (self.tick is not None and self.tick <= 0):
            raise ValueError(
                "the window must not be negative and the tick must be positive"
            )

    @classmethod
    def ticking(
        cls, window_seconds: float = WINDOW_SECONDS, tick_seconds: float = TICK_SECONDS
    ) -> "ClosingRule":
        """Create a rule with a periodic timer, as used by the live service."""
        return cls(seconds_to_micros(window_seconds), seconds_to_micros(tick_seconds))

    @classmethod
    def on_timer(cls, window_seconds: float = WINDOW_SECONDS) -> "ClosingRule":
        """Create a rule that closes each batch exactly at its deadline."""
        return cls(seconds_to_micros(window_seconds), 1)

    @classmethod
    def on_reading(cls, window_seconds: float = WINDOW_SECONDS) -> "ClosingRule":
        """Create a rule with no timer: the first reading at or after the deadline closes the batch."""
        return cls(seconds_to_micros(window_seconds), None)

    def last_tick(self, times: np.ndarray) -> np.ndarray:
        """Return the latest deadline that the timer has processed as of each timestamp."""
        return times - times % self.tick if self.tick else np.full_like(times, _IDLE)

    def first_opener(self, times: np.ndarray, deadline: int | np.ndarray) -> np.ndarray:
        """Return the index of a patient's first row to start a new batch, given the open batch's deadline."""
        deadline_idx = np.searchsorted(times, deadline)
        extends_batch = self.last_tick(times.take(deadline_idx, mode="clip")) < deadline
        return np.minimum(deadline_idx + extends_batch, len(times))

    def next_openers(self, times: np.ndarray, is_new_patient: np.ndarray) -> np.ndarray:
        """Return, for each row, the start index of the next batch assuming this row starts a batch."""
        # Use one monotonic clock for all patients. Gaps are capped at one window, as longer gaps have the same effect.
        gaps = np.minimum(np.diff(times, prepend=times[0]), self.window)
        clock = np.cumsum(np.where(is_new_patient, self.window, gaps))
        deadline_idx = np.searchsorted(clock, clock + self.window)
        is_before_tick = (
            self.last_tick(times.take(deadline_idx, mode="clip")) < times + self.window
        )
        extends_batch = is_before_tick & ~is_new_patient.take(deadline_idx, mode="clip")
        return np.clip(
            deadline_idx + extends_batch, np.arange(1, len(times) + 1), len(times)
        )

    def place(
        self, times: np.ndarray, is_new_patient: np.ndarray, start_state: BatchingState
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, BatchingState]:
        """Return each row's batch number, batch start time and index within the batch, plus the end state.

        Rows before the first patient change continue from ``start_state``.
        """
        indices = np.arange(len(times))
        is_continuation = np.cumsum(is_new_patient) == 0
        is_batch_start = np.zeros(len(times), bool)
        next_start = self.next_openers(times, is_new_patient).tolist()
        idx = (
            self.first_opener(times[is_continuation], start_state.due)
            if is_continuation[0]
            else 0
        )
        while idx < len(times):
            is_batch_start[idx] = True
            idx = next_start[idx]

        start_idx = np.maximum.accumulate(np.where(is_batch_start, indices, -1))
        opened_at = np.where(
            start_idx < 0, start_state.due - self.window, times[start_idx]
        )
        event_index = np.where(
            start_idx < 0, start_state.open_size + indices, indices - start_idx
        )
        batch_count = np.cumsum(is_batch_start)
        patient_offset = np.maximum.accumulate(
            np.where(is_new_patient, batch_count - 1, 0)
        )
        batch_no = batch_count - patient_offset + is_continuation * start_state.batches
        deadline = opened_at[-1] + self.window
        end_state = (
            BatchingState(deadline, batch_no[-1], event_index[-1] + 1)
            if times[-1] < deadline
            else BatchingState(batches=batch_no[-1])
        )
        return batch_no, opened_at, event_index, end_state


class Passage(NamedTuple):
    """The state transition for a segment of one patient's readings, mapping any start state to an end state.

    The transition depends only on the open batch's deadline, which is at most one window after the
    segment starts. It is therefore a step function with no more steps than that window has distinct
    timestamps and ticks, regardless of the segment's length.

    Attributes:
        rows: The number of rows in the segment.
        horizon: The latest deadline that a start state can have.
        steps: One column per step: the latest deadline it applies to, the number of rows appended to
            the open batch, and the fields of the resulting `BatchingState`, with ``batches`` as a delta.
    """

    rows: int
    horizon: int
    steps: np.ndarray

    @classmethod
    def through(
        cls, times: np.ndarray, record_ids: np.ndarray, rule: ClosingRule
    ) -> "Passage":
        """Build the transition for a segment from its sorted timestamps and their record ids."""
        row_count = len(times)
        horizon = int(times[0]) + rule.window
        leading_times = times[: np.searchsorted(times, horizon) + 1]
        deadlines = np.union1d(leading_times, rule.last_tick(leading_times))

        # Pointer doubling finds the last batch start, and the batch count up to it, for all starting rows at once.
        next_start = rule.next_openers(times, np.zeros(row_count, bool))
        hops = (next_start < row_count).astype(np.int64)
        pointers = np.where(next_start < row_count, next_start, np.arange(row_count))
        while (extra_hops := hops[pointers]).any():
            hops = hops + extra_hops
            pointers = pointers[pointers]

        first_start = rule.first_opener(times, deadlines)
        opens_batch = first_start < row_count
        last_start = pointers.take(first_start, mode="clip")
        last_deadline = times[last_start] + rule.window
        stays_open = opens_batch & (times[-1] < last_deadline)
        end_state = BatchingState(
            due=np.where(stays_open, last_deadline, _IDLE),
            batches=opens_batch * (hops.take(first_start, mode="clip") + 1),
            open_size=stays_open * (row_count - last_start),
            opener=stays_open * record_ids[last_start],
        )
        return cls._compact(
            row_count, horizon, np.vstack([deadlines, first_start, *end_state])
        )

    def joining(self, deadline: int | np.ndarray) -> np.ndarray:
        """Return the number of rows appended to the batch that is open at the start of the segment."""
        return np.append(self.steps[1], self.rows)[
            np.searchsorted(self.steps[0], deadline)
        ]

    def apply(self, state: BatchingState) -> BatchingState:
        """Return the state after the segment. An open batch whose deadline is past the segment gets all its rows."""
        end_state = BatchingState(
            *self.steps[2:].take(
                np.searchsorted(self.steps[0], state.due), axis=1, mode="clip"
            )
        )
        stays_open = state.due > self.steps[0, -1]
        return BatchingState(
            due=np.where(stays_open, state.due, end_state.due),
            batches=state.batches + np.where(stays_open, 0, end_state.batches),
            open_size=np.where(
                stays_open, state.open_size + self.rows, end_state.open_size
            ),
            opener=np.where(stays_open, state.opener, end_state.opener),
        )

    def then(self, other: "Passage") -> "Passage":
        """Compose this transition with that of the next segment."""
        deadlines = np.union1d(self.steps[0], other.steps[0])
        appended_counts = self.joining(deadlines) + np.where(
            deadlines > self.steps[0, -1], other.joining(deadlines), 0
        )
        end_state = other.apply(self.apply(BatchingState(deadlines)))
        return self._compact(
            self.rows + other.rows,
            self.horizon,
            np.vstack([deadlines, appended_counts, *end_state]),
        )

    @classmethod
    def _compact(cls, row_count: int, horizon: int, steps: np.ndarray) -> "Passage":
        reachable = steps[:, : np.searchsorted(steps[0], horizon) + 1]
        differs_from_next = np.append(np.diff(reachable[1:]).any(axis=0), True)
        return cls(row_count, horizon, reachable[:, differs_from_next])
