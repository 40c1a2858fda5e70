"""Per-patient batching anchored at each batch's first reading, robust to patient skew.

Each batch's start depends on the previous batch's start, which a window frame cannot express.
Processing each patient sequentially would put a hot key's entire history in one task. Instead:

1. Readings are range-partitioned by patient and time into balanced `Chunks`.
2. For patients that span chunks, a pass over the sort keys summarizes each segment as a state
   transition (`Passage`). Chaining the transitions gives the exact start state of every chunk.
3. The full rows are shuffled once, and each chunk assigns batches one Arrow block at a time.

Rows need a non-null ``patient_id`` and time, and a unique ``record_id`` as a tiebreaker. The input
is read more than once, so it should be a plain scan or be materialized.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from pulseward.functions.times import floor_time, shift_time
from pulseward.operators.chunks import CHUNK_COLUMN, Chunks
from pulseward.operators.closing import ClosingRule, Passage, BatchingState
from pulseward.schemas import BIGINT, INT, STRING, TIMESTAMP, struct_of
from pulseward.sources.tables import create_local_dataframe

Blocks = Iterator[pa.RecordBatch]
Rules = Mapping[str, ClosingRule]

_BATCH_POSITION_SCHEMA = struct_of(
    batch_no=BIGINT, opened_at=TIMESTAMP, event_index=INT
)
_TRANSITION_SCHEMA = (
    "patient string, rule string, chunk long, rows long, horizon long, steps binary"
)
_START_STATE_SCHEMA = "chunk long, rule string, progress array<long>, joining long"
_BATCH_COLUMN = "_batch"


class ChunkStartState(NamedTuple):
    """A patient's batching state at the start of a chunk, and how many of the chunk's rows extend the open batch."""

    progress: BatchingState = BatchingState()
    joining: int = 0


ChunkStartStates = dict[tuple[int, str], ChunkStartState]


def assign_batches(rows: DataFrame, time_col: str, **rules: ClosingRule) -> DataFrame:
    """Add a struct column of ``batch_no``, ``opened_at`` and ``event_index`` per rule, named after the rule.

    All rules share one shuffle and one sort.
    """
    chunks = Chunks.of(rows, ["patient_id"], [time_col, "record_id"])
    states = _compute_start_states(rows, chunks, time_col, rules)
    sorted_df = chunks.deal_sorted(rows)
    schema = StructType(
        [
            *sorted_df.schema,
            *[StructField(name, _BATCH_POSITION_SCHEMA) for name in rules],
        ]
    )
    return sorted_df.mapInArrow(
        lambda blocks: _assign_batch_positions(blocks, time_col, rules, states), schema
    ).drop(CHUNK_COLUMN)


def with_batch_details(rows: DataFrame, time_col: str, rule: ClosingRule) -> DataFrame:
    """Add ``batch_no``, ``opened_at``, ``event_index`` and ``batch_size``. A single batch may span tasks."""
    chunks = Chunks.of(rows, ["patient_id"], [time_col, "record_id"])
    rules = {_BATCH_COLUMN: rule}
    states = _compute_start_states(rows, chunks, time_col, rules)

    def add_partial_sizes(blocks: Blocks) -> Blocks:
        for block in _align_blocks_to_batches(
            _assign_batch_positions(blocks, time_col, rules, states)
        ):
            sizes = np.diff(np.union1d([0, len(block)], _batch_start_indices(block)))
            yield block.append_column(
                "_size_in_chunk", pa.array(np.repeat(sizes, sizes), pa.int32())
            )

    sorted_df = chunks.deal_sorted(rows)
    sized_df = sorted_df.mapInArrow(
        add_partial_sizes,
        StructType([*sorted_df.schema])
        .add(_BATCH_COLUMN, _BATCH_POSITION_SCHEMA)
        .add("_size_in_chunk", INT),
    )

    # At most one batch spans each chunk boundary. Its total size comes from the last chunk it extends into.
    total_sizes = {
        (chunks.cuts[chunk - 1][0], state.batches): state.open_size + appended_count
        for (chunk, _), (state, appended_count) in sorted(states.items())
        if state.open_size
    }
    split_batches_df = create_local_dataframe(
        rows.sparkSession,
        [(*batch_key, size) for batch_key, size in total_sizes.items()],
        "patient_id string, batch_no long, batch_size int",
    )
    return (
        sized_df.select("*", f"{_BATCH_COLUMN}.*")
        .join(F.broadcast(split_batches_df), ["patient_id", "batch_no"], "left")
        .select(
            *rows.columns,
            *_BATCH_POSITION_SCHEMA.names,
            F.coalesce("batch_size", "_size_in_chunk").alias("batch_size"),
        )
    )


def collect_batches(
    rows: DataFrame, time_col: str, rule: ClosingRule, at_most: float = math.inf
) -> DataFrame:
    """Return one row per batch, with ``members`` holding its rows in order as structs without ``patient_id``.

    ``closed_at`` is the time of the reading or tick that closes the batch; without a timer it is
    null for a batch that is still open. ``at_most`` is an upper bound on the row count that can save a pass.
    """
    chunks = Chunks.of(rows, ["patient_id"], [time_col, "record_id"], at_most=at_most)
    rules = {_BATCH_COLUMN: rule}
    chunks, states = _align_chunks_to_batches(
        chunks, _compute_start_states(rows, chunks, time_col, rules), rule
    )
    member_schema = rows.drop("patient_id").schema

    def collect_members(blocks: Blocks) -> Blocks:
        for block in _align_blocks_to_batches(
            _assign_batch_positions(blocks, time_col, rules, states)
        ):
            starts = _batch_start_indices(block)
            batch_no, opened_at, _ = block[_BATCH_COLUMN].take(starts).flatten()
            offsets = pa.array(np.append(starts, len(block)), pa.int32())
            members = pa.ListArray.from_arrays(
                offsets, block.select(member_schema.names).to_struct_array()
            )
            yield pa.record_batch(
                [block["patient_id"].take(starts), batch_no, opened_at, members],
                schema.names,
            )

    schema = struct_of(
        patient_id=STRING,
        batch_no=BIGINT,
        opened_at=TIMESTAMP,
        members=ArrayType(member_schema),
    )
    last_time = F.element_at("members", -1)[time_col]
    deadline = shift_time("opened_at", rule.window)
    closing_tick = (
        floor_time(shift_time(deadline, rule.tick - 1), rule.tick)
        if rule.tick
        else None
    )
    closed_at = F.when(last_time >= deadline, last_time).otherwise(closing_tick)
    batches_df = chunks.deal_sorted(rows).mapInArrow(collect_members, schema)
    return batches_df.withColumns({"last_time": last_time, "closed_at": closed_at})


def _patient_blocks(
    blocks: Blocks, time_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each non-empty block with its timestamps and a mask of patient changes within the chunk."""
    last_patient = None
    for block in filter(len, blocks):
        patients = block["patient_id"]
        lagged_patients = pa.concat_arrays(
            [patients[:1] if last_patient is None else last_patient, patients[:-1]]
        )
        is_new_patient = pc.not_equal(patients, lagged_patients).to_numpy(
            zero_copy_only=False
        )
        last_patient = patients[-1:]
        yield block, block[time_col].cast(pa.int64()).to_numpy(), is_new_patient


def _assign_batch_positions(
    blocks: Blocks, time_col: str, rules: Rules, start_states: ChunkStartStates
) -> Blocks:
    """Append a batch position column per rule to each block of one sorted chunk."""
    states = {}
    for block, times, is_new_patient in _patient_blocks(blocks, time_col):
        for name, rule in rules.items():
            state = (
                states.get(name)
                or start_states.get(
                    (block[CHUNK_COLUMN][0].as_py(), name), ChunkStartState()
                ).progress
            )
            batch_no, opened_at, event_index, states[name] = rule.place(
                times, is_new_patient, state
            )
            columns = [
                pa.array(batch_no),
                pa.array(opened_at, block[time_col].type),
                pa.array(event_index, pa.int32()),
            ]
            block = block.append_column(
                name, pa.StructArray.from_arrays(columns, _BATCH_POSITION_SCHEMA.names)
            )
        yield block


def _batch_start_indices(block: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(block[_BATCH_COLUMN].field("event_index").to_numpy() == 0)


def _align_blocks_to_batches(blocks: Blocks) -> Blocks:
    """Regroup rows into blocks that end on batch boundaries."""
    pending = []
    for block in blocks:
        if len(starts := _batch_start_indices(block)):
            if pending or starts[-1]:
                yield pa.concat_batches([*pending, block[: starts[-1]]])
            pending, block = [], block[starts[-1] :]
        pending.append(block)
    if pending:
        yield pa.concat_batches(pending)


def _align_chunks_to_batches(
    chunks: Chunks, start_states: ChunkStartStates, rule: ClosingRule
) -> tuple[Chunks, ChunkStartStates]:
    """Move each chunk boundary that falls inside an open batch back to that batch's first row."""
    boundaries = list(chunks.cuts)
    adjusted_states = {}
    for (chunk, name), (state, _) in start_states.items():
        if state.open_size:
            patient = boundaries[chunk - 1][0]
            boundaries[chunk - 1] = (patient, state.due - rule.window, state.opener)
            adjusted_states[chunk, name] = ChunkStartState(
                BatchingState(batches=state.batches - 1)
            )
    return replace(chunks, cuts=boundaries), start_states | adjusted_states


def _compute_start_states(
    rows: DataFrame, chunks: Chunks, time_col: str, rules: Rules
) -> ChunkStartStates:
    """Compute the chunk start states, collecting at most one row per chunk and rule to the driver."""
    if not chunks.cuts:
        return {}
    keys_df = chunks.deal_sorted(
        rows.select("patient_id", time_col, "record_id").filter(chunks.in_cut_group())
    )
    transitions_df = keys_df.mapInArrow(
        lambda blocks: _compute_transitions(blocks, time_col, rules), _TRANSITION_SCHEMA
    )
    sorted_df = transitions_df.repartition("patient", "rule").sortWithinPartitions(
        "patient", "rule", "chunk"
    )
    state_rows = sorted_df.mapInArrow(_chain_transitions, _START_STATE_SCHEMA).collect()
    return {
        (row.chunk, row.rule): ChunkStartState(
            BatchingState(*row.progress), row.joining
        )
        for row in state_rows
    }


def _compute_transitions(blocks: Blocks, time_col: str, rules: Rules) -> Blocks:
    """Yield one serialized state transition (`Passage`) per patient and rule in a sorted chunk."""
    transitions: dict[tuple[str, str, int], Passage] = {}
    for block, times, is_new_patient in _patient_blocks(blocks, time_col):
        record_ids = block["record_id"].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(is_new_patient[1:]) + 1), len(times)]
        ):
            for name, rule in rules.items():
                key = (
                    block["patient_id"][start].as_py(),
                    name,
                    block[CHUNK_COLUMN][0].as_py(),
                )
                transition = Passage.through(
                    times[start:stop], record_ids[start:stop], rule
                )
                transitions[key] = (
                    transitions[key].then(transition)
                    if key in transitions
                    else transition
                )
    for (patient, name, chunk), (row_count, horizon, steps) in transitions.items():
        summary = {"rows": row_count, "horizon": horizon, "steps": steps.tobytes()}
        yield pa.RecordBatch.from_pylist(
            [{"patient": patient, "rule": name, "chunk": chunk, **summary}]
        )


def _chain_transitions(passages: Blocks) -> Blocks:
    """Apply each patient's transitions in order, yielding the start state of all but the first."""
    current_key, state = None, BatchingState()
    for row in (row for block in passages for row in block.to_pylist()):
        steps = np.frombuffer(row["steps"], np.int64).reshape(2 + len(state), -1)
        transition = Passage(row["rows"], row["horizon"], steps)
        if current_key == (row["patient"], row["rule"]):
            start_state = {
                "progress": list(map(int, state)),
                "joining": int(transition.joining(state.due)),
            }
            yield pa.RecordBatch.from_pylist(
                [{"chunk": row["chunk"], "rule": row["rule"], **start_state}]
            )
        else:
            current_key = (row["patient"], row["rule"])
            state = BatchingState()
        state = transition.apply(state)
