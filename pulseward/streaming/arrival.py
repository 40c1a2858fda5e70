"""Arrival-ordered stream processing for open batches, open windows and recently seen ids.

Keyed state would send all of a patient's rows to one task, and a watermark would drop late rows.
These jobs instead run in steps and persist pending rows in a state table under the checkpoint.
Each step is a regular batch query, so it can split a skewed patient key across tasks.

Input files need not be ordered. A micro-batch reads all new files. A large one is partitioned
once into arrival-time spans, and each span is processed and committed as a separate step.
"""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseward.functions.times import seconds_to_micros
from pulseward.operators.chunks import CHUNK_COLUMN, SPLIT_ABOVE_ROWS, Chunks
from pulseward.operators.layout import is_small_scan
from pulseward.sources.files import Location, OwnFolder
from pulseward.sources.sinks import append_micro_batch, overwrite_table
from pulseward.sources.tables import read_output
from pulseward.sources.workspace import cached, session_settings
from pulseward.streaming.runner import TriggerPolicy, run_stream

# Table under the checkpoint that logs rows which became visible only after later rows were processed.
OUT_OF_ORDER = "out_of_order"

_BEGINNING, _END = -(2**62), 2**62
_TICK = "_tick"
_SPAN_ROWS_PER_CORE = 1_000_000

# The pass that counts a backlog also computes arrival-time quantiles, used as candidate span boundaries.
_QUANTILES, _LEAST_QUANTILES_PER_SPAN = 1000, 10

# For small live steps, AQE re-planning after each shuffle takes longer than the query itself.
_SMALL_BATCH_ROWS = 5000
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
_SMALL_BATCH_CONF = {**_DISABLE_AQE_CONF, "spark.sql.shuffle.partitions": "1"}


@dataclass
class Step:
    """Processing context for one arrival-time span: its clock, input state and output state.

    The clock tracks the latest arrival time across the stream, so device clock skew cannot affect it.

    Attributes:
        number: Sequence number within the checkpoint, also used to name the step's output directories.
        is_last: Whether the input was marked complete, so all open state must be flushed.
        is_retry: Whether a previous attempt may have written part of this step's output.
        new_rows: Upper bound on the number of rows arriving in this step.
    """

    home: Location
    number: int
    clock_before: int
    clock: int
    is_last: bool
    is_retry: bool
    new_rows: int
    held_rows: int

    def has_reached(self, instant: Column | str) -> Column:
        """Return whether all rows that arrived before ``instant`` have been read."""
        return F.unix_micros(instant) <= self.clock

    def had_reached(self, instant: Column | str) -> Column:
        """Return whether the previous step's clock had already reached ``instant``."""
        return F.unix_micros(instant) <= self.clock_before

    def closes(self, due: Column | str) -> Column:
        """Return whether a row with this due time should be emitted in this step."""
        return F.lit(True) if self.is_last else self.has_reached(due)

    def with_held(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the previous step's state, read with the same schema."""
        return rows.unionByName(self.held(rows.schema)) if self.held_rows else rows

    def held(self, schema: StructType | str) -> DataFrame:
        """Read the previous step's state. Call only when ``held_rows`` is nonzero."""
        return self.home.spark.read.schema(schema).parquet(
            (_step_folder(self.home, self.number - 1) / "held").path
        )

    def hold(self, rows: DataFrame) -> None:
        """Persist ``rows`` as the complete state for the next step and commit this step.

        Each row's ``due_at`` is the time at which it must trigger a step even without new input.
        """
        step_dir = _step_folder(self.home, self.number)
        observation = Observation()
        metrics = F.count("*").alias("held_rows"), F.min(F.unix_micros("due_at")).alias(
            "next_due"
        )
        overwrite_table(rows.observe(observation, *metrics), (step_dir / "held").path)
        (step_dir / "done").write_text(
            json.dumps({"number": self.number, **observation.get})
        )


@dataclass(frozen=True)
class _Spans:
    """Plan for splitting a micro-batch into steps, saved before any write so retries reuse its boundaries."""

    batch_id: int
    first_step: int
    clocks: list[int]
    rows: int
    earliest: int
    ends_input: bool

    @property
    def steps(self) -> range:
        return range(self.first_step, self.first_step + len(self.clocks) - 1)

    @classmethod
    def settle(
        cls,
        batch: DataFrame,
        batch_id: int,
        checkpoint_dir: Location,
        pace: TriggerPolicy,
        expect_cuts: bool,
    ) -> tuple["_Spans", bool]:
        """Load the spans saved by a previous attempt, or compute and save them. Return ``(spans, is_retry)``."""
        metadata_file = checkpoint_dir / f"spans-{batch_id % 2}"
        if (metadata := _read_step_metadata(metadata_file)) and metadata[
            "batch_id"
        ] == batch_id:
            return cls(**metadata), True
        previous = (
            cls(**_read_step_metadata(checkpoint_dir / f"spans-{(batch_id - 1) % 2}"))
            if batch_id
            else None
        )
        clock = previous.clocks[-1] if previous else _BEGINNING

        arrival = F.unix_micros("arrived_at")
        bounds = F.coalesce(F.min(arrival), F.lit(_END)), F.coalesce(
            F.max(arrival), F.lit(_BEGINNING)
        )
        quantile_expr = (
            _quantiles(arrival, _QUANTILES, 10 * _QUANTILES)
            if expect_cuts
            else F.lit(None)
        )
        num_rows, earliest, latest, tick, quantiles = batch.agg(
            F.count(arrival), *bounds, F.max(_TICK), quantile_expr
        ).first()
        next_clock = max(
            clock,
            latest - seconds_to_micros(pace.disorder_seconds),
            clock if tick in (None, _END) else tick,
        )
        num_spans = math.ceil(
            num_rows
            / (
                pace.span_rows
                or _SPAN_ROWS_PER_CORE
                * checkpoint_dir.spark.sparkContext.defaultParallelism
            )
        )
        splits = []
        if quantiles and num_spans * _LEAST_QUANTILES_PER_SPAN <= _QUANTILES:
            splits = [
                quantiles[span * _QUANTILES // num_spans - 1]
                for span in range(1, num_spans)
            ]
        elif num_spans > 1:
            splits = batch.agg(_quantiles(arrival, num_spans, 100 * num_spans)).first()[
                0
            ]
        clocks = [
            clock,
            *sorted(
                {
                    split
                    for split in splits
                    if max(clock, earliest) < split <= next_clock
                }
            ),
            next_clock,
        ]
        spans = cls(
            batch_id,
            previous.steps.stop if previous else 0,
            clocks,
            num_rows,
            earliest,
            tick == _END,
        )
        metadata_file.write_text(json.dumps(asdict(spans)))
        return spans, False

    def rows_at_most(self, span_df: DataFrame) -> int:
        """Return an upper bound on a span's row count. It only affects small steps, so large spans are not counted."""
        should_count = (
            len(self.steps) > 1 and self.rows <= len(self.steps) * SPLIT_ABOVE_ROWS
        )
        return span_df.count() if should_count else self.rows

    @contextmanager
    def laid_out(
        self, rows: DataFrame, checkpoint_dir: Location
    ) -> Iterator[Callable[[int], DataFrame]]:
        """Yield a function that reads one span. Multiple spans are staged as partitions to avoid full rescans."""
        if len(self.steps) == 1:
            yield lambda _: rows
            return
        chunks = Chunks(
            ["arrived_at"],
            [],
            len(self.steps),
            [(clock,) for clock in self.clocks[1:-1]],
        )
        staging_dir = OwnFolder(
            checkpoint_dir.spark, f"{checkpoint_dir.path}/backlog-{uuid.uuid4().hex}"
        )
        try:
            labelled_df = chunks.label(rows).withColumnRenamed(CHUNK_COLUMN, "span")
            labelled_df.hint("rebalance", "span").write.parquet(
                staging_dir.path, "append", "span"
            )
            yield lambda span: read_output(
                checkpoint_dir.spark, f"{staging_dir.path}/span={span}", rows.schema
            )
        finally:
            staging_dir.remove(first="_SUCCESS")


def run_in_arrival_order(
    rows: DataFrame,
    process_step: Callable[[DataFrame, Step], None],
    checkpoint: str,
    pace: TriggerPolicy,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Pass each span of a stream and its `Step` to ``process_step``, which must finish with `Step.hold`.

    The stream must read its entire backlog in one micro-batch. A row that appears behind the clock
    is still processed, since it may be critical, but it cannot change output that is already
    written. It is therefore also logged to the `OUT_OF_ORDER` table.

    An idle source would never advance the clock, so the stream also reads a directory of ticks:
    control records that signal wall-clock progress or the end of input. Ticks are checkpointed
    and replayed like any other source record.

    ``prepare`` is a row-level transformation whose result is cached and passed to ``process_step``.
    A small micro-batch is prepared first and its clock derived from the result, so the source is
    scanned once. ``prepare`` must therefore preserve all rows and columns, including tick rows,
    whose data fields are null.
    """
    tick_dir = Location(rows.sparkSession, f"{checkpoint}/ticks")
    tick_dir.make_folder()
    tick_stream = rows.sparkSession.readStream.schema(f"{_TICK} long").json(
        tick_dir.path
    )
    input_stream = rows.unionByName(tick_stream, allowMissingColumns=True)

    def send_tick(clock: int) -> None:
        tick_dir.add_file(f"{uuid.uuid4().hex}.json", json.dumps({_TICK: clock}))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir = Location(batch.sparkSession, checkpoint)
        is_small = pace.span_rows is None and is_small_scan(batch)
        prepare_first = prepare and is_small
        prepare_per_span = prepare and not is_small
        with ExitStack() as stack:
            with session_settings(checkpoint_dir.spark, _DISABLE_AQE_CONF):
                source_df = (
                    stack.enter_context(cached(prepare(batch)))
                    if prepare_first
                    else batch
                )
                spans, is_retry = _Spans.settle(
                    source_df, batch_id, checkpoint_dir, pace, expect_cuts=not is_small
                )
            read_span = stack.enter_context(
                spans.laid_out(_drop_ticks(source_df), checkpoint_dir)
            )
            while (last_commit := _read_latest_step(checkpoint_dir))[
                "number"
            ] + 1 in spans.steps:
                number = last_commit["number"] + 1
                span = number - spans.first_step
                span_df, (clock_before, clock) = (
                    read_span(span),
                    spans.clocks[span : span + 2],
                )
                if span == 0 and spans.earliest < clock_before:
                    raw_df = _drop_ticks(batch) if prepare_first else span_df
                    _write_out_of_order(raw_df, clock_before, checkpoint_dir, number)
                is_last = spans.ends_input and number == spans.steps[-1]
                max_new_rows = spans.rows_at_most(span_df)
                step = Step(
                    checkpoint_dir,
                    number,
                    clock_before,
                    clock,
                    is_last,
                    is_retry,
                    max_new_rows,
                    last_commit["held_rows"],
                )
                with (
                    session_settings(
                        checkpoint_dir.spark,
                        (
                            _SMALL_BATCH_CONF
                            if max_new_rows + step.held_rows <= _SMALL_BATCH_ROWS
                            else {}
                        ),
                    ),
                    (
                        cached(prepare(span_df))
                        if prepare_per_span
                        else nullcontext(span_df)
                    ) as prepared_df,
                ):
                    process_step(prepared_df, step)
                is_retry = False

    def send_tick_if_due() -> bool:
        last_commit = _read_latest_step(Location(rows.sparkSession, checkpoint))
        tick_time = seconds_to_micros(
            time.time() - pace.every_seconds - pace.disorder_seconds
        )
        if last_commit["held_rows"] and last_commit["next_due"] <= tick_time:
            send_tick(tick_time)
        return last_commit["held_rows"] > 0

    if pace.finish:
        send_tick(_END)
    run_stream(
        input_stream, process_batch, checkpoint, pace, when_idle=send_tick_if_due
    )


def _drop_ticks(batch: DataFrame) -> DataFrame:
    return batch.filter(F.isnull(_TICK)).drop(_TICK)


def _quantiles(column: Column, num_buckets: int, accuracy: int) -> Column:
    """Return the approximate quantiles that split a column into ``num_buckets`` equal-sized buckets."""
    probabilities = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    return F.percentile_approx(
        column, F.expr(f"array({probabilities})"), accuracy
    ).alias("quantiles")


def _write_out_of_order(
    df: DataFrame, clock: int, checkpoint_dir: Location, number: int
) -> None:
    out_of_order_df = df.filter(F.unix_micros("arrived_at") < clock).withColumn(
        "reason", F.lit("behind_clock")
    )
    append_micro_batch(out_of_order_df, (checkpoint_dir / OUT_OF_ORDER).path, number)


def _step_folder(checkpoint_dir: Location, number: int) -> Location:
    # A retry needs only the previous step's state, so alternate between two directories.
    return checkpoint_dir / f"step-{number % 2}"


def _read_latest_step(checkpoint_dir: Location) -> dict:
    commits = filter(
        None,
        (
            _read_step_metadata(_step_folder(checkpoint_dir, number) / "done")
            for number in range(2)
        ),
    )
    return max(
        commits, key=lambda note: note["number"], default={"number": -1, "held_rows": 0}
    )


def _read_step_metadata(note: Location) -> dict | None:
    """Parse a JSON metadata file, or return None if it is missing or partially written."""
    text = note.read_text()
    return json.loads(text) if text.endswith("}") else None
