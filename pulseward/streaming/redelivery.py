"""Deduplicate redelivered records across micro-batches, with no limit on the redelivery delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.functions.times import utc_date
from pulseward.schemas import BIGINT, DATE, TIMESTAMP, struct_of
from pulseward.sources.files import Location
from pulseward.sources.sinks import MICRO_BATCH
from pulseward.sources.tables import read_partitions


def drop_redeliveries(
    batch_df: DataFrame, ledger_path: str, date_column: str, batch_id: int
) -> DataFrame:
    """Deduplicate on ``record_id`` and drop records that an earlier micro-batch wrote to the ledger table.

    Duplicates share the same arrival time, so only the batch's time range is read from the ledger. Unlike
    streaming deduplication, this needs neither unbounded state nor a watermark that drops late rows.
    """
    spark = batch_df.sparkSession
    deduplicated_df = batch_df.dropDuplicates(["record_id"])
    if not Location(spark, ledger_path).exists():
        return deduplicated_df
    arrival_micros = F.unix_micros("arrived_at")
    dates, min_micros, max_micros = batch_df.agg(
        F.collect_set(utc_date("arrived_at")),
        F.min(arrival_micros),
        F.max(arrival_micros),
    ).first()
    schema = struct_of(
        record_id=BIGINT,
        arrived_at=TIMESTAMP,
        **{date_column: DATE, MICRO_BATCH: BIGINT}
    )
    ledger_df = read_partitions(spark, ledger_path, schema, date_column, dates)
    if ledger_df is None:
        return deduplicated_df
    in_time_range = F.col("arrived_at").between(
        F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
    )
    return deduplicated_df.join(
        ledger_df.filter((F.col(MICRO_BATCH) < batch_id) & in_time_range),
        "record_id",
        "left_anti",
    )
