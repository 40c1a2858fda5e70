"""Keyed message logs: a folder of Parquet files, or ``kafka://host:port/topic``.

Either way a message is ``record_id, msg_key, payload, arrived_at``, so one service's output is
the next one's input. Kafka needs Spark's ``spark-sql-kafka-0-10`` package on the class path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.schemas import MESSAGE
from pulseward.sources.sinks import append_micro_batch_atomically
from pulseward.sources.tables import stream_files

_KAFKA = "kafka://"
_OFFSET_BITS = 48
_BATCH_RECORDS_PER_CORE = 1_000_000

_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "gzip",
}


def is_kafka(topic: str) -> bool:
    """Return whether the topic is a Kafka URI rather than a directory."""
    return topic.startswith(_KAFKA)


def kafka_address(topic: str) -> tuple[str, str]:
    """Parse a Kafka URI into its bootstrap servers and topic name."""
    servers, _, topic_name = topic.removeprefix(_KAFKA).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {_KAFKA}host:port/topic, got {topic}")
    return servers, topic_name


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, reading the record ID and arrival time from the headers.

    A redelivered record therefore keeps its ID. Records without these headers, such as those from
    devices, fall back to the Kafka timestamp and a unique, stable ID built from partition and offset.
    """

    def get_header_value(name: str) -> Column:
        header = F.try_element_at(
            F.filter("headers", lambda header: header["key"] == name), F.lit(-1)
        )
        return header["value"].cast("string").try_cast("long")

    fallback_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        F.coalesce(get_header_value("record_id"), fallback_id).alias("record_id"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        F.coalesce(
            F.timestamp_micros(get_header_value("arrived_at")), "timestamp"
        ).alias("arrived_at"),
    )


def to_kafka_records(messages: DataFrame, in_order: bool = True) -> DataFrame:
    """Convert messages to Kafka records, with the record ID and arrival time as headers.

    Each key maps to one Kafka partition, where ordering holds only for a single producer, so
    ``in_order`` repartitions by key and sorts. Messages with a null key need no ordering and are
    distributed across tasks. Without ``in_order`` there is no shuffle.
    """
    header_values = {
        "record_id": F.col("record_id"),
        "arrived_at": F.unix_micros("arrived_at"),
    }
    headers = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    if in_order:
        repartitioned = messages.repartition(
            "msg_key", F.when(F.isnull("msg_key"), F.col("record_id"))
        )
        messages = repartitioned.sortWithinPartitions("arrived_at", "record_id")
    return messages.select("msg_key", "payload", F.array(*headers)).toDF(
        "key", "value", "headers"
    )


def stream_messages(
    spark: SparkSession, topic: str, batch_limit: int | None = None, whole: bool = False
) -> DataFrame:
    """Stream a topic from its earliest record.

    ``batch_limit`` caps the files or Kafka records per micro-batch. ``whole`` disables the limit.
    """
    if not is_kafka(topic):
        return stream_files(spark, topic, MESSAGE, batch_limit, whole)
    servers, topic_name = kafka_address(topic)
    options = {
        "subscribe": topic_name,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    if not whole:
        options["maxOffsetsPerTrigger"] = (
            batch_limit
            or _BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return from_kafka_records(reader.options(**options).load())


def publish(
    messages: DataFrame, topic: str, batch_id: int, in_order: bool = True
) -> None:
    """Publish a micro-batch of messages to a topic. Directory-backed topics also retain any extra columns."""
    if not is_kafka(topic):
        append_micro_batch_atomically(messages, topic, batch_id)
        return
    servers, topic_name = kafka_address(topic)
    options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic_name,
        **_PRODUCER_OPTIONS,
    }
    to_kafka_records(messages, in_order).write.format("kafka").options(**options).save()
