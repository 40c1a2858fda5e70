"""Inference service (stage 3): score requests and publish batches with one prediction per event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pulseward.operators.envelopes import (
    validate_requests,
    rejected_requests,
    build_result_messages,
)
from pulseward.schemas import BIGINT, PREDICTION, STRING, struct_of
from pulseward.sources.model_store import load_model
from pulseward.sources.sinks import append_micro_batch
from pulseward.sources.tables import read_output, table_path
from pulseward.sources.topics import publish, stream_messages
from pulseward.sources.workspace import cached, new_run_dir
from pulseward.streaming.runner import CATCH_UP, TriggerPolicy, run_stream

# Typed columns written alongside each published payload.
RESULT_SUMMARY = struct_of(
    record_id=BIGINT,
    msg_key=STRING,
    message_ids=ArrayType(STRING),
    predictions=ArrayType(PREDICTION),
)


def run_inference(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    model_store: str,
    model_name: str = "current",
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Score batch requests with a saved model, publish the results and quarantine invalid requests.

    The job fails before reading any input if the model is missing or malformed.
    """
    model = load_model(spark, model_store, model_name)

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        with cached(validate_requests(requests, model.inputs)) as validated_df:
            publish(build_result_messages(validated_df, model), output, batch_id)
            append_micro_batch(rejected_requests(validated_df), quarantine, batch_id)

    run_stream(
        stream_messages(spark, source, pace.batch_limit),
        process_batch,
        checkpoint,
        pace,
    )


def inference_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service over the stored requests and return each published event with its prediction."""
    run_dir = new_run_dir(spark, "inference")
    source = table_path(data_dir, "inference_request")
    model_store = table_path(data_dir, "model_store")
    run_inference(
        spark,
        source,
        f"{run_dir}/results",
        f"{run_dir}/quarantine",
        f"{run_dir}/checkpoint",
        model_store,
    )
    results = read_output(spark, f"{run_dir}/results", RESULT_SUMMARY)
    return results.select(
        "*", F.posexplode("predictions").alias("event_index", "prediction")
    ).select(
        "record_id",
        "event_index",
        F.col("msg_key").alias("patient_id"),
        F.size("message_ids").alias("batch_size"),
        F.get("message_ids", "event_index").alias("message_id"),
        "prediction.score",
        "prediction.anomaly",
        "prediction.risk_level",
    )
