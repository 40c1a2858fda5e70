"""Reports on scored batches: alerts, risk, latency and model output quality.

The input may contain exact duplicates of a record. Each report projects the few values it needs
before deduplicating, which keeps the event arrays out of the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseward.functions.fields import null_if_empty, resolve_patient_id
from pulseward.functions.numbers import equal_width_bin, is_finite
from pulseward.functions.predictions import (
    ANOMALY_THRESHOLD,
    count_where,
    critical_count,
    critical_predictions,
    event_count,
    has_anomaly,
    is_critical,
    length,
    risk_level,
)
from pulseward.functions.times import seconds_between, utc_date
from pulseward.operators.alerts import (
    build_archive_records,
    sessionise_alerts,
    topic_messages,
)
from pulseward.operators.charts import BINS
from pulseward.operators.quantiles import quantile, ranked_values
from pulseward.operators.roster import join_roster
from pulseward.sources.tables import read_table

TOP_PATIENTS = 10
THRESHOLD_SWEEP_PERCENTS = range(50, 100, 5)


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_result")


def _select_distinct_records(results_df: DataFrame, **columns: Column) -> DataFrame:
    return results_df.select(
        "record_id", *[column.alias(name) for name, column in columns.items()]
    ).distinct()


def _filter_alerting_results(results_df: DataFrame) -> DataFrame:
    return results_df.filter(has_anomaly() & (critical_count() > 0))


def _batch_timestamp() -> Column:
    return F.coalesce("batch_time", "arrived_at")


def _max_critical_score() -> Column:
    return F.array_max(F.filter("predictions", lambda pred: is_critical(pred))["score"])


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per batch with a critical prediction, listing the events that triggered it."""
    alerts_df = _filter_alerting_results(_read_results(spark, data_dir)).select(
        "*",
        critical_predictions().alias("anomalies"),
        F.col("events.message_id").alias("sent_ids"),
    )
    return _select_distinct_records(
        alerts_df,
        patient_id=resolve_patient_id(),
        batch_time=F.col("batch_time"),
        batch_size=F.zeroifnull("batch_size"),
        anomaly_count=F.size("anomalies"),
        event_indexes=F.col("anomalies.event_index"),
        scores=F.col("anomalies.score"),
        message_ids=F.transform(
            "anomalies.event_index", lambda index: F.get("sent_ids", index)
        ),
    )


def analyzer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON messages for the alert and storage topics from the stored batches.

    Messages are timestamped with the arrival time, so they can be replayed unchanged to a consumer that lost them.
    """
    deduplicated_df = _read_results(spark, data_dir).dropDuplicates(["record_id"])
    records_df = build_archive_records(deduplicated_df).withColumn(
        "emitted_at", F.col("arrived_at")
    )
    return topic_messages(records_df)


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode scored batches into one row per event, paired with its prediction."""
    event_fields = (
        "message_id",
        "event_time",
        "heart_rate",
        "temperature",
        "oxygen_saturation",
    )
    array_cols = {
        name: F.coalesce(f"events.{name}", F.array()) for name in event_fields
    }
    array_cols["prediction"] = F.coalesce("predictions", F.array())
    records_df = _select_distinct_records(
        _read_results(spark, data_dir), patient_id=resolve_patient_id(), **array_cols
    )
    exploded_df = records_df.select(
        "record_id",
        "patient_id",
        F.posexplode(F.arrays_zip(*array_cols)).alias("event_index", "pair"),
    )
    return exploded_df.select(
        "record_id",
        "event_index",
        "patient_id",
        *[f"pair.{name}" for name in event_fields],
        "pair.prediction.*",
        is_critical(F.col("pair.prediction")).alias("is_critical"),
    )


def result_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scored batches against the result format, returning one row per batch and violated constraint."""

    def is_well_formed(pred: Column) -> Column:
        has_required_fields = (
            pred["anomaly"].isNotNull()
            & pred["risk_level"].isNotNull()
            & pred["score"].isNotNull()
        )
        return has_required_fields & pred["score"].between(0, 1)

    def any_well_formed(condition) -> Column:
        return F.exists(
            "predictions", lambda pred: is_well_formed(pred) & condition(pred)
        )

    checks = {
        "empty_batch": event_count() == 0,
        "size_mismatch": ~F.col("batch_size").eqNullSafe(event_count()),
        "misaligned": event_count() != length("predictions"),
        "key_mismatch": F.coalesce(
            null_if_empty("patient_id") != null_if_empty("msg_key"), F.lit(True)
        ),
        "bad_prediction": F.exists("predictions", lambda pred: ~is_well_formed(pred)),
        "flag_mismatch": any_well_formed(
            lambda pred: pred["anomaly"] != (pred["score"] > ANOMALY_THRESHOLD)
        ),
        "level_mismatch": any_well_formed(
            lambda pred: pred["risk_level"] != risk_level(pred["anomaly"])
        ),
    }
    violations = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in checks.items()])
    )
    return _select_distinct_records(
        _read_results(spark, data_dir),
        problem=F.explode(violations),
        arrived_at=F.col("arrived_at"),
    )


def patient_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batches, anomalies, alerts and scores per patient and day."""
    scored_df = _read_results(spark, data_dir).withColumn(
        "scores", F.filter("predictions.score", lambda s: is_finite(s))
    )
    records_df = _select_distinct_records(
        scored_df,
        patient_id=resolve_patient_id(),
        batch_date=utc_date(_batch_timestamp()),
        event_count=event_count(),
        flagged_count=count_where("predictions.anomaly", lambda anomaly: anomaly),
        critical_count=critical_count(),
        score_count=length("scores"),
        score_sum=F.aggregate("scores", F.lit(0.0), lambda total, score: total + score),
        max_score=F.array_max("scores"),
    )
    return records_df.groupBy("patient_id", "batch_date").agg(
        F.count("*").alias("batch_count"),
        *[
            F.sum(name).alias(name)
            for name in ("event_count", "flagged_count", "critical_count")
        ],
        F.count_if(F.col("critical_count") > 0).alias("alert_count"),
        F.try_divide(F.sum("score_sum"), F.sum("score_count")).alias("mean_score"),
        F.max("max_score").alias("max_score"),
    )


def top_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top patients by critical prediction count, with their roster details."""
    records_df = _select_distinct_records(
        _filter_alerting_results(_read_results(spark, data_dir)),
        batch_date=utc_date(_batch_timestamp()),
        patient_id=resolve_patient_id(),
        critical_count=critical_count(),
        max_score=_max_critical_score(),
    )
    patients_df = records_df.groupBy("batch_date", "patient_id").agg(
        F.sum("critical_count").alias("critical_count"),
        F.max("max_score").alias("max_score"),
    )
    # Spark applies the rank limit in every task before the shuffle, so no single task receives a full day's rows.
    risk_window = Window.partitionBy("batch_date").orderBy(
        F.desc("critical_count"), F.desc("max_score"), "patient_id"
    )
    top_patients_df = patients_df.withColumn(
        "risk_rank", F.row_number().over(risk_window)
    ).filter(F.col("risk_rank") <= TOP_PATIENTS)
    return join_roster(
        top_patients_df, read_table(spark, data_dir, "patient_roster")
    ).select(
        "batch_date",
        "risk_rank",
        "patient_id",
        "critical_count",
        "max_score",
        "roster.age",
        "roster.gender",
    )


def critical_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and alerted patients for each candidate critical threshold."""
    count_cols = {
        f"at_{percent}": critical_count(percent / 100)
        for percent in THRESHOLD_SWEEP_PERCENTS
    }
    agg_exprs = [
        F.struct(
            F.sum(name).alias("critical"), F.count_if(F.col(name) > 0).alias("alerts")
        ).alias(name)
        for name in count_cols
    ]
    records_df = _select_distinct_records(
        _read_results(spark, data_dir), patient_id=resolve_patient_id(), **count_cols
    )
    patients_df = records_df.groupBy("patient_id").agg(
        F.count("*").alias("records"), *agg_exprs
    )

    def summarize_threshold(percent: int) -> Column:
        counts = F.col(f"at_{percent}")
        return F.struct(
            F.lit(percent).alias("threshold_percent"),
            F.zeroifnull(F.sum(counts["critical"])).alias("critical_count"),
            F.zeroifnull(F.sum(counts["alerts"])).alias("alert_count"),
            F.count_if(counts["alerts"] > 0).alias("patient_count"),
            (F.sum(counts["alerts"]) / F.sum("records")).alias("alert_share"),
        )

    return patients_df.agg(
        F.array(*map(summarize_threshold, THRESHOLD_SWEEP_PERCENTS)).alias("outcomes")
    ).select(F.inline("outcomes"))


def daily_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily score distribution, for detecting model drift or failure."""
    valid_scores = F.filter("predictions.score", lambda score: score.between(0, 1))
    records_df = _select_distinct_records(
        _read_results(spark, data_dir),
        batch_date=utc_date(_batch_timestamp()),
        bins=F.transform(
            valid_scores, lambda score: equal_width_bin(score, 0.0, 1.0, BINS)
        ),
    )
    daily_counts_df = (
        records_df.select("batch_date", F.explode("bins").alias("bin_no"))
        .groupBy("batch_date", "bin_no")
        .count()
        .groupBy("batch_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
    )
    score_count = F.zeroifnull(F.try_element_at("counts", "bin_no"))
    return daily_counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1)))
    ).select(
        "batch_date",
        "bin_no",
        score_count.alias("score_count"),
        (score_count / F.col("total")).alias("day_share"),
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily latency percentiles for critical readings, from event time to arrival at the analyzer."""

    def compute_latency(event_time: Column, pred: Column) -> Column:
        return F.when(is_critical(pred), seconds_between(event_time, "arrived_at"))

    records_df = _select_distinct_records(
        _filter_alerting_results(_read_results(spark, data_dir)),
        arrival_date=utc_date("arrived_at"),
        latencies=F.zip_with("events.event_time", "predictions", compute_latency),
    )
    latencies_df = records_df.select(
        "arrival_date", F.explode("latencies").alias("seconds")
    )
    return (
        ranked_values(latencies_df, ["arrival_date"], F.col("seconds"))
        .groupBy("arrival_date")
        .agg(
            F.sum("copies").alias("critical_count"),
            quantile(0.5).alias("median_seconds"),
            quantile(0.95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's alerts, merging those that fire in quick succession into one episode."""
    alerts_df = _select_distinct_records(
        _filter_alerting_results(_read_results(spark, data_dir)),
        patient_id=resolve_patient_id(),
        alert_time=_batch_timestamp(),
        critical_count=critical_count(),
        max_score=_max_critical_score(),
    )
    return sessionise_alerts(alerts_df)
