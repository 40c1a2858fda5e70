"""Apply, compare, evaluate and train the anomaly scorers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.numbers import all_finite, finite_or_null
from pulseward.functions.predictions import (
    ANOMALY_THRESHOLD,
    CRITICAL_THRESHOLD,
    risk_level,
    score_level,
)
from pulseward.functions.times import utc_date
from pulseward.learning.blocks import SHARD_ROWS, Shards
from pulseward.learning.dense import DenseNetwork
from pulseward.learning.evaluation import classification_metrics
from pulseward.learning.training import Scaling, train_full_batch
from pulseward.operators.drift import distribution_drift
from pulseward.operators.features import prepare_labelled_rows
from pulseward.operators.profiling import unpivot
from pulseward.operators.scoring import feature_vector, model_output, scorable_readings
from pulseward.operators.splitting import SEED, train_split, with_fixed_split
from pulseward.schemas import SCORER_INPUTS
from pulseward.sources.model_store import load_model, load_models, save_model
from pulseward.sources.sinks import overwrite_table
from pulseward.sources.tables import read_export, read_table, table_path
from pulseward.sources.workspace import checkpoint_rows, new_run_dir

SCORERS = ("current", "candidate")

# Width and activation of each layer of an anomaly scorer.
SCORER_LAYERS = ((64, "relu"), (32, "relu"), (1, "sigmoid"))
SCORER_EPOCHS = 40

_SCORER_LEARNING_RATE = 0.03
_SCORER_PENALTY = 10.0


def _threshold_flags() -> dict[str, Column]:
    return {
        "anomaly": F.col("score") > ANOMALY_THRESHOLD,
        "critical": F.col("score") >= CRITICAL_THRESHOLD,
    }


def reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid reading with the current model and return its feature vector, score and flags."""
    network = load_model(spark, table_path(data_dir, "model_store"), "current")
    readings = scorable_readings(read_table(spark, data_dir, "sensor_readings"))
    features = F.col("features")
    is_anomaly = F.col("score") > ANOMALY_THRESHOLD
    has_finite_features = all_finite(
        *[features[index] for index in range(len(network.inputs))]
    )
    return (
        readings.select(
            "record_id", "patient_id", feature_vector(network.inputs).alias("features")
        )
        .withColumn(
            "score_status", F.when(has_finite_features, "ok").otherwise("failed")
        )
        .withColumn("score", model_output(network, features))
        .withColumns({"anomaly": is_anomaly, "risk_level": risk_level(is_anomaly)})
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by their level (normal, anomalous or critical) under the current and candidate models."""
    networks = load_models(spark, table_path(data_dir, "model_store"), *SCORERS)
    readings = scorable_readings(read_table(spark, data_dir, "sensor_readings"))
    scored = readings.select(
        "patient_id",
        *[model_output(network).alias(network.name) for network in networks],
    )
    return scored.groupBy(
        *[score_level(F.col(name)).alias(f"{name}_level") for name in SCORERS]
    ).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        *[F.avg(name).alias(f"mean_{name}_score") for name in SCORERS],
    )


def scorer_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved scorers against clinicians' risk labels at the anomaly and critical thresholds."""
    networks = load_models(spark, table_path(data_dir, "model_store"), *SCORERS)
    labelled = prepare_labelled_rows(read_table(spark, data_dir, "vitals_dataset"))
    scored = labelled.select(
        "label", *[model_output(network).alias(network.name) for network in networks]
    )
    scores_by_model = scored.unpivot("label", SCORERS, "model_name", "score")
    return classification_metrics(
        scores_by_model, "model_name", SCORERS, _threshold_flags()
    )


def scorer_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of each scorer feature, including imputed values, against the study export."""
    was_null = F.array(*map(F.isnull, SCORER_INPUTS))
    readings = scorable_readings(
        read_table(spark, data_dir, "sensor_readings").withColumn("was_null", was_null)
    )
    feature_structs = F.arrays_zip(
        F.lit(list(SCORER_INPUTS)), feature_vector(SCORER_INPUTS), "was_null"
    )
    group_keys = ["arrival_date", "feature_name"]
    value = finite_or_null("value").alias("value")
    feature_values = readings.select(
        utc_date("arrived_at"), F.inline(feature_structs)
    ).toDF(*group_keys, "value", "filled")
    live = checkpoint_rows(
        feature_values.groupBy(*group_keys, value).agg(
            F.count("*").alias("copies"), F.count_if("filled").alias("filled")
        )
    )

    export = read_table(spark, data_dir, "vitals_dataset").withColumnRenamed(
        "derived_hrv", "hrv"
    )
    baseline = unpivot(export, [], SCORER_INPUTS, "feature_name", "double").filter(
        all_finite("value")
    )
    baseline = checkpoint_rows(
        baseline.groupBy("feature_name", "value").agg(F.count("*").alias("copies"))
    )

    live_counts = live.groupBy(*group_keys).agg(
        F.sum(F.when(F.isnotnull("value"), F.col("copies")).otherwise(0)).alias(
            "live_count"
        ),
        F.sum("filled").alias("filled_count"),
    )
    return (
        live_counts.join(
            baseline.groupBy("feature_name").agg(F.sum("copies").alias("study_count")),
            "feature_name",
            "left",
        )
        .fillna(0, "study_count")
        .join(
            distribution_drift(live.dropna().drop("filled"), baseline, "arrival_date"),
            group_keys,
            "left",
        )
    )


def train_scorer(
    train: DataFrame,
    name: str,
    seed: int = SEED,
    epochs: int = SCORER_EPOCHS,
    shard_rows: int = SHARD_ROWS,
) -> DenseNetwork:
    """Train a scorer on labelled rows. Feature scaling is folded into the weights, so the model takes raw inputs."""
    network = DenseNetwork.initial(name, SCORER_INPUTS, SCORER_LAYERS, seed)
    scaling = Scaling.of(train, SCORER_INPUTS)
    if scaling.row_count:
        shards = Shards.deal(
            train, [*scaling.columns(), "label"], scaling.row_count, seed, shard_rows
        )
        network, _ = train_full_batch(
            network,
            shards,
            epochs,
            _SCORER_LEARNING_RATE,
            _SCORER_PENALTY / scaling.row_count,
        )
    return network.absorbing(scaling.centre, scaling.scale).checked()


def run_scorer_training(
    spark: SparkSession,
    source: str,
    output: str,
    model_name: str = "trained",
    seed: int = SEED,
    epochs: int = SCORER_EPOCHS,
) -> DataFrame:
    """Train an anomaly scorer on the risk labels of a study export and return its score for each row.

    Writes the tables ``model_store``, from which the scoring jobs can load the model, and ``metrics``
    with precision, recall and ROC AUC on the test split.
    """
    rows = checkpoint_rows(
        with_fixed_split(prepare_labelled_rows(read_export(spark, source)))
    )
    network = train_scorer(train_split(rows), model_name, seed, epochs)
    save_model(spark, network, f"{output}/model_store")
    scored = rows.select(
        "row_no", "split_name", "label", model_output(network).alias("score")
    )
    test_scores = scored.filter(F.col("split_name") == "test")
    overwrite_table(
        classification_metrics(test_scores, "split_name", ["test"], _threshold_flags()),
        f"{output}/metrics",
    )
    return scored


def anomaly_scorer_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new scorer on the stored export and return its scores for both splits."""
    return run_scorer_training(
        spark, table_path(data_dir, "vitals_dataset"), new_run_dir(spark, "scorer")
    )
