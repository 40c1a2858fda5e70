"""The respiratory-rate study: data preparation, regressor training and error analysis."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.learning import regressors
from pulseward.learning.blocks import Shards
from pulseward.learning.evaluation import (
    permutation_losses,
    regression_scores,
    residual,
    residual_bins,
    metrics_with_batch_loss,
)
from pulseward.learning.linear import fit_linear
from pulseward.learning.training import EPOCHS, train_full_batch
from pulseward.operators.charts import histogram, kernel_density
from pulseward.operators.features import (
    STUDY_INPUTS,
    TARGET,
    is_complete,
    prepare_study_rows,
    clean_study_rows,
)
from pulseward.operators.scoring import model_output
from pulseward.operators.splitting import (
    SEED,
    TEST_SHARE,
    train_split,
    with_fixed_split,
    with_random_split,
    with_shuffle_no,
)
from pulseward.sources.model_store import load_model, save_model
from pulseward.sources.sinks import overwrite_table
from pulseward.sources.tables import (
    read_export,
    read_output,
    create_local_dataframe,
    table_path,
)
from pulseward.sources.workspace import cached, checkpoint_rows, new_run_dir

SAVED_REGRESSOR = "respiratory"


def _export_path(data_dir: str) -> str:
    return table_path(data_dir, "vitals_dataset")


def _read_prepared_rows(spark: SparkSession, source: str) -> DataFrame:
    return prepare_study_rows(read_export(spark, source))


def _predict_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    network = load_model(spark, table_path(data_dir, "model_store"), SAVED_REGRESSOR)
    rows = _read_prepared_rows(spark, _export_path(data_dir))
    return rows.select(
        "row_no",
        F.col(TARGET).alias("actual"),
        model_output(network).alias("predicted"),
    )


def run_training_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite the ``rows`` table with the prepared rows and ``report`` with dropped-row counts by reason."""
    deduplicated = clean_study_rows(read_export(spark, source))
    with cached(deduplicated):
        rows = deduplicated.filter(is_complete()).drop("copy_count")
        overwrite_table(rows, f"{output}/rows")
        report = deduplicated.agg(
            F.zeroifnull(F.sum(F.col("copy_count") - 1)).alias("repeat_count"),
            F.count_if(~is_complete()).alias("incomplete_count"),
            F.count_if(is_complete()).alias("prepared_count"),
        )
        overwrite_table(report, f"{output}/report")
    return read_output(spark, f"{output}/rows", rows.schema)


def training_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regression training table: 13 features and the target, with no duplicates or missing values."""
    return run_training_table(
        spark, _export_path(data_dir), new_run_dir(spark, "training-table")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the prepared rows, with a shuffled order within each split."""
    rows = checkpoint_rows(
        _read_prepared_rows(spark, _export_path(data_dir)).select("row_no", TARGET)
    )
    return with_shuffle_no(with_random_split(rows)).select(
        "row_no", "split_name", "shuffle_no", TARGET
    )


def fit_and_evaluate(
    spark: SparkSession,
    source: str,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    regressor: str = "linear",
) -> DataFrame:
    """Fit a regressor, write the ``predictions`` and ``metrics`` tables, and return the predictions."""
    if regressor not in regressors.REGRESSORS:
        raise ValueError(
            f"unknown regressor {regressor!r}; choose from {', '.join(regressors.REGRESSORS)}"
        )
    rows = with_random_split(
        checkpoint_rows(_read_prepared_rows(spark, source)), test_share, seed
    )
    predict = regressors.REGRESSORS[regressor](
        train_split(rows), STUDY_INPUTS, TARGET, seed
    )
    # The test size is rounded up, so an empty training split is expected for a single-row export.
    if predict is None and rows.count() > 1:
        raise ValueError("no row is left to train on; lower the test share")
    scored = predict(rows) if predict else rows.withColumn("predicted", F.lit(0.0))
    predictions = scored.select(
        "row_no", "split_name", F.col(TARGET).alias("actual"), "predicted"
    )
    overwrite_table(predictions, f"{output}/predictions")
    saved_predictions = read_output(spark, f"{output}/predictions", predictions.schema)
    overwrite_table(
        regression_scores(saved_predictions, ["split_name"]), f"{output}/metrics"
    )
    return saved_predictions


def run_study(
    spark: SparkSession,
    source: str,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    regressor: str = "linear",
) -> DataFrame:
    """Prepare and split an export, train a linear or boosted regressor, and compute metrics and diagnostics.

    Writes the tables ``predictions``, which is also returned, and ``metrics`` with MSE, MAE and R-squared
    for each split. Chart data for the same model's test errors is written to ``test_residuals``,
    ``error_histogram``, ``error_density`` and ``residual_bins``. Test rows are never used for training.
    """
    predictions = fit_and_evaluate(spark, source, output, test_share, seed, regressor)
    test_predictions = predictions.filter(F.col("split_name") == "test").drop(
        "split_name"
    )
    charts = {
        "test_residuals": test_predictions.withColumn("residual", residual()),
        "error_histogram": histogram(test_predictions, residual()),
        "error_density": kernel_density(test_predictions, residual()),
        "residual_bins": residual_bins(test_predictions),
    }
    for name, chart in charts.items():
        overwrite_table(chart, f"{output}/{name}")
    return predictions


def respiratory_rate_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study on the stored export and return each prepared row's split, actual rate and predicted rate."""
    return fit_and_evaluate(spark, _export_path(data_dir), new_run_dir(spark, "study"))


def study_test_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the study's four test error charts, omitting binned or density charts with zero range."""
    run_dir = new_run_dir(spark, "study")
    run_study(spark, _export_path(data_dir), run_dir)

    def read_chart_points(
        name: str, table: str, id_column: str, x: Column, y: str
    ) -> DataFrame:
        points = spark.read.parquet(f"{run_dir}/{table}")
        return points.select(
            F.lit(name), F.col(id_column).cast("long"), x, F.col(y).cast("double")
        )

    range_checks = [F.min(name) < F.max(name) for name in ("residual", "predicted")]
    errors_vary, predictions_vary = (
        spark.read.parquet(f"{run_dir}/test_residuals").agg(*range_checks).first()
    )
    charts = [
        read_chart_points(
            "point", "test_residuals", "row_no", F.col("predicted"), "residual"
        )
    ]
    if errors_vary:
        bin_midpoint = (F.col("bin_low") + F.col("bin_high")) / 2
        charts.append(
            read_chart_points(
                "histogram", "error_histogram", "bin_no", bin_midpoint, "row_count"
            )
        )
        charts.append(
            read_chart_points(
                "density", "error_density", "point_no", F.col("value"), "density"
            )
        )
    if predictions_vary:
        charts.append(
            read_chart_points(
                "residual",
                "residual_bins",
                "bin_no",
                F.col("mean_predicted"),
                "mean_residual",
            )
        )
    return reduce(DataFrame.union, charts).toDF("chart", "item_no", "x", "y")


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model of respiratory rate on all prepared rows and return its coefficients."""
    model = fit_linear(
        _read_prepared_rows(spark, _export_path(data_dir)), STUDY_INPUTS, TARGET
    )
    rows = []
    if model:
        terms = [
            *zip(model.inputs, model.coefficients.tolist(), strict=True),
            ("intercept", model.intercept),
        ]
        rows = [
            (term, coefficient, model.row_count, model.r2)
            for term, coefficient in terms
        ]
    return create_local_dataframe(
        spark, rows, "term string, coefficient double, row_count long, r2 double"
    )


def linear_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test metrics for a linear model on a fixed split, as a baseline for other models."""
    rows = checkpoint_rows(
        with_fixed_split(_read_prepared_rows(spark, _export_path(data_dir)))
    )
    model = fit_linear(train_split(rows), STUDY_INPUTS, TARGET)
    if model is None:
        return create_local_dataframe(
            spark,
            [],
            "split_name string, row_count long, mse double, mae double, r2 double",
        )
    predictions = rows.select(
        "split_name", F.col(TARGET).alias("actual"), model.column().alias("predicted")
    )
    return regression_scores(predictions, ["split_name"])


def linear_importances(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit a linear model to ``rows`` and rank the features by the drop in R-squared when each is permuted."""
    model = fit_linear(rows, STUDY_INPUTS, TARGET)
    ranking = []
    if model and model.deviation_sum:
        shards = Shards.deal(rows, [*STUDY_INPUTS, TARGET], model.row_count, seed)
        importances = (
            permutation_losses(model, shards, seed) / model.deviation_sum
        ).tolist()
        sorted_features = sorted(
            zip(STUDY_INPUTS, importances, strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )
        ranking = [
            (name, importance, rank, model.row_count)
            for rank, (name, importance) in enumerate(sorted_features, 1)
        ]
    schema = (
        "feature_name string, importance double, importance_rank int, row_count long"
    )
    return create_local_dataframe(rows.sparkSession, ranking, schema)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each feature over all prepared rows."""
    return linear_importances(
        checkpoint_rows(_read_prepared_rows(spark, _export_path(data_dir)))
    )


def holdout_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance within each split, to check whether the ranking is stable on held-out rows."""
    rows = with_random_split(
        checkpoint_rows(_read_prepared_rows(spark, _export_path(data_dir)))
    )
    train_importances, test_importances = (
        linear_importances(rows.filter(F.col("split_name") == name)).select(
            F.lit(name).alias("split_name"), "*"
        )
        for name in ("train", "test")
    )
    return train_importances.unionByName(test_importances)


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved regressor's prediction and residual for each prepared row."""
    return _predict_with_saved_model(spark, data_dir).withColumn("residual", residual())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved regressor's MSE, MAE, R-squared and mean mini-batch loss."""
    return metrics_with_batch_loss(_predict_with_saved_model(spark, data_dir), "row_no")


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the saved regressor's residuals with equal-width bins."""
    return histogram(_predict_with_saved_model(spark, data_dir), residual())


def error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the saved regressor's residuals."""
    return kernel_density(
        _predict_with_saved_model(spark, data_dir), residual()
    ).withColumnRenamed("value", "error_value")


def residuals_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the saved regressor's residuals by predicted value to show where the model is biased."""
    return residual_bins(
        checkpoint_rows(_predict_with_saved_model(spark, data_dir).drop("row_no"))
    )


def run_fine_tuning(
    spark: SparkSession,
    source: str,
    output: str,
    model_store: str,
    model_name: str = SAVED_REGRESSOR,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Fine-tune a saved regressor on an export, write it to ``{output}/model_store`` and return its loss history."""
    network = load_model(spark, model_store, model_name)
    rows = checkpoint_rows(_read_prepared_rows(spark, source))
    row_count, losses = rows.count(), []
    if row_count:
        shards = Shards.deal(rows, [*network.inputs, TARGET], row_count, SEED)
        network, losses = train_full_batch(network, shards, epochs)
    save_model(spark, network.checked(), f"{output}/model_store")
    history = [(epoch, loss, row_count) for epoch, loss in enumerate(losses)]
    return create_local_dataframe(
        spark, history, "epoch int, loss double, row_count long"
    )


def regressor_fine_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved regressor on all prepared rows and return its loss before and after each epoch."""
    model_store = table_path(data_dir, "model_store")
    return run_fine_tuning(
        spark, _export_path(data_dir), new_run_dir(spark, "fine-tune"), model_store
    )
