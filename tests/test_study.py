"""Test the respiratory-rate study against a NumPy reference computed over all rows."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseward.learning.linear import fit_linear
from pulseward.operators.features import one_hot
from pulseward.operators.splitting import with_random_split, with_shuffle_no
from pulseward.plans import scoring, study
from pulseward.schemas import EXPORT_ROW, SCORER_INPUTS
from tests import brute_force as brute
from tests.support import assert_rows_equal, write_input_file, rows, read_table_rows


class PreparedDataset:
    """Ordered regression data with the saved regressor's predictions."""

    def __init__(self, export_rows, model):
        records = brute.prepare_regression_rows(export_rows)
        self.ids = np.array([row["row_no"] for row in records])
        self.inputs = brute.build_feature_matrix(records, brute.INPUTS)
        self.actual = brute.build_feature_matrix(records, ["respiratory_rate"])[:, 0]
        self.predicted = np.array(
            [brute.run_model(model, features) for features in self.inputs]
        )
        self.errors = self.predicted - self.actual

    def least_squares(self, row_mask=slice(None)):
        """Fit least squares on the selected rows and return the coefficients and the residuals for all rows."""
        design_matrix = brute.add_intercept_column(self.inputs)
        coefficients = np.linalg.lstsq(design_matrix[row_mask], self.actual[row_mask])[
            0
        ]
        return coefficients, design_matrix @ coefficients - self.actual

    def metrics(self, errors, row_mask=slice(None)):
        errors, mse = errors[row_mask], np.mean(errors[row_mask] ** 2)
        r2 = 1 - mse / self.actual[row_mask].var()
        return {
            "row_count": len(errors),
            "mse": mse,
            "mae": np.abs(errors).mean(),
            "r2": r2,
        }


@pytest.fixture(scope="module")
def known(tables, models):
    return PreparedDataset(tables["vitals_dataset"], models["respiratory"])


@pytest.fixture(scope="module")
def export(data_dir):
    return f"{data_dir}/vitals_dataset.parquet"


def test_training_table_reports_dropped_row_counts(
    spark, export, tables, known, tmp_path
):
    for _ in range(2):
        study.run_training_table(spark, export, str(tmp_path))
    total_count = len(tables["vitals_dataset"])
    unique_count = len(brute.deduplicate_export_rows(tables["vitals_dataset"]))
    assert len(read_table_rows(tmp_path / "rows")) == len(known.ids)
    assert read_table_rows(tmp_path / "report") == [
        {
            "repeat_count": total_count - unique_count,
            "incomplete_count": unique_count - len(known.ids),
            "prepared_count": len(known.ids),
        }
    ]


def test_split_is_exact_and_unbiased(spark, data_dir, known):
    split_rows = rows(study.train_test_split(spark, data_dir))
    assert {row["row_no"]: row["respiratory_rate"] for row in split_rows} == dict(
        zip(known.ids, known.actual)
    )
    rows_by_split = brute.group_by(split_rows, lambda row: row["split_name"])
    assert len(rows_by_split["test"]) == math.ceil(len(split_rows) / 5)
    for subset in rows_by_split.values():
        assert sorted(row["shuffle_no"] for row in subset) == list(
            range(1, len(subset) + 1)
        )
    assert (
        0.4
        < np.mean(
            [row["row_no"] < np.median(known.ids) for row in rows_by_split["test"]]
        )
        < 0.6
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    def collect_split(num_partitions, seed):
        df = spark.range(0, 35, 1, num_partitions).toDF("row_no")
        return sorted(with_shuffle_no(with_random_split(df, 0.2, seed), seed).collect())

    baseline = collect_split(1, 42)
    assert baseline == collect_split(3, 42) != collect_split(1, 43)
    assert sum(row.split_name == "test" for row in baseline) == 7


@pytest.mark.parametrize(
    ("count", "share", "held_out"),
    [(1, 0.2, 1), (10, 0, 0), (10, 0.7, 7), (10**6, 0.2, 200_000)],
)
def test_holdout_count_is_exact_for_any_dataset_size(spark, count, share, held_out):
    split_df = with_random_split(spark.range(count).toDF("row_no"), share)
    assert split_df.filter("split_name = 'test'").count() == held_out


@pytest.mark.parametrize("regressor", ["linear", "boosted"])
def test_study_predicts_and_evaluates_both_splits(
    spark, export, known, tmp_path, regressor
):
    predictions = sorted(
        rows(study.run_study(spark, export, str(tmp_path), regressor=regressor)),
        key=lambda r: r["row_no"],
    )
    assert [(row["row_no"], row["actual"]) for row in predictions] == list(
        zip(known.ids, known.actual)
    )
    is_test = np.array([row["split_name"] == "test" for row in predictions])
    errors = np.array([row["predicted"] for row in predictions]) - known.actual
    expected = [
        {"split_name": name} | known.metrics(errors, mask)
        for name, mask in {"test": is_test, "train": ~is_test}.items()
    ]
    assert_rows_equal(read_table_rows(tmp_path / "metrics"), expected)
    _, linear_errors = known.least_squares(~is_test)
    assert np.mean(errors[is_test] ** 2) <= 1.1 * np.mean(linear_errors[is_test] ** 2)
    if regressor == "linear":
        np.testing.assert_allclose(errors, linear_errors, atol=1e-8)


def test_diagnostics_use_trained_model_test_residuals(spark, data_dir, known):
    diagnostics = sorted(
        rows(study.study_test_diagnostics(spark, data_dir)),
        key=lambda row: row["item_no"],
    )
    charts = {
        name: np.array([(row["item_no"], row["x"], row["y"]) for row in chart_rows]).T
        for name, chart_rows in brute.group_by(
            diagnostics, lambda row: row["chart"]
        ).items()
    }
    is_test = np.isin(
        known.ids, [row["item_no"] for row in diagnostics if row["chart"] == "point"]
    )
    assert is_test.sum() == math.ceil(len(known.ids) / 5)
    errors = known.least_squares(~is_test)[1][is_test]
    predicted = known.actual[is_test] + errors
    np.testing.assert_allclose(charts["point"][1:], [predicted, errors], atol=1e-7)

    counts, edges = np.histogram(errors, 30)
    np.testing.assert_allclose(
        charts["histogram"],
        [range(30), (edges[1:] + edges[:-1]) / 2, counts],
        atol=1e-7,
    )
    points, density = brute.estimate_kernel_density(errors)
    np.testing.assert_allclose(
        charts["density"],
        [range(200), points, density],
        rtol=0,
        atol=1e-3 * density.max(),
    )
    bins = np.digitize(predicted, np.histogram_bin_edges(predicted, 30)[1:-1])
    bin_means = [
        (n, predicted[bins == n].mean(), errors[bins == n].mean())
        for n in np.unique(bins)
    ]
    np.testing.assert_allclose(charts["residual"].T, bin_means, atol=1e-7)


def test_scorer_is_independent_of_sharding_and_near_logistic_baseline_auc(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(55_000, 9))
    logits = features @ np.linspace(-1, 1, 9)
    labels = (logits + rng.logistic(size=len(logits)) > 0).astype(int)
    table = pa.table(
        {
            "row_no": range(len(logits)),
            "label": labels,
            **dict(zip(SCORER_INPUTS, features.T)),
        }
    )
    train_df = spark.createDataFrame(table[5000:])
    unsharded_scores, sharded_scores = (
        scoring.train_scorer(train_df, "m", shard_rows=size).predict(features[:5000])
        for size in (10**6, 3000)
    )
    np.testing.assert_allclose(unsharded_scores, sharded_scores, atol=1e-7)

    def compute_roc_auc(scores):
        return (scores[labels[:5000] == 1, None] > scores[labels[:5000] == 0]).mean()

    # The labels follow a logistic model, so the true logits give an upper bound on a fitted model's expected AUC.
    assert compute_roc_auc(sharded_scores) >= compute_roc_auc(logits[:5000]) - 0.03


def test_one_hot_creates_separate_columns_for_categories_differing_only_in_case(
    spark, tmp_path
):
    gender_df = spark.createDataFrame(
        pa.table({"gender": ["Female", "Male", "male", None]})
    )
    one_hot(gender_df, "gender").write.parquet(str(tmp_path / "encoded"))
    assert read_table_rows(tmp_path / "encoded", "gender_Male", "gender_male_2") == [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_linear_fit(spark, data_dir, known):
    coefficients, errors = known.least_squares()
    fit_metrics = {"row_count": len(errors), "r2": known.metrics(errors)["r2"]}
    expected = [
        {"term": t, "coefficient": c} | fit_metrics
        for t, c in zip([*brute.INPUTS, "intercept"], coefficients)
    ]
    assert_rows_equal(study.linear_regression_fit(spark, data_dir), expected, 1e-7)


def test_linear_fit_handles_collinear_features_and_many_partitions(spark):
    x = F.col("id")
    columns = {
        "a": x,
        "b": x % 7,
        "gap": x - x % 7,
        "flat": F.lit(36.6),
        "y": 3 * x - x % 7 + 5,
    }
    df = spark.range(0, 200, 1, 40).withColumns(columns)
    model = fit_linear(df, ["a", "b", "gap", "flat"], "y")
    assert (model.row_count, model.r2) == (200, pytest.approx(1))
    assert model.predict(np.array([[10, 3, 7, 36.6]])) == pytest.approx(32)
    assert fit_linear(df.coalesce(2), ["a"], "flat").r2 is None


def test_study_rejects_null_row_numbers_and_empty_training_split(
    spark, tables, export, tmp_path
):
    null_row_no_path = write_input_file(
        tmp_path / "in",
        [row | {"row_no": None} for row in tables["vitals_dataset"][:9]],
        EXPORT_ROW,
    )
    with pytest.raises(Exception, match="without a row_no"):
        study.run_study(spark, null_row_no_path, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="no row is left"):
        study.run_study(spark, export, str(tmp_path / "out"), test_share=0.99999)


def test_linear_baseline(spark, data_dir, known):
    is_test = known.ids % 5 == 0
    _, errors = known.least_squares(~is_test)
    expected = [
        {"split_name": name} | known.metrics(errors, mask)
        for name, mask in {"test": is_test, "train": ~is_test}.items()
    ]
    assert_rows_equal(study.linear_baseline_metrics(spark, data_dir), expected)


def assert_importances(importance_rows, reference, row_mask):
    coefficients, _ = reference.least_squares(row_mask)
    row_count = len(reference.actual[row_mask])
    expected_importances = (
        2
        * coefficients[:-1] ** 2
        * reference.inputs[row_mask].var(axis=0)
        / reference.actual[row_mask].var()
    )
    by_feature = {row["feature_name"]: row for row in importance_rows}
    for name, expected in zip(brute.INPUTS, expected_importances):
        assert (
            abs(by_feature[name]["importance"] - expected)
            <= 2 * math.sqrt(expected * (expected + 2) / row_count) + 1e-9
        )
    ranked = sorted(importance_rows, key=lambda row: -row["importance"])
    assert [(row["importance_rank"], row["row_count"]) for row in ranked] == [
        (rank, row_count) for rank in range(1, 14)
    ]


def test_permutation_importance_is_close_to_expected_value(spark, data_dir, known):
    assert_importances(
        rows(study.permutation_importance(spark, data_dir)), known, slice(None)
    )


def test_importance_within_each_split(spark, data_dir, known):
    split_by_row_no = {
        row["row_no"]: row["split_name"]
        for row in rows(study.train_test_split(spark, data_dir))
    }
    importances_by_split = brute.group_by(
        rows(study.holdout_importance(spark, data_dir)), lambda row: row["split_name"]
    )
    for name in ("train", "test"):
        assert_importances(
            importances_by_split[name],
            known,
            np.array([split_by_row_no[row_no] == name for row_no in known.ids]),
        )


def test_residuals(spark, data_dir, known):
    records = zip(known.ids, known.actual, known.predicted, known.errors)
    expected = [
        dict(zip(("row_no", "actual", "predicted", "residual"), row)) for row in records
    ]
    assert_rows_equal(study.regression_residuals(spark, data_dir), expected)


def test_metrics(spark, data_dir, known):
    losses = [
        np.mean(known.errors[start : start + 32] ** 2)
        for start in range(0, len(known.ids), 32)
    ]
    expected = known.metrics(known.errors) | {
        "batch_count": len(losses),
        "mean_batch_loss": np.mean(losses),
    }
    assert_rows_equal(study.regression_metrics(spark, data_dir), [expected])


def test_error_histogram(spark, data_dir, known):
    counts, edges = np.histogram(known.errors, 30)
    expected = [
        {
            "bin_no": n,
            "bin_low": edges[n],
            "bin_high": edges[n + 1],
            "row_count": counts[n],
        }
        for n in range(30)
    ]
    assert_rows_equal(study.error_histogram(spark, data_dir), expected)


def test_error_density(spark, data_dir, known):
    curve = sorted(
        rows(study.error_density(spark, data_dir)), key=lambda row: row["point_no"]
    )
    points, exact_density = brute.estimate_kernel_density(known.errors)
    np.testing.assert_allclose([row["error_value"] for row in curve], points, atol=1e-9)
    np.testing.assert_allclose(
        [row["density"] for row in curve],
        exact_density,
        rtol=0,
        atol=2e-4 * exact_density.max(),
    )


def test_residuals_by_prediction(spark, data_dir, known):
    bins = np.digitize(
        known.predicted, np.histogram_bin_edges(known.predicted, 30)[1:-1]
    )
    expected = [
        {
            "bin_no": n,
            "row_count": sum(in_bin := bins == n),
            "mean_predicted": known.predicted[in_bin].mean(),
        }
        | {
            "mean_actual": known.actual[in_bin].mean(),
            "mean_residual": known.errors[in_bin].mean(),
        }
        | {"rmse": math.sqrt(np.mean(known.errors[in_bin] ** 2))}
        for n in set(bins)
    ]
    assert_rows_equal(study.residuals_by_prediction(spark, data_dir), expected)


def test_fine_tuning_matches_reference_adam_and_saves_model(
    spark, export, model_store, known, models, tmp_path
):
    params = [
        np.array(layer[key])
        for layer in models["respiratory"]["layers"]
        for key in ("weights", "bias")
    ]
    first_moments = [0] * 4
    second_moments = [0] * 4
    expected = []
    for step in range(1, 12):
        hidden = (known.inputs @ params[0].T + params[1]).clip(0)
        errors = hidden @ params[2].T + params[3] - known.actual[:, None]
        expected.append(
            {"epoch": step - 1, "loss": np.mean(errors**2), "row_count": len(errors)}
        )
        output_grad = 2 * errors / len(errors)
        hidden_grad = output_grad @ params[2] * (hidden > 0)
        for n, gradient in enumerate(
            [
                hidden_grad.T @ known.inputs,
                hidden_grad.sum(0),
                output_grad.T @ hidden,
                output_grad.sum(0),
            ]
        ):
            first_moments[n], second_moments[n] = (
                0.9 * first_moments[n] + 0.1 * gradient,
                0.999 * second_moments[n] + 0.001 * gradient**2,
            )
            params[n] = params[n] - 0.001 * first_moments[n] / (1 - 0.9**step) / (
                np.sqrt(second_moments[n] / (1 - 0.999**step)) + 1e-8
            )

    assert_rows_equal(
        study.run_fine_tuning(spark, export, str(tmp_path), model_store), expected
    )
    [tuned_model] = read_table_rows(tmp_path / "model_store")
    predictions = np.array(
        [brute.run_model(tuned_model, features) for features in known.inputs]
    )
    assert np.mean((predictions - known.actual) ** 2) == pytest.approx(
        expected[-1]["loss"]
    )
