"""Tests that compare scores with a row-by-row forward pass and evaluate a trained scorer on held-out rows."""

import math

import numpy as np
import pytest

from pulseward.learning.dense import ModelError
from pulseward.plans import scoring
from pulseward.schemas import MODEL, SCORER_INPUTS
from pulseward.sources.model_store import load_model
from pulseward.streaming.readings import roster_scoring_stream
from tests import brute_force as brute
from tests.support import assert_rows_equal, write_input_file, rows, read_table_rows


@pytest.fixture(scope="module")
def valid(tables):
    return brute.valid_readings(tables["sensor_readings"])


def test_reading_scores(spark, data_dir, valid, models):
    expected = []
    for row in valid:
        features = brute.typed_features(row)
        score = brute.run_model(models["current"], features)
        expected.append(
            {
                "record_id": row["record_id"],
                "patient_id": row["patient_id"],
                "features": features,
            }
            | {
                "score_status": "ok" if all(map(math.isfinite, features)) else "failed",
                "score": score,
            }
            | {"anomaly": score > 0.5, "risk_level": "high" if score > 0.5 else "low"}
        )
    assert_rows_equal(scoring.reading_scores(spark, data_dir), expected)


def test_roster_scoring(spark, data_dir, tables, valid, models):
    roster = {row["patient_id"]: row for row in tables["patient_roster"]}
    expected = []
    for row in valid:
        roster_entry = roster.get(row["patient_id"], {})
        enriched_row = roster_entry | {
            name: value for name, value in row.items() if value is not None
        }
        plain_score, score = (
            brute.run_model(models["current"], brute.typed_features(record))
            for record in (row, enriched_row)
        )
        expected.append(
            {
                "record_id": row["record_id"],
                "patient_id": row["patient_id"],
                "on_roster": bool(roster_entry),
            }
            | {"plain_score": plain_score, "score": score, "is_critical": score >= 0.7}
        )
    assert_rows_equal(roster_scoring_stream(spark, data_dir), expected)


def test_model_comparison(spark, data_dir, valid, models):
    def classify_scores(row):
        return tuple(
            "critical" if row[n] >= 0.7 else "anomaly" if row[n] > 0.5 else "normal"
            for n in scoring.SCORERS
        )

    scored_rows = [
        row
        | {
            name: brute.run_model(models[name], brute.typed_features(row))
            for name in scoring.SCORERS
        }
        for row in valid
    ]
    expected = [
        {
            "current_level": current,
            "candidate_level": candidate,
            "reading_count": len(group),
        }
        | {"patient_count": len({row["patient_id"] for row in group})}
        | {
            f"mean_{name}_score": np.mean([row[name] for row in group])
            for name in scoring.SCORERS
        }
        for (current, candidate), group in brute.group_by(
            scored_rows, classify_scores
        ).items()
    ]
    assert_rows_equal(scoring.model_comparison(spark, data_dir), expected)


def test_label_evaluation(spark, data_dir, tables, models):
    labelled_rows = brute.prepare_labelled_rows(tables["vitals_dataset"])
    labels = np.array([row["label"] for row in labelled_rows], bool)
    expected = []
    for name in scoring.SCORERS:
        scores = np.array(
            [
                brute.run_model(models[name], brute.typed_features(row))
                for row in labelled_rows
            ]
        )
        for threshold_name, predictions in {
            "anomaly": scores > 0.5,
            "critical": scores >= 0.7,
        }.items():
            expected.append(
                {"model_name": name, "cut_off": threshold_name}
                | {
                    "true_positives": sum(predictions & labels),
                    "false_positives": sum(predictions & ~labels),
                }
                | {
                    "false_negatives": sum(~predictions & labels),
                    "true_negatives": sum(~predictions & ~labels),
                }
                | {
                    "precision_score": labels[predictions].mean(),
                    "recall_score": predictions[labels].mean(),
                }
                | {"roc_auc": brute.compute_roc_auc(scores, labels)}
            )
    assert_rows_equal(scoring.scorer_label_evaluation(spark, data_dir), expected)


def compute_logistic_scores(
    train_rows: list[dict], test_rows: list[dict]
) -> np.ndarray:
    features = brute.add_intercept_column(
        brute.build_feature_matrix(train_rows, SCORER_INPUTS)
    )
    labels = brute.build_feature_matrix(train_rows, ["label"])[:, 0]
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probabilities * (1 - probabilities)) @ features,
            features.T @ (labels - probabilities),
        )
    return (
        brute.add_intercept_column(brute.build_feature_matrix(test_rows, SCORER_INPUTS))
        @ weights
    )


def test_trained_scorer_is_saved_and_comparable_to_logistic_baseline(
    spark, data_dir, tables, tmp_path
):
    scored_rows = rows(
        scoring.run_scorer_training(
            spark, f"{data_dir}/vitals_dataset.parquet", str(tmp_path)
        )
    )
    [saved_model] = read_table_rows(tmp_path / "model_store")
    assert [np.shape(layer["weights"]) for layer in saved_model["layers"]] == [
        (64, 9),
        (32, 64),
        (1, 32),
    ]
    assert (
        load_model(spark, str(tmp_path / "model_store"), "trained").inputs
        == SCORER_INPUTS
    )

    labelled_rows = [
        row
        | {"split_name": "train" if row["row_no"] % 5 else "test"}
        | {"score": brute.run_model(saved_model, brute.typed_features(row))}
        for row in brute.prepare_labelled_rows(tables["vitals_dataset"])
    ]
    assert_rows_equal(
        scored_rows,
        [{name: row[name] for name in scored_rows[0]} for row in labelled_rows],
    )

    splits = brute.group_by(labelled_rows, lambda row: row["split_name"])
    labels = [row["label"] for row in splits["test"]]
    roc_auc = brute.compute_roc_auc([row["score"] for row in splits["test"]], labels)
    assert (
        roc_auc
        >= brute.compute_roc_auc(
            compute_logistic_scores(splits["train"], splits["test"]), labels
        )
        - 0.03
    )
    assert read_table_rows(tmp_path / "metrics", "cut_off", "roc_auc") == [
        ("anomaly", pytest.approx(roc_auc)),
        ("critical", pytest.approx(roc_auc)),
    ]


VALID_LAYER = {"activation": "none", "weights": [[1.0, 2.0]], "bias": [0.0]}


@pytest.mark.parametrize(
    "layers",
    [
        None,
        [],
        [None],
        [VALID_LAYER | {"activation": "tanh"}],
        [VALID_LAYER | {"weights": [[1.0]]}],
        [VALID_LAYER | {"weights": [[1.0, None]]}],
        [VALID_LAYER | {"weights": [[1.0, 2.0], [3.0]]}],
        [VALID_LAYER | {"weights": [[1.0, 2.0]] * 2, "bias": [0.0, 0.0]}],
    ],
)
def test_load_model_raises_on_malformed_model(spark, tmp_path, layers):
    store_path = write_input_file(
        tmp_path,
        [{"model_name": "m", "input_names": ["a", "b"], "layers": layers}],
        MODEL,
    )
    with pytest.raises(ModelError):
        load_model(spark, store_path, "m")


def test_load_model_raises_on_missing_model(spark, model_store):
    with pytest.raises(ModelError, match="0 models"):
        load_model(spark, model_store, "retired")


def test_input_drift_matches_exact_ks_distance(spark, data_dir, tables, valid):
    expected = []
    raw_readings_by_id = {row["record_id"]: row for row in tables["sensor_readings"]}
    readings_by_day = brute.group_by(
        [raw_readings_by_id[row["record_id"]] for row in valid],
        lambda row: row["arrived_at"].date(),
    )
    for name in SCORER_INPUTS:
        dataset_values = [
            row["derived_hrv" if name == "hrv" else name]
            for row in tables["vitals_dataset"]
        ]
        study_values = np.sort(list(filter(brute.is_finite, dataset_values)))
        for day, records in readings_by_day.items():
            imputed_values = [
                (
                    (name == "hrv") * 6000 / row["heart_rate"]
                    if row[name] is None
                    else row[name]
                )
                for row in records
            ]
            live_values = np.sort(list(filter(brute.is_finite, imputed_values)))
            ecdfs = [
                np.searchsorted(sample, np.append(live_values, study_values), "right")
                / len(sample)
                for sample in (live_values, study_values)
            ]
            expected.append(
                {
                    "arrival_date": day,
                    "feature_name": name,
                    "live_count": len(live_values),
                    "study_count": len(study_values),
                }
                | {
                    "filled_count": sum(row[name] is None for row in records),
                    "mean_shift": live_values.mean() - study_values.mean(),
                }
                | {"ks_distance": np.abs(ecdfs[0] - ecdfs[1]).max()}
            )
    assert_rows_equal(scoring.scorer_input_drift(spark, data_dir), expected)
