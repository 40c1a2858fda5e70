"""Prepare model training data from a study export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.numbers import all_finite
from pulseward.operators.dedup import deduplicate_rows
from pulseward.schemas import SCORER_INPUTS, STUDY_MEASURES

TARGET = "respiratory_rate"
STUDY_INPUTS = (*STUDY_MEASURES, "gender_male")

MAX_LEVELS = 1000

# Clinician-assigned labels used as ground truth when evaluating a scorer.
HIGH_RISK, LOW_RISK = "High Risk", "Low Risk"


def indicator(column: str, level: str) -> Column:
    """Return 1 where the column equals ``level`` and 0 otherwise, including for nulls."""
    return F.col(column).eqNullSafe(level).cast("int")


def one_hot(
    df: DataFrame, column: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Replace a string column with one-hot ``<column>_<level>`` indicators, dropping the first level.

    ``levels`` defaults to the column's sorted distinct values. If there are more than `MAX_LEVELS`,
    the column is not considered categorical and a ValueError is raised. Spark column names are
    case-insensitive, so a name that collides regardless of case is suffixed with its level's index.
    """
    if levels is None:
        distinct_rows = (
            df.select(column).dropna().distinct().orderBy(column).take(MAX_LEVELS + 1)
        )
        if len(distinct_rows) > MAX_LEVELS:
            raise ValueError(f"{column} has more than {MAX_LEVELS} different values")
        levels = [row[0] for row in distinct_rows]
    used_names = {name.lower() for name in df.columns}
    indicators = []
    for index, level in enumerate(levels[1:], 1):
        name = f"{column}_{level}"
        while name.lower() in used_names:
            name += f"_{index}"
        used_names.add(name.lower())
        indicators.append(indicator(column, level).alias(name))
    return df.select("*", *indicators).drop(column)


def clean_study_rows(export_df: DataFrame) -> DataFrame:
    """Deduplicate the export, encode gender and drop non-predictive columns."""
    encoded_df = deduplicate_rows(export_df).withColumn(
        "gender_male", indicator("gender", "Male")
    )
    return encoded_df.select("row_no", *STUDY_INPUTS, TARGET, "copy_count")


def is_complete() -> Column:
    """Return whether a row's target and measures are all finite."""
    return all_finite(TARGET, *STUDY_MEASURES)


def prepare_study_rows(export_df: DataFrame) -> DataFrame:
    """Return the complete rows from `clean_study_rows`: 13 features and the target, unscaled."""
    return clean_study_rows(export_df).filter(is_complete()).drop("copy_count")


def prepare_labelled_rows(export_df: DataFrame) -> DataFrame:
    """Return deduplicated rows with finite scorer inputs and a risk ``label``: 1 for high, 0 for low."""
    deduped_df = deduplicate_rows(export_df).withColumnRenamed("derived_hrv", "hrv")
    valid_df = deduped_df.filter(
        F.col("risk_category").isin(HIGH_RISK, LOW_RISK) & all_finite(*SCORER_INPUTS)
    )
    return valid_df.select(
        "row_no", *SCORER_INPUTS, indicator("risk_category", HIGH_RISK).alias("label")
    )
