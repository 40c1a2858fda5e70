"""Data profiling for any table: missing values, summary statistics, category frequencies and correlations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    StructField,
)

from pulseward.functions.numbers import finite_or_null, is_finite
from pulseward.operators.ordering import with_row_number, running_sum
from pulseward.operators.quantiles import quartiles
from pulseward.sources.tables import create_local_dataframe
from pulseward.sources.workspace import checkpoint_rows


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot to long format, with each column's name in ``variable_col`` and its ``value`` cast to a common type."""
    cast_df = df.select(
        *id_cols, *[F.col(column).cast(value_type) for column in value_cols]
    )
    return cast_df.unpivot(list(id_cols), list(value_cols), variable_col, "value")


def missing_flags(df: DataFrame) -> dict[str, Column]:
    """Map each column name to a condition that is true where the column is null or NaN."""
    return {
        name: (
            F.isnull(name) | F.isnan(name)
            if dtype in ("double", "float")
            else F.isnull(name)
        )
        for name, dtype in df.dtypes
    }


def missing_columns(df: DataFrame) -> Column:
    """Return the names of each row's null or NaN columns, in schema order."""
    return F.array_compact(
        F.array(
            *[
                F.when(is_missing, name)
                for name, is_missing in missing_flags(df).items()
            ]
        )
    )


def describe(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, counts and, if numeric, exact statistics over its finite values.

    The table is read once to compute per-column value counts. All statistics are derived from those counts.
    """
    counts_df = checkpoint_rows(_value_counts(df))
    value, frequency = F.col("value"), F.col("copies")
    is_missing = F.isnull("text") & (value.isNull() | F.isnan(value))
    finite_frequency = F.when(is_finite(value), frequency)

    # Both summaries are safe to broadcast: they have one row per input column.
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_missing, frequency)).alias("missing_count"),
        F.count_if(~is_missing).alias("distinct_count"),
        F.sum(finite_frequency).alias("finite_count"),
        (F.sum(value * finite_frequency) / F.sum(finite_frequency)).alias("mean"),
    )
    variance = F.try_divide(
        F.sum(frequency * (value - F.col("mean")) ** 2), F.sum(frequency) - 1
    )
    distribution_df = (
        running_sum(
            counts_df.filter(is_finite(value)), ["column_name"], ["value"], frequency
        )
        .join(F.broadcast(totals_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sqrt(variance).alias("stddev"),
            F.min(value).alias("min_value"),
            *quartiles(),
            F.max(value).alias("max_value"),
        )
    )

    column_metadata = [
        (field.name, field.dataType.simpleString(), _is_numeric(field))
        for field in df.schema
    ]
    return (
        create_local_dataframe(
            df.sparkSession,
            column_metadata,
            "column_name string, data_type string, is_numeric boolean",
        )
        .join(F.broadcast(totals_df), "column_name", "left")
        .join(F.broadcast(distribution_df), "column_name", "left")
        .fillna(0, ["row_count", "missing_count", "distinct_count"])
        .withColumn(
            "finite_count", F.when(F.col("is_numeric"), F.zeroifnull("finite_count"))
        )
        .drop("is_numeric")
    )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _value_counts(df: DataFrame) -> DataFrame:
    """Count each column's values into ``copies``, keyed by a double ``value``, plus ``text`` if a double is lossy."""

    def build_value_struct(field: StructField) -> Column:
        fits_in_double = isinstance(
            field.dataType, DoubleType | FloatType | IntegerType
        )
        value = F.col(field.name) if _is_numeric(field) else F.lit(None)
        text = F.lit(None) if fits_in_double else F.col(field.name)
        name = F.lit(field.name).alias("column_name")
        return F.struct(
            name, value.cast("double").alias("value"), text.cast("string").alias("text")
        )

    unpivoted_df = df.select(F.inline(F.array(*map(build_value_struct, df.schema))))
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("copies"))


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and frequency rank of each column's values. Nulls have a count but no share or rank."""
    unpivoted_df = unpivot(df, [], columns, "column_name", "string").withColumnRenamed(
        "value", "category"
    )
    counts_df = unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("row_count")
    )
    is_not_null = F.col("category").isNotNull()
    row_count = F.col("row_count")
    counts_df = checkpoint_rows(
        counts_df.withColumn("rarity", F.when(is_not_null, -row_count).otherwise(0))
    )
    # Safe to broadcast: one total per input column.
    totals_df = F.broadcast(
        counts_df.groupBy("column_name").agg(
            F.sum(F.when(is_not_null, row_count)).alias("known")
        )
    )
    ranked_df = with_row_number(
        counts_df, ["column_name"], ["rarity", "category"], "rank"
    )
    return ranked_df.join(totals_df, "column_name").select(
        "column_name",
        "category",
        "row_count",
        F.when(is_not_null, row_count / F.col("known")).alias("share"),
        F.when(is_not_null, F.col("rank")).cast("int").alias("frequency_rank"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each ordered pair of columns, over the rows where both are finite.

    The upper triangle is computed in one pass, with map-side aggregation to one row per column pair.
    """
    upper_triangle = [
        [i, j] for i in range(len(columns)) for j in range(i, len(columns))
    ]
    vectors_df = df.select(
        F.array(*[finite_or_null(name).cast("double") for name in columns]).alias(
            "vector"
        )
    )
    pairs_df = vectors_df.select(
        "vector",
        F.explode(F.from_json(F.lit(str(upper_triangle)), "array<array<int>>")).alias(
            "pair"
        ),
    )
    i, j = F.col("pair")[0], F.col("pair")[1]
    x, y = F.col("vector")[i], F.col("vector")[j]
    pair_values_df = pairs_df.select(
        i.alias("a"),
        j.alias("b"),
        F.when(y.isNotNull(), x).alias("x"),
        F.when(x.isNotNull(), y).alias("y"),
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    coefficient = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    )
    correlations_df = pair_values_df.groupBy("a", "b").agg(
        F.count("x").alias("pair_count"),
        F.when(has_variance, coefficient).alias("correlation"),
    )

    matrix_entries = [
        (*sorted(pair), columns[pair[0]], columns[pair[1]])
        for pair in product(range(len(columns)), repeat=2)
    ]
    matrix_df = create_local_dataframe(
        df.sparkSession,
        matrix_entries,
        "a int, b int, column_a string, column_b string",
    )
    return matrix_df.join(F.broadcast(correlations_df), ["a", "b"], "left").select(
        "column_a",
        "column_b",
        F.zeroifnull("pair_count").alias("pair_count"),
        "correlation",
    )
