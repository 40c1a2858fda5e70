"""Distributed training of a hierarchical Pitman-Yor n-gram model (Teh, 2006) on a full corpus.

In the Chinese restaurant process, each context is a restaurant and each word that follows it is a
dish. Every table contributes one customer to the shared parent restaurant, whose context omits the
oldest word. The root has an empty context and a uniform base distribution over the vocabulary plus
one unknown token.

The sampler stores one DataFrame per *level* (n-gram length). The top level is by far the largest
and is stored in packed form. In lower levels, each row represents an n-gram both as a dish, with
``customers`` and ``tables``, and as a context, with its total customers (``seated``) and total
tables (``opened``). A Gibbs sweep resamples the levels from the top down to the root. As is usual
in distributed Gibbs samplers, each level uses the parent probabilities from the previous sweep.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pulseward.llm.columns import select_texts
from pulseward.llm.ngrams import ngram_key_column, word_columns
from pulseward.llm.seating import TableCountSampler
from pulseward.llm.staging import (
    BUCKET_ORDERING_CONF,
    Staging,
    limit_arrow_batch_size,
    materialise,
)
from pulseward.llm.top_level import TopLevel
from pulseward.sources.workspace import session_settings

_TOTAL_COLUMNS = ("count", "customers", "seated", "opened")


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model hyperparameters, the number of burn-in sweeps and the number of samples to average."""

    order: int = 2
    discount: float = 0.8
    strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.order < 2 or self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "the order must be at least 2, and at least one sample be kept"
            )


@dataclass(frozen=True)
class LanguageModel:
    """The retained Gibbs samples. An n-gram's ``weight`` is ``customers - discount * tables``.

    ``top`` holds packed ``key, weight`` pairs for the highest-order n-grams. Their weights are
    averaged across samples, since probabilities are linear in the weight. ``lower`` holds
    ``key, count`` and, for each sample i, ``weight_i, seated_i, opened_i`` for all lower-order
    n-grams. ``roots`` holds each sample's root totals along with the corpus size.
    """

    settings: LanguageModelSettings
    top: DataFrame
    lower: DataFrame
    roots: tuple[Row, ...]


def predictive_probability(
    weight, total_customers, total_tables, parent_prob, settings: LanguageModelSettings
):
    """Return the probability of a word given its context. Accepts scalars, arrays or columns."""
    return (
        weight + (settings.strength + settings.discount * total_tables) * parent_prob
    ) / (settings.strength + total_customers)


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit the model on all n-grams, without pruning or collecting unbounded data to the driver.

    A null or empty text contributes its end token, and duplicate rows are counted each time. A model
    fitted on empty input assigns probability 1 to every text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with Staging(docs.sparkSession) as staging, session_settings(
        docs.sparkSession, BUCKET_ORDERING_CONF
    ):
        sampler = _Sampler(select_texts(docs), settings, staging)
        for iteration in range(settings.burn_in + settings.samples):
            sampler.sweep(iteration)
        return sampler.model()


class _Sampler:
    """Gibbs sampler for all levels. Singleton n-grams just below the top never change, so they are not resampled."""

    def __init__(
        self, docs: DataFrame, settings: LanguageModelSettings, staging: Staging
    ):
        self.settings, self.staging = settings, staging
        self.seating = TableCountSampler(settings.discount, settings.strength)
        self.top = TopLevel(docs, settings.order, self.seating, staging)
        self.highest = settings.order - 1
        self.sampled = {
            "weight": F.col("customers") - settings.discount * F.col("tables"),
            "seated": F.col("seated"),
            "opened": F.col("opened"),
        }
        self.kept_roots: list[Row] = []

        self.levels: dict[int, DataFrame] = {}
        initial_table_count = F.round(F.pow("customers", settings.discount)).cast(
            "long"
        )
        ngrams_df = self.top.first_level_below()
        for level in range(self.highest, 0, -1):
            self.levels[level] = staging.table(
                ngrams_df.withColumn("tables", initial_table_count)
            )
            ngrams_df = _add_up(
                _lower_level_contributions(self.levels[level], level), level - 1
            )
        self.root = _aggregate_root_totals(self.levels[1])
        is_singleton = (F.col("count") <= 1) & (F.col("seated") <= 1)
        self.settled = self.levels[self.highest].filter(is_singleton)
        self.levels[self.highest] = self.levels[self.highest].filter(~is_singleton)

    def sweep(self, iteration: int) -> None:
        """Run one Gibbs sweep over all levels, retaining the sample if burn-in is complete."""
        keep_sample = iteration >= self.settings.burn_in
        seed = self.settings.seed * 1_000_003 + iteration
        parents_df = self._with_probability(self.highest)
        parents_df = parents_df.select(
            ngram_key_column(self.highest).alias("key"), "opened", "probability"
        )
        contributions_df = self.top.reseat(parents_df, seed, keep_sample)
        levels = {}
        for level in range(self.highest, 0, -1):
            contributions_df = contributions_df.unionByName(
                self._carried(level), allowMissingColumns=True
            )
            ngrams_df = self._reseat(_add_up(contributions_df, level), level, seed)
            if keep_sample:
                ngrams_df = ngrams_df.withColumns(
                    {
                        f"{name}_{len(self.kept_roots)}": v
                        for name, v in self.sampled.items()
                    }
                )
            levels[level] = ngrams_df = self.staging.table(ngrams_df)
            if level == self.highest:
                ngrams_df = ngrams_df.unionByName(
                    self.settled, allowMissingColumns=True
                )
            contributions_df = _lower_level_contributions(ngrams_df, level)

        self.staging.discard(*self.levels.values())
        self.levels, self.root = levels, _aggregate_root_totals(ngrams_df)
        if keep_sample:
            self.kept_roots.append(self.root)

    def model(self) -> LanguageModel:
        """Build the model from the retained samples, materialised so that it survives staging cleanup."""
        sample_cols = {
            f"{name}_{i}": value
            for i in range(self.settings.samples)
            for name, value in self.sampled.items()
        }
        level_dfs = [
            *self.levels.items(),
            (self.highest, self.settled.withColumns(sample_cols)),
        ]
        lower_dfs = [
            df.select(ngram_key_column(level).alias("key"), "count", *sample_cols)
            for level, df in level_dfs
        ]
        top_df = materialise(self.top.weights(), "ngrams")
        return LanguageModel(
            self.settings,
            top_df,
            materialise(reduce(DataFrame.union, lower_dfs), "ngrams"),
            (*self.kept_roots,),
        )

    def _carried(self, level: int) -> DataFrame:
        """Return the state a level carries between sweeps: prior samples and counts unaffected by resampling."""
        df = self.levels[level].drop("tables")
        if level < self.highest:
            return df.drop(*_TOTAL_COLUMNS)
        return df.withColumns(
            {"customers": F.col("lone_children"), "opened": F.col("lone_dishes")}
        )

    def _with_probability(self, level: int) -> DataFrame:
        inputs = (
            self.sampled["weight"],
            F.col("all_seated"),
            F.col("all_opened"),
            F.col("parent"),
        )
        ngrams_df = self._with_restaurant(self.levels[level], level)
        return ngrams_df.withColumn(
            "probability", predictive_probability(*inputs, self.settings)
        )

    def _with_restaurant(self, ngrams_df: DataFrame, level: int) -> DataFrame:
        """Add each n-gram's context totals and its probability under the parent context."""
        if level == 1:
            totals = {"all_seated": self.root.seated, "all_opened": self.root.opened}
            totals["parent"] = 1 / (self.root.vocabulary + 1)
            return ngrams_df.withColumns(
                {name: F.lit(value) for name, value in totals.items()}
            )
        word_cols = word_columns(level)
        parent_cols = word_columns(level - 1)
        contexts_df = self.levels[level - 1].select(*parent_cols, "seated", "opened")
        contexts_df = contexts_df.toDF(*word_cols[1:], "all_seated", "all_opened")
        parents_df = self._with_probability(level - 1).select(
            *parent_cols, F.col("probability").alias("parent")
        )
        return ngrams_df.join(contexts_df, word_cols[1:], "left").join(
            parents_df, parent_cols, "left"
        )

    def _reseat(self, ngrams_df: DataFrame, level: int, seed: int) -> DataFrame:
        sampler = self.seating
        word_cols = word_columns(level)

        @F.arrow_udf("long")
        def sample_counts(*columns: pa.Array) -> pa.Array:
            return pa.array(
                sampler.reseat(*(column.fill_null(1).to_numpy() for column in columns))
            )

        salt = (F.lit(seed), F.lit(level))
        table_count = sample_counts(
            "customers",
            "all_opened",
            "parent",
            F.xxhash64(*salt, *word_cols),
            F.xxhash64(*salt, *word_cols[1:]),
        )
        # The start-of-text row is only a context, never a predicted word, so it has no customers.
        resampled_df = self._with_restaurant(ngrams_df, level).withColumn(
            "tables", F.least(table_count, "customers")
        )
        return resampled_df.drop("all_seated", "all_opened", "parent")


def _lower_level_contributions(ngrams_df: DataFrame, level: int) -> DataFrame:
    """Emit two lower-level rows per n-gram: its contributions to its parent n-gram and to its context totals."""
    word_cols = word_columns(level)
    zeros = [F.lit(0)] * 2
    parent_counts_df = ngrams_df.select(*word_cols[:-1], "count", "tables", *zeros)
    context_counts_df = ngrams_df.select(*word_cols[1:], *zeros, "customers", "tables")
    return parent_counts_df.toDF(*word_cols[:-1], *_TOTAL_COLUMNS).union(
        context_counts_df
    )


def _add_up(df: DataFrame, level: int) -> DataFrame:
    word_cols = word_columns(level)
    return df.groupBy(*word_cols).agg(
        *(F.sum(name).alias(name) for name in df.drop(*word_cols).columns)
    )


def _aggregate_root_totals(unigrams_df: DataFrame) -> Row:
    source_cols = {"seated": "customers", "opened": "tables", "tokens": "count"}
    totals = [
        F.coalesce(F.sum(column), F.lit(0)).alias(name)
        for name, column in source_cols.items()
    ]
    return unigrams_df.agg(
        *totals, F.count_if(F.col("count") > 0).alias("vocabulary")
    ).first()
