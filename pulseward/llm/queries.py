"""Queries that run each operator with its production parameters on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm import bpe
from pulseward.llm.bpe_vocabulary import Vocabulary
from pulseward.llm.contamination import find_contamination
from pulseward.llm.exact_duplicates import find_exact_duplicate_groups
from pulseward.llm.near_duplicates import near_duplicate_groups
from pulseward.llm.perplexity import score_language
from pulseward.llm.pitman_yor import fit_language_model
from pulseward.llm.quality import fit_quality, score_quality
from pulseward.llm.secret_scan import BASE_RULES, find_secrets
from pulseward.llm.token_counts import TokenCounter, count_tokens
from pulseward.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pulseward.llm.url_rules import RULE_SCHEMA, apply_url_rules
from pulseward.operators.layout import repartition_file_scan
from pulseward.sources.tables import create_local_dataframe, table_path
from pulseward.sources.workspace import new_run_dir

CONTEXT_TOKENS = 4096

# Allow and block rules for sites and paths. These take precedence over the keywords below.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Hostname keywords that indicate gambling, adult content, drug spam or advertising.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "spam",
    "ads",
    "adserver",
    "tracker",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return Vocabulary.from_file(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_file_scan(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )


def _in_fold(fold: int) -> Column:
    """Return a predicate that selects one of five deterministic document folds."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == fold


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0))
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Held-out labels are excluded from training."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "score",
        predicted,
        "toxic_tokens",
        "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a model trained on four of the five folds."""
    docs = _read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~_in_fold(1)))
    return score_language(docs, model).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.roots[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule and the spans of all its secrets.

    ``spans`` lists ``kind:start:end`` sorted by start, then by rule. An assignment's span covers both
    its name and its value. ``base_sha256`` is the digest of that list, restricted to the base rules.
    """
    docs = _read_documents(spark, data_dir)
    text_key = F.xxhash64("text")
    join_key = F.struct("doc_id", "text_key").alias("row")
    span = F.struct(
        "start", "rule_no", F.concat_ws(":", "kind", "start", "end").alias("label")
    )
    spans_df = (
        find_secrets(docs, text_key=text_key)
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_list(span)).alias("found"))
    )

    def filter_spans(*rule_numbers: int) -> Column:
        return F.filter("found", lambda span: span["rule_no"].isin(*rule_numbers))

    count_cols = [
        F.coalesce(F.array_size(filter_spans(rule_no)), F.lit(0))
        .cast("long")
        .alias(f"n_{rule.kind}")
        for rule_no, rule in enumerate(BASE_RULES)
    ]
    doc_keys_df = docs.withColumn("text_key", text_key).select("doc_id", join_key)
    return doc_keys_df.join(spans_df, "row", "left").select(
        "doc_id",
        *count_cols,
        F.sha2(
            F.concat_ws(",", filter_spans(*range(len(BASE_RULES)))["label"]), 256
        ).alias("base_sha256"),
        F.concat_ws(",", "found.label").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. ``rule`` is the deciding site rule; ``pattern`` also covers keyword rules."""
    rules = [(pattern, action, 1) for pattern, action in SITE_RULES.items()]
    rules += [(f"*^{word}^*", "block", 0) for word in BLOCKED_HOST_WORDS]
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, rules, RULE_SCHEMA),
    )
    site_rule = F.when(F.col("priority") == 1, F.col("pattern"))
    return verdicts_df.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade: 0 for junk, 1 for well-formed but toxic, 2 for suitable for training.

    ``score`` is the probability that the document is not junk and determines ``selected``. Held-out
    ratings are excluded from training.
    """
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    ratings = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_in_fold(0))
        .select("doc_id", grade.alias("grade"))
    )
    model = fit_quality(read_corpus_table(spark, data_dir, "documents"), ratings)
    return score_quality(
        _read_documents(spark, data_dir), model, min_grade=1
    ).withColumn("held_out", _in_fold(0))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's connected component, linking pairs with at least 85% similarity."""
    return near_duplicate_groups(_read_documents(spark, data_dir), threshold=0.85)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Reuse ``cache_dir`` across runs to encode only new texts. By default, each run starts with an empty cache.
    """
    counter = TokenCounter.from_file(
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        counter,
        cache_dir or new_run_dir(spark, "token-cache"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after deduplicating by text, ignoring ASCII case."""
    groups_df = find_exact_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains at least 80% of the item."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), byte_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
