"""Filter toxic text, deduplicate, decontaminate and tokenise raw documents for training.

Each stage takes the previous stage's output and the data directory holding its auxiliary tables.
All stages but the last are filters that preserve every column and drop rows with a null id. Null
and empty texts are duplicates of each other, so one of them is retained and encoded as an empty
token list. Repeated rows are deduplicated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm import bpe
from pulseward.llm.contamination import drop_contaminated
from pulseward.llm.exact_duplicates import drop_exact_duplicates
from pulseward.llm.near_duplicates import drop_near_duplicates
from pulseward.llm.queries import byte_vocabulary, read_corpus_table, toxicity_model
from pulseward.llm.staging import Staging, materialise
from pulseward.llm.toxicity import drop_toxic
from pulseward.operators.layout import repartition_file_scan


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below 0.5 under the toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs.filter(F.col("doc_id").isNotNull()), toxicity_model(spark, sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item in ``sf_dir``."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), threshold=0.8, width=5
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, BPE token ids and the SHA-256 of the decoded text."""
    return bpe.round_trip(docs, byte_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_items),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with Staging(spark) as staging:
        for _, stage in filters:
            filtered_docs = staging.table(
                stage(spark, repartition_file_scan(docs, "doc_id"), sf_dir)
            )
            staging.discard(docs)
            docs = filtered_docs
        return materialise(
            last_stage(spark, repartition_file_scan(docs, "doc_id"), sf_dir), last_name
        )
