"""Exact deduplication that handles data skew and hash collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.columns import ascii_lower, select_texts_with_id, sha256
from pulseward.llm.staging import Staging, materialise


def find_exact_duplicate_groups(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Group documents with identical normalised text and mark the largest id in each group as kept.

    Returns ``doc_id, keep_id, group_size, kept, digest`` for every document.

    Documents with a unique digest skip content comparison. The rest are aggregated in three stages,
    each keyed by the full content: within each task, within each salt bucket of a digest, and across
    salt buckets. A digest gets one salt per ``rows_per_salt`` documents, so large groups are spread
    across tasks and only one row per salt and content reaches the final stage.

    Null and empty texts form one group. Duplicate rows count as one document, rows with a null id
    are dropped, and empty input gives an empty result.
    """
    docs = select_texts_with_id(docs)
    content = normalise(F.col("text"))
    with Staging(docs.sparkSession) as staging:
        digests = staging.table(
            docs.select("doc_id", digest(content).alias("digest")).distinct()
        )
        duplicate_digests = staging.table(
            digests.groupBy("digest").count().filter(F.col("count") > 1)
        )
        salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("count") / rows_per_salt))
        salts = staging.table(
            digests.join(duplicate_digests, "digest").select(
                "doc_id", salt.alias("salt")
            )
        )

        candidates = docs.join(salts, "doc_id").select(
            "doc_id", "salt", content.alias("content")
        )
        salted_aggregates = staging.table(
            _aggregate_by_salt(
                candidates.withColumn("digest", digest(F.col("content")))
            )
        )
        members = salted_aggregates.join(
            _merge_salted_aggregates(salted_aggregates), "salt_winner"
        ).select(F.explode("members").alias("doc_id"), "keep_id", "group_size")

        keep_id = F.coalesce("keep_id", "doc_id")
        groups = digests.join(members, "doc_id", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "digest",
        )
        return materialise(groups, "exact-groups")


def _aggregate_by_salt(candidates: DataFrame) -> DataFrame:
    """Aggregate to one row per salt and content. Map-side partial aggregation provides the per-task stage."""
    return candidates.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("salt_winner"), F.collect_set("doc_id").alias("members")
    )


def _merge_salted_aggregates(salted_aggregates: DataFrame) -> DataFrame:
    """Merge salt buckets and return the overall ``keep_id`` and ``group_size`` for each ``salt_winner``."""
    groups = salted_aggregates.groupBy("digest", "content").agg(
        F.max("salt_winner").alias("keep_id"),
        F.sum(F.size("members")).alias("group_size"),
        F.collect_list("salt_winner").alias("salt_winners"),
    )
    return groups.select(
        F.explode("salt_winners").alias("salt_winner"), "keep_id", "group_size"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = ascii_lower
) -> DataFrame:
    """Keep one row per group found by ``find_exact_duplicate_groups``, preserving all columns."""
    keep_ids = (
        find_exact_duplicate_groups(docs, normalise).filter("kept").select("doc_id")
    )
    return docs.dropDuplicates(["doc_id"]).join(keep_ids, "doc_id", "left_semi")
