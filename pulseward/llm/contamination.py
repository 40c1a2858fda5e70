"""Detect short benchmark items inside long documents using MinHash containment search.

Unlike containment, Jaccard similarity approaches zero when a document is much longer than an item. An
item's smallest shingle hashes are a uniform sample of its shingles, so the fraction found in a document
estimates containment regardless of document length.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pulseward.llm.columns import select_texts_with_id, tokenize_words
from pulseward.llm.staging import Staging, materialise
from pulseward.operators.layout import broadcast_if_small

# Sketch hashes a document must match to become a candidate. A single match could be a common phrase.
_MIN_SKETCH_HITS = 2
_MISS_PROBABILITY = 1e-12


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Find pairs where a document contains at least ``threshold`` of an item's distinct word shingles.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id, item_id, shared_shingles, item_shingles,
    containment``.

    Items are partitioned by size, in powers of two. Each partition has its own bottom-k MinHash sketch
    length, chosen so that false negatives are impossible or, for large items, have a probability below
    1e-12. A partition's cutoff is the largest hash in its sketches. A document's sketch keeps its hashes
    up to the largest cutoff among the partitions it is long enough to match. Candidates are then
    verified by comparing the shingle text.

    An item shorter than ``width`` words is matched as a single phrase. Items and documents with no
    words or a null id never match. Duplicate rows count once, and empty input gives no pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = select_texts_with_id(docs)
    with Staging(docs.sparkSession) as staging:
        items = staging.table(_sketch_items(items, Fraction(str(threshold)), width))
        partitions = _describe_partitions(items)
        candidates = staging.table(_find_candidates(docs, items, partitions))
        candidate_docs = docs.join(candidates.select("doc_id"), "doc_id", "left_semi")
        return materialise(
            _verify_candidates(candidates, candidate_docs, items, partitions),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id, preserving all columns."""
    contaminated_ids = find_contamination(docs, items, threshold, width).select(
        "doc_id"
    )
    return docs.filter(F.col("doc_id").isNotNull()).join(
        contaminated_ids, "doc_id", "left_anti"
    )


def _shingle(start: Column, width: int) -> list[Column]:
    """Return ``width`` words from ``start``. Out-of-range words are null, which hashing and concatenation skip."""
    return [F.get("words", start + offset) for offset in range(width)]


def _join_words(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def _min_sketch_length(threshold: Fraction) -> int:
    """Return the smallest sketch length with a negligible false negative rate for items of any size."""

    def miss_probability(size: int) -> Fraction:
        return sum(
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(_MIN_SKETCH_HITS)
        )

    return next(
        size
        for size in count(_MIN_SKETCH_HITS)
        if miss_probability(size) <= _MISS_PROBABILITY
    )


def _sketch_items(items: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    def distinct_shingles(combine_words: Callable[..., Column]) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
        return F.array_distinct(
            F.transform(starts, lambda start: combine_words(*_shingle(start, width)))
        )

    def min_overlap(size: Column) -> Column:
        return F.ceil(
            size.cast("decimal(19,0)") * threshold.numerator / threshold.denominator
        ).cast("int")

    tokenized = items.select(
        "item_id", tokenize_words(F.col("text")).alias("words")
    ).distinct()
    shingled = tokenized.filter(
        F.col("item_id").isNotNull() & (F.size("words") > 0)
    ).select(
        "item_id",
        F.xxhash64("item_id", "words").alias("item"),
        F.least(F.size("words"), F.lit(width)).alias("width"),
        distinct_shingles(_join_words).alias("shingles"),
        F.sort_array(distinct_shingles(F.xxhash64)).alias("hashes"),
    )
    size = F.size("shingles")
    size_class = F.pow(2, F.ceil(F.log2(size))).cast("int")
    sketch_length = F.least(
        size_class - min_overlap(size_class) + _MIN_SKETCH_HITS,
        F.lit(_min_sketch_length(threshold)),
    )
    return shingled.withColumns(
        {
            "size_class": size_class,
            "needed": min_overlap(size),
            "sketch": F.slice("hashes", 1, sketch_length),
        }
    ).drop("hashes")


def _describe_partitions(items: DataFrame) -> list[Row]:
    """Collect statistics per power-of-two size class and width. Items shorter than a shingle have their own width."""
    return (
        items.groupBy("width", "size_class")
        .agg(
            F.min(F.col("needed") + F.col("width") - 1).alias("min_words"),
            F.max(F.array_max("sketch")).alias("cutoff"),
            F.sum(F.size("sketch")).alias("sketch_rows"),
            F.sum(F.size("shingles")).alias("shingle_rows"),
        )
        .collect()
    )


def _explode_shingles(
    tokenized: DataFrame,
    partitions: Sequence[Row],
    combine_words: Callable[..., Column],
) -> DataFrame:
    """Explode each document into one ``shingle`` row per word position and distinct item shingle width."""
    widths = sorted({partition.width for partition in partitions}) or [1]
    # An inner explode would make Spark tokenize every text again in a filter pushed down to the scan.
    starts = tokenized.select("*", F.posexplode_outer("words").alias("start", "word"))
    shingles = [combine_words(*_shingle(F.col("start"), width)) for width in widths]
    return starts.withColumn(
        "shingle", shingles[0] if len(widths) == 1 else F.explode(F.array(*shingles))
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    cutoff = F.lit(None).cast("long")
    for partition in partitions:
        cutoff = F.greatest(
            cutoff, F.when(F.size("words") >= partition.min_words, partition.cutoff)
        )
    tokenized = docs.select("doc_id", tokenize_words(F.col("text")).alias("words"))
    doc_sketches = _explode_shingles(tokenized, partitions, F.xxhash64).filter(
        F.col("shingle") <= cutoff
    )
    item_sketches = items.select("item", "needed", F.explode("sketch").alias("shingle"))
    row_count = sum(partition.sketch_rows for partition in partitions)
    return (
        doc_sketches.join(broadcast_if_small(item_sketches, row_count), "shingle")
        .groupBy("doc_id", "item", "needed")
        .agg(F.size(F.collect_set("shingle")).alias("hits"))
        .filter(F.col("hits") >= F.least("needed", F.lit(_MIN_SKETCH_HITS)))
        .select("doc_id", "item")
    )


def _verify_candidates(
    candidates: DataFrame,
    candidate_docs: DataFrame,
    items: DataFrame,
    partitions: Sequence[Row],
) -> DataFrame:
    """Filter candidate pairs by exact shingle overlap, shingling each document once for all of its candidate items."""
    row_count = sum(partition.shingle_rows for partition in partitions)
    item_shingles = broadcast_if_small(
        items.select(F.explode("shingles").alias("shingle")), row_count
    )
    tokenized = candidate_docs.select(
        "doc_id", tokenize_words(F.col("text")).alias("words")
    )
    doc_shingles = _explode_shingles(tokenized, partitions, _join_words).join(
        item_shingles, "shingle", "left_semi"
    )
    candidate_shingles = candidates.join(
        broadcast_if_small(items, row_count), "item"
    ).select(
        "doc_id",
        "item",
        "item_id",
        "needed",
        F.size("shingles").cast("long").alias("item_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return (
        candidate_shingles.join(doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item", "item_id", "needed", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(F.col("shared_shingles") >= F.col("needed"))
        .select(
            "doc_id",
            "item_id",
            "shared_shingles",
            "item_shingles",
            containment.alias("containment"),
        )
    )
