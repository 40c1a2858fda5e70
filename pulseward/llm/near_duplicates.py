"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Multi-index hashing puts any two signatures within the distance threshold in a shared *bucket*.
3. A document's *anchor* is the smallest of its bucket leaders (minimum ids) within that distance.
   Documents sharing an anchor are compared first, in linear time, which links most of any dense cluster.
4. A *circle* is a set of documents that need no further comparison with each other. Buckets with
   multiple circles are scanned for all remaining candidate pairs, so no edge is missed.

Document pairs are never materialised as rows. Similar documents are partitioned into size-bounded *cells*.
A task compares two cells on their full shingle sets and emits only edges that merge separate components.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm import arrays
from pulseward.llm.columns import select_texts_with_id
from pulseward.llm.components import connected_components, relabel
from pulseward.llm.minhash import SignatureLayout, compute_signatures, with_shingles
from pulseward.llm.staging import Staging, materialise

# Per-document overhead added to the shingle count, so that cells of very short texts stay bounded too.
_BASE_WEIGHT = 64
_COMPARISONS_PER_SLICE = 1 << 13


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    shingles_per_cell: int = 60_000,
    docs_per_tile: int = 1000,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``doc_id, n_shingles, component_id, kept`` for every document. Each connected component is
    labelled with its smallest id, and that document is kept. Every edge is verified on the full shingle
    sets, stored as 64-bit hashes. The false negative probability is under one in a million for a pair
    exactly at the threshold, and far lower for more similar pairs. ``shingles_per_cell`` and
    ``docs_per_tile`` only control the size of each unit of work.

    Null, empty and wordless texts have no shingles and never match. Duplicate rows count as one
    document, rows with a null id are dropped, and empty input returns an empty result.
    """
    docs = select_texts_with_id(docs)
    layout = SignatureLayout.for_similarity(threshold)
    min_jaccard = Fraction(str(threshold)).limit_denominator(10**6)
    with Staging(docs.sparkSession) as staging:
        signatures = staging.table(compute_signatures(docs, layout, width))
        by_digest = signatures.where(F.col("n_shingles") > 0).groupBy("set_digest")
        canonical_ids = staging.table(
            by_digest.agg(
                F.min("doc_id").alias("first"), F.count("*").alias("n")
            ).where("n > 1")
        )
        documents = signatures.join(canonical_ids, "set_digest", "left").withColumn(
            "first", F.coalesce("first", "doc_id")
        )
        unique_docs = documents.where(
            (F.col("doc_id") == F.col("first")) & (F.col("n_shingles") > 0)
        )

        members = staging.table(_shared_buckets(layout.postings(unique_docs), staging))
        anchors = staging.table(_assign_anchors(members, signatures, layout))
        candidates = docs.join(
            anchors.select("doc_id"), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        shingle_sets = staging.table(
            with_shingles(candidates.join(anchors, "doc_id"), width)
        )

        singletons = shingle_sets.withColumns(
            {"component": F.col("doc_id"), "circle": F.col("doc_id")}
        )
        cells = _assign_cells(singletons, F.col("anchor"), shingles_per_cell, staging)
        anchor_components = connected_components(
            _verify_cell_pairs(_cell_tree(cells), cells, layout, min_jaccard), staging
        )

        cells = _reassign_cells(cells, anchor_components, shingles_per_cell, staging)
        cell_pairs = staging.table(
            _candidate_cell_pairs(
                _build_tiles(members, cells, docs_per_tile, staging), layout
            )
        )
        merged_components = connected_components(
            _verify_cell_pairs(cell_pairs, cells, layout, min_jaccard), staging
        )

        groups = documents.select(
            "doc_id", "n_shingles", F.col("first").alias("component_id")
        ).distinct()
        groups = relabel(
            relabel(groups, "component_id", anchor_components),
            "component_id",
            merged_components,
        )
        is_kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
        return materialise(
            groups.select("doc_id", "n_shingles", "component_id", is_kept),
            "near-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep only the rows of each near-duplicate group's representative document, with all their columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, threshold, width)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    return docs.where(F.col("doc_id").isNotNull()).join(
        materialise(duplicate_ids, "near-copies"), "doc_id", "left_anti"
    )


def _shared_buckets(postings: DataFrame, staging: Staging) -> DataFrame:
    """Return ``bucket, doc_id, leader`` for multi-document buckets, where ``leader`` is the smallest id."""
    id_ranges = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return postings.join(
        staging.table(id_ranges.where("leader < last").drop("last")), "bucket"
    )


def _assign_anchors(
    members: DataFrame, signatures: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return each member's ``signature``, ``anchor`` and ``home`` (its smallest bucket leader at any distance)."""
    leaders = signatures.select(
        F.col("doc_id").alias("leader"), F.col("signature").alias("leader_signature")
    )
    leader_in_range = F.when(
        layout.columns_in_range("signature", "leader_signature"), F.col("leader")
    )
    return (
        members.select("doc_id", "leader")
        .distinct()
        .join(leaders, "leader")
        .join(signatures.select("doc_id", "signature"), "doc_id")
        .groupBy("doc_id", "signature")
        .agg(
            F.least(F.min(leader_in_range), "doc_id").alias("anchor"),
            F.min("leader").alias("home"),
        )
    )


def _assign_cells(
    shingle_sets: DataFrame, group_key: Column, shingles_per_cell: int, staging: Staging
) -> DataFrame:
    """Hash-partition each document group (``family``) into as many cells as its shingle count requires."""
    shingle_sets = shingle_sets.withColumn("family", group_key)
    num_parts = F.ceil(
        F.sum(F.size("shingles") + _BASE_WEIGHT) / shingles_per_cell
    ).alias("parts")
    large_groups = staging.table(
        shingle_sets.groupBy("family").agg(num_parts).where("parts > 1")
    )
    return (
        shingle_sets.join(large_groups, "family", "left")
        .fillna(1, "parts")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .withColumn("cell", F.xxhash64("family", "part"))
    )


def _cell_tree(cells: DataFrame) -> DataFrame:
    """Pair each cell with itself and with its parent in a binary tree over the cells of its ``family``."""
    self_and_parent = F.array("cell", F.xxhash64("family", F.shiftright("part", 1)))
    return cells.select(
        F.col("cell").alias("left"), F.explode(self_and_parent).alias("right")
    ).distinct()


def _reassign_cells(
    cells: DataFrame, components: DataFrame, shingles_per_cell: int, staging: Staging
) -> DataFrame:
    """Compute circles and reassign cells. Large circles get dedicated cells; small ones are grouped by ``home``.

    A ``family`` that fits in one cell has been compared exhaustively and forms a single circle.
    Otherwise, each of its connected components is a circle.
    """
    circle = F.when(
        F.col("parts") == 1, F.xxhash64("anchor", F.lit("anchor"))
    ).otherwise(F.xxhash64("component"))
    shingle_sets = (
        relabel(cells, "component", components)
        .withColumn("circle", circle)
        .drop("family", "parts", "part", "cell")
    )
    weights = shingle_sets.groupBy("circle").agg(
        F.sum(F.size("shingles") + _BASE_WEIGHT).alias("weight")
    )
    large_circles = staging.table(
        weights.where(F.col("weight") > shingles_per_cell // 4)
    )
    group_key = F.when(F.col("weight").isNull(), F.col("home")).otherwise(
        F.col("circle")
    )
    return staging.table(
        _assign_cells(
            shingle_sets.join(large_circles, "circle", "left"),
            group_key,
            shingles_per_cell,
            staging,
        )
    )


def _build_tiles(
    members: DataFrame, cells: DataFrame, docs_per_tile: int, staging: Staging
) -> DataFrame:
    """Build bounded ``left`` and ``right`` document lists that cover every cross-circle pair in each bucket.

    Each bucket is split into slices, and a tile is a pair of slices. Slices of the largest circle come last and
    are never paired with each other, so a large cluster's cost scales only with the documents outside it.
    """
    single_circle = F.when(F.min("circle") == F.max("circle"), F.min("circle")).alias(
        "circle"
    )
    member_cells = members.join(cells.select("doc_id", "cell", "circle"), "doc_id")
    bucket_cells = staging.table(
        member_cells.groupBy("bucket", "cell").agg(
            F.collect_list("doc_id").alias("docs"), single_circle
        )
    )
    mixed_buckets = staging.table(_mixed_buckets(bucket_cells, docs_per_tile))

    entries = F.collect_list(
        F.struct("doc_id", F.struct("cell", "circle", "signature"))
    )
    signatures = cells.groupBy("cell").agg(
        F.map_from_entries(entries).alias("signatures")
    )
    minor_slices = F.col("minor_slices")
    total_slices = F.col("slices")
    slice_hash = F.xxhash64("bucket", "cell")
    is_main = F.col("circle") == F.col("main_circle")
    replicated = (
        bucket_cells.join(mixed_buckets, "bucket")
        .join(signatures, "cell")
        .withColumn(
            "docs", F.transform("docs", lambda doc_id: F.col("signatures")[doc_id])
        )
        .withColumn(
            "own",
            F.when(
                is_main, minor_slices + F.pmod(slice_hash, total_slices - minor_slices)
            ).otherwise(F.pmod(slice_hash, minor_slices)),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_main, minor_slices).otherwise(total_slices) - 1
                )
            ),
        )
    )

    def collect_docs(condition: Column) -> Column:
        return F.flatten(F.collect_list(F.when(condition, F.col("docs"))))

    own_slice = F.col("own")
    other_slice = F.col("other")
    return (
        replicated.groupBy(
            "bucket",
            F.least(own_slice, other_slice).alias("first"),
            F.greatest(own_slice, other_slice).alias("second"),
        )
        .agg(
            collect_docs(own_slice <= other_slice).alias("left"),
            collect_docs(own_slice >= other_slice).alias("right"),
        )
        .select("left", "right", (F.col("first") == F.col("second")).alias("mirrored"))
    )


def _mixed_buckets(bucket_cells: DataFrame, docs_per_tile: int) -> DataFrame:
    """Return each multi-circle bucket with its largest circle, the slice count for the rest, and total slices."""
    circle_sizes = bucket_cells.groupBy("bucket", "circle").agg(
        F.sum(F.size("docs")).alias("size")
    )
    main_circle = F.max(
        F.when(F.col("circle").isNotNull(), F.struct("size", "circle"))
    ).alias("main")
    main_size = F.coalesce("main.size", F.lit(0))
    minor_slices = F.ceil((F.col("size") - main_size) / docs_per_tile)
    return (
        circle_sizes.groupBy("bucket")
        .agg(main_circle, F.sum("size").alias("size"))
        .where(minor_slices > 0)
        .select(
            "bucket",
            F.col("main.circle").alias("main_circle"),
            minor_slices.alias("minor_slices"),
            (minor_slices + F.ceil(main_size / docs_per_tile)).alias("slices"),
        )
    )


def _candidate_cell_pairs(tiles: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return cell pairs ``left, right`` with documents from different circles within the Hamming threshold."""

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = _FlattenedDocLists(batch["left"], layout)
            right = _FlattenedDocLists(batch["right"], layout)
            tile_ids = arrays.segment_ids(np.diff(left.bounds))
            is_diagonal = batch["mirrored"].to_numpy(zero_copy_only=False)[tile_ids]
            pair_counts = np.diff(right.bounds)[tile_ids]
            for chunk in arrays.slice_by_budget(pair_counts, _COMPARISONS_PER_SLICE):
                left_idx = chunk.start + arrays.segment_ids(pair_counts[chunk])
                right_idx = right.bounds[tile_ids[left_idx]] + arrays.places(
                    pair_counts[chunk]
                )
                should_compare = np.where(
                    is_diagonal[left_idx],
                    left.circle[left_idx] < right.circle[right_idx],
                    left.circle[left_idx] != right.circle[right_idx],
                )
                left_idx = left_idx[should_compare]
                right_idx = right_idx[should_compare]
                in_range = layout.in_range(
                    left.signature[left_idx], right.signature[right_idx]
                )
                left_cells, right_cells = np.sort(
                    [left.cell[left_idx[in_range]], right.cell[right_idx[in_range]]],
                    axis=0,
                )
                cell_pairs = pa.table({"left": left_cells, "right": right_cells})
                yield from cell_pairs.group_by(
                    ["left", "right"], use_threads=False
                ).aggregate([]).to_batches()

    return tiles.mapInArrow(scan_tiles, "left long, right long").distinct()


def _verify_cell_pairs(
    cell_pairs: DataFrame,
    cells: DataFrame,
    layout: SignatureLayout,
    min_jaccard: Fraction,
) -> DataFrame:
    """Compare the documents in each cell pair, including self-pairs, and return edges ``a, b`` between components."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = _FlattenedDocLists(batch["members"], layout)
            fields = batch["members"].flatten()
            shingles, sizes = arrays.flatten_list_array(fields.field("shingles"))
            old_labels = fields.field("component").to_numpy()
            offsets = arrays.offsets(sizes)
            new_labels = old_labels.copy()
            for start, stop in pairwise(members.bounds):
                doc_slice = slice(start, stop)
                _link(
                    members,
                    doc_slice,
                    shingles[offsets[start] : offsets[stop]],
                    sizes[doc_slice],
                    new_labels[doc_slice],
                    layout,
                    min_jaccard,
                )
            yield pa.record_batch(
                {
                    "a": old_labels[old_labels != new_labels],
                    "b": new_labels[old_labels != new_labels],
                }
            )

    member = F.struct("cell", "circle", "signature", "component", "shingles")
    pair_docs = cell_pairs.withColumn(
        "cell", F.explode(F.array_distinct(F.array("left", "right")))
    ).join(cells, "cell")
    members_by_pair = pair_docs.groupBy("left", "right").agg(
        F.collect_list(member).alias("members")
    )
    return (
        members_by_pair.where(F.size("members") > 1)
        .select("members")
        .mapInArrow(find_edges, "a long, b long")
    )


class _FlattenedDocLists:
    """A column of document lists, flattened into NumPy arrays with list offsets in ``bounds``."""

    def __init__(self, doc_lists: pa.ListArray, layout: SignatureLayout):
        fields = doc_lists.flatten()
        self.bounds = arrays.offsets(doc_lists.value_lengths().to_numpy())
        self.cell = fields.field("cell").to_numpy()
        self.circle = fields.field("circle").to_numpy()
        self.signature = (
            fields.field("signature").flatten().to_numpy().reshape(-1, layout.chunks)
        )


def _link(
    members: _FlattenedDocLists,
    doc_slice: slice,
    shingles: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    layout: SignatureLayout,
    min_jaccard: Fraction,
) -> None:
    """Merge the component labels of similar documents in one cell pair in place, skipping connected pairs."""
    cell = members.cell[doc_slice]
    circle = members.circle[doc_slice]
    signature = members.signature[doc_slice]
    is_single_cell = (cell == cell[0]).all()
    codes, unique_shingles = pd.factorize(shingles)
    offsets = arrays.offsets(sizes)
    last_seen_in = np.full(len(unique_shingles), -1, np.int32)
    for i in range(1, len(sizes)):
        should_compare = (
            (labels != labels[i])
            & (circle != circle[i])
            & (is_single_cell | (cell != cell[i]))
        )
        candidates = np.flatnonzero(should_compare[:i])
        candidates = (
            candidates[layout.in_range(signature[i], signature[candidates])]
            if len(candidates)
            else candidates
        )
        if len(candidates):
            last_seen_in[codes[offsets[i] : offsets[i + 1]]] = i
            overlap = np.add.reduceat(
                last_seen_in[codes[: offsets[i]]] == i, offsets[:i], dtype=np.int64
            )[candidates]
            matches = candidates[
                overlap * min_jaccard.denominator
                >= (sizes[i] + sizes[candidates] - overlap) * min_jaccard.numerator
            ]
            labels_to_merge = np.append(labels[matches], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
