"""Connected components of an edge list, computed with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.staging import Staging


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Return ``node, component`` for edges ``a, b``, labelling each component with its smallest node.

    That node is omitted from the output. Each round links nodes to their smallest neighbour, flattens
    the trees by pointer jumping, and keeps only the edges between different trees. The number of rounds
    and jumps is logarithmic in the component size, and no task ever holds a whole component.
    """
    labels = None
    edges = staging.table(_orient_edges(edges))
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")),
            staging,
        )
        edges = staging.table(
            _orient_edges(relabel(relabel(edges, "a", roots), "b", roots)).distinct()
        )
        labels = (
            roots
            if labels is None
            else staging.table(relabel(labels, "component", roots).unionByName(roots))
        )
    return edges.toDF("node", "component") if labels is None else labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("replacement")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("replacement", column))
        .drop("replacement")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )


def _compress_paths(parents: DataFrame, staging: Staging) -> DataFrame:
    parents = staging.table(parents)
    while not parents.join(
        parents.select(F.col("node").alias("component")), "component", "left_semi"
    ).isEmpty():
        parents = staging.table(relabel(parents, "component", parents))
    return parents
