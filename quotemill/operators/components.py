"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node gets a random priority and points to its neighbour with the lowest value. It is then
relabelled as that neighbour or the node that neighbour points to, whichever has the lower value, and nodes with the
same label merge. A star collapses in one iteration and a path roughly halves, so the iteration count is logarithmic
and the total work is a small multiple of the first iteration's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.runtime import materialize, materialize_as_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with a representative node of its ``component``.

    ``input_edges`` has columns ``a`` and ``b``; edge direction and duplicates are ignored.
    """
    edges = _build_simple_graph(input_edges)
    contractions = []
    while not edges.isEmpty():
        contractions.append(_compute_contraction_labels(edges, seed=len(contractions)))
        edges = _build_simple_graph(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )

    labels = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _build_simple_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_as_table(canonical_edges.distinct())


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Compute each node's new label. Join inputs are materialized so AQE can split partitions skewed by hub nodes."""

    def random_priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("lot"), F.col(node).alias("node")
        )

    neighbours = edges.select(F.expr("stack(2, a, b, b, a) AS (node, neighbour)"))
    pointers = materialize(
        neighbours.groupBy("node").agg(
            F.min(random_priority("neighbour"))["node"].alias("next")
        )
    )
    two_hops = pointers.join(pointers.toDF("next", "after_next"), "next")
    return materialize(
        two_hops.select(
            "node",
            F.least(random_priority("next"), random_priority("after_next"))[
                "node"
            ].alias("component"),
        )
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value of ``column`` with its label, if it has one."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )
