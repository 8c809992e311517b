"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from windowaudit.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` (columns ``a`` and ``b``) a ``component``, labelled by one of its node IDs.

    The graph is contracted until no edges remain: each node takes the label with the smallest hash within two hops,
    and nodes with the same label are merged. A star or clique takes one iteration, and even a long path shrinks
    geometrically (Lacki, Mirrokni and Wlodarczyk, 2018). The neighbours of a high-degree node are aggregated map-side
    before the shuffle. Every iteration is materialized, so losing an executor recomputes at most one iteration.

    Isolated nodes must be passed as self-loops.
    """
    edges = materialize(edges.select("a", "b"))
    label_history = []
    while not label_history or not edges.isEmpty():
        labels = materialize(_min_label_within_two_hops(edges, seed=len(label_history)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels
        ).filter(col("a") != col("b"))
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        label_history.append(labels)
    components = label_history.pop()
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "new", components)
    return components.toDF("node", "component")


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("b", "a"))
    neighbours = symmetric_edges.select(
        col("a").alias("old"), explode(array("a", "b")).alias("new")
    )
    min_label = min_by("new", struct(xxhash64(lit(seed), "new"), "new")).alias("new")
    one_hop_labels = materialize(neighbours.groupBy("old").agg(min_label))
    return (
        _relabel_nodes(neighbours, "new", one_hop_labels).groupBy("old").agg(min_label)
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(node_col, "_name"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_name", node_col)).select(*df.columns)
