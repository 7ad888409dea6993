"""Iterative graph operators implemented with joins and aggregations only.

No step collects a node's neighbours, so high-degree nodes are aggregated map-side or split by the
skew join. Lineage is truncated by writing to shared scratch storage, which survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize

# Iterations between two checkpoints reuse a single shuffle of the edges.
_CHECKPOINT_INTERVAL = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Root nodes are omitted. Alternates large-star and small-star steps (Kiveris et al., 2014). Each
    iteration roughly halves long chains and never increases the edge count.
    """
    node, root = col("node"), col("root")
    directed = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = materialize(directed.filter(node != root).distinct(), "components")
    while not _is_star_forest(links):
        # Large star: repoint each edge to the smallest parent of its lower endpoint.
        grandparents = links.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
        links = skew_join(links, grandparents, ["root"], "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        # Small star: keep each node's smallest parent and attach its other parents to that one.
        min_parents = links.groupBy("node").agg(F.min("root").alias("lowest"))
        relinked = skew_join(links, min_parents, ["node"]).select(
            when(root == col("lowest"), node).otherwise(root).alias("node"),
            col("lowest").alias("root"),
        )
        links = materialize(relinked.distinct(), "components")
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = links.select(
        posexplode(array("root", "node")).alias("is_source", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_source").alias("is_source"), count("*").alias("n")
    )
    return degrees.filter((col("is_source") == 1) & (col("n") > 1)).isEmpty()


def propagate_values(
    edges: DataFrame, initial_values: DataFrame, iterations: int
) -> DataFrame:
    """Iterate ``value(target) = base + sum(weight * value(source))`` a fixed number of times.

    ``edges`` has ``source``, ``target``, ``weight`` and the target's ``base``. ``initial_values``
    and the result have ``node`` and ``value``. Nodes that receive no value are omitted.
    """
    edges = materialize(edges.select("source", "target", "weight", "base"), "edges")
    values = initial_values
    for iteration in range(1, iterations + 1):
        weighted_sum = F.sum(col("weight") * col("value"))
        values = (
            skew_join(edges, values.withColumnRenamed("node", "source"), ["source"])
            .groupBy(col("target").alias("node"))
            .agg((F.max("base") + weighted_sum).alias("value"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            values = materialize(values, "values")
    return values
