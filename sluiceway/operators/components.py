"""Connected components by randomised contraction.

Each iteration merges every node into the member of its neighbourhood with the smallest hash and
relabels the edges accordingly. The graph shrinks by a constant factor on average, so even a long
chain converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import materialize

# One iteration centres a star on its min-hash node, so the next collapses it if the seed is reused.
PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``edges(source, target)`` as ``(node, component)``.

    Nodes are strings or numbers. Each component is labelled with an arbitrary member node. Nodes
    that have only self-loops are excluded.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    merge_history = []
    while not merge_history or not remaining_edges.isEmpty():
        merge_targets = materialize(
            _choose_merge_targets(
                remaining_edges, seed=len(merge_history) // PASSES_PER_SEED
            )
        )
        remaining_edges = materialize(
            _normalize_edges(_contract_edges(remaining_edges, merge_targets))
        )
        merge_history.append(merge_targets)

    labels = merge_history.pop().withColumnRenamed("moves_to", "component")
    for merge_targets in reversed(merge_history):
        labelled = lookup(
            merge_targets, labels.withColumnRenamed("node", "moves_to"), ["moves_to"]
        )
        labels = labelled.selectExpr(
            "node", "coalesce(component, moves_to) AS component"
        )
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            least(*hashed_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("moves_to"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = lookup(
            edges, merge_targets.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("moves_to", endpoint)
    return edges
