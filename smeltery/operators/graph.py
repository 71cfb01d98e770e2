"""Connected components by repeated contraction, in a logarithmic number of passes.

Each pass links every node to its smallest neighbour, flattens the resulting trees by pointer
jumping and contracts each tree into its root. No pass collects a component into a single task, and
every intermediate result is materialized to shared storage to truncate lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from smeltery.operators.joins import Lookup, broadcast_limit, join_lookups
from smeltery.operators.reshape import union_all

# Broadcast joins need no shuffle, so a single pass can follow several parent pointers.
_BROADCAST_HOPS = 7


def group_by_shared_tokens(links: DataFrame, member_col: str, token_col: str) -> Lookup:
    """Group members that are transitively connected by shared tokens. Null tokens are ignored.

    The result maps each member to the smallest member of its group, as ``root``. The roots
    themselves are omitted.
    """
    links = links.select(
        col(member_col).alias("node"), col(token_col).alias("token")
    ).dropna()
    bounds = links.groupBy("token").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    roots = Lookup.compute(
        bounds.filter("root < last"), col("token"), ["root"], unique=True
    )
    return connected_components(
        join_lookups(links, (col("token"), roots)).filter("root < node")
    )


def connected_components(edges: DataFrame) -> Lookup:
    """Map each node to the smallest node in its component, as ``root``. Roots are omitted.

    Every input edge must point from a ``node`` to a smaller ``root``.
    """
    forests = []
    while True:
        edges = Lookup.compute(
            edges.select("node", "root").distinct(), col("node"), ["root"]
        )
        if edges.is_empty:
            break
        edges = edges.table("node")
        forests.append(
            _compress_paths(edges.groupBy("node").agg(F.min("root").alias("root")))
        )
        edges = _contract_edges(edges, forests[-1])
    if len(forests) > 1:
        return _compress_paths(union_all(forest.table("node") for forest in forests))
    return forests[0] if forests else edges


def _compress_paths(pointers: DataFrame) -> Lookup:
    """Make every node of a forest point directly to the root of its tree."""
    forest = Lookup.compute(pointers, col("node"), ["root"], unique=True)
    while True:
        can_broadcast = forest.size_bytes <= broadcast_limit(pointers.sparkSession)
        parent_lookup = (col("root"), forest.renamed(root="above"))
        pointers = forest.table("node")
        for _ in range(_BROADCAST_HOPS if can_broadcast else 1):
            pointers = join_lookups(pointers, parent_lookup).selectExpr(
                "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
            )
        last_hop_metrics = Observation()
        pointers = pointers.observe(last_hop_metrics, expr("count_if(moved) AS moved"))
        forest = Lookup.compute(pointers, col("node"), ["root"], unique=True)
        if not last_hop_metrics.get["moved"]:
            return forest


def _contract_edges(edges: DataFrame, forest: Lookup) -> DataFrame:
    """Replace each edge's endpoints with their roots and drop the resulting self-loops."""
    endpoints = join_lookups(
        edges,
        (col("node"), forest.renamed(root="one")),
        (col("root"), forest.renamed(root="other")),
    ).selectExpr("coalesce(one, node) AS one", "coalesce(other, root) AS other")
    return endpoints.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
