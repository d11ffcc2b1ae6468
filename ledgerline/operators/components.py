"""Connected components of large graphs, as iterated Spark joins.

The graph is contracted to stars.  In every round each node first passes its
larger neighbours on to the smallest node it knows, then does the same with
its smaller neighbours.  Distances at least halve in practice, so a chain of
a thousand records settles in a handful of rounds, and rounds go on until the
edges stop changing.  Minima are group-bys with map-side partial aggregation
and neighbours are reached by joins that adaptive execution can split, so a
node linked to a third of all rows is never gathered in one task.  The edges
of each round go to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges ``(node, low)`` with ``low < node``."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("best")) \
                   .select("node", F.least("node", "best").alias("best"))
    passed = (both.filter(F.col("low") > F.col("node")).join(smallest, "node")
                  .select(F.col("low").alias("node"), F.col("best").alias("low")).distinct())
    smallest = passed.groupBy("node").agg(F.min("low").alias("best"))
    return (passed.join(smallest, "node")
                  .select(F.explode(F.array("node", "low")).alias("node"), F.col("best").alias("low"))
                  .filter(F.col("node") > F.col("low")).distinct())


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node with an edge to another node.

    ``component`` is the smallest node that can be reached.  The two columns
    must share one orderable type; NULL ends and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    state = (edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                  .distinct().checkpoint())
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            return state.select("node", F.col("low").alias("component"))
        seen, state = mark, _contract(state).checkpoint()


def connected_components(records: DataFrame, id_col: str, links: Mapping[str, Column]) -> DataFrame:
    """``id_col, component`` where component is the smallest id linked to it.

    ``links`` maps a link name to an expression over ``records``; two records
    are linked when an expression gives the same non-NULL value for both.
    Every value becomes a star around its smallest record instead of all its
    pairs.  Records without links are their own component.
    """
    ids = records.select(F.col(id_col).alias("node"), *[e.cast("string").alias(f"v{i}")
                                                        for i, e in enumerate(links.values())])
    edges = None
    for i in range(len(links)):
        shared = ids.filter(F.col(f"v{i}").isNotNull())
        stars = shared.groupBy(f"v{i}").agg(F.min("node").alias("low"))
        e = shared.join(stars, f"v{i}").select("node", "low")
        edges = e if edges is None else edges.unionByName(e)
    roots = component_roots(edges, "node", "low")
    return (ids.select("node").distinct().join(roots, "node", "left")
               .select(F.col("node").alias(id_col), F.coalesce("component", "node").alias("component")))
