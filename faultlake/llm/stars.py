"""Connected components by the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each component is labelled with its smallest node. The algorithm suits graphs that already consist of small stars, where
it converges in one or two iterations. A chain takes a logarithmic number of iterations. Every step is checkpointed to
shared storage, so losing an executor recomputes at most one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.operators.joins import lookup_join
from faultlake.scratch import rewritten


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from `node` to a smaller `parent`, return one row per `node` with its component's minimum node."""
    edges = rewritten(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return nodes.filter("is_child = 1 AND degree > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, min_grandparents, ["parent"], spread_by="node")
    return rewritten(
        joined.select("node", F.coalesce("lowest", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and attach its other parents to that parent."""
    joined = lookup_join(edges, _min_parents(edges), ["node"], spread_by="parent")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return rewritten(
        joined.select(child.alias("node"), F.col("lowest").alias("parent")).distinct()
    )
