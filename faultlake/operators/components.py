"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the id of its lowest-hash neighbour, itself included, and drops the resulting
self-loops. The graph never grows, and each iteration is expected to remove a constant fraction of its nodes, so even a
long chain needs only a logarithmic number of iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.operators.joins import fits_broadcast, salted_join
from faultlake.scratch import rewritten


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, given undirected `source`, `target` edges.

    Each component is identified by one of its nodes. Nodes that have only self-loops are excluded.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(_min_rank_neighbours(edges, seed=len(mappings)))
        edges = _normalize_edges(
            _relabel_nodes(edges, ["source", "target"], mappings[-1])
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = rewritten(_relabel_nodes(mapping, ["component"], components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return rewritten(
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    source_rank, target_rank = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("source", "target")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.when(source_rank <= target_rank, F.col("source"))
        .otherwise(F.col("target"))
        .alias("component"),
        F.least(source_rank, target_rank).alias("rank"),
    )
    return rewritten(
        candidates.groupBy("node").agg(F.min_by("component", "rank").alias("component"))
    )


def _relabel_nodes(
    pairs: DataFrame, columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Apply a node-to-component mapping to one or both columns of a DataFrame of node pairs."""
    can_broadcast = fits_broadcast(mapping)
    pair_cols = pairs.columns
    for column in columns:
        (other_col,) = set(pair_cols) - {column}
        labels = mapping.select(
            F.col("node").alias(column), F.col("component").alias("new_name")
        )
        if can_broadcast:
            pairs = pairs.join(F.broadcast(labels), column, "left")
        else:
            pairs = salted_join(pairs, labels, [column], "left", spread_by=other_col)
        pairs = pairs.withColumn(column, F.coalesce("new_name", column)).select(
            *pair_cols
        )
    return pairs
