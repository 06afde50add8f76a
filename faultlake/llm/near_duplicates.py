"""Find groups of near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each document once. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Build an inverted index of sketch values. Two sketches with enough overlap must share a value that is among the
   rarest of each (prefix filtering), so only those values are indexed and common boilerplate creates no candidates.
3. Select the most representative document of each posting list as its hub. Lists with the same hub form a
   neighbourhood, which covers all their candidate pairs without materialising them.
4. Split each neighbourhood into bounded-size blocks and compare each block with the hub in one task, filtering by the
   union sketch and verifying by exact Jaccard similarity. Members connected to the hub need no pairwise comparison, so
   a near-duplicate group of any size takes linear work. Among the other members, prune those with too many unique
   shingles to match anything, which removes documents that only share a passage. Compare the rest with every block.
5. Emit spanning stars from each task instead of all pairs, and merge them into connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.llm.batches import map_texts
from faultlake.llm.bottom_k import (
    SimilarityConfig,
    hash_texts,
    cluster_texts,
    sketch_texts,
)
from faultlake.llm.columns import wrap_in_doc_struct
from faultlake.llm.stars import find_component_roots
from faultlake.llm.text_counts import WORD_PATTERN
from faultlake.operators.joins import lookup_join
from faultlake.scratch import rewritten
from faultlake.session import session_settings, shuffle_partitions

BLOCK_DOCS = 512
# When sizing blocks, a long document counts as one document per this many shingles.
_SHINGLES_PER_DOC = 1000
_TILE_KEYS = ["hub", "block", "stray_block"]
# Few texts have neighbours. Spark builds a bounded-size Bloom filter from the filtered side of the join, which drops
# most other texts before the shuffle. The filter saturates beyond tens of millions of ids, but results are unaffected.
_RUNTIME_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**26),
}


def find_near_duplicate_groups(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and `kept` marks the document with that id. Null texts
    and texts without words match nothing. Rows sharing an id are treated as one document with the matches of all its
    texts. Rows with a null id are excluded from matching, get a null component and are kept. Other columns are ignored.
    `block_docs` controls task size and does not affect the result.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    sketch_batch = partial(sketch_texts, similarity=similarity)
    sketches_df = rewritten(
        map_texts(
            texts_df,
            "text",
            sketch_batch,
            "n_shingles bigint, digest binary, sketch array<bigint>",
            keep=["doc_id"],
        )
    )
    valid_df = sketches_df.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets_df = rewritten(
        valid_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        )
    )
    canonical_df = distinct_sets_df.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("parent")
    )
    nodes_df = valid_df.select("digest", F.col("doc_id").alias("node"))
    exact_matches_df = lookup_join(
        nodes_df, canonical_df, ["digest"], "inner", spread_by="node"
    )

    neighbours_df = _build_neighbourhoods(_build_postings(distinct_sets_df, similarity))
    edges_df = exact_matches_df.select("node", "parent").union(
        _find_verified_edges(neighbours_df, texts_df, similarity, block_docs)
    )
    roots_df = find_component_roots(
        edges_df.filter("node != parent")
    ).withColumnRenamed("node", "doc_id")

    component_id = F.coalesce("parent", "doc_id")
    return (
        sketches_df.select("doc_id", "n_shingles")
        .join(roots_df, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            F.col("parent").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group found by `find_near_duplicate_groups`, with all columns unchanged.

    If several rows share the retained id, keep the one whose text sorts first. All rows with a null id are kept.
    """
    groups_df = find_near_duplicate_groups(docs_df, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    affected_ids_df = rewritten(
        groups_df.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    wrapped_df = wrap_in_doc_struct(docs_df, "doc_id")
    result_df = wrapped_df.join(affected_ids_df.select("doc_id"), "doc_id", "left_anti")
    duplicate_ids_df = affected_ids_df.filter("kept").select("doc_id")
    if not duplicate_ids_df.isEmpty():
        versions_df = lookup_join(
            wrapped_df, duplicate_ids_df, ["doc_id"], "left_semi", spread_by="doc.text"
        )
        result_df = result_df.unionByName(
            versions_df.groupBy("doc_id").agg(
                F.min_by("doc", F.struct("doc.text")).alias("doc")
            )
        )
    return result_df.select("doc.*")


def _build_postings(sketches_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index enough of each document's rarest sketch values to guarantee that similar documents share a posting list.

    Values unique to one sketch sort first but are not indexed, so a mostly unique document produces no postings.
    """
    values_df = sketches_df.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    frequencies_df = rewritten(values_df.groupBy("value").count().filter("count > 1"))
    shared_values_df = (
        lookup_join(values_df, frequencies_df, ["value"], "inner", spread_by="doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_set(F.struct("count", "value"))).alias("shared"))
    )
    k = similarity.sketch_size
    n_shingles = F.col("n_shingles")
    size = F.least(n_shingles, F.lit(k))
    # For a text this short, and any text similar to it, the sketch contains the full shingle set.
    is_exact = 100 * n_shingles <= similarity.min_percent * k
    min_overlap = F.ceil(
        F.when(is_exact, size * similarity.min_percent / 100).otherwise(
            size * similarity.min_shared / k
        )
    )
    prefix = F.slice(
        "shared.value",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    typicality = (
        F.aggregate("shared.count", F.lit(0.0), lambda acc, count: acc + F.log(count))
        / size
    )
    return rewritten(
        shared_values_df.select(
            "doc_id",
            "n_shingles",
            typicality.alias("typicality"),
            F.explode(prefix).alias("value"),
        )
    )


def _build_neighbourhoods(postings_df: DataFrame) -> DataFrame:
    """Select a `hub` for each posting list and return the members of each hub's lists, including the hub itself."""
    posting_lists_df = postings_df.groupBy("value").agg(
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("hub"),
        F.count("*").alias("length"),
    )
    hubs_df = posting_lists_df.filter("length > 1").select("value", "hub")
    members_df = lookup_join(
        postings_df, hubs_df, ["value"], "inner", spread_by="doc_id"
    )
    return rewritten(
        members_df.groupBy("hub", "doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    )


def _find_verified_edges(
    neighbours_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_docs: int,
) -> DataFrame:
    """Return (`node`, `parent`) edges with the same connectivity as all matching pairs within the neighbourhoods."""
    is_hub = F.col("doc_id") == F.col("hub")
    with_block_counts_df = lookup_join(
        neighbours_df,
        _compute_block_counts(neighbours_df, block_docs, "blocks"),
        ["hub"],
        spread_by="doc_id",
    )
    # Join fan-out is bounded: a document has at most `sketch_size` postings, and so at most that many neighbourhoods.
    with session_settings(texts_df.sparkSession, _RUNTIME_BLOOM_FILTER_CONF):
        members_df = rewritten(
            texts_df.join(
                rewritten(with_block_counts_df).filter("blocks > 0"), "doc_id"
            )
        )
    members_df = members_df.filter(F.col("text").rlike(WORD_PATTERN))

    block_ids = F.when(is_hub, _all_block_ids("blocks")).otherwise(
        F.array(_assigned_block_id("blocks"))
    )
    blocks_df = members_df.withColumn("block", F.explode(block_ids)).withColumns(
        {"stray_block": F.lit(0), "probe": F.lit(True)}
    )
    block_edges_df = rewritten(_cluster_within_tiles(blocks_df, similarity))
    unmatched_ids_df = block_edges_df.filter("blocks > 1 AND NOT reaches_hub").select(
        "hub", F.col("node").alias("doc_id")
    )
    if unmatched_ids_df.isEmpty():
        return block_edges_df.select("node", "parent")

    pending_df = lookup_join(
        members_df,
        unmatched_ids_df.select("hub").distinct(),
        ["hub"],
        "left_semi",
        spread_by="doc_id",
    )
    candidates_df = rewritten(_prune_candidates(pending_df.filter(~is_hub), similarity))
    unmatched_df = candidates_df.join(unmatched_ids_df, ["hub", "doc_id"], "left_semi")
    probe_block_counts_df = rewritten(
        _compute_block_counts(unmatched_df, block_docs, "stray_blocks")
    )
    probes_df = lookup_join(
        unmatched_df, probe_block_counts_df, ["hub"], "inner", spread_by="doc_id"
    ).select(
        "*",
        F.explode(_all_block_ids("blocks")).alias("block"),
        _assigned_block_id("stray_blocks").alias("stray_block"),
        F.lit(True).alias("probe"),
    )
    targets_df = lookup_join(
        candidates_df, probe_block_counts_df, ["hub"], "inner", spread_by="doc_id"
    ).select(
        "*",
        _assigned_block_id("blocks").alias("block"),
        F.explode(_all_block_ids("stray_blocks")).alias("stray_block"),
        F.lit(False).alias("probe"),
    )
    return block_edges_df.union(
        _cluster_within_tiles(probes_df.unionByName(targets_df), similarity)
    ).select("node", "parent")


def _prune_candidates(members_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop members whose Jaccard similarity upper bound rules out any match within their neighbourhood.

    A shingle unique to one member is in no intersection, but is in every union involving that member.
    """
    member_keys = ["hub", "doc_id", "text_hash"]
    members_df = members_df.withColumn("text_hash", F.xxhash64("text"))
    hash_batch = partial(hash_texts, similarity=similarity)
    shingles_df = map_texts(
        members_df,
        "text",
        hash_batch,
        "size bigint, shingles array<bigint>",
        keep=member_keys,
    ).select(*member_keys, "size", F.explode("shingles").alias("shingle"))
    frequencies_df = shingles_df.groupBy("hub", "shingle").agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("doc_id", "text_hash", "size"))
    )
    unique_counts_df = (
        frequencies_df.filter("holders = 1")
        .groupBy(*member_keys, "size")
        .agg(F.count("*").alias("own"))
    )
    member_stats_df = rewritten(
        members_df.join(unique_counts_df, member_keys, "left").fillna(0, ["own"])
    )
    min_unique_df = member_stats_df.groupBy("hub").agg(F.min("own").alias("fewest_own"))
    max_intersection = F.col("size") - F.col("own")
    min_union = F.col("size") + F.col("fewest_own")
    is_candidate = (F.col("own") == 0) | (
        100 * max_intersection >= similarity.min_percent * min_union
    )
    return (
        lookup_join(member_stats_df, min_unique_df, ["hub"], spread_by="doc_id")
        .filter(is_candidate)
        .select(*members_df.columns)
    )


def _compute_block_counts(
    members_df: DataFrame, block_docs: int, output_col: str
) -> DataFrame:
    total_weight = F.sum(F.greatest("n_shingles", F.lit(_SHINGLES_PER_DOC)))
    return members_df.groupBy("hub").agg(
        F.ceil(total_weight / (block_docs * _SHINGLES_PER_DOC)).alias(output_col)
    )


def _assigned_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(block_count_col) - 1)


def _cluster_within_tiles(
    tiles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each document in each tile, return its cluster's smallest id and whether it is connected to the hub."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        is_hub = ids == tile["hub"][0].as_py()
        hub_first = np.argsort(~is_hub, kind="stable")
        labels = cluster_texts(
            tile["text"].combine_chunks(),
            hub_first[tile["probe"].to_numpy()[hub_first]],
            similarity,
        )
        min_ids = np.full(len(ids), ids.max())
        np.minimum.at(min_ids, labels, ids)
        result_columns = {
            "node": ids,
            "parent": min_ids[labels],
            "reaches_hub": np.isin(labels, labels[is_hub]),
        }
        return pa.table(
            {"hub": tile["hub"], "blocks": tile["blocks"], **result_columns}
        )

    # Comparison costs far more than reading, so set an explicit partition count to stop AQE coalescing by size.
    repartitioned_df = tiles_df.select(
        *_TILE_KEYS, "blocks", "doc_id", "text", "probe"
    ).repartition(shuffle_partitions(tiles_df.sparkSession), *_TILE_KEYS)
    schema = (
        "hub bigint, blocks bigint, node bigint, parent bigint, reaches_hub boolean"
    )
    return repartitioned_df.groupBy(*_TILE_KEYS).applyInArrow(cluster_tile, schema)
