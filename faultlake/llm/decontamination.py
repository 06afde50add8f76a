"""Detect benchmark items in training documents, so that a model is not evaluated on its training data.

A passage's similarity to an item is the weighted Jaccard similarity of their two-word shingles. Shingles are weighted
by character length, because short words are common and sharing them is weaker evidence. A single-word item has that
word as its only shingle.

1. Select each item's rarest shingles as anchors, until the remaining shingles cannot reach `min_similarity`. Every
   matching passage therefore contains an anchor (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006).
2. Join every document shingle against the anchors. The text window around a hit is a candidate if it covers enough of
   the item's weight.
3. Compute the exact similarity between the item and the candidate's passages, over all start and end positions.

The first two steps produce no false negatives, regardless of where the edits are. Only built-in functions are used,
and candidate windows are the only document text that is shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.llm.columns import (
    wrap_in_doc_struct,
    optimizer_barrier,
    null_to_empty,
    pairwise,
    window_starts,
)
from faultlake.operators.joins import join_null_safe, lookup_join
from faultlake.scratch import rewritten


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. `min_similarity` must be in (0, 1], and `word_pattern` is matched against lowercased text.

    The index is broadcast in shards of about `index_shard_rows` shingles. Each shard costs one pass over the corpus.
    The number of shards does not affect the result.
    """

    min_similarity: float = 0.7
    word_pattern: str = r"[\p{L}\p{N}]+"
    index_shard_rows: int = 4_000_000

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")


# Key rows by both id and text, so that a null or duplicate id does not flag an unrelated row as contaminated.
_ROW_KEYS = ["doc_id", "text_hash"]
# The shortest two-word shingle is two letters and a space.
_MIN_SHINGLE_WEIGHT = 3


def _text_hash() -> Column:
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def _words(config: LeakSearchConfig) -> Column:
    return F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(config.word_pattern), 0
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `text_hash`, `item_id`, `similarity` and `start_word`.

    The most similar passage is reported, with ties broken by earliest position. Documents and items without words,
    including null texts, never match. Duplicate rows are reported once. Ids may be null, and other columns are ignored.
    """
    normalized_items = benchmark.select(
        "item_id", F.array_join(_words(config), " ").alias("item_text")
    ).filter("item_text != ''")
    items = rewritten(
        normalized_items.distinct().withColumn("item_key", F.xxhash64("item_text"))
    )
    scored = _score_passages(
        _find_candidates(docs, _shingle_items(items, config), config)
    )
    matches = rewritten(scored.filter(F.col("similarity") >= config.min_similarity))
    best_first = F.struct(-F.col("similarity"), "start_word")
    return (
        lookup_join(
            matches, items.drop("item_text"), ["item_key"], "inner", spread_by="doc_id"
        )
        .groupBy(*_ROW_KEYS, "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            F.min_by("start_word", best_first).alias("start_word"),
        )
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the `closest_item` with its `similarity` for each row of `docs`.

    Ties are broken by smallest item id. A clean document has a null item and similarity 0. See `find_leaks` for null
    and duplicate handling.
    """
    summary = (
        find_leaks(docs, benchmark, config)
        .groupBy(*_ROW_KEYS)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "closest_item"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_null_safe(
        docs.select("doc_id", _text_hash()), summary, _ROW_KEYS, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest_item",
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows that have no match in `find_leaks`, with all columns unchanged."""
    contaminated_keys = rewritten(
        find_leaks(docs, benchmark, config).select(*_ROW_KEYS)
    )
    return join_null_safe(
        wrap_in_doc_struct(docs, "doc_id", _text_hash()),
        contaminated_keys,
        _ROW_KEYS,
        "left_anti",
    ).select("doc.*")


def _build_shingles(words_col: str) -> Column:
    return F.when(F.col("width") == 1, F.col(words_col)).otherwise(
        pairwise(
            F.col(words_col), 1, lambda left, right: F.concat(left, F.lit(" "), right)
        )
    )


def _shingle_weight(shingles: str | Column) -> Column:
    return F.length(F.concat_ws("", shingles))


def _shingle_items(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each item text's distinct `item_shingles` of `width` words, and its `reach` (max passage length in words).

    `reach` allows for as many non-matching shingles as `min_similarity` permits, so a longer passage could match only
    if it contained duplicate shingles.
    """
    max_extra_shingles = F.ceil(
        _shingle_weight("item_shingles")
        * (1 / config.min_similarity - 1)
        / _MIN_SHINGLE_WEIGHT
    )
    return rewritten(
        items.select("item_key", F.split("item_text", " ").alias("words"))
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(2)))
        .withColumn("item_shingles", F.array_distinct(_build_shingles("words")))
        .select(
            "item_key",
            "width",
            "item_shingles",
            (F.size("words") + max_extra_shingles).cast("int").alias("reach"),
        )
    )


def _select_anchors(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return the hash `key` of each anchor, preferring shingles that occur in the fewest items, then the longest."""
    shingles = items.select(
        "item_key", "reach", F.explode("item_shingles").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    weight = F.length("shingle")
    words = F.split("shingle", " ")
    item_window = Window.partitionBy("item_key")
    frequency_window = item_window.orderBy(F.desc("holders"), weight, "shingle")
    return rewritten(
        lookup_join(shingles, shingle_counts, ["shingle"], spread_by="item_key")
        .withColumn(
            "share_so_far",
            F.sum(weight).over(frequency_window) / F.sum(weight).over(item_window),
        )
        .filter(F.col("share_so_far") >= config.min_similarity)
        .select(F.xxhash64(words[0], F.get(words, 1)).alias("key"), "item_key", "reach")
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each window (`stretch`) around an anchor that covers enough of an item, with `first_word` and the item."""
    n_shingles, widths = items.agg(
        F.sum(F.size("item_shingles")), F.collect_set("width")
    ).first()
    n_shards = max(1, math.ceil((n_shingles or 0) / config.index_shard_rows))
    anchors = _select_anchors(items, config)

    position = F.col("place")
    max_span = F.col("reach")
    keys_by_width = {
        1: F.xxhash64("word"),
        2: F.xxhash64("word", F.get("words", position + 1)),
    }
    probes = (
        docs.select(
            "doc_id", _text_hash(), optimizer_barrier(_words(config)).alias("words")
        )
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn(
            "key",
            (
                F.explode(F.array(*keys_by_width.values()))
                if 1 in widths
                else keys_by_width[2]
            ),
        )
    )
    # Align windows to multiples of `reach`, so that all anchors of one occurrence yield the same one or two windows.
    block_start = position - position % max_span
    first_word = F.greatest(block_start - max_span, F.lit(0))
    window_words = F.slice(
        "words", first_word + 1, block_start + 2 * max_span - first_word
    )
    coverage = _shingle_weight(
        F.array_intersect(_build_shingles("stretch"), "item_shingles")
    ) / _shingle_weight("item_shingles")

    def probe_shard(shard: int) -> DataFrame:
        in_shard = F.pmod("item_key", F.lit(n_shards)) == shard
        hits = probes.join(F.broadcast(anchors.filter(in_shard)), "key").select(
            *_ROW_KEYS,
            "item_key",
            first_word.alias("first_word"),
            window_words.alias("stretch"),
        )
        candidates = hits.join(F.broadcast(items.filter(in_shard)), "item_key").filter(
            coverage >= config.min_similarity
        )
        return rewritten(candidates.distinct())

    return reduce(
        lambda left, right: left.union(right), map(probe_shard, range(n_shards))
    )


def _score_passages(candidates: DataFrame) -> DataFrame:
    """Return the best passage `similarity` for each `start_word` that begins a run of matching shingles.

    Other start positions cannot score higher: adding a matching shingle or dropping a non-matching one never lowers
    the similarity.
    """
    shingles = F.col("shingles")
    start = F.col("start")
    item_weight = F.col("item_weight")

    def add_match_prefix(shingle: Column) -> Column:
        return F.concat(
            F.when(F.array_contains("item_shingles", shingle), "+").otherwise("-"),
            shingle,
        )

    def is_match(shingle: Column) -> Column:
        return shingle.startswith("+")

    def is_run_start(index: Column) -> Column:
        return is_match(shingles[index]) & (
            (index == 0) | ~is_match(F.get(shingles, index - 1))
        )

    def build_state(
        intersection_weight: Column, union_weight: Column, best_similarity: Column
    ) -> Column:
        return F.struct(
            intersection_weight.alias("shared"),
            union_weight.alias("either"),
            best_similarity.alias("best"),
        )

    def update_state(acc: Column, shingle: Column) -> Column:
        weight = F.length(shingle) - 1
        intersection_weight = acc["shared"] + F.when(
            is_match(shingle), weight
        ).otherwise(0)
        union_weight = acc["either"] + F.when(is_match(shingle), 0).otherwise(weight)
        return build_state(
            intersection_weight,
            union_weight,
            F.greatest(acc["best"], intersection_weight / union_weight),
        )

    passage_shingles = F.array_distinct(F.slice(shingles, start + 1, F.col("reach")))
    best_similarity = F.aggregate(
        passage_shingles, build_state(F.lit(0), item_weight, F.lit(0.0)), update_state
    )["best"]
    return (
        candidates.withColumn("item_weight", _shingle_weight("item_shingles"))
        .withColumn(
            "shingles",
            optimizer_barrier(
                F.transform(_build_shingles("stretch"), add_match_prefix)
            ),
        )
        .withColumn(
            "start", F.explode(F.filter(window_starts(shingles, 1), is_run_start))
        )
        .select(
            *_ROW_KEYS,
            "item_key",
            (F.col("first_word") + start).alias("start_word"),
            optimizer_barrier(best_similarity).alias("similarity"),
        )
    )
