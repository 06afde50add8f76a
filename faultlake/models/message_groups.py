"""Unsupervised clustering of error messages by underlying fault.

Normalised messages (the `wording` column) that differ only in a variable part, such as a host name, are first reduced
to one template. Templates for the same fault may have no words in common, especially across languages, but they are
triggered by the same scenarios. Templates are therefore linked by the similarity of their failure distributions over
scenarios, and the groups are the connected components. Both steps join on the actual words and scenario ids, so there
is no limit on the number of words, scenarios or groups.

Rare or new templates have too little scenario data to match reliably. They stay in separate groups and are easy to spot.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed, start_date
from faultlake.functions.text import is_blank, wording
from faultlake.operators.components import connected_components
from faultlake.operators.joins import lookup_join
from faultlake.operators.ordering import with_row_number
from faultlake.scratch import rewritten
from faultlake.session import shuffle_partitions

# Minimum number of distinct words at a position for it to be treated as a variable.
_MIN_VARIANTS = 4
# Minimum total IDF of a template's fixed words, equal to that of one word found in a quarter of the failures.
_MIN_IDF = math.log(4)
# Minimum number of failures for a template to be compared with others.
_MIN_FAILURES = 12
# A template is new if the probability of an existing template first appearing this late is at most this value.
_NEW_TEMPLATE_P_VALUE = 1e-4
# Maximum squared Hellinger distance at which two scenario distributions count as equal, excluding sampling noise.
_SAME_DISTRIBUTION_THRESHOLD = 0.05


def error_message_groups(runs: DataFrame) -> DataFrame:
    """Return one row per normalised failure message (`wording`) with its group.

    Groups are numbered from 1, largest first, and labelled with their most frequent `wording`. A recent
    `group_first_seen` indicates a new failure type.
    """
    message = F.col("error_message")
    counts = rewritten(
        runs.filter(is_failed() & ~is_blank(message))
        .groupBy(
            wording(message).alias("wording"), "scenario_id", start_date().alias("day")
        )
        .agg(
            F.count("*").alias("failures"),
            F.min("start_time").alias("first_seen"),
            F.min(message).alias("example"),
        )
    )
    messages = counts.groupBy("wording").agg(
        F.min("example").alias("example_message"),
        F.sum("failures").alias("failure_count"),
        F.min("first_seen").alias("first_seen"),
    )
    templates = rewritten(_extract_templates(messages))
    edges = _build_similarity_edges(
        rewritten(
            lookup_join(
                counts.drop("example"), templates, ["wording"], spread_by="first_seen"
            )
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "template")
    clustered = rewritten(
        lookup_join(
            messages.join(templates, "wording"),
            components,
            ["template"],
            spread_by="wording",
        ).select(*messages.columns, F.coalesce("component", "template").alias("fault"))
    )

    summaries = clustered.groupBy("fault").agg(
        F.min(F.struct(-F.col("failure_count"), "wording"))["wording"].alias(
            "group_label"
        ),
        F.sum("failure_count").alias("group_failures"),
        F.min("first_seen").alias("group_first_seen"),
    )
    groups = with_row_number(
        summaries, [F.desc("group_failures"), "group_label"], "group_id"
    )
    return lookup_join(clustered, groups, ["fault"], spread_by="wording").drop("fault")


def _extract_templates(messages: DataFrame) -> DataFrame:
    """Map each `wording` to a `template`: a hash of its words, by descending frequency, up to the first variable word.

    Single-word messages whose word occurs only once are treated as a bare variable and share one template.
    """
    words = messages.select(
        "wording", "failure_count", F.explode(F.split("wording", " ")).alias("word")
    )
    frequencies = words.groupBy("word").agg(F.sum("failure_count").alias("frequency"))
    idf = F.log(messages.agg(F.sum("failure_count")).scalar() / F.col("frequency"))
    message_window = Window.partitionBy("wording")
    prefix_window = message_window.orderBy(F.desc("frequency"), "word")
    is_bare_variable = (F.col("word") == F.col("wording")) & (F.col("frequency") == 1)
    prefixes = rewritten(
        lookup_join(words, frequencies, ["word"], spread_by="wording").select(
            "wording",
            F.when(is_bare_variable, 0)
            .otherwise(F.bit_xor(F.xxhash64("word")).over(prefix_window))
            .alias("prefix"),
            F.row_number().over(prefix_window).alias("length"),
            F.lead("word").over(prefix_window).alias("next_word"),
            F.count("*").over(message_window).alias("words"),
            F.sum(idf).over(prefix_window).alias("rarity"),
        )
    )
    informative_prefixes = prefixes.filter(
        (2 * F.col("length") >= F.col("words")) & (F.col("rarity") >= _MIN_IDF)
    )
    variant_counts = informative_prefixes.groupBy("prefix").agg(
        F.count_distinct("next_word").alias("variants")
    )
    branching_prefixes = variant_counts.filter(
        F.col("variants") >= _MIN_VARIANTS
    ).select("prefix")
    candidates = lookup_join(
        informative_prefixes,
        branching_prefixes,
        ["prefix"],
        "left_semi",
        spread_by="wording",
    ).unionByName(prefixes.filter(F.col("next_word").isNull()))
    return candidates.groupBy("wording").agg(
        F.min_by("prefix", "length").alias("template")
    )


def _scenario_distributions(counts: DataFrame) -> DataFrame:
    """Return each scenario's `share` of a template's failures, with the template's `total` and `is_new` flag."""
    # One row per day, so the unpartitioned windows and the broadcast below stay small.
    daily_counts = counts.groupBy("day").agg(F.sum("failures").alias("failures"))
    remaining_share = F.sum("failures").over(Window.orderBy(F.desc("day"))) / F.sum(
        "failures"
    ).over(Window.partitionBy())
    totals = counts.groupBy("template").agg(
        F.sum("failures").alias("total"), F.min("day").alias("day")
    )
    templates = totals.join(
        F.broadcast(daily_counts.select("day", remaining_share.alias("later_share"))),
        "day",
    ).select(
        "template",
        "total",
        (F.pow("later_share", "total") <= _NEW_TEMPLATE_P_VALUE).alias("is_new"),
    )
    scenario_counts = counts.groupBy("template", "scenario_id").agg(
        F.sum("failures").alias("failures")
    )
    eligible_counts = scenario_counts.join(
        templates.filter(F.col("total") >= _MIN_FAILURES), "template"
    )
    return eligible_counts.withColumn("share", F.col("failures") / F.col("total")).drop(
        "failures"
    )


def _build_similarity_edges(counts: DataFrame) -> DataFrame:
    """Link each template to all with a matching distribution, and to its nearest neighbour within sampling noise.

    Templates with identical distributions are each other's nearest neighbours, so only one representative is compared:
    the one with the fewest failures, which has the largest noise tolerance.
    """
    distribution = F.sort_array(F.collect_list(F.struct("scenario_id", "share"))).alias(
        "spread"
    )
    profiles = (
        _scenario_distributions(counts)
        .groupBy("template", "total", "is_new")
        .agg(distribution)
    )
    hashed_profiles = rewritten(
        profiles.withColumn(
            "kind", F.sha2(F.to_json(F.struct("is_new", "spread")), 256)
        )
    )
    smallest = F.min(F.struct("total", "template", "is_new", "spread")).alias(
        "smallest"
    )
    profile_groups = hashed_profiles.groupBy("kind").agg(
        smallest, (F.count("*") == 1).alias("is_alone")
    )
    representatives = rewritten(profile_groups.select("kind", "is_alone", "smallest.*"))
    targets = representatives.select("kind", F.col("template").alias("target"))
    exact_edges = lookup_join(
        hashed_profiles.select("kind", F.col("template").alias("source")),
        targets,
        ["kind"],
        spread_by="source",
    )

    candidates = _pairwise_similarities(representatives).filter(
        F.col("distance") <= _SAME_DISTRIBUTION_THRESHOLD + F.col("noise")
    )
    rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("cosine"), "target")
    )
    is_nearest = F.col("is_alone") & (F.col("rank") == 1)
    similarity_edges = candidates.withColumn("rank", rank).filter(
        is_nearest | (F.col("distance") <= _SAME_DISTRIBUTION_THRESHOLD)
    )
    return similarity_edges.select("source", "target").union(
        exact_edges.select("source", "target")
    )


def _pairwise_similarities(templates: DataFrame) -> DataFrame:
    """Compute similarity metrics for `source` and `target` templates that share a scenario and have the same `is_new`."""
    norm = F.sqrt(
        F.aggregate("spread", F.lit(0.0), lambda acc, x: acc + x["share"] * x["share"])
    )
    template_stats = templates.withColumns(
        {"scenarios": F.size("spread"), "norm": norm}
    )
    stat_cols = ["total", "scenarios", "norm"]
    shares = template_stats.select(
        "template", "is_new", "is_alone", *stat_cols, F.inline("spread")
    )

    def rename_for_side(side: str) -> DataFrame:
        return shares.withColumnsRenamed(
            {
                "template": side,
                **{name: f"{side}_{name}" for name in (*stat_cols, "share")},
            }
        )

    # The self-join expands a small input into many pairs, so set the partition count explicitly instead of by input size.
    sources = rename_for_side("source").repartition(
        shuffle_partitions(templates.sparkSession), "source"
    )
    pairs = lookup_join(
        sources,
        rename_for_side("target").drop("is_alone"),
        ["scenario_id", "is_new"],
        "inner",
        spread_by="source",
    )
    pair_stat_cols = [
        f"{side}_{name}" for side in ("source", "target") for name in stat_cols
    ]
    product = F.col("source_share") * F.col("target_share")
    num_scenarios = F.col("source_scenarios") + F.col("target_scenarios") - F.count("*")
    variance = 1 / F.col("source_total") + 1 / F.col("target_total")
    return (
        pairs.filter("source != target")
        .groupBy("source", "target", "is_alone", *pair_stat_cols)
        .agg(
            (1 - F.sum(F.sqrt(product))).alias("distance"),
            # Three times the expected distance between two samples from the same distribution.
            (3 * (num_scenarios - 1) * variance / 8).alias("noise"),
            # Cosine similarity ranks neighbours better than Hellinger distance because it gives less weight to outliers.
            (F.sum(product) / (F.col("source_norm") * F.col("target_norm"))).alias(
                "cosine"
            ),
        )
    )
