"""Format conversations as training text with a loss mask.

Text is shuffled once, by conversation. Long conversations are first split into slices, using only turn numbers and
roles, to distribute them across tasks. The state machine that validates role order starts each slice from the final
state of the previous slice.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlake.llm.batches import ship_library, text_chunks
from faultlake.llm.chat_template import ChatTemplate
from faultlake.llm.columns import null_to_empty
from faultlake.operators.joins import lookup_join
from faultlake.scratch import rewritten

SLICE_TURNS = 1024


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    slice_turns: int = SLICE_TURNS,
) -> DataFrame:
    """Apply the chat template to each turn and check the role order.

    Returns one row per input row with `conv_id`, a zero-based `position`, `role`, `in_order`, `segments` (text and loss
    flags), `n_turns` (the conversation length) and `slice`. Long conversations are split into slices of about
    `slice_turns` turns; `slice` is the slice index, or null if the conversation is not split. No other column depends
    on `slice_turns`. Turns with the same turn number stay in the same slice.

    Turns are ordered by `turn` (nulls last), then by role and text. Out-of-order turns are flagged but still formatted.
    Null roles and texts are treated as empty, duplicate rows count as separate turns, and rows with a null `conv_id`
    form a single conversation. Other columns are ignored.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    block = F.expr(f"turn DIV {slice_turns:d}")
    # Use a non-null join key so rows with a null turn or conv_id still match their slice.
    block_key = F.concat_ws(":", null_to_empty(block.cast("string")), "conv_id")
    keyed_df = turns_df.select(
        "conv_id",
        block.alias("block"),
        block_key.alias("block_key"),
        "turn",
        role,
        text,
    )
    sliced_df = lookup_join(
        keyed_df, _assign_slices(keyed_df, slice_turns), ["block_key"], spread_by="text"
    )

    slice_window = Window.partitionBy("conv_id", "slice")
    ordered_window = slice_window.orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "state": F.coalesce(F.lag("role").over(ordered_window), "entry_state"),
        "position": F.coalesce("turns_before", F.lit(0))
        + F.row_number().over(ordered_window)
        - 1,
        "n_turns": F.coalesce("n_turns", F.count("*").over(unbounded_window)),
    }
    return sliced_df.withColumns(window_cols).select(
        "conv_id",
        "position",
        "role",
        template.order.allows(F.col("state"), F.col("role")).alias("in_order"),
        template.render(F.col("role"), F.col("text")).alias("segments"),
        "n_turns",
        "slice",
    )


def _assign_slices(turns_df: DataFrame, slice_turns: int) -> DataFrame:
    """Build a lookup from each block of turn numbers to its `slice` and that slice's starting offset and state.

    Only conversations longer than `slice_turns` are included. Blocks are packed by their actual turn count, so gaps in
    the numbering do not produce undersized slices.
    """
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy(F.col("block").asc_nulls_last())
    blocks_df = (
        turns_df.groupBy("conv_id", "block", "block_key")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .withColumns(
            {
                "turns_before": F.sum("size").over(ordered_window) - F.col("size"),
                "entry_state": F.lag("last_role").over(ordered_window),
                "n_turns": F.sum("size").over(conv_window),
            }
        )
        .where(F.col("n_turns") > slice_turns)
        .withColumn("slice", F.expr(f"turns_before DIV {slice_turns:d}"))
    )
    slice_window = Window.partitionBy("conv_id", "slice").orderBy("turns_before")
    slice_start_cols = (
        F.first(name).over(slice_window).alias(name)
        for name in ("turns_before", "entry_state")
    )
    return rewritten(
        blocks_df.select("block_key", "slice", "n_turns", *slice_start_cols)
    )


def validate_turn_order(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the `first_violation` position and a `well_formed` flag for each conversation from `format_turns`.

    A conversation is well formed if it has no role order violations and ends with a valid closing role.
    """
    first_violation = F.min(F.when(~F.col("in_order"), F.col("position")))
    is_well_formed = first_violation.isNull() & template.order.accepts(
        F.max_by("role", "position")
    )
    return formatted_df.groupBy("conv_id").agg(
        first_violation.alias("first_violation"), is_well_formed.alias("well_formed")
    )


def build_training_samples(formatted_df: DataFrame, max_turns: int = 256) -> DataFrame:
    """Concatenate the turns from `format_turns` into training samples.

    Returns `conv_id`, `first_position`, `whole`, `in_order`, `loss_spans` and `text`. A new sample starts every
    `max_turns` turns and at each slice boundary; `whole` is true if the conversation is short enough to need neither
    split. Spans are measured in code points and are end-exclusive.
    """
    # A single comparison keeps filters on it from being pushed below the shuffle, so whole and split samples can reuse
    # the same exchange.
    is_whole = F.col("n_turns") <= F.when(F.col("slice").isNull(), max_turns).otherwise(
        0
    )
    part = F.expr(f"position DIV {max_turns:d}").alias("part")
    grouped_df = (
        formatted_df.withColumn("whole", is_whole)
        .groupBy("conv_id", "slice", part, "whole")
        .agg(
            F.min("position").alias("first_position"),
            F.bool_and("in_order").alias("in_order"),
            F.flatten(
                F.sort_array(F.collect_list(F.struct("position", "segments")))[
                    "segments"
                ]
            ).alias("segments"),
        )
    )
    spans = _compute_loss_spans(F.col("segments")).alias("loss_spans")
    text = F.array_join("segments.text", "").alias("text")
    return grouped_df.select(
        "conv_id", "first_position", "whole", "in_order", spans, text
    )


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["end"]
        end = acc["end"] + F.length(segment["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment["loss"] & (end > start), extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(segments, initial, add_segment)["spans"]


_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
    "in_order boolean"
)


def compute_sample_digests(
    samples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `build_training_samples` and compute digests for auditing it against the source data.

    Returns one row per conversation with `n_turns`; `turns_sha256` over every role and text, each followed by a
    newline; `loss_chars` and `loss_sha256` over the unescaped text in the loss spans; `formatted_chars`; and
    `in_order`. Whole samples need no further shuffle. SHA-256 is sequential, so the samples of a split conversation
    are streamed through a single task, one at a time.
    """
    ship_library(samples_df.sparkSession.sparkContext)
    schema = StructType(
        [samples_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = (
            sample
            for batch in batches
            for chunk in text_chunks(batch)
            for sample in chunk.to_pylist()
        )
        rows = (
            (conv_id, *_digest_conversation(group, template))
            for conv_id, group in groupby(samples, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, 4096)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    def compute_digests(ordered_df: DataFrame) -> DataFrame:
        return ordered_df.select(
            "conv_id", "in_order", "loss_spans", "text"
        ).mapInArrow(digest_batches, schema)

    split_df = (
        samples_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_position")
    )
    return compute_digests(samples_df.where("whole")).union(compute_digests(split_df))


def _digest_conversation(
    samples: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int, bool]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    in_order = True
    for sample in samples:
        in_order &= sample["in_order"]
        formatted_chars += len(sample["text"])
        for role, text in template.parse(sample["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in sample["loss_spans"]:
            loss_text = template.unescape(sample["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        in_order,
    )
