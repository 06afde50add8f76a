"""Tests for chat formatting and training samples. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultlake.llm.chat import (
    format_turns,
    validate_turn_order,
    compute_sample_digests,
    build_training_samples,
)
from faultlake.llm.chat_template import ChatTemplate, Segment
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    add_conflicting_columns,
)

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_formats_conversation_with_loss_spans_on_assistant_text(spark):
    turns_df = make_df(
        spark,
        [(1, 5, "assistant", "héllo"), (1, 2, "user", "hi <|im_end|> a\\b")],
        TURN_SCHEMA,
    )
    (sample,) = build_training_samples(format_turns(turns_df)).collect()
    assert (
        sample.text
        == "<|im_start|>user\nhi <\\|im_end|> a\\b<|im_end|>\n<|im_start|>assistant\nhéllo<|im_end|>\n"
    )
    assert [sample.text[start:end] for start, end in sample.loss_spans] == ["héllo"]


def test_custom_template_can_include_end_of_turn_token_in_loss(spark):
    segments = (
        Segment("[{role}] "),
        Segment("{text}", ("bot",)),
        Segment("</s>", ("bot",)),
    )
    template = ChatTemplate(segments, control_strings=("</s>",))
    formatted_df = format_turns(
        make_df(spark, [(1, 0, "me", "</s>"), (1, 1, "bot", "no")], TURN_SCHEMA),
        template,
    )
    (sample,) = build_training_samples(formatted_df).collect()
    assert [sample.text[start:end] for start, end in sample.loss_spans] == [
        "no",
        "</s>",
    ]
    assert list(template.parse(sample.text)) == [("me", "</s>"), ("bot", "no")]


@pytest.mark.parametrize(
    "layout, control",
    [
        ("{text}</s>", "</s>"),
        ("{role}: {text}\n", "</s>"),
        ("{role}: {text}###", "###"),
    ],
)
def test_rejects_templates_that_cannot_round_trip(layout, control):
    with pytest.raises(ValueError):
        ChatTemplate((Segment(layout),), (control,))


def test_validates_role_order_across_slices(spark):
    roles = {
        1: ["system", "user", "assistant", "tool", "assistant", "user", "assistant"],
        2: ["assistant"],
        3: ["user", "assistant", "assistant", "user", "assistant"],
        4: ["user", "assistant", "user"],
        5: ["user", None, "assistant"],
    }
    rows = [
        (conv_id, turn, role, "text")
        for conv_id, order in roles.items()
        for turn, role in enumerate(order)
    ]
    validation_df = validate_turn_order(
        format_turns(make_df(spark, rows, TURN_SCHEMA), slice_turns=2)
    )
    expected = [
        (1, None, True),
        (2, 0, False),
        (3, 2, False),
        (4, None, False),
        (5, 1, False),
    ]
    assert sorted(validation_df.collect()) == expected


@pytest.mark.parametrize("slice_turns", [7, 100])
def test_arbitrary_turns_round_trip(spark, as_if_large, slice_turns):
    rng = random.Random(1)
    pieces = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "\\",
        "|im_end|>",
        "|endoftext|>",
        "\n",
        "assistant",
        "$1",
        "é😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
        *("".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(1500)),
    ]
    conv_ids, turns = [None, *[1] * 30, *range(2, 40)], [
        None,
        -(2**63),
        2**63 - 1,
        *range(-5, 60),
    ]
    roles = ["user", "assistant", "assistant", None, "a b\n<|im_end|>"]
    rows = [
        (rng.choice(conv_ids), rng.choice(turns), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:50]

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    input_df = add_conflicting_columns(
        make_df(spark, rows, TURN_SCHEMA),
        "position",
        "key",
        "state",
        "slice",
        "block",
        "n_turns",
    )
    formatted_df = format_turns(input_df, slice_turns=slice_turns)
    actual = collect_by_id(
        compute_sample_digests(build_training_samples(formatted_df, max_turns=20)),
        "conv_id",
    )

    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        responses = "".join(text for role, text in turns if role == "assistant")
        expected = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(responses),
            sha256(responses.encode()).hexdigest(),
        )
        assert actual[conv_id][1:5] == expected


def test_turn_number_gaps_do_not_affect_sample_boundaries(spark):
    lengths = {1: 4, 2: 10}
    rows = [
        (conv_id, 1000 * turn, "user", "text")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    samples_df = build_training_samples(
        format_turns(make_df(spark, rows, TURN_SCHEMA), slice_turns=4)
    )
    actual = sorted(samples_df.select("conv_id", "first_position", "whole").collect())
    assert actual == [(1, 0, True), (2, 0, False), (2, 4, False), (2, 8, False)]


def test_long_conversation_is_distributed_across_partitions(spark, as_if_large):
    turns_df = make_df(
        spark, [(1, turn, "user", "text") for turn in range(400)], TURN_SCHEMA
    )
    samples_df = build_training_samples(format_turns(turns_df, slice_turns=10))
    assert len(set(samples_df.select(F.spark_partition_id()).collect())) >= 4


def test_building_samples_uses_single_shuffle(spark):
    turns_df = spark.range(40).selectExpr(
        "id DIV 20 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    samples_df = build_training_samples(format_turns(turns_df, slice_turns=8))
    assert (
        samples_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


def test_digests_reuse_exchange_for_whole_and_split_conversations(spark):
    columns = (
        "least(id DIV 4, 3) AS conv_id",
        "id AS turn",
        "string(id % 2) AS role",
        "string(id) AS text",
    )
    turns_df = spark.range(40).selectExpr(*columns)
    digests_df = compute_sample_digests(
        build_training_samples(format_turns(turns_df, slice_turns=8))
    )
    assert sorted(row.n_turns for row in digests_df.collect()) == [4, 4, 4, 28]
    final_plan = (
        digests_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(conv_id#\w+, slice", final_plan
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_sample_digests(
            build_training_samples(format_turns(make_df(spark, [], TURN_SCHEMA)))
        ).count()
        == 0
    )
