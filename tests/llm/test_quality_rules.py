import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from faultlake.llm import quantile_sketch
from faultlake.llm.quality_rules import (
    assess_quality,
    drop_low_quality,
    fit_fences,
    sketch_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    prose,
    add_conflicting_columns,
    words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "A\t", "\n", "\r\n", "é#", " ", "😀 "]
    repeated_passage = prose(15, 1)
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9)),
        *(prose(count, 2) for count in (19, 20)),
        *(
            f"{repeated_passage} {prose(count, 3)} {repeated_passage}"
            for count in (69, 70)
        ),
        f"{prose(40_000, 4)} {prose(9, 4)}",
    ]
    rows_by_id = collect_by_id(
        assess_quality(
            add_conflicting_columns(
                make_documents_from_texts(spark, texts), "counts", "kept", "group"
            )
        )
    )
    counts = [
        tuple(rows_by_id[doc_id][name] for name in COUNT_COLUMNS)
        for doc_id in range(len(texts))
    ]
    assert counts == list(map(brute_force, texts))
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())


def with_symbols(seed):
    return " ".join(f"#{word[1:]}" for word in words(80, seed))


def long_words(seed):
    return " ".join(word * 3 for word in words(80, seed))


def make_baseline_rows():
    text_factories = {
        ("en", "news"): lambda seed: prose(80, seed),
        ("en", "code"): with_symbols,
        (None, None): long_words,
    }
    return [
        (1000 * group_index + seed, make_text(seed), *group)
        for group_index, (group, make_text) in enumerate(text_factories.items(), 1)
        for seed in range(500 if group[1] == "news" else 60)
    ]


def test_outliers_are_detected_per_group(spark, as_if_large):
    outlier_rows = [
        (1, with_symbols(1), "en", "news"),
        (2, long_words(1), "en", "news"),
        (3, prose(80, 1), None, None),
        (4, prose(80, 1).upper(), "en", "news"),
        (5, "\n".join(f"{word}\nmenu\nhome" for word in words(30, 1)), "en", "news"),
        (6, with_symbols(1), "en", "tiny source"),
        (7, with_symbols(1), "tiny language", "news"),
    ]
    rows_by_id = collect_by_id(
        assess_quality(make_documents_df(spark, [*make_baseline_rows(), *outlier_rows]))
    )
    assert {
        doc_id: row.outliers for doc_id, row in rows_by_id.items() if not row.kept
    } == {
        1: ["symbols_per_word"],
        2: ["word_length"],
        3: ["word_length"],
        4: ["capital_share"],
        5: ["repeated_line_share"],
        6: ["symbols_per_word"],
        7: ["symbols_per_word"],
    }


def test_precomputed_fences_filter_without_udfs_and_preserve_columns(spark):
    fences = fit_fences(sketch_signals(make_documents_df(spark, make_baseline_rows())))
    valid_row = (None, prose(80, 1), "unseen", "unseen")
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [valid_row, valid_row, (1, with_symbols(1), "unseen", None), (2, None)],
        ),
        "doc",
        "scope",
    )
    filtered_df = drop_low_quality(docs_df, fences=fences)
    assert filtered_df.columns == docs_df.columns
    assert [row[:4] for row in filtered_df.collect()] == [valid_row, valid_row]
    assert not re.search(
        "Python|Arrow|Pandas",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_drop_low_quality_handles_empty_input(spark):
    assert drop_low_quality(make_documents_from_texts(spark, [])).count() == 0


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    rng = random.Random(1)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(2700)])
    input_df = spark.createDataFrame(
        pa.table(
            {"part": [rng.randrange(5) for _ in range(3001)], "value": [*values, None]}
        )
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(input_df, ["part"], "value"), []
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.build_sketches(input_df, [], "value").collect()
    )

    quantiles = {"low": 0.05, "quartile": 0.25, "median": 0.5, "top": 1.0}
    estimates = quantile_sketch.estimate_quantiles(merged_df, [], quantiles).first()
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            values[math.ceil(quantile * 3000) - 1], rel=quantile_sketch.RELATIVE_ERROR
        )
