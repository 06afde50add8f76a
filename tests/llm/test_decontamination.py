import random
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultlake.llm import simhash
from faultlake.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    mutate_text,
    make_df,
    make_documents_from_texts,
    prose,
    add_conflicting_columns,
    words,
)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, pa.schema({"item_id": pa.int64(), "text": pa.string()}))


def test_fingerprints_are_bitwise_majority_of_window_hashes(spark):
    tokens = words(100, seed=1)
    words_df = spark.createDataFrame(pa.table({"words": [tokens]}))
    bigrams_df = spark.createDataFrame(
        pa.table({"one": tokens, "two": [*tokens[1:], None]})
    )
    unigram_hashes, bigram_hashes = zip(
        *bigrams_df.select(F.xxhash64("one"), F.xxhash64("one", "two")).collect()
    )

    expected = set()
    for index, shape in enumerate(simhash.SHAPES):
        hashes, window_size = (
            unigram_hashes if shape.width == 1 else bigram_hashes[:-1]
        ), shape.tiles * shape.stride
        for start in range(0, len(hashes) - window_size + 1, shape.stride):
            bit_counts = [
                sum(value >> bit & 1 for value in hashes[start : start + window_size])
                for bit in range(64)
            ]
            expected.add(
                (
                    index,
                    start,
                    sum(
                        (2 * count > window_size) << bit
                        for bit, count in enumerate(bit_counts)
                    ),
                )
            )

    actual = (
        simhash.window_fingerprints(words_df, "words", range(len(simhash.SHAPES)))
        .drop("words")
        .collect()
    )
    assert {
        (row.shape, row.place, row.fingerprint % 2**64) for row in actual
    } == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_fingerprints_within_hamming_radius_match_an_index_key(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(2000)]
    flipped = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in fingerprints
    ]
    table = pa.table(
        {
            "one": [value - 2**63 for value in fingerprints],
            "two": [value - 2**63 for value in flipped],
        }
    )
    keys_df = spark.createDataFrame(table).select(
        *(simhash.block_keys(F.lit(2), F.col(name)) for name in ("one", "two"))
    )
    flip_masks = set(simhash.block_flip_masks(radius))
    assert all(
        any(a ^ b in flip_masks for a, b in zip(left, right))
        for left, right in keys_df.collect()
    )


def test_finds_verbatim_items_at_any_length_and_offset(spark, as_if_large):
    lengths = [1, 2, 3, 4, 7, 8, 11, 12, 23, 24, 47, 48, 95, 96, 300]
    items = [(length, prose(length, seed=length)) for length in lengths]
    rows = [
        (
            1000 * length + offset,
            f"{prose(offset, 500 + offset)} {text} {prose(offset % 3 * 20, 600)}",
        )
        for length, text in items
        for offset in range(25)
    ]
    docs_df = make_documents_df(
        spark, [*rows, *((-seed, prose(200, seed)) for seed in range(700, 720))]
    )
    leaks = find_leaks(
        docs_df,
        make_benchmark_df(spark, items),
        LeakSearchConfig(index_shard_rows=20_000),
    ).collect()
    actual = {
        (row.doc_id, row.item_id, row.start_word, row.similarity) for row in leaks
    }
    assert actual == {
        (doc_id, doc_id // 1000, doc_id % 1000, 1.0) for doc_id, _ in rows
    }


def test_flags_near_duplicates_but_not_short_quotations(spark):
    item = prose(40, seed=1)
    mutated = mutate_text(item, changes=1, seed=2)
    passages = [
        item.upper().replace(" ", ",\n "),
        mutated,
        " ".join(item.split()[:15]),
        " ".join(random.Random(3).sample(item.split(), 40)),
    ]
    texts = [f"{prose(30, 8)} {passage} {prose(30, 9)}" for passage in passages]
    texts += [f"{prose(30_000, 10)} {item}", item.split(" ", 3)[3], *EDGE_CASE_TEXTS]
    benchmark_df = make_benchmark_df(
        spark, [(9, item), (7, item), (7, item), (1, None), (2, ""), (3, "?!")]
    )
    docs_df = add_conflicting_columns(
        make_documents_from_texts(spark, texts),
        "words",
        "similarity",
        "text_hash",
        "key",
    )
    report = collect_by_id(
        contamination_report(docs_df, add_conflicting_columns(benchmark_df, "item_key"))
    )

    def get_shingles(text):
        return set(map(" ".join, zip(text.split(), text.split()[1:])))

    intersection = get_shingles(item) & get_shingles(mutated)
    union = get_shingles(item) | get_shingles(mutated)
    assert len(report) == len(texts)
    assert {doc_id for doc_id, row in report.items() if row.contaminated} == {
        0,
        1,
        4,
        5,
    }
    assert report[1].similarity == pytest.approx(
        sum(map(len, intersection)) / sum(map(len, union))
    )
    assert report[0][1:] == (True, 2, 7, 1.0)
    assert report[2][1:] == (False, 0, None, 0.0)


def brute_force_max_similarity(doc, item):
    """Return the highest weighted Jaccard similarity between `item` and any passage of `doc`, both lists of words."""
    shingles = list(map(" ".join, zip(doc, doc[1:])))
    item_shingles = set(map(" ".join, zip(item, item[1:])))
    passages = (
        set(shingles[start:end])
        for start, end in combinations(range(len(shingles) + 1), 2)
    )
    return max(
        sum(map(len, passage & item_shingles)) / sum(map(len, passage | item_shingles))
        for passage in passages
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.7])
def test_near_duplicate_search_matches_brute_force(spark, min_similarity):
    # The items and their mutated copies are synthetic. The last item repeats a small vocabulary.
    rng = random.Random(1)
    items = {length: words(length, seed=length) for length in (8, 15, 24, 31, 40, 59)}
    items[30] = rng.choices(words(6, seed=30), k=30)
    texts, expected = [], {}
    for item_id, item in items.items():
        for position, n_edits in product(range(len(item)), (1, 2, 3)):
            mutated = list(item)
            for i in (position, *rng.sample(range(len(item)), n_edits - 1)):
                n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1), (0, 3)])
                mutated[i : i + n_removed] = words(
                    n_added, seed=rng.randrange(100, 10**9)
                )
            doc = [
                *words(rng.randrange(25), 97),
                *mutated,
                *words(rng.randrange(6), 98),
                *rng.choices(item, k=3),
            ]
            if (similarity := brute_force_max_similarity(doc, item)) >= min_similarity:
                expected[len(texts), item_id] = similarity
            texts.append(" ".join([*words(rng.randrange(400), 99), *doc]))

    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
    )
    for config in (
        LeakSearchConfig(min_similarity),
        LeakSearchConfig(min_similarity, index_shard_rows=100),
    ):
        leaks = find_leaks(
            make_documents_from_texts(spark, texts), benchmark_df, config
        ).collect()
        assert len(leaks) == len(expected)
        assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == expected


def test_quotation_similarity_is_item_coverage_regardless_of_context(spark):
    # The synthetic words have the same length so that all 58 shingles have equal weight.
    item = [f"w{i:04}" for i in range(59)]
    spans = list(product((0, 7, 14), (41, 42, 45)))
    docs_df = make_documents_from_texts(
        spark,
        [
            " ".join([*words(30, 8), *item[start : start + count], *words(30, 9)])
            for start, count in spans
        ],
    )
    leaks = find_leaks(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item))])
    ).collect()
    expected = {
        (doc_id, 30, (count - 1) / 58)
        for doc_id, (_, count) in enumerate(spans)
        if count > 41
    }
    assert {(row.doc_id, row.start_word, row.similarity) for row in leaks} == expected


def test_drops_only_contaminated_rows_when_ids_are_duplicated_or_null(spark):
    item, clean = prose(20, seed=1), prose(50, seed=2)
    rows = [
        (1, item),
        (1, item),
        (1, clean),
        (None, item),
        (None, clean),
        (2, None),
        (2, None),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "doc", "text_hash", "passage"
    )
    result_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(None, item)]))
    assert result_df.columns == docs_df.columns
    assert sorted((row[:2] for row in result_df.collect()), key=str) == [
        (1, clean),
        (2, None),
        (2, None),
        (None, clean),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents_from_texts(spark, ["some text"]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
    assert (
        contamination_report(
            make_documents_from_texts(spark, []),
            make_benchmark_df(spark, [(1, "an item")]),
        ).count()
        == 0
    )
