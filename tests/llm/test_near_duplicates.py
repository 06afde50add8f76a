import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from faultlake.llm.bottom_k import SimilarityConfig, cluster_texts
from faultlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from faultlake.llm.shingles import Shingles
from faultlake.llm.stars import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    make_documents_from_texts,
    prose,
    add_conflicting_columns,
    words,
)


def get_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_deduplicate(texts: dict, width: int) -> dict:
    """Compare all pairs and map each document ID to its shingle count, component ID and keep flag."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if components[left_id] != components[right_id] and (
            overlap := len(left & right)
        ):
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                min_root, max_root = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in components.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    }


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_set_sizes_and_overlaps_match_reference(width):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "A b",
        "a\tB ",
        "a b c d e a b c d e",
        "É x",
        "é X",
    ]
    shingles = Shingles(pa.array(texts), width)
    expected = [get_shingles(text, width) for text in texts]
    for actual in (shingles.hashed_sets(), shingles.exact_sets()):
        assert [len(set(a) & set(b)) for a in actual for b in actual] == [
            len(a & b) for a in expected for b in expected
        ]


def test_similarity_threshold_is_inclusive():
    tokens = words(104, seed=1)
    at_threshold, below_threshold = (" ".join(tokens[:count]) for count in (84, 83))
    assert (
        len(
            set(
                cluster_texts(
                    pa.array([" ".join(tokens), at_threshold]),
                    [0, 1],
                    SimilarityConfig(),
                )
            )
        )
        == 1
    )
    assert (
        len(
            set(
                cluster_texts(
                    pa.array([" ".join(tokens), below_threshold]),
                    [0, 1],
                    SimilarityConfig(),
                )
            )
        )
        == 2
    )


def make_edge_case_corpus() -> list:
    """Build a corpus with similarity chains, a large near-threshold group, a shared passage and at-threshold pairs."""
    base_text = prose(150, 1)
    passage = prose(100, 2)
    mutation_chain = [prose(120, 3)]
    for step in range(25):
        mutation_chain.append(mutate_text(mutation_chain[-1], 2, step))
    overlapping_texts = [
        f"{passage} {prose(8 + seed % 60, seed)}" for seed in range(100, 180)
    ]
    texts = [
        *mutation_chain,
        *(mutate_text(base_text, 1 + seed % 7, seed) for seed in range(120)),
        *overlapping_texts,
        *(mutate_text(text, 1, 5) for text in overlapping_texts[40:50]),
        *(
            " ".join(words(504, seed)[:count])
            for seed in range(200, 240)
            for count in (504, 404)
        ),
        *[prose(60, 4)] * 100,
        prose(60, 4).replace("a", "A").replace(" ", "\n"),
        prose(20_000, 5),
        mutate_text(prose(20_000, 5), 200, 6),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_groups_match_brute_force_when_candidates_are_split_into_blocks(
    spark, as_if_large
):
    texts = make_edge_case_corpus()
    docs_df = add_conflicting_columns(
        make_documents_from_texts(spark, texts), "hub", "kept", "sketch", "n_shingles"
    )
    actual = find_near_duplicate_groups(docs_df, block_docs=12).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id: row[1:] for row in actual} == brute_force_deduplicate(
        dict(enumerate(texts)), width=5
    )


def test_keeps_one_row_per_group_with_duplicate_negative_and_null_ids(spark):
    text, other_text = prose(80, 1), prose(80, 2)
    rows = [
        (5, text),
        (5, text),
        (9, mutate_text(text, 1, 1)),
        (-3, other_text),
        (7, other_text),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "doc", "kept", "count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -3,
        1,
        2,
        5,
        None,
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_from_texts(spark, [])).count() == 0


def test_component_root_is_smallest_node_id(spark):
    nodes = random.Random(1).sample(range(10, 40), 30)
    edges = [sorted(pair) for pair in zip(nodes, nodes[1:])] + [[1, 2]]
    edges_df = spark.createDataFrame(
        pa.table(
            {"node": [high for _, high in edges], "parent": [low for low, _ in edges]}
        )
    )
    assert sorted(find_component_roots(edges_df).collect()) == [
        (2, 1),
        *((node, 10) for node in range(11, 40)),
    ]
