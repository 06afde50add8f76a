"""All HTML pages in this module are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from faultlake.llm import dom
from faultlake.llm.main_text import (
    extract_main_text,
    label_by_markup,
    extract_main_text_batch,
    train_extractor,
)
from faultlake.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpus import make_df, prose, add_conflicting_columns

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELLED_PAGE_SCHEMA = pa.schema({"html": pa.string(), "main_text": pa.string()})


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<P>e<br>f", ["a bc d", "e", "f"]),
        ("<p>&lt;p&gt; &amp;amp; &eacute;&#x1F600; 1 < 2", ["<p> &amp; é😀 1 < 2"]),
        (
            '<title>t</title><script>x="</p><p>no"</SCRIPT ><style>p{}</style>yes<!-- <p>no -->',
            ["yes"],
        ),
        ("<div title='a > b' data-x=\"<p>\">one</span></div></div>two", ["one", "two"]),
        (
            '<div hidden><p>no</div><p style="display: none">no<p>a<span hidden>no</span>b',
            ["ab"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>a<svg/>b<button>no</button><iframe>c", ["abc"]),
        ("<p>kept<script>never closed", ["kept"]),
        ('<p>kept<a href="never closed', ["kept"]),
        (f"<p>a&#{'9' * 5000};b", ["a�b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(11),
)
def test_parse_extracts_text_blocks(source, blocks):
    assert [node.text for node in dom.parse(source).nodes if node.text] == blocks


def test_belief_propagation_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    parent = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    forest = Forest(
        parent, depth, rng.integers(6, size=(9, 2)), rng.integers(3, size=9)
    )
    model = TreeCrf(rng.normal(size=6), 2 * rng.normal(size=(3, 2)))

    states = np.array(list(product([0, 1], repeat=9)))
    parent_states = states[:, parent] * (parent >= 0)
    node_scores = states * model.feature_weights[forest.features].sum(axis=1)
    weights = np.exp(
        (
            node_scores + parent_states * model.edge_weights[forest.edge_kind, states]
        ).sum(axis=1)
    )
    beliefs = model.infer(forest)
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()))
    assert beliefs.on == pytest.approx(weights @ states / weights.sum())
    assert beliefs.on_with_parent == pytest.approx(
        weights @ (states * parent_states) / weights.sum()
    )


def page(seed, paragraphs=None):
    """Return (html, main_text) for a page that uses semantic tags for odd seeds and plain divs for even seeds."""
    rng = random.Random(seed)

    def random_text(max_words):
        return prose(rng.randint(1, max_words), rng.getrandbits(30))

    def wrap_region(tag, inner_html):
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if seed % 2
            else f"<div>{inner_html}</div>"
        )

    title = random_text(6)
    lines = [
        f"{random_text(rng.choice([2, 60]))}."
        for _ in range(paragraphs or rng.randint(2, 9))
    ]
    comments = "".join(
        f"<div><b>{random_text(2)}</b><p>{random_text(70)}.</p></div>"
        for _ in range(rng.randrange(5))
    )
    parts = [
        wrap_region(
            "nav", "".join(f'<li><a href="/">{random_text(2)}</a>' for _ in range(4))
        ),
        wrap_region(
            "article",
            f"<h1>{title}</h1><div class=ad>{random_text(20)}.</div>"
            + "".join(f"<p>{line}" for line in lines),
        ),
        wrap_region("section id=comments", comments),
        wrap_region("footer", f"&copy; {random_text(20)}."),
    ]
    return "".join(parts), "\n".join([title, *lines])


@pytest.fixture(scope="module")
def model(spark):
    labelled_pages = [
        *map(page, range(300)),
        page(0),
        (None, "text"),
        ("<p>unlabelled", None),
        ("", ""),
    ]
    return train_extractor(
        make_df(spark, labelled_pages, LABELLED_PAGE_SCHEMA), sample_size=250
    )


def test_exact_match_accuracy_on_held_out_pages(model):
    sources, expected = zip(*map(page, range(1000, 1200)))
    assert (
        np.mean(
            [
                actual == text
                for actual, text in zip(
                    extract_main_text_batch(sources, model), expected
                )
            ]
        )
        >= 0.97
    )


def test_extracts_full_main_text_for_every_row(spark, model):
    (short_html, short_text), (long_html, long_text) = page(2001), page(
        2003, paragraphs=12_000
    )
    rows = [
        (1, "u", short_html),
        (1, "u", short_html),
        (None, None, long_html),
        (2, "u", None),
        (3, "u", ""),
        (4, "u", "<div></div>"),
    ]
    actual = extract_main_text(
        add_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA), "text"), model
    ).collect()
    expected = (
        [(1, "u", short_text)] * 2
        + [(page_id, "u", "") for page_id in (2, 3, 4)]
        + [(None, None, long_text)]
    )
    assert sorted(map(tuple, actual), key=str) == expected
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA), model).count() == 0


def test_extraction_handles_malformed_html(model):
    rng = random.Random(1)
    fragments = [
        *"<>/=\"'&! é",
        "<p>",
        "</p>",
        "<a href=",
        "<td>",
        "<h1>",
        "</div>",
        "<div hidden>",
        "<!--",
    ]
    fragments += ["</body>", "<li"]
    sources = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    assert extract_main_text_batch(sources, model)[:50] == [
        extract_main_text_batch([source], model)[0] for source in sources[:50]
    ]


def test_label_by_markup_labels_only_single_article_pages(spark):
    sources = [
        "a<article>b<nav>c</nav><p>d</article>",
        "<article>a</article><article>b</article>",
        "<p>a",
        None,
    ]
    labelled_df = label_by_markup(
        make_df(spark, [(1, "u", source) for source in sources], PAGE_SCHEMA)
    )
    assert labelled_df.collect() == [(sources[0], "b\nd")]


def test_training_without_labelled_pages_raises(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(make_df(spark, [], LABELLED_PAGE_SCHEMA))
