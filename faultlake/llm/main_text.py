"""Extract the main text of web pages using a conditional random field (CRF) over the DOM tree.

Each node is classified as content or boilerplate. Unary potentials score a node from its own features, and pairwise
potentials couple parent and child labels, so a one-word paragraph is kept with its article while a well-written comment
is dropped with its thread. Sum-product belief propagation computes the marginals, and text blocks with a high marginal
probability are kept. Extraction requires no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.llm import dom, dom_features
from faultlake.llm.batches import map_texts, sizes_to_offsets
from faultlake.llm.patience import align
from faultlake.llm.tree_crf import TreeCrf, fit_tree_crf


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Return `html` and a weak `main_text` label for pages with exactly one `article` element.

    The label is the article's text, excluding nested navigation, asides, footers and forms. These labels need no
    annotation but are noisy; manually labelled pages produce a better model.
    """

    def label_batch(html_batch: pa.Array) -> list:
        return [
            [_extract_article_text(dom.parse(html)) for html in html_batch.to_pylist()]
        ]

    return map_texts(
        pages_df, "html", label_batch, "main_text string", keep=["html"]
    ).filter(F.col("main_text").isNotNull())


def _extract_article_text(page: dom.Page) -> str | None:
    if sum(node.tag == "article" for node in page.nodes) != 1:
        return None
    in_article = [False]
    for node in page.nodes[1:]:
        is_boilerplate = node.tag in ("nav", "aside", "footer", "form")
        in_article.append(
            node.tag == "article" or (in_article[node.parent] and not is_boilerplate)
        )
    return _join_content_text(page, in_article)


def _join_content_text(page: dom.Page, is_content: Sequence[bool]) -> str:
    return "\n".join(
        node.text
        for node, is_selected in zip(page.nodes, is_content)
        if is_selected and node.text
    )


def train_extractor(
    labelled_df: DataFrame, sample_size: int = 2000, max_sample_bytes: int = 1 << 26
) -> TreeCrf:
    """Train the CRF on `html` pages and their `main_text` labels, which have one text block per line.

    Pages are sampled by hash, up to `sample_size` distinct pages and `max_sample_bytes` in total. Rows with a null in
    either column are dropped. Raises `ValueError` if the sample is empty.
    """
    valid_df = labelled_df.select(
        "html", "main_text", F.xxhash64("html", "main_text").alias("draw")
    ).dropna()
    sizes_df = valid_df.select(
        "draw", F.octet_length("html") + F.octet_length("main_text")
    ).distinct()
    sampled_hashes = []
    remaining_bytes = max_sample_bytes
    for page_hash, size in sizes_df.orderBy("draw").limit(sample_size).collect():
        if size <= remaining_bytes:
            sampled_hashes.append(page_hash)
            remaining_bytes -= size
    if not sampled_hashes:
        raise ValueError("There is no labelled page to learn from")
    sample_keys_df = F.broadcast(
        labelled_df.sparkSession.createDataFrame(pa.table({"draw": sampled_hashes}))
    )
    sample = sorted(
        valid_df.join(sample_keys_df, "draw", "left_semi").distinct().collect()
    )

    pages = [dom.parse(row.html) for row in sample]
    labels = np.concatenate(
        [_label_nodes(page, row.main_text) for page, row in zip(pages, sample)]
    )
    return fit_tree_crf(
        dom_features.extract_features(pages),
        labels,
        dom_features.N_FEATURES,
        dom_features.N_EDGE_KINDS,
    )


def _label_nodes(page: dom.Page, main_text: str) -> np.ndarray:
    """Label text blocks that align with a line of `main_text`, and their ancestor elements, as content."""
    block_indices = [index for index, node in enumerate(page.nodes) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    is_matched = np.zeros(len(page.nodes), bool)
    is_matched[
        [
            block_indices[block]
            for block, _ in align(
                [page.nodes[index].text for index in block_indices], lines
            )
        ]
    ] = True
    cumulative_matches = sizes_to_offsets(is_matched)
    return (
        cumulative_matches[[node.end for node in page.nodes]] > cumulative_matches[:-1]
    )


def extract_main_text_batch(
    html_batch: Sequence[str], model: TreeCrf, min_marginal: float = 0.5
) -> list[str]:
    """Return the main text of each page in a batch. See `extract_main_text` for the output format."""
    pages = list(map(dom.parse, html_batch))
    is_content = (
        model.infer(dom_features.extract_features(pages)).on >= min_marginal
    ).tolist()
    offsets = sizes_to_offsets([len(page.nodes) for page in pages]).tolist()
    return [
        _join_content_text(page, is_content[start:end])
        for page, start, end in zip(pages, offsets, offsets[1:])
    ]


def extract_main_text(
    pages_df: DataFrame,
    model: TreeCrf,
    keep: Sequence[str] = ("page_id", "url"),
    min_marginal: float = 0.5,
) -> DataFrame:
    """Return the `keep` columns and the main `text` extracted from each row's full `html`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order; a `br` ends a block. Null, empty and content-free pages produce an empty string.
    Duplicate rows are processed independently, the `keep` columns may be null, and other columns are ignored.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [extract_main_text_batch(html_batch.to_pylist(), model, min_marginal)]

    return map_texts(pages_df, "html", extract_batch, "text string", keep)
