"""Extract markup, text and position features from DOM nodes for the main-text model.

All features are low-cardinality categoricals, computed with vectorised operations over all pages in a batch.
"""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from faultlake.llm.batches import sizes_to_offsets
from faultlake.llm.dom import TEXT, Page
from faultlake.llm.tree_crf import Forest, group_nodes_by_depth

# Tags grouped by structural role. Unlisted tags default to "division".
_TAG_GROUPS = {
    "division": "div center",
    "text": TEXT,
    "page": "body",
    "article": "article",
    "main": "main",
    "section": "section details",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary caption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table tr",
    "cell": "td th",
    "quotation": "blockquote pre figure figcaption",
    "header": "header",
    "margin": "nav menu aside footer address dialog search",
    "form": "form fieldset legend",
}
_TAG_GROUP_IDS = {name: group_id for group_id, name in enumerate(_TAG_GROUPS)}
_TAG_TO_GROUP_ID = {
    tag: _TAG_GROUP_IDS[name]
    for name, tags in _TAG_GROUPS.items()
    for tag in tags.split()
}

# Keywords that commonly identify page regions in class names, ids and roles. The first matching group is used.
_NAME_GROUPS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus reviews feedback",
    "boilerplate": """ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner
        nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar masthead skip
        footer foot bottom contentinfo copyright legal disclaimer sidebar side aside rail widget complementary
        related recommended popular trending teaser share sharing social tags
        cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login search""",
    "heading": "header head top meta byline author date",
    "content": "article articlebody body content entry main post story text prose",
}
_NAME_GROUP_IDS = {name: group_id for group_id, name in enumerate(_NAME_GROUPS, 1)}
# Names such as has-sidebar and comments-open describe the page's state rather than the element itself.
_STATE_NAME = re.compile(
    r"\b(?:has|with|without|no|tag|category)-\S+|\b\w+-(?:open|closed|free|enabled|disabled)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Phrases that indicate short notices and comment-section boilerplate.
_BOILERPLATE_CUES = re.compile(
    r"©|copyright|rights reserved|cookies|privacy|newsletter|subscribe|sign (?:in|up)|log ?in|advertisement|sponsored"
    r"|comments?\b|reply|(?:says|said|wrote):|share this|related|read more|posted (?:by|on)| ago\b"
)
_CUE_CHARS = 300
_PROSE_CHARS = 60

_VALUES_PER_FEATURE = 128
N_FEATURES = 22 * _VALUES_PER_FEATURE
N_EDGE_KINDS = len(_TAG_GROUPS)

_BEFORE, _AROUND, _AT, _INSIDE, _AFTER, _NOWHERE = range(6)


@lru_cache(maxsize=4096)
def _get_name_group_id(names: str) -> int:
    words = {word.lower() for word in _NAME_WORD.findall(_STATE_NAME.sub("", names))}
    return next(
        (
            _NAME_GROUP_IDS[group]
            for group, keywords in _NAME_GROUPS.items()
            if not words.isdisjoint(keywords.split())
        ),
        0,
    )


def _extract_text_features(text: str, title: str) -> tuple[int, bool, bool, bool, bool]:
    if not text:
        return 0, False, False, False, False
    has_cue = (
        len(text) <= _CUE_CHARS and _BOILERPLATE_CUES.search(text.lower()) is not None
    )
    return (
        len(text),
        text[-1] in '.!?"”…。',
        has_cue,
        "©" in text[:20],
        3 * len(text) >= len(title) and text in title,
    )


class _Layout:
    """Columnar view of the nodes in a batch of pages, with each page's landmarks (headline, core and lead)."""

    def __init__(self, pages: Sequence[Page]):
        rows = [
            (
                n.parent,
                n.depth,
                n.end,
                _TAG_TO_GROUP_ID.get(n.tag, 0),
                _get_name_group_id(n.names),
                n.link_chars,
                n.controls,
            )
            + _extract_text_features(n.text, page.title)
            for page in pages
            for n in page.nodes
        ]
        columns = np.array(rows, np.int64).reshape(-1, 12).T
        (
            parent,
            self.depth,
            end,
            self.part,
            self.name,
            link_chars,
            controls,
            *text_features,
        ) = columns
        chars, self.ends_sentence, cues, self.is_credit, in_title = text_features
        sizes = [len(page.nodes) for page in pages]
        self.roots = sizes_to_offsets(sizes)[:-1]
        self.index = np.arange(len(rows))
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.root = self.roots[self.page]
        self.parent, self.end = np.maximum(parent, 0) + self.root, end + self.root
        self.levels = group_nodes_by_depth(self.depth)

        self.is_text = self.part == _TAG_GROUP_IDS["text"]
        self.chars, self.link_chars, self.blocks = (
            self.below(chars),
            self.below(link_chars),
            self.below(self.is_text),
        )
        self.controls, self.cues, self.titles = (
            self.below(controls),
            self.below(cues),
            self.below(in_title),
        )
        self.prose = self.chars - self.link_chars
        self.is_marginal = np.isin(
            self.part, [_TAG_GROUP_IDS["margin"], _TAG_GROUP_IDS["form"]]
        ) | np.isin(
            self.name, [_NAME_GROUP_IDS["comments"], _NAME_GROUP_IDS["boilerplate"]]
        )
        self.is_central = np.isin(
            self.part, [_TAG_GROUP_IDS["article"], _TAG_GROUP_IDS["main"]]
        ) | (self.name == _NAME_GROUP_IDS["content"])
        self.container = self._containers()
        self.headline = self._headlines()
        self.core, self.lead = self._cores()

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        totals = values.astype(np.int64)
        for nodes in self.levels:
            totals[nodes] += totals[self.parent[nodes]]
        return totals

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's first top-scoring node, or -1 if no score is positive."""
        top_nodes = np.lexsort((-scores, self.page))[self.roots]
        return np.where(scores[top_nodes] > 0, top_nodes, -1)[self.page]

    def relation(self, landmark: np.ndarray) -> np.ndarray:
        conditions = [
            landmark < 0,
            self.index == landmark,
            self.end <= landmark,
            self.index < landmark,
        ]
        inside_or_after = np.where(self.index < self.end[landmark], _INSIDE, _AFTER)
        return np.select(conditions, [_NOWHERE, _AT, _BEFORE, _AROUND], inside_or_after)

    def _containers(self) -> np.ndarray:
        """Return each node's nearest multi-block or content ancestor, skipping paragraphs, lists and quotations."""
        is_text_element = np.isin(
            self.part,
            [
                _TAG_GROUP_IDS["paragraph"],
                _TAG_GROUP_IDS["list"],
                _TAG_GROUP_IDS["quotation"],
            ],
        )
        is_container = ((self.blocks > 1) | self.is_central) & ~is_text_element
        container = self.root.copy()
        for nodes in self.levels:
            parents = self.parent[nodes]
            container[nodes] = np.where(
                is_container[parents], parents, container[parents]
            )
        return container

    def _headlines(self) -> np.ndarray:
        parent_group = self.part[self.parent]
        base_scores = (
            4.0 * (parent_group == _TAG_GROUP_IDS["headline"])
            + (parent_group == _TAG_GROUP_IDS["heading"])
            + 4 * self.titles
        )
        penalty = (
            self.above(self.is_marginal)
            + (2 * self.link_chars > self.chars)
            + (self.chars < 20) / 2
        )
        return self.best(
            self.is_text
            * base_scores
            * (1 + (self.above(self.is_central) > 0))
            * 0.25**penalty
        )

    def _cores(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the containers with the highest prose score (core) and the first prose after the headline (lead)."""
        penalty = self.above(
            self.is_marginal & (self.relation(self.headline) != _AROUND)
        )
        is_before_headline = self.index < self.headline
        text_scores = (
            self.is_text
            * self.prose
            * 0.02**penalty
            * 0.3**is_before_headline
            * (1 + (self.above(self.is_central) > 0))
        )
        # Text alone in a div is less likely to be article content than text in a paragraph.
        text_scores[
            (self.part[self.parent] == _TAG_GROUP_IDS["division"])
            & (self.parent != self.container)
        ] /= 3
        container_scores = np.bincount(
            self.container, text_scores, len(text_scores)
        ) * (1 + 2 * (self.relation(self.headline) == _AROUND))
        container_scores[self.roots] /= 6
        container_scores[self.part == _TAG_GROUP_IDS["table"]] = 0
        is_prose = (
            self.is_text
            & (self.prose >= _PROSE_CHARS)
            & (penalty == 0)
            & (self.index > self.headline)
        )
        first_prose = self.best(is_prose.astype(float))
        return self.best(container_scores), np.where(
            first_prose >= 0, self.container[first_prose], -1
        )


def _bucketize(values: np.ndarray, *boundaries: float) -> np.ndarray:
    return np.searchsorted(boundaries, values, "right")


def extract_features(pages: Sequence[Page]) -> Forest:
    """Return the features of all pages as a single forest, preserving node order."""
    layout = _Layout(pages)
    core_relation = layout.relation(layout.core)
    lead_relation = layout.relation(layout.lead)
    headline_relation = layout.relation(layout.headline)
    # Fall back to the page root for a missing landmark, since -1 could index into another page of the batch.
    core, headline = (
        np.where(landmark >= 0, landmark, layout.root)
        for landmark in (layout.core, layout.headline)
    )
    contains_core = (core_relation == _AROUND) | (core_relation == _AT)
    # The meaning of markup depends on whether a node encloses the core, is inside it or is elsewhere, and on node type.
    zone = np.where(
        contains_core, 0, np.where(core_relation == _INSIDE, 1, 2) + 2 * layout.is_text
    )

    is_group = ~layout.is_text & (layout.blocks > 1) & ~contains_core
    sibling_key = (layout.parent * len(_TAG_GROUPS) + layout.part) * 2 + is_group
    _, sibling_group, sibling_counts = np.unique(
        sibling_key, return_inverse=True, return_counts=True
    )
    first_text = np.minimum.accumulate(
        np.where(layout.is_text, layout.index, len(layout.index) - 1)[::-1]
    )[::-1]
    first_text = np.where(layout.blocks > 0, first_text, layout.index)
    starts_with_heading = np.isin(
        layout.part[layout.parent[first_text]],
        [_TAG_GROUP_IDS["headline"], _TAG_GROUP_IDS["heading"]],
    )
    starts_with_label = (layout.chars[first_text] < _PROSE_CHARS) & (
        layout.ends_sentence[first_text] == 0
    )
    first_text_kind = np.where(starts_with_heading, 2, starts_with_label)
    is_record = (
        is_group
        & (first_text_kind == 1)
        & ~np.isin(
            layout.part,
            [
                _TAG_GROUP_IDS["list"],
                _TAG_GROUP_IDS["table"],
                _TAG_GROUP_IDS["paragraph"],
            ],
        )
    )
    is_in_content = layout.above(layout.is_central & contains_core) > 0
    is_in_article = (
        layout.above((layout.part == _TAG_GROUP_IDS["article"]) & contains_core) > 0
    )
    # The story element is the lowest common ancestor of the headline and the core.
    story_depth = layout.above(contains_core & (headline_relation == _AROUND))
    is_outside_story = story_depth < story_depth[core]
    n_blocks_before = sizes_to_offsets(layout.is_text)[:-1]
    n_blocks_before -= n_blocks_before[layout.root]

    per_zone_features = [
        np.where(layout.is_text, layout.part[layout.parent], layout.part),
        layout.name,
        _bucketize(
            layout.link_chars / np.maximum(layout.chars, 1), 0.01, 0.2, 0.5, 0.8
        ),
        _bucketize(layout.chars / np.maximum(layout.blocks, 1), 1, 15, 40, 100, 250),
        _bucketize(
            layout.prose / np.maximum(layout.prose[layout.root], 1), 0.05, 0.2, 0.5, 0.8
        ),
        _bucketize(layout.cues / np.maximum(layout.blocks, 1), 0.01, 0.3, 0.9),
        (layout.controls > 0) + 2 * layout.ends_sentence,
        is_group * (1 + first_text_kind + 3 * (sibling_counts[sibling_group] > 1)),
        (layout.above(is_record) > 0) + 2 * np.minimum(layout.below(is_record), 2),
        np.minimum(layout.above(layout.is_marginal & ~contains_core), 1),
        is_in_content + 2 * is_in_article,
        (is_in_content[core] & ~is_in_content)
        + 2 * (is_in_article[core] & ~is_in_article),
        (n_blocks_before == 0)
        + 2 * (n_blocks_before + layout.blocks == layout.blocks[layout.root])
        + 4 * layout.is_credit[first_text],
        is_outside_story + 2 * (layout.titles > 0),
        headline_relation,
        lead_relation,
        (layout.container == core)
        + 2 * (layout.container == layout.container[headline])
        + 4 * (core == layout.root),
    ]
    is_matching_core_sibling = (
        (layout.parent == layout.parent[core])
        & (layout.part == layout.part[core])
        & (layout.name == layout.name[core])
    )
    # A subtree that branches off the core's ancestors is kept or dropped as a whole region.
    is_branch = (core_relation[layout.parent] == _AROUND) & ~contains_core
    other_features = [
        core_relation * 6 + headline_relation,
        (core_relation * 2 + is_matching_core_sibling) * 3 + first_text_kind,
        (core_relation * 3 + np.minimum(layout.blocks, 2)) * 2 + layout.is_text,
        is_branch
        * (
            1
            + (core_relation == _AFTER)
            + 2 * (layout.blocks > 1)
            + 4 * first_text_kind
            + 12 * (headline_relation == _AROUND)
        ),
        is_branch * (1 + layout.part + len(_TAG_GROUPS) * (layout.depth == 1)),
    ]
    values = np.array(
        [*(feature * 5 + zone for feature in per_zone_features), *other_features]
    )
    features = (values + _VALUES_PER_FEATURE * np.arange(len(values))[:, None]).T
    return Forest(
        np.where(layout.depth > 0, layout.parent, -1),
        layout.depth,
        features,
        layout.part,
    )
