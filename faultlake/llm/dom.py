"""Parse HTML into a tree of block elements with text blocks as leaves. Accepts any string and runs in linear time."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

TEXT = "#text"
# Elements nested deeper than this become siblings, as they do in browsers. No text is lost.
_MAX_DEPTH = 128

# HTML elements, grouped by layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset("body br hr".split())
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_RAW_TEXT_TAGS = frozenset("script style".split())
_NON_CONTENT_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
           | !-- (?:-?> | .*?(?:--!?>|\Z))
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A DOM node. Nodes are stored in document order, so its descendants follow it up to index `end` (exclusive)."""

    tag: str
    parent: int
    depth: int
    end: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


@dataclass
class Page:
    title: str = ""
    nodes: list[Node] = field(default_factory=list)


@lru_cache(maxsize=4096)
def _parse_attributes(source: str) -> tuple[str, bool]:
    """Return an element's descriptive attribute values (class, id, role, etc.) and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(
        values[name]
        for name in ("class", "id", "role", "itemprop", "aria-label")
        if name in values
    )
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


def _decode_char_refs(text: str) -> str:
    """Decode character references. Out-of-range ones become U+FFFD, even if they exceed Python's int digit limit."""
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


def parse(source: str) -> Page:
    """Parse HTML, flattening inline markup and dropping scripts, styles, comments, controls and hidden elements."""
    return _Parser(source).run()


class _Parser:
    def __init__(self, source: str):
        self._source, self._at = source, 0
        self._page = Page(nodes=[Node("body", parent=-1, depth=0, end=1)])
        self._nodes = self._page.nodes
        self._open, self._open_tags = [0], Counter()
        self._words, self._link_chars = [], 0
        self._link_depth = self._hidden_depth = 0
        self._never_closed = set()

    def run(self) -> Page:
        source = self._source
        while markup := _MARKUP.search(source, self._at):
            if markup.start() > self._at:
                self._add_text(source[self._at : markup.start()])
            self._at = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(source[self._at :])
        self._end_block()
        while self._open:
            self._close_innermost()
        return self._page

    def _add_text(self, text: str) -> None:
        if not self._hidden_depth:
            self._words.append(text := _decode_char_refs(text))
            if self._link_depth:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._words:
            if text := " ".join("".join(self._words).split()):
                block = self._add_node(TEXT)
                block.text, block.link_chars = text, min(self._link_chars, len(text))
            self._words, self._link_chars = [], 0

    def _add_node(self, tag: str) -> Node:
        depth = min(len(self._open), _MAX_DEPTH)
        self._nodes.append(
            node := Node(tag, self._open[depth - 1], depth, len(self._nodes) + 1)
        )
        return node

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag in _BREAK_TAGS:
            self._end_block()
        else:
            if tag in _FORM_CONTROL_TAGS:
                self._nodes[self._open[-1]].controls += 1
            may_be_hidden = tag not in _VOID_TAGS and (
                "hidden" in attributes or "none" in attributes
            )
            if tag in _NON_CONTENT_TAGS or (
                may_be_hidden and _parse_attributes(attributes)[1]
            ):
                if tag in _RAW_TEXT_TAGS or not attributes.endswith("/"):
                    self._skip_contents(tag)
            elif tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._open)

    def _start_block(self, tag: str, names: str, is_hidden: bool) -> None:
        self._end_block()
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while (
            innermost := self._nodes[self._open[-1]].tag
        ) == "p" or innermost in implied_end_tags:
            self._close_innermost()
        self._add_node(tag).names = names
        self._open.append(len(self._nodes) - 1)
        self._open_tags[tag] += 1
        if is_hidden and not self._hidden_depth:
            self._hidden_depth = len(self._open)

    def _skip_contents(self, tag: str) -> None:
        end_tag = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE)
        if tag not in self._never_closed and (
            end_match := end_tag.search(self._source, self._at)
        ):
            if tag == "title" and not self._page.title:
                self._page.title = " ".join(
                    _decode_char_refs(
                        self._source[self._at : end_match.start()]
                    ).split()
                )
            self._at = end_match.start()
        elif tag in _RAW_TEXT_TAGS:
            self._at = len(self._source)
        else:
            self._never_closed.add(tag)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag] > 0:
            self._end_block()
            while self._close_innermost() != tag:
                pass
        elif tag == "p" or tag in _BREAK_TAGS:
            self._end_block()

    def _close_innermost(self) -> str:
        node = self._nodes[self._open.pop()]
        node.end = len(self._nodes)
        self._open_tags[node.tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if len(self._open) < self._hidden_depth:
            self._hidden_depth = 0
        return node.tag
