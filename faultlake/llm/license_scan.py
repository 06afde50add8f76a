"""Detect licence texts and notices in documents using word-level alignment against templates.

Alignment tolerates common edits such as rewrapped lines, comment markers, filled-in names and reworded clauses.
Coverage is the fraction of a template's words that align. The scan requires no shuffle.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.llm.batches import map_texts
from faultlake.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from faultlake.llm.patience import Pair, align

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Maximum length of a match, as a multiple of its template's length.
_MAX_SPAN_RATIO = 1.5


class LicenseMatch(NamedTuple):
    """A detected licence. `start` and `end` (exclusive) are code point offsets."""

    license: str
    category: str
    start: int
    end: int
    coverage: float


def _normalize_text(text: str) -> str:
    """Lowercase and unify licence/license, preserving offsets. Only dotted capital I would expand when lowercased."""
    return text.replace("İ", "i").lower().replace("licenc", "licens")


def _words(normalized_text: str) -> list[str]:
    """Split text into words, treating a version number as one word and normalising 2.0 to 2."""
    return [word.removesuffix(".0") for word in _WORD.findall(normalized_text)]


class _Alignment(NamedTuple):
    score: int
    first: int
    last: int
    coverage: float


class _Matcher:
    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.template = template
        self.key_words = set(_words(_normalize_text(template.key_words)))
        self._words = _words(_normalize_text(template.text))
        self._vocabulary = set(self._words)
        self._needed = max(1, math.ceil(round(min_coverage * len(self._words), 6)))
        self._reach = math.floor(_MAX_SPAN_RATIO * len(self._words))

    def find(self, words: list[str]) -> Iterator[_Alignment]:
        """Align the template with each text window that has enough template words to meet the minimum coverage."""
        positions = [
            position for position, word in enumerate(words) if word in self._vocabulary
        ]
        cursor = 0
        while cursor + self._needed <= len(positions):
            start = positions[cursor]
            is_dense = (
                positions[cursor + self._needed - 1] < positions[cursor] + self._reach
            )
            cursor += 1
            if not is_dense:
                continue
            pairs = self._aligned(words, start)
            if len(pairs) >= self._needed:
                # Realign in case the window started too early and truncated the match.
                pairs = max(
                    pairs,
                    self._aligned(words, self._likely_start(pairs, start)),
                    key=self._score,
                )
                if self.key_words <= {
                    self._words[template_pos] for template_pos, _ in pairs
                }:
                    yield _Alignment(
                        self._score(pairs),
                        pairs[0][1],
                        pairs[-1][1],
                        len(pairs) / len(self._words),
                    )
                    cursor = bisect_left(positions, pairs[-1][1] + 1)

    def _aligned(self, words: list[str], start: int) -> list[Pair]:
        return [
            (template_pos, start + window_pos)
            for template_pos, window_pos in align(
                self._words, words[start : start + self._reach]
            )
        ]

    def _likely_start(self, pairs: list[Pair], min_start: int) -> int:
        template_pos, text_pos = pairs[len(pairs) // 2]
        return max(
            min_start, text_pos - template_pos - (self._reach - len(self._words)) // 2
        )

    def _score(self, pairs: list[Pair]) -> int:
        """Return the number of aligned words minus the unaligned words in the template and the matched span."""
        if len(pairs) < self._needed:
            return -self._reach - len(self._words)
        return 3 * len(pairs) - len(self._words) - (pairs[-1][1] - pairs[0][1] + 1)


class LicenseScanner:
    def __init__(
        self,
        templates: tuple[LicenseTemplate, ...] = TEMPLATES,
        min_coverage: float = 0.8,
    ):
        self._matchers = [_Matcher(template, min_coverage) for template in templates]
        self._clues = [
            sorted(matcher.key_words, key=len, reverse=True)
            for matcher in self._matchers
        ]

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return matches in text order. Overlaps are resolved by highest alignment score, then by template order."""
        normalized_text = _normalize_text(text)
        text_contains = lru_cache(maxsize=None)(normalized_text.__contains__)
        candidates = [
            matcher
            for matcher, key_words in zip(self._matchers, self._clues)
            if all(map(text_contains, key_words))
        ]
        if not candidates:
            return []
        words = _words(normalized_text)
        vocabulary = set(words)
        alignments = [
            (alignment, m.template)
            for m in candidates
            if m.key_words <= vocabulary
            for alignment in m.find(words)
        ]

        matches, matched_positions = [], set()
        spans = (
            [word.span() for word in _WORD.finditer(normalized_text)]
            if alignments
            else []
        )
        for alignment, template in sorted(
            alignments, key=lambda entry: -entry[0].score
        ):
            if matched_positions.isdisjoint(
                word_range := range(alignment.first, alignment.last + 1)
            ):
                matched_positions.update(word_range)
                start = spans[alignment.first][0]
                end = spans[alignment.last][1]
                matches.append(
                    LicenseMatch(
                        template.license,
                        template.category,
                        start,
                        end,
                        alignment.coverage,
                    )
                )
        return sorted(matches, key=lambda match: match.start)


@lru_cache(maxsize=4)
def _get_scanner(
    templates: tuple[LicenseTemplate, ...], min_coverage: float
) -> LicenseScanner:
    return LicenseScanner(templates, min_coverage)


def scan_licenses(
    docs: DataFrame,
    templates: tuple[LicenseTemplate, ...] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, sorted distinct `licenses`, their most restrictive `category`, and `matches` for each row.

    Texts without a licence, including null and empty texts, have no matches and a null category. Duplicate rows are
    scanned separately, ids may be null, and other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [
            list(map(_get_scanner(templates, min_coverage).scan, texts.to_pylist()))
        ]

    output_schema = "matches array<struct<license: string, category: string, start: int, end: int, coverage: double>>"
    licenses = F.sort_array(F.array_distinct("matches.license"))
    strictest_category = F.get(
        F.array_intersect(F.lit(list(reversed(CATEGORIES))), "matches.category"), 0
    )
    return map_texts(docs, "text", scan_batch, output_schema, keep=["doc_id"]).select(
        "doc_id",
        licenses.alias("licenses"),
        strictest_category.alias("category"),
        "matches",
    )
