import random
import textwrap

import pytest

from faultlake.llm.license_scan import LicenseScanner, scan_licenses
from faultlake.llm.license_templates import TEMPLATES
from faultlake.llm.patience import align
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    add_conflicting_columns,
)

SCANNER = LicenseScanner()
MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_lengths = lengths[:]
        for j, right_word in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_word == right_word
                else max(prev_lengths[j + 1], lengths[j])
            )
    return lengths[-1]


def test_alignment_is_valid_and_optimal_for_unique_words():
    rng = random.Random(1)
    for _ in range(500):
        left, right = (rng.choices("abcdef", k=rng.randrange(25)) for _ in range(2))
        pairs = align(left, right)
        assert all(left[i] == right[j] for i, j in pairs)
        assert all(
            i < next_i and j < next_j
            for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
        )
        assert len(align(left, left)) == len(left)
        left, right = (rng.sample(range(30), rng.randrange(25)) for _ in range(2))
        assert len(align(left, right)) == longest_common_subsequence(left, right)


def test_each_template_matches_only_its_own_license():
    results = [
        SCANNER.scan(f"{prose(30, 1)}\n{template.text}\n{prose(30, 2)}")
        for template in TEMPLATES
    ]
    assert [[(m.license, m.coverage) for m in matches] for matches in results] == [
        [(t.license, 1)] for t in TEMPLATES
    ]


def test_detects_reworded_license_in_comment_with_partial_coverage():
    reworded = MIT_TEXT.replace("any person", "anybody at all").replace("merge, ", "")
    comment = textwrap.indent(textwrap.fill(reworded.upper(), 50), " * ")
    (match,) = SCANNER.scan(
        text := f"İ the software of the\n/*\n{comment}\n */ int main;"
    )
    assert (match.license, text[match.start : match.end]) == ("MIT", comment[3:-1])
    assert 0.94 < match.coverage < 0.98


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Released under the MIT License. " * 5, ["MIT"] * 5),
        (f"{MIT_TEXT} {MIT_TEXT}", ["MIT"] * 2),
        ("Distributed under the MIT licence", ["MIT"]),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            ["CC-BY-NC-4.0", "All-Rights-Reserved"],
        ),
        ("She studied at MIT, and drove under the old license.", []),
        ("The rights of all are reserved for later.", []),
        (" ".join(sorted(MIT_TEXT.split())), []),
        (MIT_TEXT[:250], []),
    ],
)
def test_detects_license_notices_without_false_positives(text, licenses):
    assert [match.license for match in SCANNER.scan(text)] == licenses


def test_assigns_most_restrictive_category_per_document(spark):
    multi_license_text = f"Released under the MIT License. {prose(100_000, 1)} Licensed under CC BY-NC 4.0."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        (50, multi_license_text),
        (50, multi_license_text),
    ]
    scanned_df = scan_licenses(
        add_conflicting_columns(make_documents_df(spark, rows), "matches", "category")
    )
    assert scanned_df.count() == len(rows)
    assert {
        doc_id: row[1:3]
        for doc_id, row in collect_by_id(scanned_df).items()
        if row[1:] != ([], None, [])
    } == {
        None: (["All-Rights-Reserved"], "reserved"),
        50: (["CC-BY-NC-4.0", "MIT"], "non_commercial"),
    }
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
