"""Compare strict JSON parsing with Python's json module. Malformed documents are intentionally corrupted."""

import json
import random

import pytest
from pyspark.sql import functions as F

from faultlake.functions import json_values
from tests.builders import evaluate_expression

INVALID = object()
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "fraction",
    str: "string",
    list: "array",
    dict: "object",
}
_SEED_DOCUMENTS = [
    '{"a": 7, "b": "7"}',
    '{"a": 7.0, "b": 1e2}',
    '{"a": 1, "a": "x", "b": "y", "b": null}',
    '{"a": true, "A": 1, "b": {"a": 2, "a": ["~", "\\""]}}',
    '{"a": 9223372036854775807, "b": -9223372036854775809}',
    f'{{"a": {"9" * 60}, "b": 1e999}}',
    '{"\\u0061": -0, "b": "\\\\", "": "", "end": 1}',
    '{"a": "}", "b": ",\\"end\\":1"}',
    '{"b": "é\\n🔥"}',
    '[{"a": 1}]',
    '{"a": 1},{"end":1}] ',
    '{"a": "x\t}',
    '{"a": "\\q}',
    '{"a": [1 x]}',
    '{"a": 1}]',
    '{"a": NaN}',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": 1} // note',
    " {} ",
    "{}{}",
    "[]",
    '""',
    "null",
    "1,2",
    "",
    " ",
]


@pytest.fixture(scope="module")
def documents():
    """Return the seed documents and thousands of variants fuzzed by character insertion, replacement or truncation."""
    rng = random.Random(0)
    variants = set(_SEED_DOCUMENTS)
    for _ in range(6000):
        text = rng.choice(_SEED_DOCUMENTS)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            new_char = rng.choice(
                ['"', "\\", "{", "}", "[", "]", ",", ":", "\t", "1", ""]
            )
            text = (
                text[:pos]
                + new_char
                + rng.choice([text[pos:], text[pos:], text[pos + 1 :], ""])
            )
        variants.add(text)
    return sorted(variants)


def parsed(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def find_mismatches(documents: list[str], actual: list, expected: list) -> list:
    return [case for case in zip(documents, actual, expected) if case[1] != case[2]]


def test_is_json_accepts_only_single_strict_json_value(spark, documents):
    expected = [parsed(text) is not INVALID for text in documents]
    assert (
        find_mismatches(
            documents,
            evaluate_expression(spark, json_values.is_json, documents),
            expected,
        )
        == []
    )
    assert evaluate_expression(spark, json_values.is_json, [None]) == [None]


def test_object_fields_preserves_types_and_keeps_last_duplicate_key(spark, documents):
    def extract_fields(text):
        fields = json_values.object_fields(text, ["a", "b"])
        typed_values = [
            getter(fields[name])
            for name in "ab"
            for getter in (json_values.integer_value, json_values.string_value)
        ]
        return F.when(fields.isNotNull(), F.struct(*typed_values))

    def get_expected_fields(document):
        if not isinstance(document, dict):
            return None
        typed_values = []
        for value in (document.get("a"), document.get("b")):
            typed_values.append(
                value if type(value) is int and -(2**63) <= value < 2**63 else None
            )
            typed_values.append(value if isinstance(value, str) else None)
        return tuple(typed_values)

    expected = [get_expected_fields(parsed(text)) for text in documents]
    assert (
        find_mismatches(
            documents, evaluate_expression(spark, extract_fields, documents), expected
        )
        == []
    )


def test_object_entries_returns_all_top_level_keys_with_types(spark, documents):
    def extract_field_types(text):
        fields = F.map_from_entries(json_values.object_entries(text))
        return F.transform_values(fields, lambda _, value: json_values.json_type(value))

    expected = [
        (
            {name: _TYPE_NAMES[type(value)] for name, value in document.items()}
            if isinstance(document, dict)
            else None
        )
        for document in map(parsed, documents)
    ]
    assert (
        find_mismatches(
            documents,
            evaluate_expression(spark, extract_field_types, documents),
            expected,
        )
        == []
    )


def test_text_value_serializes_non_string_values_as_json(spark):
    inputs = [
        '{"a": "~x"}',
        '{"a": 5}',
        '{"a": false}',
        '{"a": {"k": ["~", "\\""]}}',
        '{"a": null}',
    ]
    texts = evaluate_expression(
        spark,
        lambda text: json_values.text_value(
            json_values.object_fields(text, ["a"])["a"]
        ),
        inputs,
    )
    assert texts == ["~x", "5", "false", '{"k":["~","\\""]}', None]


def test_long_strings_are_not_truncated(spark):
    def extract_string(text):
        return json_values.string_value(json_values.object_fields(text, ["a"])["a"])

    trace = 'line "7"\n\\' * 100_000
    document = json.dumps({"a": trace})
    assert evaluate_expression(spark, extract_string, [document, document[:-5]]) == [
        trace,
        None,
    ]


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1.10", "12345678901234567890.123", "1e400", "-0", "-0.0E+1", "9" * 1200]
    raw_values = [*numbers, '{"x":[1.10,"#2","1.50"],"y":1e400}']
    inputs = [f'{{"a": {value}}}' for value in raw_values]
    texts = evaluate_expression(
        spark,
        lambda text: json_values.text_value(
            json_values.object_fields(text, ["a"])["a"]
        ),
        inputs,
    )
    assert texts == raw_values


def test_rejects_misplaced_and_malformed_numbers(spark):
    # The documents are intentionally corrupted.
    malformed = [
        "{1: 2}",
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": +1}',
        '{"a": .5}',
        '{"a": 1 2}',
        '{"a": true1}',
        '{"a": -}',
    ]
    assert evaluate_expression(
        spark, lambda text: json_values.object_fields(text, ["a"]), malformed
    ) == [None] * len(malformed)
    injection_payloads = [
        "1,2",
        '1,"end":1',
        '1],"end":1}',
        '1],"x":[2',
        '1},{"x":2',
        "1,",
    ]
    assert not any(
        evaluate_expression(spark, json_values.is_json, malformed + injection_payloads)
    )


def test_is_json_handles_long_numbers_and_deep_nesting(spark):
    deeply_nested = "[" * 5000 + "]" * 5000
    assert evaluate_expression(
        spark, json_values.is_json, ["9" * 5000, deeply_nested, deeply_nested[:-1]]
    ) == [True, True, False]
