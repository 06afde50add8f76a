from faultlake.functions import text
from tests.builders import evaluate_expression, make_uuid


def test_is_uuid_accepts_only_canonical_format(spark):
    valid_uuid = make_uuid(1)
    candidates = [
        valid_uuid,
        valid_uuid.upper(),
        valid_uuid + "\n",
        f"{{{valid_uuid}}}",
        valid_uuid.replace("-", ""),
        "g" + valid_uuid[1:],
        "",
    ]
    assert evaluate_expression(spark, text.is_uuid, candidates) == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_length_limits_count_code_points(spark):
    assert evaluate_expression(spark, text.has_max_length(2), ["🔥🔥", "ab ", ""]) == [
        True,
        False,
        True,
    ]


def test_is_blank_matches_empty_and_whitespace_only_strings(spark):
    assert evaluate_expression(spark, text.is_blank, ["", " \t", "  ", " x "]) == [
        True,
        True,
        True,
        False,
    ]


def test_message_pattern_normalizes_numbers_case_and_whitespace_but_preserves_accents(
    spark,
):
    messages = ["  RÉPLIQUE 12.50\t\tlate\r\n", "a" * 30_000 + " 7"]
    assert evaluate_expression(spark, text.message_pattern, messages) == [
        "réplique #.# late",
        "a" * 30_000 + " #",
    ]


def test_distinct_words_tokenizes_unicode_and_excludes_ids(spark):
    assert evaluate_expression(
        spark, text.distinct_words, ["Für für_9 ab12ef 応答なし: ⚠", ""]
    ) == [["für", "応答なし"], []]
