"""Strict, type-aware JSON parsing on top of `from_json`.

On its own, `from_json` ignores trailing content after the first value and parses `"7"` and `7` into the same string.
Prefixing every string literal with a marker before parsing solves both problems:

* The first character of a parsed value identifies its JSON type.
* The text can be parsed as the first of two array elements, followed by an unmarked terminator that no input can
  produce. The terminator is the second element only if the text is exactly one value.

Numbers are converted to strings with a separate marker, to avoid losing precision in a conversion to double.
`object_fields` and `object_entries` return these marked values; `json_type` and the `*_value` functions decode them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_MARKER = "~"
_REST_OF_STRING = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_TERMINATOR_FIELD = "end"
_TERMINATOR = f'{{"{_TERMINATOR_FIELD}":1}}'
_CORRUPT_RECORD_COLUMN = "error"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), _NO_LIMIT),
}
_NUMBER_MARKER = "#"
_INTEGER = rf"\A{_NUMBER_MARKER}-?[0-9]+\z"
# Captures the text before the next number outside a string, then the number if a delimiter or the end of input follows.
# Any other number makes the JSON invalid, so matching can stop there.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+(?:[,\]}]|\z))"
)


def _add_string_markers(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_MARKER}$1')


def _parse_single_value(
    text: Column,
    data_type: DataType,
    is_terminator: Callable[[Column], Column],
    extract: Callable[[Column], Column],
) -> Column:
    """Apply `extract` to the parsed value. Return null unless `text` is exactly one JSON value of `data_type`."""
    marked = F.regexp_replace(
        _add_string_markers(text), _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )
    wrapped = F.concat(F.lit('{"pair":['), marked, F.lit(f",{_TERMINATOR}]}}"))
    schema = StructType(
        [
            StructField("pair", ArrayType(data_type)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = parsed[_CORRUPT_RECORD_COLUMN].isNull() & is_terminator(
            F.get(parsed["pair"], 1)
        )
        return F.when(is_single_value, extract(F.get(parsed["pair"], 0)))

    # Bind the parsed value to a lambda argument so Spark parses it once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def _strip_marker(marked: Column) -> Column:
    return F.substr(marked, F.lit(len(_STRING_MARKER) + 1))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value. Return null for null input.

    Only a single value is valid both inside an array and as a field value. The parser skips over it in both positions,
    so the check works at any nesting depth.
    """
    marked = _add_string_markers(text)
    wrapped = F.concat(
        F.lit('{"listed":['),
        marked,
        F.lit('],"named":'),
        marked,
        F.lit(f',"{_TERMINATOR_FIELD}":1}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_TERMINATOR_FIELD} int, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        text.isNotNull(),
        parsed.eqNullSafe(F.struct(F.lit(1), F.lit(None).cast("string"))),
    )


def object_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct. Return null unless the text is exactly one JSON object.

    Names are case-sensitive, missing fields are null, and duplicate keys keep the last value.
    """
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*(_STRING_MARKER + name for name in names), _TERMINATOR_FIELD)
        ]
    )

    def select_fields(value: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(*(value[_STRING_MARKER + name].alias(name) for name in names)),
        )

    return _parse_single_value(
        text,
        schema,
        lambda element: element[_TERMINATOR_FIELD].isNotNull(),
        select_fields,
    )


def object_entries(text: Column) -> Column:
    """Extract all top-level (name, value) pairs. Return null unless the text is exactly one JSON object.

    Duplicate keys keep the last value.
    """

    def deduplicate_entries(fields: Column) -> Column:
        names = F.map_keys(fields)
        values = F.map_values(fields)

        def build_entry(name: Column) -> Column:
            reverse_index = F.array_position(F.reverse(names), name).cast("int")
            return F.struct(
                _strip_marker(name).alias("name"),
                F.element_at(values, -reverse_index).alias("value"),
            )

        return F.transform(F.array_distinct(names), build_entry)

    return _parse_single_value(
        text,
        MapType(StringType(), StringType()),
        lambda element: element[_TERMINATOR_FIELD].isNotNull(),
        deduplicate_entries,
    )


def json_type(value: Column) -> Column:
    """Return the type: null, string, object, array, boolean, integer or fraction (other numbers, including `7.0`)."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(_INTEGER), "integer")
        .otherwise("fraction")
    )


def string_value(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_MARKER), _strip_marker(value))


def integer_value(value: Column, data_type: str = "bigint") -> Column:
    """Cast a JSON integer to `data_type`. Return null on overflow or for non-integers like `"7"`, `7.0` and `true`."""
    return F.when(value.rlike(_INTEGER), _strip_marker(value).try_cast(data_type))


def text_value(value: Column) -> Column:
    """Return the content of a JSON string, or the JSON text of any other non-null value."""
    unmarked = F.regexp_replace(
        value,
        f'"{_NUMBER_MARKER}([^"]*+)"|("){_STRING_MARKER}{_REST_OF_STRING}',
        "$1$2$3",
    )
    return F.when(
        value.startswith(_STRING_MARKER) | value.startswith(_NUMBER_MARKER),
        _strip_marker(value),
    ).otherwise(unmarked)
