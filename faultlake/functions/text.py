"""Text validation and normalization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
_WORD = r"(?<![\p{L}\p{M}\d])[\p{L}\p{M}]++(?!\d)"


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def has_max_length(max_length: int) -> Callable[[Column], Column]:
    """Return a predicate that checks whether text has at most `max_length` code points."""
    return lambda text: F.length(text) <= max_length


def message_pattern(message: Column) -> Column:
    """Lowercase a message, replace each digit sequence with `#` and normalize whitespace."""
    masked = F.regexp_replace(F.lower(message), "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"[ \t\r\n]+", " "))


def distinct_words(text: Column) -> Column:
    """Tokenize the full text into distinct lowercase words in any script, excluding tokens that contain digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0))


def wording(message: Column) -> Column:
    """Normalize a message to its distinct words, dropping numbers, punctuation and repeated lines."""
    return F.array_join(distinct_words(message), " ")
