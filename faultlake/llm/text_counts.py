"""Text statistics for the quality rules, computed per row with built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlake.llm.columns import let, null_to_empty, pairwise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 8


def text_counts(text: str | Column, with_repeats: bool = True) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and their total length in code points
    - `n_symbols` and `n_capitals`: characters matching `SYMBOL_PATTERN`, and uppercase letters
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`, if `with_repeats` is set: words covered by an 8-gram that occurs more than once in the text
    """
    text = null_to_empty(text)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        }
        if with_repeats:
            counts["n_repeat_words"] = _count_repeated_words(words)
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated 8-grams, compared by 64-bit hashes built in three rounds of pairwise hashing."""
    ngrams = words
    for distance in (1, 2, 4):
        ngrams = pairwise(ngrams, distance, lambda left, right: F.xxhash64(left, right))

    def count_covered(ngrams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        indexed = F.transform(
            ngrams,
            lambda ngram, pos: F.struct(ngram.alias("window"), pos.alias("place")),
        )
        return F.when(all_distinct, 0).otherwise(
            let(
                let(F.sort_array(indexed), _repeated_ngram_positions),
                _count_covered_words,
            )
        )

    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, let(ngrams, count_covered)
    ).otherwise(0)


def _repeated_ngram_positions(sorted_ngrams: Column) -> Column:
    """Return the sorted positions of repeated n-grams. The input must be sorted by hash so duplicates are adjacent."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

    return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at `starts`. Each adds the distance to the next, capped at the n-gram size."""
    lengths = F.transform(
        starts,
        lambda pos, index: F.least(
            F.get(starts, index + 1) - pos, F.lit(REPEAT_NGRAM_SIZE)
        ),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
