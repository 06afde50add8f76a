r"""Pre-tokenization for byte-level BPE, using vectorised array operations instead of a regular expression.

BPE merges apply within pieces, which are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class using two code points of lookahead, and a small finite automaton over
the classes detects piece boundaries. The automaton runs as a prefix scan: each class is a state transition function,
and function composition is associative, so all prefixes take a logarithmic number of vectorised table lookups.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultlake.llm.batches import to_binary_array

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    SPACE_BEFORE_WORD = 4
    WHITE_BEFORE_WORD = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class _State(IntEnum):
    BETWEEN = 0
    IN_OTHERS = 1
    IN_LETTERS = 2
    IN_NUMBERS = 3
    IN_WHITE = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_START_STATE_BY_CLASS = {
    _CharClass.OTHER: _State.IN_OTHERS,
    _CharClass.LETTER: _State.IN_LETTERS,
    _CharClass.NUMBER: _State.IN_NUMBERS,
    _CharClass.WHITE: _State.IN_WHITE,
    _CharClass.SPACE_BEFORE_WORD: _State.AFTER_SPACE,
    _CharClass.WHITE_BEFORE_WORD: _State.BETWEEN,
    _CharClass.SHORT_CONTRACTION: _State.ONE_TO_GO,
    _CharClass.LONG_CONTRACTION: _State.TWO_TO_GO,
}


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the current code point starts a new piece."""
    if state == _State.TWO_TO_GO:
        return _State.ONE_TO_GO, False
    if state == _State.ONE_TO_GO:
        return _State.BETWEEN, False
    if state in (_State.AFTER_SPACE, _State.IN_OTHERS) and char_class in (
        _CharClass.SHORT_CONTRACTION,
        _CharClass.LONG_CONTRACTION,
    ):
        return _State.IN_OTHERS, False
    continues_piece = state == _State.AFTER_SPACE or (
        state == _START_STATE_BY_CLASS[char_class] and state != _State.BETWEEN
    )
    return _START_STATE_BY_CLASS[char_class], not continues_piece


class _Automaton:
    """Lookup tables for the transition functions and their compositions. Each class has a start-of-text variant."""

    def __init__(self):
        transitions = [
            [
                _transition(_State.BETWEEN if is_text_start else state, char_class)
                for state in _State
            ]
            for is_text_start in (False, True)
            for char_class in _CharClass
        ]
        symbol_functions = [
            tuple(next_state for next_state, _ in row) for row in transitions
        ]
        functions = list(dict.fromkeys(symbol_functions))
        for function in functions:
            compositions = dict.fromkeys(
                self._then(function, next_function)
                for next_function in symbol_functions
            )
            functions.extend(
                [composed for composed in compositions if composed not in functions]
            )
        function_ids = {function: index for index, function in enumerate(functions)}

        self._begins = np.array(
            [[starts_piece for _, starts_piece in row] for row in transitions]
        ).ravel()
        self._of_symbol = np.array(
            [function_ids[function] for function in symbol_functions], np.uint16
        )
        self._composed = np.array(
            [function_ids[self._then(f, g)] for f in functions for g in functions],
            np.uint16,
        )
        self._from_start = np.array(
            [function[_State.BETWEEN] for function in functions], np.uint8
        )

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._from_start) + second)

    def _prefixes(self, functions: np.ndarray) -> np.ndarray:
        """Run a work-efficient prefix scan: compose adjacent pairs, recurse, then fill in the remaining positions."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._prefixes(
            self._compose(functions[:-1:2], functions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def begins_piece(self, symbols: np.ndarray) -> np.ndarray:
        states = np.zeros(len(symbols), np.uint8)
        states[1:] = self._from_start.take(
            self._prefixes(self._of_symbol.take(symbols[:-1]))
        )
        return self._begins.take(symbols * len(_State) + states)


_automaton = cache(_Automaton)


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


@cache
def _build_char_class_table() -> np.ndarray:
    """Map code points to classes. Letters and numbers use Arrow's Unicode tables, which don't vary by Python version."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_character_starts(data), len(data))
    ).cast(pa.large_string())
    table = np.full(sys.maxunicode + 1, _CharClass.OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        _CharClass.LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _CharClass.NUMBER
    table[_WHITE_SPACE] = _CharClass.WHITE
    return table


def _classify_code_points(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Classify code points. Lookahead stops at `is_boundary`, which marks each text's start and the end of the input."""
    classes = _build_char_class_table().take(code_points)
    is_whitespace = classes == _CharClass.WHITE.value
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "),
        _CharClass.SPACE_BEFORE_WORD,
        _CharClass.WHITE_BEFORE_WORD,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else _CharClass.LONG_CONTRACTION
        )
    classes[is_boundary[:-1]] += len(_CharClass)
    return classes


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece in a batch of UTF-8 texts, followed by the final end offset."""
    starts = _character_starts(data)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(starts, text_offsets)] = True
    return np.append(
        starts[
            _automaton().begins_piece(_classify_code_points(code_points, is_boundary))
        ],
        len(data),
    )
