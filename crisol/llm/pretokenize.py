"""Regex-free pre-tokenization: split texts into the pieces within which BPE merges apply.

The pieces are the matches of the standard byte-level BPE pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point is classified using the next two as context, so the pattern needs no lookahead and
becomes a finite automaton. Each class then defines a state transition function. Function
composition is associative, so a parallel prefix scan gives the state at every position.
"""

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from crisol.llm.packed import Texts, all_unicode_characters

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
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
)

# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Symbol(IntEnum):
    """Context-dependent character class of a code point."""

    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3  # whitespace before more whitespace, or at the end of the text
    LEADING_SPACE = 4  # a space before a non-whitespace character
    LAST_BLANK = 5  # other whitespace before a non-whitespace character
    SHORT_QUOTE = 6  # an apostrophe before a one-letter contraction
    LONG_QUOTE = 7  # an apostrophe before a two-letter contraction


class State(IntEnum):
    """The input the current piece can still accept. The first four states continue a symbol run."""

    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    BLANKS = 3
    ANY_RUN = 4
    NOTHING = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


def find_piece_starts(texts: Texts) -> np.ndarray:
    """Return each piece's byte offset. Pieces cover the texts and never cross a text boundary."""
    code_points, byte_offsets = texts.code_points()
    if not len(code_points):
        return byte_offsets
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(byte_offsets, texts.bounds)] = True
    symbols = _classify_code_points(code_points, is_text_start)
    symbols[is_text_start[:-2]] += len(Symbol)

    automaton = _build_automaton()
    prefix_functions = _prefix_scan(
        automaton.function_of.take(symbols), automaton.composition
    )
    return byte_offsets[
        _lookup_pairs(automaton.opens_piece, np.roll(prefix_functions, 1), symbols)
    ]


def _transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    match symbol:
        case Symbol.LETTER if state == State.TWO_LETTERS:
            return State.ONE_LETTER, False
        case Symbol.LETTER if state == State.ONE_LETTER:
            return State.NOTHING, False
        case Symbol.SHORT_QUOTE | Symbol.LONG_QUOTE if state in (
            State.OTHERS,
            State.ANY_RUN,
        ):
            return State.OTHERS, False
        case Symbol.SHORT_QUOTE:
            return State.ONE_LETTER, True
        case Symbol.LONG_QUOTE:
            return State.TWO_LETTERS, True
        case Symbol.LEADING_SPACE:
            return State.ANY_RUN, True
        case Symbol.LAST_BLANK:
            return State.NOTHING, True
        case _:
            return State(symbol), state not in (State(symbol), State.ANY_RUN)


class _Automaton(NamedTuple):
    """Lookup tables of transition function ids, for each symbol and each composed pair.

    ``opens_piece`` says whether a symbol starts a piece, given the preceding text's function.
    """

    function_of: np.ndarray
    composition: np.ndarray
    opens_piece: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    """Build the lookup tables. Each symbol has a start-of-text variant that resets the state."""
    transitions = [[_transition(state, symbol) for state in State] for symbol in Symbol]
    transitions += [
        [_transition(State.NOTHING, symbol)] * len(State) for symbol in Symbol
    ]
    symbol_functions = [tuple(state for state, _ in row) for row in transitions]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(dict.fromkeys(symbol_functions))
    for function in functions:
        functions.extend(
            {compose(function, other) for other in symbol_functions}.difference(
                functions
            )
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    return _Automaton(
        np.array([function_ids[function] for function in symbol_functions], np.uint8),
        np.array(
            [[function_ids[compose(a, b)] for b in functions] for a in functions],
            np.uint8,
        ),
        np.array(
            [[row[function[0]][1] for row in transitions] for function in functions]
        ),
    )


def _prefix_scan(functions: np.ndarray, composition: np.ndarray) -> np.ndarray:
    """Run an inclusive scan: compose adjacent pairs, recurse, then fill in the even positions."""
    if len(functions) < 2:
        return functions
    odd = _prefix_scan(
        _lookup_pairs(composition, functions[:-1:2], functions[1::2]), composition
    )
    scanned, even = functions.copy(), functions[2::2]
    scanned[1::2] = odd
    scanned[2::2] = _lookup_pairs(composition, odd[: len(even)], even)
    return scanned


def _lookup_pairs(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    symbols = _character_class_table().take(code_points)
    is_whitespace = symbols == Symbol.BLANK.value
    last_whitespace_idx = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
    )
    symbols[last_whitespace_idx] = np.where(
        code_points[last_whitespace_idx] == ord(" "),
        Symbol.LEADING_SPACE,
        Symbol.LAST_BLANK,
    )

    apostrophe_idx = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        match_idx = apostrophe_idx
        for offset, letter in enumerate(suffix, 1):
            match_idx = match_idx[~is_text_start[match_idx + offset]]
            match_idx = match_idx[code_points[match_idx + offset] == ord(letter)]
        symbols[match_idx] = (
            Symbol.SHORT_QUOTE if len(suffix) == 1 else Symbol.LONG_QUOTE
        )
    return symbols


@cache
def _character_class_table() -> np.ndarray:
    characters = all_unicode_characters()
    classes = np.full(len(characters), Symbol.OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = Symbol.LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = Symbol.NUMBER
    classes[list(WHITE_SPACE)] = Symbol.BLANK
    return classes
