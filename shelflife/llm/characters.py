"""Represent a batch of texts as flat NumPy arrays of characters and words."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np

#: The 64-bit golden ratio constant: an odd multiplier that mixes every input bit into the high bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
#: Unicode's combining diacritical marks.
_ACCENTS = range(0x300, 0x370)
#: The soft hyphen, zero-width spaces and joiners, directional marks, and the byte order mark.
_INVISIBLE_CODE_POINTS = (0xAD, 0x200B, 0x200C, 0x200D, 0x200E, 0x200F, 0x2060, 0xFEFF)
#: The CJK ideograph blocks.
_IDEOGRAPH_RANGES = (
    slice(0x3400, 0xA000),
    slice(0xF900, 0xFB00),
    slice(0x20000, 0x40000),
)


class CharClass(IntEnum):
    """Character classes, ordered with letters first, followed by the other word characters."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    LINE_BREAK = 5
    FULL_STOP = 6
    COMMA = 7
    PUNCTUATION = 8
    OTHER = 9


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables by code point. Caseless letters count as lowercase."""
    class_by_category = {
        "L": CharClass.LOWER,
        "M": CharClass.MARK,
        "N": CharClass.DIGIT,
        "Z": CharClass.SPACE,
        "P": CharClass.PUNCTUATION,
    }
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U2"
    )
    char_classes = np.full(len(categories), CharClass.OTHER, np.uint8)
    major_categories = categories.astype("U1")
    for major_category, char_class in class_by_category.items():
        char_classes[major_categories == major_category] = char_class
    uppercase_codes = np.flatnonzero((categories == "Lu") | (categories == "Lt"))
    char_classes[uppercase_codes] = CharClass.UPPER
    char_classes[[*b"\t\r\n.,"]] = (
        CharClass.SPACE,
        CharClass.SPACE,
        CharClass.LINE_BREAK,
        CharClass.FULL_STOP,
        CharClass.COMMA,
    )
    lowercase_table = np.arange(len(categories), dtype=np.uint32)
    lowercase_table[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return char_classes, lowercase_table


@cache
def _folding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of normalised code points (0 for accents and invisible characters) and ideograph flags."""
    char_classes = _tables()[0]
    folding_table = np.arange(len(char_classes), dtype=np.uint32)
    is_ideograph = np.zeros(len(char_classes), bool)
    accent_removal_table = dict.fromkeys(_ACCENTS)
    for char in filter(
        unicodedata.decomposition,
        map(chr, np.flatnonzero(char_classes <= CharClass.DIGIT.value).tolist()),
    ):
        if (
            len(
                base := unicodedata.normalize("NFKD", char)
                .lower()
                .translate(accent_removal_table)
            )
            == 1
        ):
            folding_table[ord(char)] = ord(base)
    folding_table[[*_ACCENTS, *_INVISIBLE_CODE_POINTS]] = 0
    for block in _IDEOGRAPH_RANGES:
        is_ideograph[block] = True
    return folding_table, is_ideograph


@dataclass(frozen=True)
class CharacterBatch:
    """Concatenated texts, with line breaks before each and after the last.

    Text ``i`` begins at ``starts[i]`` and has ``lengths[i]`` code points. ``lowered`` and ``kinds`` hold the lowercase
    code point and character class at each position.
    """

    lowered: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: list[str], gap: int = 1) -> CharacterBatch:
        codes = np.frombuffer(
            ("\n" * gap).join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        char_classes, lowercase_table = _tables()
        return cls(
            lowercase_table.take(codes),
            char_classes.take(codes),
            np.cumsum(lengths + gap) - lengths,
            lengths,
        )


@dataclass(frozen=True)
class WordBatch:
    """The runs of letters, marks and digits in a :class:`CharacterBatch`, each with a case-insensitive 64-bit hash.

    The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, characters: CharacterBatch) -> WordBatch:
        is_word_char = characters.kinds <= CharClass.DIGIT.value
        starts, ends = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2).T
        )
        return cls(
            starts,
            ends,
            _hash_words(characters.lowered, starts, ends),
            _text_word_offsets(characters, starts),
        )

    @classmethod
    def folded(cls, characters: CharacterBatch) -> WordBatch:
        """Split into words, also ignoring accents, invisible characters and width. Each ideograph is its own word."""
        folding_table, is_ideograph = _folding_tables()
        codes = folding_table.take(characters.lowered)
        positions = np.flatnonzero(codes)
        codes = codes.take(positions)
        is_word_char = characters.kinds.take(positions) <= CharClass.DIGIT.value
        is_joinable = is_word_char & ~is_ideograph.take(codes)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        return cls(
            positions[starts],
            positions[ends],
            _hash_words(codes, starts, ends),
            _text_word_offsets(characters, positions[starts]),
        )


def _hash_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute each word's polynomial hash as a difference of prefix sums, scaled to be position-independent."""
    size = len(codes)
    powers = np.cumprod(np.full(size, GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.cumsum(powers * codes)
    hashes = (
        (prefix_sums[ends - 1] - prefix_sums[starts - 1])
        * powers[size - starts]
        * np.uint64(pow(GOLDEN_RATIO_64, -size, 2**64))
    )
    hashes = (hashes ^ hashes >> 32) * np.uint64(GOLDEN_RATIO_64)
    return hashes ^ hashes >> 29


def _text_word_offsets(characters: CharacterBatch, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, np.append(characters.starts, len(characters.kinds)))


def explode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the group sizes in ``counts`` into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
