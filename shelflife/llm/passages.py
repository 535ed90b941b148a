"""Represent texts as bags of passages with fixed-length, vocabulary-free feature vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelflife.llm.batches import iter_text_chunks
from shelflife.llm.characters import (
    GOLDEN_RATIO_64,
    CharacterBatch,
    CharClass,
    WordBatch,
    explode_counts,
)

_MAX_WORD_LENGTH = 16
_WORD_HASH_BITS = 6
_NUM_REPETITION_FEATURES = 3
NUM_FEATURES = (
    len(CharClass) ** 2
    + _MAX_WORD_LENGTH
    + 2**_WORD_HASH_BITS
    + _NUM_REPETITION_FEATURES
    + 1
)
_REPEATED_TRIGRAM_INDEX = NUM_FEATURES - 2


@dataclass(frozen=True)
class PassageBags:
    """One row of ``features`` per passage, stored contiguously by text. ``sizes`` holds each text's passage count."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, passage_chars: int) -> PassageBags:
        """Split each text into equal passages of at most ``passage_chars`` characters and extract their features.

        Features are the square roots of the relative frequencies of character-class bigrams, word lengths, hashed
        words and repeated words; the last feature measures passage length relative to ``passage_chars``. Null or empty
        text yields one passage. Very long texts are encoded in chunks, but repeated trigrams are detected across the
        full text.
        """
        chunk_bags, hashes, word_counts = zip(
            *(
                cls._of_strings(strings, passage_chars)
                for strings in _align_to_word_boundaries(iter_text_chunks(texts))
            ),
            strict=True,
        )
        features = np.vstack([bags.features for bags in chunk_bags])
        if len(chunk_bags) > 1:
            ratios = _repeated_trigram_ratios(
                np.concatenate(hashes), np.concatenate(word_counts)
            )
            features[:, _REPEATED_TRIGRAM_INDEX] = np.sqrt(ratios.astype(np.float32))
        return cls(features, sum(bags.sizes for bags in chunk_bags))

    @classmethod
    def _of_strings(
        cls, strings: list[str], passage_chars: int
    ) -> tuple[PassageBags, np.ndarray, np.ndarray]:
        """Return the passage bags, their word hashes and the word count of each passage."""
        characters = CharacterBatch.of(strings)
        words = WordBatch.of(characters)
        sizes = np.maximum(-(-characters.lengths // passage_chars), 1)
        text_indices, passage_positions = explode_counts(sizes)
        # Bigram i covers characters i and i + 1, so a text's bigrams include the line breaks on either side of it.
        bigrams = (
            characters.kinds[:-1] * np.uint8(len(CharClass)) + characters.kinds[1:]
        )
        passage_starts = (
            characters.starts[text_indices]
            - 1
            + passage_positions
            * characters.lengths[text_indices]
            // sizes[text_indices]
        )
        lengths = np.diff(passage_starts, append=len(bigrams))
        bigram_to_passage = np.repeat(np.arange(len(passage_starts)), lengths)
        word_to_passage = bigram_to_passage[words.starts - 1]
        word_counts = np.bincount(word_to_passage, minlength=len(passage_starts))
        denominators = np.maximum(word_counts, 1)[:, None]

        def histogram(
            passage_indices: np.ndarray, values: np.ndarray, num_bins: int
        ) -> np.ndarray:
            return np.bincount(
                passage_indices * num_bins + values,
                minlength=len(passage_starts) * num_bins,
            ).reshape(-1, num_bins)

        ratios = [
            histogram(bigram_to_passage, bigrams, len(CharClass) ** 2)
            / lengths[:, None],
            histogram(
                word_to_passage,
                np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
            )
            / denominators,
            histogram(
                word_to_passage,
                (words.hashes >> 64 - _WORD_HASH_BITS).view(np.int64),
                2**_WORD_HASH_BITS,
            )
            / denominators,
            *(
                histogram(word_to_passage[repeated], 0, 1) / denominators
                for repeated in _find_repetitions(words, word_to_passage, text_indices)
            ),
            (lengths[:, None] - 1) / passage_chars,
        ]
        return (
            cls(np.sqrt(np.hstack(ratios, dtype=np.float32)), sizes),
            words.hashes,
            word_counts,
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, indices: np.ndarray) -> PassageBags:
        passage_to_bag, passage_positions = explode_counts(self.sizes[indices])
        return PassageBags(
            self.features[self.starts[indices][passage_to_bag] + passage_positions],
            self.sizes[indices],
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values within each bag."""
        return np.add.reduceat(values, self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value for all of its passages."""
        return np.repeat(values, self.sizes, axis=0)


def _align_to_word_boundaries(chunks: Iterator[list[str]]) -> Iterator[list[str]]:
    """Carry each chunk's trailing word over to the next chunk, unless that word spans the entire chunk."""
    strings = next(chunks)
    for (next_chunk,) in chunks:
        separator_positions = np.flatnonzero(
            CharacterBatch.of(strings).kinds[1:-1] > CharClass.DIGIT.value
        )
        split_index = (
            separator_positions[-1] + 1 if len(separator_positions) else len(strings[0])
        )
        yield [strings[0][:split_index]]
        strings = [strings[0][split_index:] + next_chunk]
    yield strings


def _repeated_trigram_ratios(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """For each passage of a single text, return the fraction of words that end a trigram seen earlier in the text."""
    trigrams = (hashes[:-2] * np.uint64(GOLDEN_RATIO_64) + hashes[1:-1]) * np.uint64(
        GOLDEN_RATIO_64
    ) + hashes[2:]
    is_repeated = np.ones(len(trigrams), bool)
    is_repeated[np.unique(trigrams, return_index=True)[1]] = False
    cumulative_repeats = np.searchsorted(
        np.flatnonzero(is_repeated) + 2, np.cumsum(word_counts)
    )
    return np.diff(cumulative_repeats, prepend=0) / np.maximum(word_counts, 1)


def _find_repetitions(
    words: WordBatch, word_to_passage: np.ndarray, passage_to_text: np.ndarray
) -> list[np.ndarray]:
    """Return the word positions of consecutive repeats, repeats within a passage, and ends of trigrams repeated in a text."""
    positions = np.arange(len(words.hashes))
    hashes = words.hashes
    word_to_text = passage_to_text[word_to_passage]
    position_in_text = positions - words.bounds[word_to_text]
    trigrams = (
        np.roll(hashes, 2) * np.uint64(GOLDEN_RATIO_64) + np.roll(hashes, 1)
    ) * np.uint64(GOLDEN_RATIO_64) + hashes
    trigram_ends = positions[position_in_text >= 2]
    return [
        positions[(hashes == np.roll(hashes, 1)) & (position_in_text >= 1)],
        _find_duplicate_positions(hashes, word_to_passage),
        trigram_ends[
            _find_duplicate_positions(
                trigrams[trigram_ends], word_to_text[trigram_ends]
            )
        ],
    ]


def _find_duplicate_positions(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the positions where a hash's upper 32 bits repeat within its group. Groups must be contiguous."""
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    return positions[1:][
        (np.diff(sorted_keys >> 32) == 0) & (np.diff(groups[positions]) == 0)
    ]
