"""Statistical tests of whether strings were sampled uniformly at random from an encoding's alphabet."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

import numpy as np

#: Nine of the most frequent letters in most Latin-script languages.
_COMMON_LETTERS = b"aeilnorst"
_Z_GRID = np.linspace(-6, 12, 721)
_LOG_TAIL = np.log([math.erfc(z / math.sqrt(2)) / 2 for z in _Z_GRID])


@dataclass(frozen=True)
class Encoding:
    """An alphabet defined by its character classes."""

    name: str
    classes: tuple[str, ...]

    @cached_property
    def alphabet(self) -> bytes:
        return "".join(self.classes).encode()

    def symbols(self, text: bytes) -> np.ndarray:
        """Map characters to alphabet indices, accepting either case. Characters outside the alphabet are dropped."""
        return np.frombuffer(text.translate(*self._translation), np.uint8)

    @cached_property
    def _translation(self) -> tuple[bytes, bytes]:
        valid_chars = self.alphabet.swapcase() + self.alphabet
        invalid_chars = bytes(set(range(256)) - set(valid_chars))
        return (
            bytes.maketrans(valid_chars, bytes(range(len(self.alphabet))) * 2),
            invalid_chars,
        )


#: Ordered by ascending alphabet size.
ENCODINGS = (
    Encoding("hex", (DIGITS, LOWER[:6])),
    Encoding("upper hex", (DIGITS, UPPER[:6])),
    Encoding("lower letters", (LOWER,)),
    Encoding("upper letters", (UPPER,)),
    Encoding("base32", (UPPER, "234567")),
    Encoding("base36", (DIGITS, LOWER)),
    Encoding("upper base36", (DIGITS, UPPER)),
    Encoding("letters", (UPPER, LOWER)),
    Encoding("base62", (DIGITS, UPPER, LOWER)),
    Encoding("base64", (UPPER, LOWER, DIGITS + "+/")),
    Encoding("base64url", (UPPER, LOWER, DIGITS + "-_")),
)


def infer_encoding(token: bytes) -> Encoding | None:
    """Return the encoding with the smallest alphabet covering ``token``, or None if none does or it is all digits."""
    if token.isdigit():
        return None
    return next(
        (
            encoding
            for encoding in ENCODINGS
            if not token.translate(None, encoding.alphabet)
        ),
        None,
    )


def randomness_p_values(strings: np.ndarray, encoding: Encoding) -> np.ndarray:
    """Return each row's p-value under the null hypothesis of randomness, combining all tests with Fisher's method."""
    tests = [symbol_uniformity, common_letters, runs, serial_correlation]
    if len(encoding.classes) > 1:
        tests.append(class_uniformity)
    neg_log_p_sum = -sum(test(strings, encoding) for test in tests)
    return np.exp(-neg_log_p_sum) * sum(
        neg_log_p_sum**k / math.factorial(k) for k in range(len(tests))
    )


def symbol_uniformity(strings: np.ndarray, encoding: Encoding) -> np.ndarray:
    """Return the log p-value of a chi-squared test that all symbols are equally likely."""
    return _chi_squared_log_p(strings, np.ones(len(encoding.alphabet)))


def class_uniformity(strings: np.ndarray, encoding: Encoding) -> np.ndarray:
    """Return the chi-squared log p-value over character classes. More sensitive for strings shorter than the alphabet."""
    class_sizes = np.array([len(char_class) for char_class in encoding.classes])
    return _chi_squared_log_p(
        np.repeat(np.arange(len(class_sizes), dtype=np.uint8), class_sizes)[strings],
        class_sizes,
    )


def common_letters(strings: np.ndarray, encoding: Encoding) -> np.ndarray:
    """Return the chi-squared log p-value for common letters versus all other symbols. Detects concatenated words."""
    is_common = np.array(
        [symbol in _COMMON_LETTERS for symbol in encoding.alphabet.lower()], np.uint8
    )
    return _chi_squared_log_p(is_common[strings], np.bincount(is_common))


def runs(strings: np.ndarray, encoding: Encoding) -> np.ndarray:
    """Return the log p-value of a runs test over the lower and upper halves of the alphabet."""
    is_upper_half = strings >= len(encoding.alphabet) // 2
    num_pairs = strings.shape[1] - 1
    num_transitions = np.count_nonzero(
        is_upper_half[:, 1:] != is_upper_half[:, :-1], axis=1
    )
    return _two_sided_log_p((2 * num_transitions - num_pairs) / math.sqrt(num_pairs))


def serial_correlation(strings: np.ndarray, encoding: Encoding) -> np.ndarray:
    """Return the log p-value of the symbols' lag-1 autocorrelation."""
    alphabet_size = len(encoding.alphabet)
    z_scores = (strings - np.float32((alphabet_size - 1) / 2)) / np.float32(
        math.sqrt((alphabet_size**2 - 1) / 12)
    )
    return _two_sided_log_p(
        np.einsum("ij,ij->i", z_scores[:, 1:], z_scores[:, :-1])
        / math.sqrt(strings.shape[1] - 1)
    )


def _chi_squared_log_p(bins: np.ndarray, bin_sizes: np.ndarray) -> np.ndarray:
    num_rows, length = bins.shape
    flat_indices = bins + len(bin_sizes) * np.arange(num_rows)[:, None]
    counts = np.bincount(
        flat_indices.ravel(), minlength=num_rows * len(bin_sizes)
    ).reshape(num_rows, len(bin_sizes))
    statistic = counts**2 @ (bin_sizes.sum() / bin_sizes / length) - length
    dof = len(bin_sizes) - 1
    # Wilson-Hilferty transformation: the cube root of a chi-squared variable is approximately normal.
    variance = 2 / (9 * dof)
    return np.interp(
        (np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance),
        _Z_GRID,
        _LOG_TAIL,
    )


def _two_sided_log_p(z: np.ndarray) -> np.ndarray:
    return np.interp(np.abs(z), _Z_GRID, _LOG_TAIL) + math.log(2)
