"""All keys, tokens and passwords in this module are dummy test values."""

from __future__ import annotations

import base64
import re
import textwrap
from random import Random

import numpy as np
import pytest

from shelflife.llm import randomness
from shelflife.llm.randomness import ENCODINGS, infer_encoding
from tests.llm.corpus import generate_words

ENCODINGS_BY_NAME = {encoding.name: encoding for encoding in ENCODINGS}


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
@pytest.mark.parametrize("length", [20, 64, 500])
def test_random_strings_pass_randomness_tests(encoding, length):
    strings = np.random.default_rng(0).integers(
        0, len(encoding.alphabet), (4000, length), np.uint8
    )
    p_values = randomness.randomness_p_values(strings, encoding)
    assert np.mean(p_values < 0.001) < 0.01 and 0.4 < np.median(p_values) < 0.65


@pytest.mark.parametrize(
    ("text", "test"),
    [
        ("0f3c" * 16, randomness.symbol_uniformity),
        ("deadbeefacadeaccede" * 4, randomness.common_letters),
        ("08192a3b4c5d6e7f" * 4, randomness.runs),
        ("0123456789abcdeffedcba9876543210" * 2, randomness.serial_correlation),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(text, test):
    encoding = infer_encoding(text.encode())
    assert (
        encoding.name == "hex"
        and np.exp(test(encoding.symbols(text.encode())[None], encoding)) < 1e-6
    )
