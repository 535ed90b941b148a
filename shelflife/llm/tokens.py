"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The regex that a byte-level pre-tokenizer uses to split text.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON file as text. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produces the same ids as ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding.

    Plain byte-level BPE tokenizers use ``tiktoken``, which returns identical ids about four times as fast.
    """

    def __init__(self, vocabulary: str) -> None:
        self._vocabulary = vocabulary
        self._fast = _to_tiktoken(json.loads(vocabulary))

    def encode(self, text: str) -> np.ndarray:
        if self._fast is None:
            return self._encode_exactly(text)
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million characters of the same class.
            return self._encode_exactly(text)

    def _encode_exactly(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return a cached encoder, built once per Python worker rather than once per task."""
    return Encoder(vocabulary)


def _to_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Return the equivalent ``tiktoken`` encoding for a plain byte-level BPE with ids in merge order, else ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
