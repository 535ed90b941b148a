"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, shared by two texts, and is
normalised to 1 for identical texts (Ionescu et al., "Can characters reveal your native language?", 2014). Using the
Nyström approximation, each text is represented by its kernel values against a small set of landmark texts, and a
one-vs-rest ridge regression is fitted on those features for each language.

A prediction is ``presence @ landmarks @ coefficients``. The product of the last two factors is precomputed, so scoring
a batch is one matrix multiplication whose cost is independent of the number of landmarks. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelflife.llm.batches import iter_text_chunks, map_text_batches
from shelflife.llm.characters import GOLDEN_RATIO_64, CharacterBatch, CharClass
from shelflife.llm.sampling import (
    DRAW_COLUMN,
    to_matrix,
    bounded_sample,
    collect_sample,
    limit_sample,
)

UNDETERMINED = "und"
_HASH_BITS = 18
_NUM_BUCKETS = 1 << _HASH_BITS
_BLOCK_COLUMNS = 4096


@dataclass(frozen=True)
class NgramPresence:
    """Binary hashed n-gram features for a batch of texts. ``matrix`` has one column per observed bucket in ``buckets``.

    N-grams are case-insensitive, and any character other than a letter or a mark is treated as a space.
    """

    matrix: np.ndarray
    buckets: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, longest_gram: int) -> NgramPresence:
        encoded_chunks = (
            _encode_row_bucket_pairs(strings, longest_gram)
            for strings in iter_text_chunks(texts, overlap=longest_gram - 1)
        )
        pairs, has_letter = next(encoded_chunks)
        for chunk_pairs, chunk_has_letter in encoded_chunks:
            pairs = np.union1d(pairs, chunk_pairs)
            has_letter = has_letter | chunk_has_letter
        is_present = np.zeros(_NUM_BUCKETS, bool)
        column_by_bucket = np.empty(_NUM_BUCKETS, np.intp)
        is_present[pairs & _NUM_BUCKETS - 1] = True
        buckets = np.flatnonzero(is_present)
        column_by_bucket[buckets] = np.arange(len(buckets))
        matrix = np.zeros((len(texts), len(buckets)), bool)
        matrix[pairs >> _HASH_BITS, column_by_bucket[pairs & _NUM_BUCKETS - 1]] = True
        return cls(matrix, buckets, has_letter)

    def times(self, get_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Multiply the L2-normalised presence vectors by a matrix whose rows ``get_rows`` looks up by bucket."""
        blocks = (
            slice(start, start + _BLOCK_COLUMNS)
            for start in range(0, len(self.buckets), _BLOCK_COLUMNS)
        )
        product = sum(
            self.matrix[:, block].astype(float) @ get_rows(self.buckets[block])
            for block in blocks
        )
        return product / np.sqrt(np.count_nonzero(self.matrix, axis=1))[:, None]


@dataclass(frozen=True)
class Landmarks:
    """Bit-packed n-gram features of the landmark texts, with one bit per bucket and landmark."""

    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_buckets: list[np.ndarray]) -> Landmarks:
        bits = np.zeros((_NUM_BUCKETS, -(-len(ngram_buckets) // 8)), np.uint8)
        for index, buckets in enumerate(ngram_buckets):
            bits[buckets, index // 8] |= 0x80 >> index % 8
        return cls(bits, np.sqrt([len(buckets) for buckets in ngram_buckets]))

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[buckets], axis=1, count=len(self.norms))

    def kernel(self, presence: NgramPresence) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return presence.times(self.rows) / self.norms

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark kernel coefficients into per-bucket weights."""
        weights = np.zeros((_NUM_BUCKETS, coefficients.shape[1]), np.float32)
        active_buckets = np.flatnonzero(self.bits.any(axis=1))
        for buckets in np.array_split(active_buckets, _NUM_BUCKETS // _BLOCK_COLUMNS):
            weights[buckets] = self.rows(buckets) @ (coefficients / self.norms[:, None])
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Uses one megabyte per language, regardless of the training data."""

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_gram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        *,
        sample_rows: int = 8000,
        landmarks: int = 256,
        longest_gram: int = 3,
        ridge: float = 0.1,
    ) -> LanguageModel:
        """Fit the model on at most ``sample_rows`` full texts, stratified equally by language.

        Rows with no language label or no letters are ignored, and texts are deduplicated. Only the n-grams of the
        ``landmarks`` and the sample's kernel matrix are collected to the driver. Use at least eight landmarks per
        language.
        """
        labelled_df = docs.select(
            col(text).cast("string").alias("text"),
            col(lang).cast("string").alias("lang"),
        )
        sample_df = bounded_sample(
            labelled_df.where(col("lang").isNotNull()),
            "text",
            sample_rows,
            stratum="lang",
        )
        train_df = sample_df.where(col("text").rlike(r"\p{L}"))
        landmarks_df = limit_sample(train_df, landmarks)
        ngrams = map_text_batches(
            landmarks_df,
            "text",
            partial(_extract_ngram_buckets, longest_gram=longest_gram),
            "grams array<int>",
        )["grams"]
        landmark_features = Landmarks.of(
            [
                buckets.values.to_numpy()
                for buckets in collect_sample(landmarks_df.select(DRAW_COLUMN, ngrams))[
                    1
                ]
            ]
        )
        if not len(landmark_features.norms):
            return cls((), np.zeros((_NUM_BUCKETS, 0), np.float32), longest_gram)

        def compute_kernel_rows(texts: pa.Array) -> list[list[np.ndarray]]:
            return [
                list(landmark_features.kernel(NgramPresence.of(texts, longest_gram)))
            ]

        kernel = map_text_batches(
            train_df, "text", compute_kernel_rows, "kernel array<double>"
        )["kernel"].alias("kernel")
        table = collect_sample(train_df.select(DRAW_COLUMN, "lang", kernel))
        languages, labels = np.unique(
            np.array(table["lang"].to_pylist(), object), return_inverse=True
        )
        coefficients = _fit_ridge_regression(
            to_matrix(table["kernel"], len(landmark_features.norms)), labels, ridge
        )
        return cls(
            tuple(languages), landmark_features.times(coefficients), longest_gram
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, the most likely trained language for the full text, and its ``score`` from 0 to 1.

        Ties are broken by language in ascending order. Null texts and texts without letters get ``und`` with a score
        of 0, as do all texts if the model is empty. A text in a script not seen in training gets a low score.
        """
        prediction = self._prediction(docs, text)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep(
        self,
        docs: DataFrame,
        text: str = "text",
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
        min_pair_score: float = 0.98,
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (default: all trained languages) that score at least ``min_score``.

        A text split evenly between two languages misses that threshold for both. It is retained if both are in
        ``languages`` and their combined score is at least ``min_pair_score``.
        """
        prediction = self._prediction(docs, text)
        allowed_languages = sorted(
            set(self.languages if languages is None else languages) - {UNDETERMINED}
        )
        is_bilingual = prediction["second_lang"].isin(allowed_languages) & (
            prediction["pair_score"] >= min_pair_score
        )
        return docs.where(
            prediction["lang_pred"].isin(allowed_languages)
            & ((prediction["score"] >= min_score) | is_bilingual)
        )

    def _prediction(self, docs: DataFrame, text: str) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, second_lang string, score double, pair_score double"
        return map_text_batches(
            docs, text, lambda texts: broadcast_model.value._predict(texts), schema
        )

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's top two languages, the probability of the first, and their combined probability."""
        labels = np.full((len(texts), 2), UNDETERMINED, object)
        scores = np.zeros((len(texts), 2))
        if self.languages:
            presence = NgramPresence.of(texts, self.longest_gram)
            probabilities = _softmax_with_unknown(
                presence.times(lambda buckets: self.weights[buckets])
            )[presence.has_letter]
            top_indices = np.argsort(-probabilities, kind="stable")[:, :2]
            labels[presence.has_letter, : top_indices.shape[1]] = np.array(
                self.languages, object
            )[top_indices]
            scores[presence.has_letter, : top_indices.shape[1]] = np.take_along_axis(
                probabilities, top_indices, axis=1
            )
        # Round to hide floating-point differences caused by summation order.
        return *labels.T, *scores.cumsum(axis=1).round(9).T


def _encode_row_bucket_pairs(
    strings: list[str], longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text row, n-gram bucket) pairs packed into integers, and a mask of texts with a letter."""
    characters = CharacterBatch.of(strings, gap=longest_gram)
    codes = characters.lowered * (characters.kinds <= CharClass.MARK.value) + np.uint32(
        1
    )
    # A text's n-grams start in the text or its leading padding, and never extend past its trailing padding.
    row_prefixes = np.repeat(
        np.arange(len(strings), dtype=np.uint32) << _HASH_BITS,
        characters.lengths + longest_gram,
    )
    pairs = np.empty((longest_gram, len(row_prefixes)), np.uint32)
    hashes = np.zeros(len(row_prefixes), np.uint32)
    for offset, ngram_pairs in enumerate(pairs):
        hashes = (
            (hashes ^ hashes >> 15) + codes[offset : offset + len(row_prefixes)]
        ) * np.uint32(GOLDEN_RATIO_64 >> 32)
        np.bitwise_or(hashes >> 32 - _HASH_BITS, row_prefixes, out=ngram_pairs)
    pairs = pairs.ravel()
    pairs.sort()
    distinct_pairs = np.append(
        pairs[:1], np.compress(pairs[1:] != pairs[:-1], pairs[1:])
    )
    return (
        distinct_pairs.astype(np.intp),
        np.minimum.reduceat(characters.kinds, characters.starts) <= CharClass.UPPER,
    )


def _extract_ngram_buckets(
    texts: pa.Array, longest_gram: int
) -> list[list[np.ndarray]]:
    presence = NgramPresence.of(texts, longest_gram)
    return [[presence.buckets[row].astype(np.int32) for row in presence.matrix]]


def _fit_ridge_regression(
    kernel: np.ndarray, labels: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit one coefficient per landmark and language. The first rows of ``kernel`` must correspond to the landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: kernel.shape[1]])
    is_stable = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    features = kernel @ whitening
    targets = np.eye(labels.max() + 1)[labels]
    solver = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T
    )
    solution = solver @ targets
    leverage = np.einsum("ij,ji->i", features, solver)[:, None]
    # Scale the outputs to minimise the softmax cross-entropy of the leave-one-out predictions. As in Platt
    # scaling, the targets are smoothed so that the scale stays finite when every prediction is correct.
    loo_predictions = (features @ solution - leverage * targets) / (1 - leverage)
    smoothing = 1 / (len(labels) + 2)
    smoothed_targets = (1 - smoothing) * targets + smoothing / targets.shape[1]
    scale = max(
        np.geomspace(4, 16, 13),
        key=lambda scale: np.sum(
            smoothed_targets * np.log(_softmax_with_unknown(scale * loo_predictions))
        ),
    )
    return scale * whitening @ solution


def _softmax_with_unknown(logits: np.ndarray) -> np.ndarray:
    """Compute a softmax with an implicit "unknown language" class whose logit is 0."""
    odds = np.exp(np.clip(logits, -300, 300))
    return odds / (1 + odds.sum(axis=1, keepdims=True))
