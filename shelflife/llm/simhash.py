"""Near-duplicate detection by SimHash, with deletion-variant signatures.

The usual way to find fingerprints within Hamming distance ``k`` is to split them into ``k + 1`` segments, one of which
must match exactly, but short segments produce large buckets. This module uses only ``k // 2 + 1`` segments, so one of
them differs in at most one bit. Each segment is indexed intact and with each of its bits as a wildcard. Candidate pairs
are joined on signature and verified against the full Hamming distance. There are no false negatives.

Texts are scanned once. Edge detection runs on distinct fingerprints, so exact duplicates are processed only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelflife.llm.batches import CHUNK_CHARS, to_utf8_bytes, map_text_batches
from shelflife.llm.identity import document_key
from shelflife.operators.components import find_connected_components
from shelflife.operators.dedup import deduplicate_by_key
from shelflife.operators.skew import lookup_join, spread
from shelflife.session import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_SUPPORTED_DISTANCE = 4
_CHUNK_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % CHUNK_CHARS)
_SIGNATURE_KEYS = ["mask", "signature"]
#: Expected number of fingerprints sampled from a bucket of size ``bucket_limit`` when detecting hot buckets.
_PROBES_PER_BUCKET = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it is set in the XXH64
    of more than half the shingles, counting repeats. A text shorter than a shingle is treated as one shingle. A null or
    blank text has fingerprint 0 and is matched like any other. Duplicate rows are preserved. Rows with a null id are
    also matched, and ``component_id`` is null only if every id in the group is null.

    ``bucket_limit`` is the approximate maximum bucket size for pairwise comparison. It affects only the query plan,
    never the result.
    """
    grouped = _assign_duplicate_groups(
        docs, doc_id, text, shingle_words, max_distance, bucket_limit
    )
    min_ids = materialize(
        grouped.groupBy("group").agg(F.min("document.id").alias("component_id"))
    )
    with_component_ids = lookup_join(grouped, min_ids, ["group"])
    return with_component_ids.select(
        col("document.id").alias(doc_id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, choosing the smallest id (nulls last)."""
    grouped = _assign_duplicate_groups(
        docs, doc_id, text, shingle_words, max_distance, bucket_limit
    )
    min_doc_key = F.min(struct(col("document.id").isNull(), "document"))["document"]
    canonical_keys = (
        grouped.groupBy("group").agg(min_doc_key.alias("document")).select("document")
    )
    # Match the materialized key's type exactly, or the join would add a cast and could not reuse the dedup shuffle.
    doc_key = document_key(doc_id, text).cast(
        canonical_keys.schema["document"].dataType
    )
    # Nest the input row in a struct so that helper columns cannot collide with the caller's columns.
    nested = docs.select(doc_key.alias("document"), struct("*").alias("row"))
    return (
        deduplicate_by_key(nested, ["document"], ["document"])
        .join(canonical_keys, "document")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = 256
) -> DataFrame:
    """Return (``child``, ``parent``) edges linking all fingerprints within ``max_distance``, possibly transitively."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    distinct = _materialize_distinct(fingerprints)
    stride = max(1, bucket_limit // _PROBES_PER_BUCKET)
    sampled = _explode_signatures(
        distinct.where(pmod(xxhash64("fingerprint"), lit(stride)) == 0), max_distance
    )
    bucket_sizes = sampled.groupBy(*_SIGNATURE_KEYS).count()
    hot_buckets = materialize(
        bucket_sizes.where(col("count") * stride > bucket_limit).select(
            *_SIGNATURE_KEYS
        )
    )
    signatures = _explode_signatures(distinct, max_distance)
    if hot_buckets.isEmpty():
        return _find_verified_pairs(signatures, max_distance)
    hot_fingerprints = _materialize_distinct(
        signatures.join(hot_buckets, _SIGNATURE_KEYS, "left_semi")
    )
    pairwise_edges = _find_verified_pairs(
        signatures.join(hot_buckets, _SIGNATURE_KEYS, "left_anti"), max_distance
    )
    return pairwise_edges.unionByName(
        _link_via_midpoints(hot_fingerprints, max_distance)
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    doc_id: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    bucket_limit: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``group`` (the minimum fingerprint in its component)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    hashed = map_text_batches(
        docs,
        text,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )
    fingerprints = materialize(
        docs.select(
            document_key(doc_id, text).alias("document"),
            hashed["fingerprint"].alias("fingerprint"),
        )
    )
    roots = materialize(
        find_connected_components(
            find_near_duplicate_edges(fingerprints, max_distance, bucket_limit)
        ).toDF("fingerprint", "root")
    )
    with_roots = lookup_join(fingerprints, roots, ["fingerprint"], "left")
    return materialize(
        with_roots.select(
            "document", "fingerprint", coalesce("root", "fingerprint").alias("group")
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(to_utf8_bytes(texts)):
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)),
                np.uint64,
            )
            bit_counts[row] += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            shingle_counts[row] += len(hashes)
    return [np.packbits(2 * bit_counts > shingle_counts).view(np.int64)]


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the shingles that end in each chunk of the text. Fewer than ``size`` words form a single shingle."""
    words = []
    for chunk in _CHUNK_PATTERN.finditer(text):
        # Skip the first carried-over word: it is kept only to record that a full shingle has already been emitted.
        skip_first = len(words) >= size
        words = words[-size:] + chunk[0].lower().split()
        yield zip(*(islice(words, skip_first + offset, None) for offset in range(size)))
    if 0 < len(words) < size:
        yield [words]


def _materialize_distinct(df: DataFrame) -> DataFrame:
    """Materialize the distinct fingerprints, always repartitioning because each one explodes into dozens of rows."""
    return materialize(
        df.select("fingerprint").distinct().repartition(spread(df.sparkSession))
    )


def _explode_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and variant, with its ``mask`` of compared bits and ``wildcard`` bit, if any."""
    num_segments = max_distance // 2 + 1
    variants = []
    for index, (start, end) in enumerate(
        pairwise(_FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1))
    ):
        segment_mask = (1 << end) - (1 << start)
        # For an even distance, the last segment must match exactly if all the others differ in two bits.
        wildcards = (
            [] if 2 * index == max_distance else [1 << bit for bit in range(start, end)]
        )
        variants += [
            (segment_mask ^ wildcard, wildcard) for wildcard in (0, *wildcards)
        ]
    masks, wildcards = (
        lit(values) for values in np.array(variants, np.uint64).view(np.int64).T
    )
    exploded = fingerprints.select(
        "fingerprint", inline(arrays_zip(masks, wildcards)).alias("mask", "wildcard")
    )
    return exploded.withColumn("signature", col("fingerprint").bitwiseAND(col("mask")))


def _find_verified_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and return edges for the pairs within ``max_distance``.

    Wildcard variants join rows with the bit set to rows with it unset, so identical segments match only once.
    """
    wildcard_bit = col("fingerprint").bitwiseAND(col("wildcard"))
    bit_set = signatures.where(wildcard_bit == col("wildcard")).select(
        *_SIGNATURE_KEYS, col("fingerprint").alias("a")
    )
    bit_unset = signatures.where(wildcard_bit == 0).select(
        *_SIGNATURE_KEYS, col("fingerprint").alias("b")
    )
    hamming_distance = bit_count(col("a").bitwiseXOR(col("b")))
    return _pairs_to_edges(
        bit_set.join(bit_unset, _SIGNATURE_KEYS).where(hamming_distance <= max_distance)
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect the fingerprints in hot buckets exactly, in time linear in the number of fingerprints.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within half that distance of each.
    Linking every fingerprint to the minimum fingerprint around each midpoint therefore avoids pairwise comparison.
    """

    def explode_hamming_ball(radius: int) -> DataFrame:
        bits = [1 << bit for bit in range(_FINGERPRINT_BITS)]
        flip_masks = [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        exploded = fingerprints.withColumn(
            "flip", explode(lit(np.array(flip_masks, np.uint64).view(np.int64)))
        )
        return exploded.select(
            col("fingerprint").alias("a"),
            col("a").bitwiseXOR(col("flip")).alias("midpoint"),
        )

    min_per_midpoint = (
        explode_hamming_ball(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("a").alias("b"))
    )
    return _pairs_to_edges(
        explode_hamming_ball(max_distance - max_distance // 2).join(
            min_per_midpoint, "midpoint"
        )
    )


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    without_self_loops = pairs.where(col("a") != col("b"))
    return without_self_loops.select(
        greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    )
