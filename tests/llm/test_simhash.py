from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from random import Random

import pytest
import xxhash

from shelflife.llm.batches import CHUNK_CHARS
from shelflife.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import make_documents_df, generate_prose, with_conflicting_columns
from tests.support import make_df, get_physical_plan, session_settings, to_sorted_tuples


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = Random(2)
    originals = [generate_prose(rng, 600) for _ in range(8)]
    texts = [
        text + " " + generate_prose(rng, extra_words)
        for text in originals
        for extra_words in (0, 0, 1, 2, 4, 8, 30)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "two words",
        "two words",
        "a b c d",
        "a\x0bb\x0cc\rd",
    ]
    padding = " " * CHUNK_CHARS * 2
    texts += [
        padding.join("ab"),
        padding.join("abcd"),
        f"a b c{padding}",
        " ".join(f"{n}" * 50_000 for n in range(20)),
    ]
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert {
        reference_hamming_distance(fingerprints[a], fingerprints[b]) for a, b in edges
    } == {0, 1, 2}
    expected = [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]
    assert (
        to_sorted_tuples(
            find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"),
    [(0, 256), (1, 256), (2, 256), (2, 3), (3, 3), (4, 256)],
)
def test_edges_preserve_components_without_false_positives(
    spark, max_distance, bucket_limit
):
    rng = Random(max_distance)

    def flip_random_bits(centre: int, bit_positions: range) -> int:
        return to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(6)))
        )

    centres = [rng.getrandbits(64) for _ in range(60)]
    fingerprints = {
        flip_random_bits(centre, range(64)) for centre in centres for _ in range(8)
    }
    fingerprints |= {flip_random_bits(centres[0], range(40, 64)) for _ in range(120)}
    actual_edges = to_sorted_tuples(
        find_near_duplicate_edges(
            make_df(spark, zip(fingerprints), "fingerprint long"),
            max_distance,
            bucket_limit,
        )
    )
    assert all(
        0 < reference_hamming_distance(*edge) <= max_distance for edge in actual_edges
    )
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if reference_hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_deduplication_keeps_one_row_per_group(spark, tiny_hot_keys):
    rng = Random(3)
    duplicate_text = generate_prose(rng, 50)
    null_id_text = generate_prose(rng, 50)
    long_text = generate_prose(rng, 100_000)
    rows = [(doc_id, duplicate_text) for doc_id in [None, 5, 5, *range(6, 90)]]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (5, "one id, another text"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "document",
        "row",
        "fingerprint",
        "group",
        "_place",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # Expect one shuffle for the texts and two for the retained keys.
        assert get_physical_plan(deduplicated_df).count("Exchange") == 3
    expected = [
        (None, null_id_text),
        (1, None),
        (3, long_text),
        (5, duplicate_text),
        (5, "one id, another text"),
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)
    group_sizes_df = find_near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert to_sorted_tuples(group_sizes_df) == [(None, 2), (1, 2), (3, 2), (5, 88)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
