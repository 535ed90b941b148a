from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from shelflife.llm.batches import to_strings, map_text_batches, iter_slices
from shelflife.llm.characters import CharacterBatch, WordBatch
from shelflife.llm.sampling import bounded_sample
from tests.support import make_df, to_sorted_tuples


def test_slices_cover_all_texts_and_isolate_oversized_text():
    texts = pa.array(["a"] * 300 + ["b" * 1_000_000, None, ""])
    slices = list(iter_slices(texts))
    assert [
        index for row_slice in slices for index in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
    assert slice(300, 301) in slices
    assert list(iter_slices(texts[:0])) == []


@settings(max_examples=200)
@given(
    st.lists(st.none() | st.text("aAbé1 .\n𝒜漢", max_size=20), min_size=1, max_size=6)
)
def test_hashes_match_iff_lowercased_words_match(texts):
    characters = CharacterBatch.of(to_strings(pa.array(texts, pa.string())))
    words = WordBatch.of(characters)
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "") for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    flat_words = [word.lower() for text_words in expected for word in text_words]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.text(
            "aAeéÉ1 .\n𝒜漢字か\N{COMBINING ACUTE ACCENT}\N{SOFT HYPHEN}", max_size=20
        ),
        min_size=1,
    )
)
def test_folded_words_match_unicode_normalised_text(texts):
    words = WordBatch.folded(CharacterBatch.of(texts))
    normalised_texts = [
        regex.sub(r"[\p{M}\p{Cf}]", "", unicodedata.normalize("NFKD", text)).lower()
        for text in texts
    ]
    expected = [
        regex.findall(r"\p{Han}|[^\W\p{Han}]+", text) for text in normalised_texts
    ]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    flat_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_malformed_utf8_is_read_as_replacement_characters(spark):
    df = make_df(spark, [(b"a\xffb",)], "raw binary").select(
        col("raw").cast("string").alias("text")
    )
    result = map_text_batches(
        df, "text", lambda texts: [to_strings(texts)], "text string"
    )
    assert to_sorted_tuples(df.select(result["text"])) == [("a�b",)]


def test_sample_is_bounded_keeps_rare_strata_and_ignores_partitioning(spark):
    df = spark.range(5000).withColumn(
        "kind", when(col("id") < 7, "rare").otherwise("common")
    )
    sample = to_sorted_tuples(bounded_sample(df, "id", 100, stratum="kind"))
    assert sample == to_sorted_tuples(
        bounded_sample(df.repartition(5), "id", 100, stratum="kind")
    )
    assert 35 < len(sample) <= 100
    assert sum(kind == "rare" for _, kind, _ in sample) == 7
