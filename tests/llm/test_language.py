from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelflife.llm.language import Landmarks, LanguageModel, NgramPresence
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, to_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(10)
    languages = ["aa"] * 900 + ["bb"] * 150 + ["cc"] * 15
    rows = [
        (generate_prose(rng, rng.randint(2, 80), language), language)
        for language in languages
    ]
    rows += [rows[0]] * 500 + [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA), "draw"),
        sample_rows=400,
        landmarks=48,
    )


def test_kernel_counts_shared_ngrams_once():
    texts = ["Abab", "ab, ba", "xyz"]

    def extract_ngrams(text: str) -> set[str]:
        padded = "   " + text.lower().replace(",", " ") + "  "
        return {
            padded[start : start + n]
            for start in range(len(text) + 3)
            for n in (1, 2, 3)
        }

    presence = NgramPresence.of(pa.array(texts), 3)
    kernel = Landmarks.of([presence.buckets[row] for row in presence.matrix]).kernel(
        presence
    )
    ngram_sets = list(map(extract_ngrams, texts))
    assert kernel == pytest.approx(
        np.array(
            [
                [len(a & b) / math.sqrt(len(a) * len(b)) for a in ngram_sets]
                for b in ngram_sets
            ]
        )
    )


def test_held_out_accuracy_including_rare_language(spark, model):
    rng = Random(11)
    rows = [
        (generate_prose(rng, rng.randint(3, 200), language), language)
        for language in list(SYLLABLES) * 100
    ]
    predictions_df = model.identify(make_df(spark, rows, LABELLED_SCHEMA))
    assert model.languages == ("aa", "bb", "cc")
    assert (
        predictions_df.where("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        >= 297
    )
    assert (
        "Exchange" not in get_physical_plan(predictions_df)
        and get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    rng = Random(20)
    rows = [
        (generate_prose(rng, 30, language), language)
        for language in list(SYLLABLES) * 40
    ]
    training_dfs = make_df(spark, rows, LABELLED_SCHEMA), make_df(
        spark, rows[::-1], LABELLED_SCHEMA
    ).repartition(7)
    original_weights, shuffled_weights = (
        LanguageModel.fit(docs, sample_rows=90, landmarks=20).weights
        for docs in training_dfs
    )
    assert np.allclose(original_weights, shuffled_weights, atol=1e-6)


def test_keeps_bilingual_text_when_both_languages_are_allowed(spark, model):
    rng = Random(21)
    bilingual_texts = [
        f"{generate_prose(rng, 100, 'aa')} {generate_prose(rng, 100, 'bb')}"
        for _ in range(40)
    ]
    low_confidence_df = model.identify(
        make_documents_df(spark, enumerate(bilingual_texts))
    ).where("score < 0.9")
    assert (
        model.keep(low_confidence_df, min_score=0.9).count()
        == low_confidence_df.count()
        > 20
    )
    assert model.keep(
        low_confidence_df, languages=["aa", "cc"], min_score=0.9
    ).isEmpty()


def test_handles_edge_case_documents(spark, model):
    rng = Random(12)
    known_language_text = generate_prose(rng, 30, "bb")
    digit_prefixed_text = "0 " * 500_000 + generate_prose(rng, 30, "cc")
    rows = [
        (None, known_language_text),
        (1, known_language_text),
        (1, known_language_text),
        (2, digit_prefixed_text),
        (3, None),
        (4, ""),
        (5, "12 ?!"),
        (6, "Другой язык"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "lang_pred"
    )
    predictions = to_sorted_tuples(
        model.identify(docs).select("doc_id", "lang_pred", "score")
    )
    assert [language for _, language, _ in predictions[:7]] == ["bb"] * 3 + ["cc"] + [
        "und"
    ] * 3
    assert (
        predictions[0][2] == predictions[1][2]
        and [score for *_, score in predictions[4:7]] == [0] * 3
        and predictions[7][2] < 0.5
    )
    assert to_sorted_tuples(model.keep(docs)) == [
        (*row, "mine", "mine") for row in rows[:4]
    ]
    assert to_sorted_tuples(model.keep(docs, languages=["cc"]).select("doc_id")) == [
        (2,)
    ]
    assert model.identify(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([("only one", "aa")], "aa")]
)
def test_fit_handles_empty_or_single_row_training_set(spark, rows, language):
    fitted_model = LanguageModel.fit(make_df(spark, rows, LABELLED_SCHEMA))
    assert (
        fitted_model.identify(make_documents_df(spark, [(1, "some text")])).first()[
            "lang_pred"
        ]
        == language
    )
