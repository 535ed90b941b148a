from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelflife.llm.attention import GatedAttention
from shelflife.llm.batches import CHUNK_CHARS
from shelflife.llm.passages import PassageBags
from shelflife.llm.quality import QualityModel
from tests.llm.corpus import make_documents_df, generate_prose, with_conflicting_columns
from tests.support import make_df, get_physical_plan, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = PassageBags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 0.5])
    network = GatedAttention(
        *(
            rng.normal(size=weights.shape)
            for weights in GatedAttention.untrained(5, 4, 3)
        )
    )

    def compute_loss() -> float:
        score = network.forward(bags).score
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for weights, gradients in zip(network, network.gradient(bags, labels), strict=True):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_passage_features_are_independent_of_batching():
    rng = Random(13)
    texts = [
        generate_prose(rng, 40),
        "a a a a",
        "a a a",
        None,
        "",
        "x" * 101,
        generate_prose(rng, 3),
    ]
    batched_bags = PassageBags.of(pa.array(texts), 50)
    per_text_features = [
        PassageBags.of(pa.array([text], pa.string()), 50).features for text in texts
    ]
    assert batched_bags.sizes.tolist()[1:6] == [1, 1, 1, 1, 3]
    assert np.array_equal(batched_bags.features, np.vstack(per_text_features))


@pytest.mark.parametrize("count", [300, CHUNK_CHARS // 10, CHUNK_CHARS // 6])
def test_detects_repeated_trigrams_at_any_text_length(count):
    text = "".join(f"w{i:06} " for i in range(count))
    repetition_ratios = PassageBags.of(pa.array([text * 2]), 500).features[:, -2]
    midpoint = len(repetition_ratios) // 2
    assert (repetition_ratios[: midpoint - 1] == 0).all() and (
        repetition_ratios[midpoint + 2 :] == 1
    ).all()


def test_attention_identifies_spam_passage_from_document_labels(spark):
    rng = Random(14)
    texts, spam_indices = [], []
    for doc_id in range(500):
        passages = [generate_prose(rng, 40)[:127] + " " for _ in range(12)]
        spam_indices.append(rng.randrange(12) if doc_id % 2 else None)
        if doc_id % 2:
            # Replace one passage with synthetic spam.
            passages[spam_indices[-1]] = ("BUY $$$ NOW!!! " * 9)[:128]
        texts.append("".join(passages))
    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(400)], LABEL_SCHEMA
    )
    model = QualityModel.fit(
        docs_df,
        labels_df,
        sample_rows=300,
        sample_passages=2400,
        passage_chars=128,
        steps=300,
    )
    scored_df = model.score(docs_df.where("doc_id >= 400"))
    assert "Exchange" not in get_physical_plan(scored_df)
    for doc_id, score, key_passage in to_sorted_tuples(
        scored_df.select("doc_id", "score", "key_passage")
    ):
        assert (
            score > 0.7
            if spam_indices[doc_id] is None
            else score < 0.3 and key_passage == spam_indices[doc_id]
        )


def test_handles_edge_case_rows(spark):
    rng = Random(15)
    clean_text = generate_prose(rng, 50)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, "!!! " * 50),
        (3, None),
        (4, ""),
        (5, generate_prose(rng, 200_000)),
    ]
    labels_df = make_df(
        spark,
        [(1, 1), (2, 0), (2, 0), (3, 0), (3, 1), (4, None), (5, 1), (None, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "label", "draw", "quality"
    )
    model = QualityModel.fit(docs_df, labels_df, sample_passages=100, steps=200)
    scores = [
        score
        for _, score in to_sorted_tuples(model.score(docs_df).select("doc_id", "score"))
    ]
    assert scores[0] == scores[1] == scores[2] > 0.9 and scores[3] < 0.1
    assert scores[4] == scores[5] == pytest.approx(0.5, abs=0.1) and 0 <= scores[6] <= 1
    assert model.score(docs_df.limit(0)).isEmpty()


def test_score_is_neutral_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text")])
    assert (
        QualityModel.fit(docs_df, make_df(spark, [], LABEL_SCHEMA))
        .score(docs_df)
        .first()["score"]
        == 0.5
    )
