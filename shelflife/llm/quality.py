"""Quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages with a single document-level label. Passages are encoded and weighted by gated
attention, and the weighted mean of the encodings is scored. This lets a single low-quality passage determine a long
document's score, where a plain average would mask it.

Passages are encoded on the executors. The network is trained on a bounded sample, and scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, xxhash64

from shelflife.llm.attention import GatedAttention
from shelflife.llm.batches import map_text_batches
from shelflife.llm.passages import NUM_FEATURES, PassageBags
from shelflife.llm.sampling import DRAW_COLUMN, to_matrix, bounded_sample
from shelflife.session import materialize

_RESULT_FIELDS = {
    "score": "double",
    "passages": "long",
    "key_passage": "long",
    "key_attention": "double",
}


@dataclass(frozen=True)
class QualityModel:
    """A trained document quality classifier, about 60 KB in size."""

    network: GatedAttention
    passage_chars: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        *,
        sample_rows: int = 8000,
        sample_passages: int = 50_000,
        passage_chars: int = 512,
        steps: int = 1000,
    ) -> QualityModel:
        """Train on up to ``sample_rows`` untruncated labelled documents, totalling at most ``sample_passages`` passages.

        Labels are 0 or 1. Null labels and labels with a null or unmatched ID are ignored; multiple labels for the same
        ID are averaged. With no usable labels, the model scores every text 0.5.
        """
        valid_labels_df = labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("label")
        ).dropna()
        sampled_labels_df = bounded_sample(
            valid_labels_df.groupBy("id").agg(avg("label").alias("label")),
            "id",
            sample_rows,
        )
        labelled_df = docs.select(
            col(id_col).alias("id"), col(text_col).alias("text")
        ).join(broadcast(sampled_labels_df), "id")

        def extract_features(texts: pa.Array) -> list[list[np.ndarray]]:
            bags = PassageBags.of(texts, passage_chars)
            return [np.split(bags.features.ravel(), bags.starts[1:] * NUM_FEATURES)]

        features = map_text_batches(
            labelled_df, "text", extract_features, "features array<float>"
        )["features"].alias("features")
        sample = _limit_to_passage_budget(
            materialize(labelled_df.select(DRAW_COLUMN, "label", features)),
            sample_passages,
        )
        network = GatedAttention.untrained(NUM_FEATURES)
        if len(sample):
            sizes = pc.list_value_length(sample["features"]).to_numpy() // NUM_FEATURES
            bags = PassageBags(to_matrix(sample["features"], NUM_FEATURES), sizes)
            network = network.trained(bags, sample["label"].to_numpy(), steps)
        return cls(network, passage_chars)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column: the probability of label 1, computed from the document's full text alone.

        Also adds ``passages`` (the passage count), ``key_passage`` (the zero-based index of the first passage with the
        highest attention weight) and ``key_attention`` (that weight). Null text is scored like empty text, as a single
        blank passage.
        """
        schema = ", ".join(map(" ".join, _RESULT_FIELDS.items()))
        result = map_text_batches(docs, text_col, self._score, schema)
        return docs.withColumns({name: result[name] for name in _RESULT_FIELDS})

    def _score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        bags = PassageBags.of(texts, self.passage_chars)
        result = self.network.forward(bags)
        # Round to remove floating-point differences caused by summation order.
        score = result.score.round(9)
        attention = result.attention.round(9)
        max_attention = np.maximum.reduceat(attention, bags.starts)
        max_indices = np.flatnonzero(attention == bags.spread(max_attention))
        return (
            score,
            bags.sizes,
            max_indices[np.searchsorted(max_indices, bags.starts)] - bags.starts,
            max_attention,
        )


def _limit_to_passage_budget(features_df: DataFrame, passage_budget: int) -> pa.Table:
    """Collect documents in ``draw`` order, skipping any that would exceed the remaining ``passage_budget``."""
    selected_draws = []
    for draw, num_passages in sorted(
        features_df.groupBy(DRAW_COLUMN)
        .agg(F.sum(size("features") / NUM_FEATURES))
        .collect()
    ):
        if num_passages <= passage_budget:
            selected_draws.append(draw)
            passage_budget -= num_passages
    draws_df = features_df.sparkSession.createDataFrame(
        pa.table({DRAW_COLUMN: pa.array(selected_draws, pa.float64())})
    )
    selected_df = features_df.join(broadcast(draws_df), DRAW_COLUMN).withColumn(
        "tie", xxhash64("features")
    )
    return selected_df.toArrow().sort_by(
        [(DRAW_COLUMN, "ascending"), ("tie", "ascending")]
    )
