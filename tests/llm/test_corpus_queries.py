"""Tests for the corpus queries on the sample tables: output columns and model accuracy on held-out documents."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from shelflife.llm import queries
from tests.llm.corpus import make_documents_df
from tests.llm.test_simhash import fingerprint
from tests.support import to_sorted_tuples


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def docs(spark, folder) -> DataFrame:
    return queries.read_table(spark, folder, "documents")


def fraction_matching(df: DataFrame, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def test_language_accuracy_on_held_out_documents(spark, folder, docs):
    held_out_df = queries.document_languages(spark, folder).where("held_out")
    assert (
        fraction_matching(held_out_df.join(docs, "doc_id"), "lang = lang_pred") > 0.97
    )


def test_quality_accuracy_on_held_out_documents(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = queries.quality_scores(spark, folder).where("held_out")
    assert (
        fraction_matching(held_out_df.join(labels_df, "doc_id"), "quality = predicted")
        > 0.95
    )


def test_shard_placement_covers_every_document(spark, folder, docs):
    placement_df = queries.shard_placement(spark, folder)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text, *_ in to_sorted_tuples(docs)
    ]
    assert to_sorted_tuples(placement_df.select(placement_df.columns[:4])) == expected
    assert (
        fraction_matching(
            placement_df, "shard BETWEEN 0 AND 39 AND grown_shard IN (shard, 40)"
        )
        == 1
    )


def test_fingerprints_are_formatted_as_unsigned_hex(spark, folder, docs):
    fingerprints_by_id = dict(
        to_sorted_tuples(
            queries.simhash_groups(spark, folder).select("doc_id", "fingerprint")
        )
    )
    assert len(fingerprints_by_id) == docs.count()
    for doc_id, text in to_sorted_tuples(
        docs.where("n_chars < 600").select("doc_id", "text")
    ):
        assert fingerprints_by_id[doc_id] == f"{fingerprint(text) % 2**64:016x}"
