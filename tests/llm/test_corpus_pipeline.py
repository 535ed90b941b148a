from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelflife.llm import queries
from shelflife.llm.tokens import read_vocabulary
from shelflife.session import materialize
from tests.llm.corpus import SYLLABLES, generate_prose, with_conflicting_columns
from tests.support import make_df, to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_prose(Random(17), 30)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    rng = Random(18)
    clean_docs = {
        doc_id: (generate_prose(rng, 80, language), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 15)
    }
    clean_docs |= {
        None: (generate_prose(rng, 40), None),
        50: (generate_prose(rng, 50_000), "aa"),
    }
    prefix = generate_prose(rng, 40)
    # The password is a dummy value.
    dirty_docs = {
        101: (None, "aa"),
        102: ("", None),
        103: (clean_docs[0][0].upper(), "aa"),
        104: (f"{generate_prose(rng, 40)} {ITEM}", "aa"),
        105: (f"{prefix} password=made-up-123", "aa"),
    }
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in (clean_docs | dirty_docs).items()
    ]
    docs = input_df = with_conflicting_columns(
        make_df(spark, [*rows, rows[1]], DOCUMENT_SCHEMA),
        "score",
        "fingerprint",
        "secrets",
        "document",
    )
    affected_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows_before, docs = Counter(to_sorted_tuples(docs)), materialize(
            stage(spark, docs, folder)
        )
        assert docs.dtypes == input_df.dtypes
        affected_ids_by_stage.append(
            [row[0] for row in rows_before - Counter(to_sorted_tuples(docs))]
        )
    assert affected_ids_by_stage == [[101, 102], [1, 103], [104], [105]]
    redacted = f"{prefix} password=[REDACTED]"
    assert to_sorted_tuples(docs.where("doc_id = 105").select("text", "n_chars")) == [
        (redacted, len(redacted))
    ]

    tokenizer = Tokenizer.from_str(read_vocabulary(queries.VOCABULARY_FILE))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text, *_ in to_sorted_tuples(docs)
    }
    segments = to_sorted_tuples(corpus_pipeline.pack_sequences(spark, docs, folder))
    assert sum(segment[2] for segment in segments) == sum(map(len, token_ids.values()))
    assert all(
        crc == zlib.crc32(token_ids[doc_id][offset : offset + length])
        for doc_id, offset, length, crc, *_ in segments
    )


def test_stages_handle_unfiltered_input(spark, folder):
    docs = make_df(
        spark,
        [{}, {}, {"doc_id": 1, "text": ""}, {"doc_id": 2, "text": "no label"}],
        DOCUMENT_SCHEMA,
    )
    assert [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [1, 2, 4, 4, 4]


def test_empty_corpus_produces_empty_output(spark, folder):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
