"""Test the queries on empty tables and on synthetic tables with nulls, duplicates and conflicting column names."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelflife.llm import queries
from shelflife.llm.tokens import read_vocabulary
from tests.llm.corpus import SYLLABLES, generate_prose
from tests.llm.test_neighbours import brute_force_knn, make_clustered_vectors
from tests.support import to_sorted_tuples

CONFLICTING_COLUMNS = [
    "id",
    "Score",
    "held_out",
    "size",
    "shard",
    "draw",
    "count",
    "label",
    "row",
    "vector",
    "_place",
    "a.b",
]
ITEM = generate_prose(Random(1), 30)
# The password is a dummy value.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "12 34",
    "é😀\x00",
    "password: made-up-123",
    ITEM,
    generate_prose(Random(2), 60_000),
]
DOCUMENTS = [
    *(
        (doc_id, generate_prose(Random(doc_id + 10), 60, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ),
    *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 100)),
    *[(None, None, None), (None, "no id", "aa"), (-(2**63), "twice", "aa")] * 2,
]
VECTORS = make_clustered_vectors(45)
TABLES = {
    "documents": (
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        },
        [(*row, None, None) for row in DOCUMENTS],
    ),
    "labels": (
        {"doc_id": pa.int64(), "quality": pa.int32()},
        [(None, 1), (1, None), (2, 1), (2, 0), (100, 0), (7, 1)],
    ),
    "benchmark": (
        {"item_id": pa.int64(), "text": pa.string()},
        [(None, ITEM), (1, None), (1, ""), (None, ITEM)],
    ),
    "embeddings": (
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        [
            *enumerate(VECTORS.tolist()),
            (60, None),
            (80, [0.0] * 16),
            (100, [math.nan] * 16),
            (None, [1.0] * 16),
        ]
        * 2,
    ),
}


def write_tables(output_dir: Path, is_empty: bool) -> str:
    for name, (column_types, rows) in TABLES.items():
        schema = pa.schema(
            column_types | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
        )
        records = [
            dict(zip(column_types, row, strict=True))
            | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist([] if is_empty else records, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), is_empty=False)


def test_every_distinct_document_is_scanned_for_licences(spark, odd):
    assert len(queries.document_licences(spark, odd).collect()) == len(set(DOCUMENTS))


def test_neighbour_search_is_exact_on_small_input(spark, odd):
    result_df = queries.tree_neighbours(spark, odd).select(
        "query_id", "rank", "vec_id", "score"
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(
        VECTORS, range(0, len(VECTORS), 20), 20
    )


def test_packed_pieces_are_contiguous_and_cover_every_token_once(spark, odd):
    tokenizer = Tokenizer.from_str(read_vocabulary(queries.VOCABULARY_FILE))
    encoded_docs = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 0], "<u4"))
        for doc_id, text, _ in DOCUMENTS
    ]
    tokens_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in encoded_docs}
    position_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in queries.tiered_packing(spark, odd).orderBy("offset").collect():
        positions = range(piece.start, piece.start + piece.length)
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id, piece.doc_tokens][positions]
        )
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 1024 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        position_counts.update((piece.doc_id, position) for position in positions)
    assert position_counts == Counter(
        (doc_id, position)
        for doc_id, ids in encoded_docs
        for position in range(len(ids))
    )


def test_pipeline_keeps_prose_and_drops_benchmark_contamination(spark, odd):
    retained_ids = {
        row["doc_id"]
        for row in corpus_pipeline.run(spark, odd).select("doc_id").collect()
    }
    assert retained_ids >= {*range(30), 107} and retained_ids.isdisjoint(
        {100, 101, 102, 103, 106}
    )
