from __future__ import annotations

import sys
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelflife.llm.packing import PackingLayout, pack_documents, explode_pieces
from shelflife.llm.queries import VOCABULARY_FILE
from shelflife.llm.tokens import Encoder, read_vocabulary
from tests.llm.corpus import make_documents_df, generate_prose, with_conflicting_columns
from tests.support import get_physical_plan, records, to_sorted_tuples

SMALL_LAYOUT = PackingLayout(
    tiers=(16, 32, 64), ranks=2, rank_tokens=128, pool_tokens=3000
)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(6)
    random_texts = [
        generate_prose(rng, int(rng.expovariate(1 / 6)), rng.choice(["aa", "bb"]))
        for _ in range(1500)
    ]
    return [*random_texts, None, "", "a <|endoftext|> b", generate_prose(rng, 30_000)]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    encoder = Encoder(read_vocabulary(name))
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, sys.maxunicode, 97),
    ]
    unicode_text = "".join(
        f"a{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points
    )
    for text in [
        "",
        "it's  I'LL\t\n\n x  ",
        "<|endoftext|>x",
        "ab" * 5000,
        unicode_text,
        " " * 1_100_000 + "x",
    ]:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("close_gaps", [True, False])
def test_packed_pieces_reconstruct_every_document(spark, vocabulary, texts, close_gaps):
    layout = PackingLayout(
        SMALL_LAYOUT.tiers,
        SMALL_LAYOUT.ranks,
        SMALL_LAYOUT.rank_tokens,
        close_gaps,
        SMALL_LAYOUT.pool_tokens,
    )
    sequences_df = pack_documents(
        make_documents_df(spark, enumerate(texts)), vocabulary, layout=layout
    )
    assert "Exchange" not in get_physical_plan(sequences_df)
    tokens_by_doc = defaultdict(list)
    piece_counts = Counter()
    for doc_id, start, ids in to_sorted_tuples(
        explode_pieces(sequences_df).select("doc_id", "start", "ids")
    ):
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
        piece_counts[doc_id] += 1
    encodings = Tokenizer.from_str(vocabulary).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(tokens_by_doc.values()) == [
        [*encoding.ids, 0] for encoding in encodings
    ]
    if not close_gaps:
        assert all(
            piece_counts[doc_id] == -(-len(ids) // 64)
            for doc_id, ids in tokens_by_doc.items()
        )


def test_sequences_are_full_and_steps_balanced(spark, vocabulary, texts):
    sequences = records(
        pack_documents(
            make_documents_df(spark, enumerate(texts[:-1])).coalesce(1),
            vocabulary,
            layout=SMALL_LAYOUT,
        )
    )
    assert {sequence["tier"] for sequence in sequences} >= {32, 64}
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert (
        sum(len(sequence["ids"]) != 4 * sequence["tier"] for sequence in sequences) <= 1
    )
    steps = defaultdict(list)
    for sequence in sequences:
        lengths = [piece["length"] for piece in sequence["pieces"]]
        assert [piece["offset"] for piece in sequence["pieces"]] == [
            0,
            *accumulate(lengths[:-1]),
        ]
        steps[sequence["step_id"]].append(sequence)
    assert all(
        len({sequence["tier"] for sequence in step}) == 1 for step in steps.values()
    )
    full_steps = [
        step
        for step in steps.values()
        if sum(sequence["tier"] for sequence in step) == 256
    ]
    assert len(steps) - len(full_steps) <= len(SMALL_LAYOUT.tiers)
    costs = np.array(
        [
            [
                sum(s["attention_cost"] for s in step if s["rank"] == rank)
                for rank in (0, 1)
            ]
            for step in full_steps
        ]
    )
    assert costs.max(axis=1).sum() < 1.03 * costs.mean(axis=1).sum()


def test_fills_gaps_in_long_sequences_from_shorter_tiers(spark, vocabulary):
    # Each " a" is one token, and the end-of-document marker adds one more.
    docs_df = make_documents_df(
        spark, [(size, " a" * (size - 1)) for size in (40, 24, 20, 12, 9, 7)]
    ).coalesce(1)
    sequences_df = pack_documents(docs_df, vocabulary, layout=SMALL_LAYOUT)
    assert to_sorted_tuples(sequences_df.select("tier", "pieces.doc_id")) == [
        (16, [9, 7]),
        (32, [20, 12]),
        (64, [40, 24]),
    ]


def test_handles_edge_case_rows_in_any_order_and_empty_input(spark, vocabulary):
    rows = [(None, "a b"), (1, "a b c"), (1, "a b c"), (1, None), (2, "x y")]
    input_dfs = [
        with_conflicting_columns(
            make_documents_df(spark, input_rows), "id", "partition"
        )
        for input_rows in (rows, rows[::-1], [])
    ]
    packed = [
        to_sorted_tuples(
            explode_pieces(pack_documents(docs_df.coalesce(1), vocabulary))
        )
        for docs_df in input_dfs
    ]
    assert len(packed[0]) == len(rows) and packed[0] == packed[1] and packed[2] == []


@pytest.mark.parametrize(
    "settings",
    [{"tiers": ()}, {"tiers": (64, 32)}, {"rank_tokens": 1500}, {"ranks": 0}],
)
def test_rejects_invalid_layouts(settings):
    with pytest.raises(ValueError):
        PackingLayout(**settings)
