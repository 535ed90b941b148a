"""Hierarchical multi-length packing of documents into training sequences.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the smallest context length
(tier) that fits it; documents longer than the largest tier are first split into full-length chunks. Tiers are packed
from largest to smallest, and remaining space is filled with pieces from smaller tiers. The sequences of each tier are
then sorted by attention cost and grouped into training steps, which balances the load across ranks.

Each task packs its own partition, one bounded pool of documents at a time. Texts are tokenized once, and neither texts
nor tokens are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, spark_partition_id, substring

from shelflife.llm.batches import (
    to_strings,
    map_arrow_partitions,
    iter_slices,
    get_column_type,
)
from shelflife.llm.tokens import encoder_for

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_BATCH = 256
#: Minimum number of tokens a buffered document counts toward the pool limit, to account for its memory overhead.
_MIN_POOL_SHARE = 32


@dataclass(frozen=True)
class PackingLayout:
    """Configuration of the context lengths and the shape of a training step.

    In each step, each of the ``ranks`` receives ``rank_tokens`` tokens in sequences of a single tier. If no piece fits
    a sequence's remaining space, ``close_gaps`` fills it by splitting the shortest buffered piece; otherwise the space
    is left for padding. ``pool_tokens`` is the number of tokens a task buffers for packing at a time.
    """

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    ranks: int = 8
    rank_tokens: int = 2048
    close_gaps: bool = True
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if min(self.ranks, self.rank_tokens) < 1 or any(
            self.rank_tokens % tier for tier in self.tiers
        ):
            raise ValueError(
                "there must be a rank, and rank_tokens must be a multiple of every tier"
            )

    def tier_of(self, length: int) -> int:
        return self.tiers[bisect_left(self.tiers, length)]


class _Piece(NamedTuple):
    doc_id: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, start: int, end: int) -> _Piece:
        # Copy the slice so a piece carried over to a later pool does not keep the whole document in memory.
        return _Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:end].copy()
        )


_Sequence = list[_Piece]


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    end_id: int = 0,
    layout: PackingLayout = PackingLayout(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    Each document is encoded with ``vocabulary`` (a tokenizer's JSON) and terminated with ``end_id``.

    ``ids`` holds the token IDs as little-endian 32-bit integers, not yet padded to ``tier``; ``pieces`` maps document
    spans to offsets in the sequence. ``attention_cost`` is the sum of the squared piece lengths. Each sequence is
    assigned to one ``rank`` in step ``step_id``. Steps are numbered by partition and tier, so shuffle them for training.

    Every token belongs to exactly one piece. Null or empty text produces only ``end_id``, and rows with null or
    duplicate IDs are packed normally. With ``close_gaps``, each partition produces at most one partial sequence and one
    partial step per tier. The result depends on partitioning but not on row order, so task retries are deterministic.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[_Piece]:
        encoder = encoder_for(broadcast_vocab.value)
        end_token = np.array([end_id], _TOKEN_ID_DTYPE)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            for doc_id, text in zip(
                rows["id"].to_pylist(), to_strings(rows["text"]), strict=True
            ):
                ids = np.concatenate(
                    [encoder.encode(text), end_token], dtype=_TOKEN_ID_DTYPE
                )
                yield _Piece(doc_id, 0, len(ids), ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if first_batch := next(batches, None):
            steps = _group_into_steps(
                _pack_pools(tokenize(chain([first_batch], batches)), layout), layout
            )
            yield from _to_column_batches(
                steps, layout, first_id=first_batch["partition"][0].as_py() << 36
            )

    texts_df = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    piece_schema = f"doc_id: {get_column_type(texts_df, 'id')}, start: long, length: long, doc_tokens: long, offset: long"
    return map_arrow_partitions(
        texts_df.sortWithinPartitions("id", "text").withColumn(
            "partition", spark_partition_id()
        ),
        pack_partition,
        f"sequence_id long, tier int, step_id long, rank int, attention_cost long, ids binary, "
        f"pieces array<struct<{piece_schema}>>",
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_documents` into one row per piece, with only that piece's token ``ids``."""
    pieces_df = sequences_df.select(
        "sequence_id", "tier", "step_id", "rank", "ids", inline("pieces")
    )
    return pieces_df.withColumn(
        "ids",
        substring(
            "ids", _tokens_to_byte_count("offset") + 1, _tokens_to_byte_count("length")
        ),
    )


def _tokens_to_byte_count(token_count_col: str) -> Column:
    return (col(token_count_col) * _TOKEN_ID_DTYPE.itemsize).cast("int")


class _Pool:
    """Buffer of unpacked pieces, indexed by length. Tiers are length ranges, so this also groups pieces by tier."""

    def __init__(self) -> None:
        self.tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, list[_Piece]] = defaultdict(list)

    def add(self, piece: _Piece) -> None:
        length = len(piece.ids)
        if not self._pieces[length]:
            insort(self._lengths, length)
        self._pieces[length].append(piece)
        self.tokens += length

    def take(self, capacity: int) -> _Piece:
        """Remove and return the longest piece that fits ``capacity``, or the shortest piece if none fits."""
        index = max(bisect_right(self._lengths, capacity) - 1, 0)
        length = self._lengths[index]
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._lengths[index]
        self.tokens -= length
        return piece


def _pack_pools(
    documents: Iterable[_Piece], layout: PackingLayout
) -> Iterator[list[_Sequence]]:
    """Yield each pool's packed sequences. Leftovers that may not fill a sequence carry over to the next pool."""
    pool = _Pool()
    max_length = layout.tiers[-1]
    added_tokens = 0
    for document in documents:
        for start in range(0, document.doc_tokens, max_length):
            pool.add(document.cut(start, start + max_length))
        added_tokens += max(document.doc_tokens, _MIN_POOL_SHARE)
        if added_tokens >= layout.pool_tokens:
            added_tokens = 0
            yield list(_pack_sequences(pool, layout, leave=max_length - 1))
    yield list(_pack_sequences(pool, layout, leave=0))


def _pack_sequences(
    pool: _Pool, layout: PackingLayout, leave: int
) -> Iterator[_Sequence]:
    """Pack sequences greedily until at most ``leave`` tokens remain in the pool.

    The longest piece starts a sequence and sets its tier. The remaining space is filled with the longest pieces that fit.
    """
    while pool.tokens > leave:
        sequence = [pool.take(layout.tiers[-1])]
        gap = layout.tier_of(_sequence_length(sequence)) - _sequence_length(sequence)
        while gap and pool.tokens:
            piece = pool.take(gap)
            if len(piece.ids) > gap:
                if not layout.close_gaps:
                    pool.add(piece)
                    break
                pool.add(piece.cut(gap, len(piece.ids)))
                piece = piece.cut(0, gap)
            sequence.append(piece)
            gap -= len(piece.ids)
        yield sequence


def _group_into_steps(
    pools: Iterable[list[_Sequence]], layout: PackingLayout
) -> Iterator[tuple[int, list[_Sequence]]]:
    """Group sequences of similar attention cost into steps, yielding ``(tier, sequences)`` with the highest cost first."""
    pending_by_tier: dict[int, list[_Sequence]] = defaultdict(list)
    for sequences in pools:
        for sequence in sequences:
            pending_by_tier[layout.tier_of(_sequence_length(sequence))].append(sequence)
        for tier, queue in pending_by_tier.items():
            sequences_per_step = layout.ranks * layout.rank_tokens // tier
            queue.sort(key=_attention_cost, reverse=True)
            while len(queue) >= sequences_per_step:
                yield tier, queue[:sequences_per_step]
                del queue[:sequences_per_step]
    yield from ((tier, queue) for tier, queue in pending_by_tier.items() if queue)


def _to_column_batches(
    steps: Iterable[tuple[int, list[_Sequence]]], layout: PackingLayout, first_id: int
) -> Iterator[tuple]:
    rows, sequence_ids = [], count(first_id)
    # Balance load with snake ordering: the rank with the costliest sequence in one round gets the cheapest in the next.
    rank_order = [*range(layout.ranks), *reversed(range(layout.ranks))]
    for step_id, (tier, sequences) in enumerate(steps, first_id):
        for index, sequence in enumerate(sequences):
            offsets = accumulate((len(piece.ids) for piece in sequence), initial=0)
            pieces = [
                (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
                for p, offset in zip(sequence, offsets)
            ]
            ids = b"".join(piece.ids.data for piece in sequence)
            rank = rank_order[index % len(rank_order)]
            rows.append(
                (
                    next(sequence_ids),
                    tier,
                    step_id,
                    rank,
                    _attention_cost(sequence),
                    ids,
                    pieces,
                )
            )
        if len(rows) >= _SEQUENCES_PER_BATCH:
            yield tuple(zip(*rows, strict=True))
            rows = []
    if rows:
        yield tuple(zip(*rows, strict=True))


def _sequence_length(sequence: _Sequence) -> int:
    return sum(len(piece.ids) for piece in sequence)


def _attention_cost(sequence: _Sequence) -> int:
    return sum(len(piece.ids) ** 2 for piece in sequence)
