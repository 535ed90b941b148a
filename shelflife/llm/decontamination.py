"""Benchmark decontamination by spaced-seed hashing.

Benchmark items and documents are split into short overlapping excerpts, so that every word window falls in exactly one.
The two sides are joined on seed. Each shared seed gives a candidate alignment, which is verified word by word.

The corpus is read once and its text is not shuffled: a Bloom filter of the benchmark's seeds drops non-matching
excerpts map-side. The filter has a bounded size and does not affect the result.

Words are runs of letters, marks and digits, compared by a 64-bit hash that ignores case, accents, width and invisible
characters such as soft hyphens. Each Chinese character counts as a word, which also segments Japanese. Other scripts
written without spaces, such as Thai, should be segmented first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelflife.functions.keys import unique_column_name
from shelflife.llm.batches import (
    CHUNK_CHARS,
    to_strings,
    map_arrow_partitions,
    iter_slices,
    get_column_type,
)
from shelflife.llm.characters import CharacterBatch, WordBatch, explode_counts
from shelflife.llm.common_windows import CommonWindows
from shelflife.llm.identity import document_key
from shelflife.llm.spaced_seeds import SeedBloomFilter, SpacedSeeds
from shelflife.operators.skew import lookup_join, salt_hot_keys
from shelflife.session import materialize

_WINDOWS_PER_EXCERPT = 64
_EXCERPT_SCHEMA = "words array<long>, starts array<long>, ends array<long>, seeds array<long>, places array<int>"


class BenchmarkIndex:
    """An index of benchmark items for detecting contamination in documents.

    Items that are null or too short match nothing. Items are deduplicated by text, keeping the smallest id.
    ``filter_bytes`` caps the size of the Bloom filter, which is the only broadcast.

    A seed is hot if it occurs more than ``seed_limit`` times in the items, for example in a shared instruction. Joining
    on it would pair every document and item that contain it, so its windows are joined on exact-match keys instead.
    Keys that are also hot are resolved once for all documents that match the same ones. The limit does not affect the
    result.
    """

    def __init__(
        self,
        items: DataFrame,
        item_id: str = "item_id",
        text: str = "text",
        *,
        seeds: SpacedSeeds = SpacedSeeds(),
        filter_bytes: int = 32 << 20,
        seed_limit: int = 64,
    ) -> None:
        unique_items = items.groupBy(col(text).cast("string").alias("text")).agg(
            F.min(item_id).alias("owner")
        )
        self._seeds, self._seed_limit = seeds, seed_limit
        self._excerpts = _materialize_excerpts(unique_items, seeds)
        seed_counts = materialize(_seeds(self._excerpts).groupBy("seed").count())
        self._crowded = seed_counts.where(col("count") > seed_limit).select("seed")
        self._filter = items.sparkSession.sparkContext.broadcast(
            SeedBloomFilter.of(seed_counts, filter_bytes)
        )

    def overlaps(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one row for each overlapping document and ``item_id``.

        ``windows`` counts the matching window pairs and ``substitutions`` is the minimum across them. ``start`` and
        ``end`` are the code point offsets that span the matches in the document. Null and empty texts match nothing, a
        null id is treated like any other id, and rows with the same id and text count once.
        """
        pairwise, common = self._overlaps(docs, doc_id, text)
        overlaps = common.overlaps(pairwise) if common else pairwise
        return overlaps.select(
            col("document.id").alias(doc_id), "item.item_id", *overlaps.columns[2:]
        )

    def flag(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``contaminated`` flag, number of matched ``items`` and largest overlap.

        The overlap has the columns of :meth:`overlaps`, null if there is none. Ties go to the smallest ``item_id``.
        """
        details = ("item_id", "windows", "substitutions", "start", "end")
        pairwise, common = self._overlaps(docs, doc_id, text)
        candidates = (
            common.leading_overlaps(pairwise)
            if common
            else pairwise.withColumn("items", lit(1))
        )
        top = F.min(struct(-col("windows"), "item.item_id", *details[1:]))
        stats = candidates.groupBy("document").agg(
            F.sum("items").alias("items"), top.alias("top")
        )
        flagged = docs.select(document_key(doc_id, text).alias("document")).join(
            materialize(stats), "document", "left"
        )
        return flagged.select(
            col("document.id").alias(doc_id),
            col("items").isNotNull().alias("contaminated"),
            coalesce("items", lit(0)).alias("items"),
            *(f"top.{name}" for name in details),
        )

    def drop_contaminated(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that do not overlap any benchmark item."""
        key_col = unique_column_name(docs, "document")
        matches, hot_key_dfs = self._matches(docs, doc_id, text)
        flagged = matches.select(col("document").alias(key_col))
        if hot_key_dfs:
            flagged = flagged.union(hot_key_dfs[0].select("owner"))
        # Materialize the keys so Spark knows their size and can broadcast them if small, avoiding a text shuffle.
        return docs.join(
            materialize(flagged.distinct()),
            document_key(doc_id, text) == col(key_col),
            "left_anti",
        )

    def _overlaps(
        self, docs: DataFrame, doc_id: str, text: str
    ) -> tuple[DataFrame, CommonWindows | None]:
        """Return the pairwise-verified overlaps and any common windows, which the pairwise counts exclude."""
        matches, hot_key_dfs = self._matches(docs, doc_id, text)
        common = CommonWindows(*hot_key_dfs, self._seeds) if hot_key_dfs else None
        marked = (
            common.mark(matches)
            if common
            else matches.withColumn("is_common", lit(False))
        )
        # Wrap the id in a struct to make joins on it null-safe.
        pairwise = marked.groupBy("document", struct("item_id").alias("item")).agg(
            count_if(~col("is_common")).alias("windows"),
            F.min("substitutions").alias("substitutions"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        return pairwise, common

    def _matches(
        self, docs: DataFrame, doc_id: str, text: str
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the matching window pairs from :meth:`_alignments` and the hot-key rows excluded from them."""
        texts = docs.select(
            document_key(doc_id, text).alias("owner"),
            col(text).cast("string").alias("text"),
        )
        excerpts = _materialize_excerpts(texts, self._seeds, self._filter)
        alignments, hot_key_dfs = self._alignments(excerpts)
        items = self._excerpts.select("excerpt", "owner", "words").toDF(
            "item_excerpt", "item_id", "item_words"
        )
        aligned = lookup_join(
            materialize(alignments.distinct()), items, ["item_excerpt"]
        ).join(excerpts, "excerpt")
        windows = aligned.select(
            col("owner").alias("document"),
            "item_id",
            "item_excerpt",
            inline(_windows(self._seeds)),
        )
        # Deduplicate, because an item shorter than a window can appear in two excerpts of the same document.
        return (
            windows.where(col("substitutions") <= col("allowed")).distinct(),
            hot_key_dfs,
        )

    def _alignments(self, excerpts: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Return candidate ``excerpt`` and ``item_excerpt`` pairs, with their offset in words as ``shift``.

        The second value holds the document and item rows, if any, whose exact-match keys are too hot to join pairwise.
        """
        if self._crowded.isEmpty():
            return _join_on_seed(_seeds(excerpts), _seeds(self._excerpts)), []
        hot_seeds = materialize(self._crowded)
        by_seed = _join_on_seed(
            _seeds(excerpts),
            _seeds(self._excerpts).join(hot_seeds, "seed", "left_anti"),
        )
        doc_df = materialize(_expand_hot_seeds(excerpts, hot_seeds, self._seeds))
        item_df = materialize(
            _expand_hot_seeds(self._excerpts, hot_seeds, self._seeds).where("is_whole")
        )
        hot_keys = materialize(
            item_df.groupBy("seed")
            .count()
            .where(col("count") > self._seed_limit)
            .select("seed")
        )
        by_rare_key = _join_on_seed(
            doc_df, materialize(item_df.join(hot_keys, "seed", "left_anti"))
        )
        return by_seed.union(by_rare_key), [
            materialize(lookup_join(df, hot_keys, ["seed"])) for df in (doc_df, item_df)
        ]


def _join_on_seed(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    items = item_seeds.select(
        "seed", col("excerpt").alias("item_excerpt"), col("place").alias("item_place")
    )
    salted_docs, salted_items, join_keys = salt_hot_keys(
        doc_seeds.select("seed", "excerpt", "place"), items, ["seed"]
    )
    shift = col("item_place") - col("place")
    return salted_docs.join(salted_items, join_keys).select(
        "excerpt", "item_excerpt", shift.alias("shift")
    )


def _expand_hot_seeds(
    excerpts: DataFrame, hot_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Expand each window that contains a hot seed into one exact-match key (``seed``) per match pattern."""
    pos, width = col("place"), col("width")
    min_start = greatest(pos - (seeds.window - min(map(len, seeds.masks))), lit(0))
    hits = lookup_join(_seeds(excerpts), hot_seeds, ["seed"])
    windows = hits.select(
        "excerpt", explode(sequence(min_start, pos)).alias("place")
    ).distinct()
    patterns = (
        struct(lit(size).alias("width"), lit(offsets).alias("kept"))
        for size, offsets in seeds.matches()
    )
    expanded = windows.join(excerpts, "excerpt").select("*", inline(array(*patterns)))
    return expanded.where(pos + width <= F.size("words")).select(
        xxhash64(
            width, "kept", transform("kept", lambda offset: col("words")[pos + offset])
        ).alias("seed"),
        "excerpt",
        "place",
        "owner",
        "width",
        col("starts")[pos].alias("start"),
        col("ends")[pos + width - 1].alias("end"),
        (width == least(lit(seeds.window), F.size("words"))).alias("is_whole"),
    )


def _materialize_excerpts(
    texts: DataFrame, seeds: SpacedSeeds, bloom: Broadcast | None = None
) -> DataFrame:
    """Split each ``owner``'s ``text`` into excerpts with unique ids, optionally pruned by a Bloom filter of seeds."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                if records := list(
                    _excerpts(
                        batch["text"][row_slice], seeds, bloom.value if bloom else None
                    )
                ):
                    rows, *columns = zip(*records, strict=True)
                    yield batch["owner"][row_slice].take(list(rows)), *columns

    excerpts = map_arrow_partitions(
        texts,
        extract_excerpts,
        f"owner {get_column_type(texts, 'owner')}, {_EXCERPT_SCHEMA}",
    )
    return materialize(excerpts.withColumn("excerpt", monotonically_increasing_id()))


def _excerpts(
    texts: pa.Array, seeds: SpacedSeeds, bloom: SeedBloomFilter | None
) -> Iterator[tuple]:
    strings = to_strings(texts)
    if len(strings) == 1:
        chunks = _iter_word_chunks(strings[0], seeds.window)
    else:
        characters = CharacterBatch.of(strings)
        chunks = [(WordBatch.folded(characters), characters.starts)]
    for words, text_offsets in chunks:
        yield from _iter_excerpts(words, text_offsets, seeds, bloom)


def _iter_word_chunks(text: str, window: int) -> Iterator[tuple[WordBatch, np.ndarray]]:
    """Yield chunks of words with the text's start offset relative to each. Every window falls in exactly one chunk."""
    start, chunk_size = 0, CHUNK_CHARS
    while True:
        characters = CharacterBatch.of([text[start : start + chunk_size]])
        words = WordBatch.folded(characters)
        # The last word may be truncated at the chunk boundary.
        num_complete = len(words.hashes) - 1
        if start + chunk_size >= len(text):
            yield words, characters.starts - start
            return
        if num_complete < window:
            chunk_size *= 2
            continue
        yield replace(
            words, bounds=np.array([0, num_complete])
        ), characters.starts - start
        start += words.starts[num_complete - window + 1] - characters.starts[0]


def _iter_excerpts(
    words: WordBatch,
    text_offsets: np.ndarray,
    seeds: SpacedSeeds,
    bloom: SeedBloomFilter | None,
) -> Iterator[tuple]:
    hashes = seeds.hashes(words.hashes)
    spans = np.array([len(mask) for mask in seeds.masks])
    is_candidate = bloom.may_hold(hashes) if bloom else np.ones(hashes.shape, bool)

    lengths = np.diff(words.bounds)
    excerpt_counts = np.maximum(lengths - seeds.window, 0) // _WINDOWS_PER_EXCERPT + 1
    rows, excerpt_indices = explode_counts(
        np.where(lengths >= seeds.shortest_item, excerpt_counts, 0)
    )
    starts = words.bounds[rows] + excerpt_indices * _WINDOWS_PER_EXCERPT
    ends = np.minimum(
        starts + _WINDOWS_PER_EXCERPT + seeds.window - 1, words.bounds[rows + 1]
    )
    hits = np.flatnonzero(is_candidate.any(axis=0))
    has_hit = np.searchsorted(hits, ends) > np.searchsorted(hits, starts)

    for row, start, end in zip(
        rows[has_hit], starts[has_hit], ends[has_hit], strict=True
    ):
        masks, positions = np.nonzero(
            is_candidate[:, start:end] & (np.arange(start, end) + spans[:, None] <= end)
        )
        if len(positions):
            yield (
                row,
                words.hashes[start:end].view(np.int64),
                words.starts[start:end] - text_offsets[row],
                words.ends[start:end] - text_offsets[row],
                hashes[masks, start + positions].view(np.int64),
                positions.astype(np.int32),
            )


def _seeds(excerpts: DataFrame) -> DataFrame:
    return excerpts.select(
        "excerpt", inline(arrays_zip("seeds", "places")).alias("seed", "place")
    )


def _windows(seeds: SpacedSeeds) -> Column:
    """Build the array of window pairs for two aligned excerpts, with actual and allowed substitution counts."""
    shift = col("shift")
    item_length = F.size("item_words")
    width = least(lit(seeds.window), item_length)
    first = greatest(lit(0), -shift)
    last = least(F.size("words"), item_length - shift) - width

    def compare_window(pos: Column) -> Column:
        doc_words = F.slice("words", pos + 1, width)
        item_words = F.slice("item_words", pos + shift + 1, width)
        return struct(
            F.size(
                array_remove(zip_with(doc_words, item_words, lambda a, b: a == b), True)
            ).alias("substitutions"),
            when(width == seeds.window, seeds.substitutions)
            .otherwise(0)
            .alias("allowed"),
            (pos + shift).alias("item_place"),
            col("starts")[pos].alias("start"),
            col("ends")[pos + width - 1].alias("end"),
        )

    return when(first <= last, transform(sequence(first, last), compare_window))
