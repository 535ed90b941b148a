"""Queries that run the operators with production settings on a directory of Parquet tables.

Each query has the signature ``query(spark, data_dir) -> DataFrame``. The tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from shelflife.llm.decontamination import BenchmarkIndex
from shelflife.llm.language import LanguageModel
from shelflife.llm.licences import scan_licences
from shelflife.llm.neighbours import find_nearest_neighbours
from shelflife.llm.packing import pack_documents, explode_pieces
from shelflife.llm.quality import QualityModel
from shelflife.llm.sharding import ShardTree, assign_shards, assign_slots
from shelflife.llm.simhash import find_near_duplicate_groups
from shelflife.llm.tokens import read_vocabulary
from shelflife.sources.files import glob_escape

VOCABULARY_FILE = "byte_bpe_50k.json"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
_NUM_NEIGHBOURS = 20
_QUERY_STRIDE = 20
_QUALITY_THRESHOLD = 0.7
_NUM_SHARDS = 40
_ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{glob_escape(str(data_dir))}/{name}.parquet")


def tree_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is divisible by 20, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings,
        embeddings.where(col("vec_id") % _QUERY_STRIDE == 0),
        _NUM_NEIGHBOURS,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return BenchmarkIndex(read_table(spark, data_dir, "benchmark")).flag(
        read_table(spark, data_dir, "documents")
    )


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return the position of each piece."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return one row per piece with its position, training step, token ``ids`` and their checksum."""
    pieces_df = explode_pieces(
        pack_documents(docs, read_vocabulary(VOCABULARY_FILE))
    ).withColumn("ids_crc32", crc32("ids"))
    position_cols = ("sequence_id", "offset", "tier", "step_id", "rank")
    return pieces_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *position_cols, "ids"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` fold (25%)."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= _QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
        "key_passage",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (20%)."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = fit_language_model(docs).identify(docs)
    return predictions_df.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on 80% of ``docs``, holding out the rest for evaluation."""
    return LanguageModel.fit(docs.where(_assign_fold(5) != 0))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling out to 41."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(manifest_df, ShardTree.regular(_NUM_SHARDS))
    resharded_df = assign_shards(
        sharded_df, ShardTree.regular(_NUM_SHARDS + 1), into="grown_shard"
    )
    return assign_slots(resharded_df, ties=["text_crc32"]).select(
        *manifest_df.columns, lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum ID in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
