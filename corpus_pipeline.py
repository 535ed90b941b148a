"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and processes the
full output of the previous stage. All stages except the last preserve the input columns. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflife.llm import queries
from shelflife.llm.decontamination import BenchmarkIndex
from shelflife.llm.secret_scan import SecretScanner
from shelflife.llm.simhash import drop_near_duplicates
from shelflife.session import build_session, new_scratch_path, temporary_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of being in one of the corpus's labelled languages exceeds 50%.

    Texts that mix two of these languages are kept. Null texts and texts without letters are dropped. A null ``lang``
    gets no special treatment. If there are no training labels, only texts without letters are dropped.
    """
    model = queries.fit_language_model(docs)
    return (
        model.keep(docs) if model.languages else docs.where(col("text").rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Keep all others, including null texts and duplicates."""
    return BenchmarkIndex(
        queries.read_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for redacted rows. No rows are dropped."""
    return SecretScanner.calibrate(docs).redact(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, one row per piece. Null text is treated as empty."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet and reading it back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
