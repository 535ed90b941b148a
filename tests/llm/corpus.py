"""Helpers for generating small synthetic text corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

#: Syllables for three synthetic languages, keyed by language code.
SYLLABLES = {
    "aa": ["the", "ing", "er", "ou", "st", "an", "ly", "wh", "ed"],
    "bb": ["sch", "ein", "ung", "ver", "ß", "ä", "keit", "zu", "en"],
    "cc": ["ción", "os", "ñe", "que", "ado", "ll", "í", "ra", "mi"],
}


def generate_words(rng: Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    words = generate_words(rng, num_words, language)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("mine")))
