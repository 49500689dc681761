"""Synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bucket component count draw dropped edges good high item keeper kept key node part position rank row
    score section size start target tile unwanted_id value
""".split()


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(generate_words(rng, num_words, alphabet))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )


def create_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Like `create_documents_df`, but add exact duplicates and null-ID copies of the first three rows."""
    duplicates = list(texts.items())[:3]
    return create_documents_df(
        spark, [*texts.items(), *duplicates, *[(None, text) for _, text in duplicates]]
    )
