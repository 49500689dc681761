"""Row deduplication and id helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.scaling import broadcast_if_small_with_metrics


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators whose results refer to rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest JSON representation
    is kept. Only the id column and the rows with duplicate ids are shuffled.
    """
    df = df.where(F.col(id_column).isNotNull())
    id_counts = df.groupBy(id_column).count()
    duplicate_ids, metrics = broadcast_if_small_with_metrics(
        id_counts.where("count > 1").select(id_column)
    )
    if not metrics["rows"]:
        return df
    duplicates = df.join(duplicate_ids, id_column, "left_semi").select(
        id_column, F.struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy(id_column)
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(df.join(duplicate_ids, id_column, "left_anti"))


def select_deduplicated_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as string, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(select_id_and_text(documents))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as bigint and ``text`` as string, to avoid column name conflicts downstream."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Return a row's fold index: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col(id_column).cast("string")) % num_folds
