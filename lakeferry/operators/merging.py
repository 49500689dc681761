"""Derive the merge action for each row, so the merged table does not need to store it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_merge_action(
    before_df: DataFrame, after_df: DataFrame, join_key: str, changed_at_col: str
) -> DataFrame:
    """Add ``action`` to ``after_df``: INSERTED for new keys, UPDATED if ``changed_at_col`` differs, otherwise KEPT."""
    previous_versions = before_df.select(
        join_key, F.struct(changed_at_col).alias("_earlier")
    )
    action = (
        F.when(F.isnull("_earlier"), "INSERTED")
        .when(
            F.col("_earlier")[changed_at_col].eqNullSafe(F.col(changed_at_col)), "KEPT"
        )
        .otherwise("UPDATED")
    )
    return after_df.join(previous_versions, join_key, "left").select(
        *after_df.columns, action.alias("action")
    )
