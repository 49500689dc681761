"""Streaming aggregation of warehouse reports and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.reports import (
    HAS_KEY,
    REPORT_KEY,
    REPORT_SCHEMA,
    get_latest_reports,
)
from lakeferry.streaming.base import StreamJob

_TIE_BREAKERS = ("new_confirmed", "country_code")


class CountryTotals(StreamJob):
    """Maintains the latest report per location and day, and daily totals per country.

    Both tables are partitioned by ``period``, a date format such as ``yyyy-MM`` or ``yyyy-MM-dd``.
    A batch rewrites only the periods it has reports for and recomputes their totals,
    so a revision needs no retraction even if it moves a report to another country.
    """

    input_schema = REPORT_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, period: str = "yyyy-MM"
    ) -> None:
        super().__init__(spark, folder)
        self.period = period
        self.reports = self.table("reports", partition_by="period")
        self.totals = self.table("totals", partition_by="period")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        period = F.date_format("report_date", self.period).alias("period")
        updates_df = batch_df.where(HAS_KEY).select(
            *REPORT_KEY, "loaded_at", *_TIE_BREAKERS, period
        )
        affected_periods = self.reports.merge(
            updates_df, lambda df: get_latest_reports(df, _TIE_BREAKERS), batch_id
        )
        by_day = self.reports.read(affected_periods).groupBy(
            "country_code", "report_date", "period"
        )
        totals_df = by_day.agg(
            F.count("*").alias("locations"), F.sum("new_confirmed").alias("confirmed")
        )
        self.totals.replace_partitions(totals_df, affected_periods, batch_id)

    def daily_totals(self) -> DataFrame:
        return self.totals.read().drop("period")
