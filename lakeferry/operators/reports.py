"""Deduplicate and aggregate daily warehouse reports, which may have multiple revisions per location and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import format_year_month
from lakeferry.operators.ordering import keep_last

REPORT_SCHEMA = """
    location_key string, report_date date, country_code string, place_name string, population bigint,
    new_confirmed bigint, new_deceased bigint, new_tested bigint, avg_temperature double,
    feeds array<string>, note string, loaded_at timestamp_ntz"""
REPORT_KEY = ("location_key", "report_date")
HAS_KEY = "location_key IS NOT NULL AND report_date IS NOT NULL"


def get_latest_reports(reports: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the most recently loaded report per location and date, dropping rows where either key is null."""
    return keep_last(reports.where(HAS_KEY), REPORT_KEY, ["loaded_at", *tie_breakers])


def with_report_month(reports: DataFrame) -> DataFrame:
    """Add ``report_month``, the partition column for reports in the lake."""
    return reports.withColumn(
        "report_month",
        F.coalesce(format_year_month(F.col("report_date")), F.lit("unknown")),
    )


def compute_monthly_totals(reports: DataFrame) -> DataFrame:
    return reports.groupBy("report_month").agg(
        F.count("*").alias("row_count"),
        F.sum("new_confirmed").alias("confirmed"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def compute_rolling_confirmed(reports: DataFrame) -> DataFrame:
    """Return each location's latest daily counts with a rolling average over seven calendar days and a running total.

    Revisions are deduplicated first, so a location's window has at most one row per calendar day.
    """
    latest_reports = get_latest_reports(
        reports.select(*REPORT_KEY, "loaded_at", "new_confirmed"), ["new_confirmed"]
    )
    date_window = Window.partitionBy("location_key").orderBy(F.unix_date("report_date"))
    window_7d = date_window.rangeBetween(-6, Window.currentRow)
    return latest_reports.select(
        *REPORT_KEY,
        "new_confirmed",
        F.count("new_confirmed").over(window_7d).alias("days_in_window"),
        F.avg("new_confirmed").over(window_7d).alias("avg_7d"),
        F.sum("new_confirmed").over(date_window).alias("running_confirmed"),
    )
