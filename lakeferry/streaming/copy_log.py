"""Streaming jobs that aggregate the copy log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import (
    MICROS_PER_SECOND,
    epoch_micros,
    finite_or_null,
    truncate_to_hour,
    format_year_month,
    sum_or_zero,
    int_div,
)
from lakeferry.operators.copy_log import LOG_SCHEMA, failed, source_bucket
from lakeferry.operators.ordering import keep_last
from lakeferry.scaling import materialize
from lakeferry.streaming.base import StreamJob, deduplicate_stream


class HourlyMetrics(StreamJob):
    """Maintains copy count, bytes and maximum duration per hour and status. A batch rewrites only affected months."""

    input_schema = LOG_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.metrics = self.table("metrics", partition_by="month")

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        hour_start = truncate_to_hour(F.col("started_at")).alias("hour_start")
        log_df = stream_df.select(
            "copy_id", hour_start, "status", "object_size", "execution_time"
        )
        by_hour = deduplicate_stream(log_df, "copy_id").groupBy("hour_start", "status")
        return by_hour.agg(
            F.count("*").alias("copies"),
            sum_or_zero("object_size").alias("bytes_copied"),
            F.max(finite_or_null(F.col("execution_time"))).alias("max_seconds"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn(
            "month", format_year_month(F.col("hour_start"))
        )
        # Hourly counts only increase, so the row with the most copies is the latest.
        self.metrics.merge(
            updates_df,
            lambda df: keep_last(df, ["hour_start", "status"], ["copies"]),
            batch_id,
        )

    def hours(self) -> DataFrame:
        return self.metrics.read().drop("month")


class FailureBursts(StreamJob):
    """Sessionizes each source bucket's failures into bursts with no gap longer than ``gap_seconds``.

    Time is divided into slots as long as the gap, so all failures in a slot belong to one burst. Bursts are
    merged from per-slot aggregates, whose count is bounded by the time range even for the busiest bucket.
    Run counts are recomputed only for bursts that a batch changes, reading only the months they span.
    Bursts are partitioned by their end month; months that a batch can't affect aren't rewritten.
    """

    input_schema = LOG_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 600
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap_seconds * MICROS_PER_SECOND
        self.slot_runs = self.table("slot_runs", partition_by="month")
        self.series = self.table("bursts", partition_by="month")

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        failures_df = stream_df.where(failed()).select(
            "copy_id", "run_id", "started_at", source_bucket()
        )
        return deduplicate_stream(failures_df, "copy_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.series.holds_batch(batch_id):
            return
        failures_df = batch_df.withColumns(
            {
                "slot": self._slot("started_at"),
                "month": format_year_month(F.col("started_at")),
            }
        )
        self.slot_runs.append(
            failures_df.select("source_bucket", "slot", "run_id", "month").distinct(),
            batch_id,
        )

        slot_stats_df = failures_df.groupBy("source_bucket", "slot").agg(
            F.min("started_at").alias("first_failed_at"),
            F.max("started_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
            F.lit(None).cast("bigint").alias("run_count"),
        )
        intervals_df = slot_stats_df.drop("slot")
        is_changed = F.isnull("run_count")
        affected_months = self._months_in_reach(batch_df)
        if affected_months:
            intervals_df = intervals_df.unionByName(
                self.series.read(affected_months).drop("month")
            )
        merged_df, month_range = materialize(
            self._join_spans(intervals_df),
            first=F.min(
                F.when(is_changed, format_year_month(F.col("first_failed_at")))
            ),
            last=F.max(F.when(is_changed, format_year_month(F.col("last_failed_at")))),
        )
        slots = F.explode(
            F.sequence(self._slot("first_failed_at"), self._slot("last_failed_at"))
        )
        runs_df = self.slot_runs.read().where(
            F.col("month").between(month_range["first"], month_range["last"])
        )
        recounted_df = (
            merged_df.where(is_changed)
            .withColumn("slot", slots)
            .join(runs_df, ["source_bucket", "slot"])
            .groupBy(*merged_df.drop("run_count").columns)
            .agg(F.count_distinct("run_id").alias("run_count"))
        )
        bursts_df = (
            merged_df.where(~is_changed)
            .unionByName(recounted_df)
            .withColumn("month", format_year_month(F.col("last_failed_at")))
        )
        self.series.replace_partitions(bursts_df, affected_months, batch_id)

    def bursts(self, min_failures: int = 3) -> DataFrame:
        return self.series.read().where(F.col("failures") >= min_failures).drop("month")

    def _months_in_reach(self, failures_df: DataFrame) -> set[str]:
        """Return the existing month partitions whose bursts could merge with these failures."""
        gap = F.make_dt_interval(secs=F.lit(self.gap // MICROS_PER_SECOND))
        (min_month,) = failures_df.agg(
            format_year_month(F.min("started_at") - gap)
        ).first()
        return {
            month
            for month in self.series.partitions()
            if min_month is not None and month >= min_month
        }

    def _slot(self, timestamp_col: str) -> Column:
        micros = epoch_micros(F.col(timestamp_col))
        return int_div(micros - F.pmod(micros, F.lit(self.gap)), self.gap)

    def _join_spans(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals that overlap or fall within the gap, resetting ``run_count`` to null for those merged."""
        window = Window.partitionBy("source_bucket").orderBy(
            "first_failed_at", "last_failed_at"
        )
        previous_end = F.max("last_failed_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = (
            epoch_micros(F.col("first_failed_at")) - epoch_micros(previous_end)
            > self.gap
        )
        numbered_df = intervals_df.withColumn("opens", is_new_burst).withColumn(
            "burst", F.count_if("opens").over(window)
        )
        merged_df = numbered_df.groupBy("source_bucket", "burst").agg(
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
            F.when(F.count("*") == 1, F.max("run_count")).alias("run_count"),
        )
        return merged_df.drop("burst")
