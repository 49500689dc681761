"""Reports on the copy log, which may contain duplicate entries for a copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import (
    MIB,
    MICROS_PER_SECOND,
    epoch_micros,
    finite_or_null,
    positive_or_null,
    sum_or_zero,
)
from lakeferry.functions.payloads import encryption_mode
from lakeferry.functions.uris import escape_template, uri_bucket, uri_path
from lakeferry.operators.batching import TIME_LIMIT_SECONDS
from lakeferry.operators.copy_plan import (
    FAILED,
    MIN_PART_SIZE,
    SIZE_MISMATCHED,
    SUCCESSFUL,
)
from lakeferry.operators.manifest import OPTIONS
from lakeferry.operators.ordering import keep_last, with_window_columns, with_rank
from lakeferry.scaling import broadcast_if_small

LOG_SCHEMA = """
    copy_id bigint, run_id bigint, object_no int, started_at timestamp_ntz, source_uri string, target_uri string,
    chunk_size bigint, max_workers int, checksum boolean, kms_key_arn string, source_size bigint, status string,
    object_size bigint, etag string, execution_time double, err_message string"""

_URI_PAIR_COLUMNS = ["source_uri", "target_uri"]
# Exceeds the full timestamp range, but can be added to epoch microseconds without overflow.
_UNBOUNDED_SECONDS = 1e12


def deduplicate_copies(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate log entries by ``copy_id`` and the requested columns. Only those columns are shuffled."""
    return log.select("copy_id", *columns).distinct()


def failed() -> Column:
    return F.col("status") == FAILED


def is_successful() -> Column:
    return F.col("status").isin(*SUCCESSFUL)


def source_bucket() -> Column:
    return uri_bucket("source_uri").alias("source_bucket")


def daily_report(log: DataFrame) -> DataFrame:
    """Aggregate copies, failures, bytes, throughput and exact p95 duration per day and source bucket."""
    keys = ["copy_date", "source_bucket"]
    copied_bytes = F.when(is_successful(), F.col("object_size"))
    copies = deduplicate_copies(
        log,
        F.col("started_at").cast("date").alias("copy_date"),
        source_bucket(),
        "status",
        copied_bytes.alias("bytes"),
        F.when(
            copied_bytes.isNotNull(), positive_or_null(F.col("execution_time"))
        ).alias("seconds"),
    )
    timed_bytes = F.sum(F.when(F.col("seconds").isNotNull(), F.col("bytes")))
    return (
        with_rank(copies, keys, "seconds", "copy_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(failed()).alias("failed"),
            F.count_if(F.col("status") == SIZE_MISMATCHED).alias("mismatched"),
            sum_or_zero("bytes").alias("bytes_copied"),
            (timed_bytes / MIB / F.sum("seconds")).alias("mib_per_second"),
            F.expr(
                "max(seconds) FILTER (WHERE rank = (95 * ranked + 99) div 100)"
            ).alias("p95_seconds"),
        )
    )


def compare_options(log: DataFrame) -> DataFrame:
    """Compute failure rate and exact median throughput of large copies per chunk size, worker count and checksum setting."""
    keys = ["chunk_size", "max_workers", "checksum"]
    throughput = F.when(
        is_successful(),
        F.col("source_size") / MIB / positive_or_null(F.col("execution_time")),
    )
    large_copies = log.where(F.col("source_size") >= MIN_PART_SIZE)
    copies = deduplicate_copies(
        large_copies, *keys, failed().alias("failed"), throughput.alias("speed")
    )
    is_median_rank = F.expr("rank IN ((ranked + 1) div 2, ranked div 2 + 1)")
    return (
        with_rank(copies, keys, "speed", "copy_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("copies"),
            (F.count_if("failed") / F.count("*")).alias("failure_rate"),
            F.avg(F.when(is_median_rank, F.col("speed"))).alias(
                "median_mib_per_second"
            ),
        )
    )


def failure_causes(log: DataFrame) -> DataFrame:
    """Group failures by the first line of the error message, with the object path masked, and rank by frequency."""
    masked_message = F.coalesce(
        F.replace("err_message", uri_path("source_uri"), F.lit("<object>")),
        "err_message",
    )
    cause = F.coalesce(F.substring_index(masked_message, "\n", 1), F.lit("unknown"))
    causes = (
        deduplicate_copies(
            log.where(failed()),
            cause.alias("cause"),
            "source_uri",
            "run_id",
            "started_at",
        )
        .groupBy("cause")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("source_uri").alias("source_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
        )
    )
    # Rank distinct counts instead of causes to keep the window small: n failures give at most sqrt(2n) distinct counts.
    preceding_causes = F.sum("count").over(Window.orderBy(F.desc("failures"))) - F.col(
        "count"
    )
    ranks = (
        causes.groupBy("failures")
        .count()
        .select("failures", (preceding_causes + 1).alias("cause_rank"))
    )
    return causes.join(F.broadcast(ranks), "failures").select(
        *causes.columns, "cause_rank"
    )


def check_time_budget(
    log: DataFrame, limit_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Compute each run's total duration and count the copies that would finish after the time limit."""
    limit_micros = limit_seconds * MICROS_PER_SECOND
    micros = F.coalesce(
        F.round(positive_or_null(F.col("execution_time")) * MICROS_PER_SECOND),
        F.lit(0.0),
    )
    copies = deduplicate_copies(log, "run_id", "object_no", micros.alias("micros"))
    # Cap each duration to keep the running total exact; how far a copy exceeds the limit doesn't matter.
    capped_micros = F.least("micros", F.lit(limit_micros + 1.0)).cast("bigint")
    timeline = with_window_columns(
        copies, ["run_id"], ["object_no", "copy_id"], totals={"elapsed": capped_micros}
    )
    exceeds_limit = F.col("elapsed") > limit_micros
    return timeline.groupBy("run_id").agg(
        F.count("*").alias("copies"),
        (F.sum("micros") / MICROS_PER_SECOND).alias("total_seconds"),
        F.count_if(exceeds_limit).alias("copies_over"),
        F.min(F.when(exceeds_limit, F.col("object_no"))).alias("first_over_no"),
    )


def peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent copies from a running total of start (+1) and end (-1) events."""
    seconds = F.when(
        F.col("execution_time") > _UNBOUNDED_SECONDS, _UNBOUNDED_SECONDS
    ).otherwise(F.col("execution_time"))
    timed_copies = log.where(finite_or_null(F.col("execution_time")) > 0)
    copies = deduplicate_copies(
        timed_copies,
        "started_at",
        F.round(seconds * MICROS_PER_SECOND).cast("bigint").alias("micros"),
    )
    events = copies.withColumn("start", epoch_micros(F.col("started_at"))).selectExpr(
        """inline(if(micros > 0, array(
               named_struct('instant', start, 'change', 1, 'started_at', started_at),
               named_struct('instant', start + micros, 'change', -1, 'started_at', NULL)), NULL))"""
    )
    deltas = events.groupBy("instant").agg(
        F.sum("change").alias("change"),
        F.count("started_at").alias("starts"),
        F.max("started_at").alias("started_at"),
    )
    concurrency = with_window_columns(
        deltas, [], ["instant"], totals={"load": F.col("change")}
    ).where("starts > 0")
    return concurrency.groupBy(F.col("started_at").cast("date").alias("copy_date")).agg(
        F.sum("starts").alias("copies"),
        F.max("load").alias("peak_copies"),
        F.min(F.struct(-F.col("load"), "started_at"))["started_at"].alias("peak_at"),
    )


def find_hot_sources(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the sources that account for at least ``min_share`` of all copies, using a frequent-items sketch.

    The sketch overestimates by at most a quarter of ``min_share``, so there are no false negatives and
    every reported source has a true share of at least three quarters of ``min_share``.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    sketch = deduplicate_copies(log, "source_uri").agg(
        F.expr(f"approx_top_k(source_uri, {top_k}, {max_items_tracked})").alias("top"),
        F.count("*").alias("total_copies"),
    )
    sources = sketch.select(
        F.inline("top").alias("source_uri", "copies_estimate"), "total_copies"
    )
    return sources.where(F.col("copies_estimate") / F.col("total_copies") >= min_share)


def find_unresolved_failures(log: DataFrame) -> DataFrame:
    """Find the source-target pairs whose latest copy failed, with the latest non-null value of each option."""
    attempt_key = F.struct("started_at", "copy_id")
    copies = deduplicate_copies(
        log, *_URI_PAIR_COLUMNS, "started_at", "status", "err_message", *OPTIONS
    )
    pairs = copies.groupBy(*_URI_PAIR_COLUMNS).agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("started_at", "copy_id", "status", "err_message")).alias("last"),
        F.max(F.when(~failed(), attempt_key)).alias("last_success"),
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), attempt_key)).alias(name)
            for name in OPTIONS
        ],
    )
    failing_pairs = broadcast_if_small(pairs.where(F.col("last.status") == FAILED))
    unresolved_failures = (
        deduplicate_copies(log.where(failed()), *_URI_PAIR_COLUMNS, "started_at")
        .join(failing_pairs, _URI_PAIR_COLUMNS)
        .where(F.isnull("last_success") | (attempt_key > F.col("last_success")))
    )
    last_attempt_columns = [
        F.col("last.copy_id").alias("last_copy_id"),
        F.col("last.err_message").alias("last_error"),
    ]
    return unresolved_failures.groupBy(
        *_URI_PAIR_COLUMNS, "attempts", *last_attempt_columns, *OPTIONS
    ).agg(
        F.count("*").alias("open_failures"), F.min("started_at").alias("failing_since")
    )


def build_retry_payloads(failures: DataFrame, batch_size: int = 100) -> DataFrame:
    """Build request payloads with one entry per unresolved failure. Null options are omitted so that defaults apply."""
    entry = F.struct(
        *[escape_template(F.col(name)).alias(name) for name in _URI_PAIR_COLUMNS],
        *[
            F.col(name).cast("string").alias(name) if name == "checksum" else name
            for name in OPTIONS
        ],
    )
    numbered = with_window_columns(
        failures.select("last_copy_id", entry.alias("entry")),
        [],
        ["last_copy_id"],
        totals={"place": F.lit(1)},
    )
    objects = F.sort_array(F.collect_list("entry")).alias("objects")
    batches = numbered.groupBy(F.expr(f"(place - 1) div {batch_size}"))
    return batches.agg(
        F.to_json(F.struct(objects), {"ignoreNullFields": "true"}).alias("payload")
    ).select("payload")


def build_listing_updates(log: DataFrame) -> DataFrame:
    """Build rows for the target store's listing from the latest successful copy to each target path."""
    is_multipart = (F.col("source_size") >= MIN_PART_SIZE) & (
        F.col("source_size") > F.col("chunk_size")
    )
    copies = log.where(is_successful()).select(
        uri_path("target_uri").alias("path"),
        F.col("object_size").alias("size"),
        "etag",
        F.when(is_multipart, F.col("chunk_size")).alias("chunk_size"),
        encryption_mode("kms_key_arn").alias("encryption"),
        "kms_key_arn",
        F.col("started_at").alias("modified_at"),
        "copy_id",
    )
    return keep_last(
        copies.where("path IS NOT NULL"), ["path"], ["modified_at", "copy_id"]
    ).drop("copy_id")
