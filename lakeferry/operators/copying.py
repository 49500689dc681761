"""Executes a copy plan. Only object metadata is shuffled; tasks stream the bytes directly between stores.

A copy has two phases. First the object is uploaded to a hidden staging directory and verified there;
entries that request an identical copy share one upload. Then the last successful upload for each target
is renamed into place. As a result, readers never see a partial object, a failed copy leaves the existing
target intact, and tasks are safe to retry. Upload receipts can be journalled between the phases, so that
after an interrupted run the next run can detect which uploads were committed and skip them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.digests import crc_to_base64
from lakeferry.operators.copy_plan import (
    FAILED,
    SIZE_MATCHED,
    SIZE_MISMATCHED,
    SUCCESSFUL,
)
from lakeferry.operators.copy_tasks import CopyTasks
from lakeferry.operators.ordering import keep_last, filter_since_batch_start
from lakeferry.scaling import (
    empty_frame,
    materialize,
    estimate_task_count,
    with_task_results,
)
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.packed_objects import PackedObjects
from lakeferry.sources.readable import ObjectSource
from lakeferry.sources.versioned_table import VersionedTable

# Error code of a failed copy, and the delay in seconds before retrying a failed read.
FAILURE_CODE = 500
RETRY_DELAY = 2

WAVE_BYTES = 4 << 40
MAX_WORKERS_PER_OBJECT = 1024
MAX_SERIAL_DELETES = 10_000

_UPLOAD_OPTIONS = ["checksum", "encryption", "kms_key_arn"]
# Deduplication key: every field that determines the upload. Null for an entry that can't be copied.
_WORK_SQL = f"""if(parts IS NULL, NULL, struct(
    source_path, target_path, size, strategy, parts, if(parts > 1, chunk_size, NULL) AS chunk_size,
    {", ".join(_UPLOAD_OPTIONS)}))"""
_REJECTION_REASON_SQL = """
    CASE strategy WHEN 'BAD_URI' THEN 'a URI is no valid template, or lacks a bucket or key'
                  WHEN 'SOURCE_MISSING' THEN 'source not found'
                  WHEN 'BAD_CHUNK' THEN 'chunk_size must be positive' END"""
_OUTCOME_SCHEMA = "execution_time double, err_message string"
_RECEIPT_SCHEMA = f"""
    upload string, staged_at bigint, object_size bigint, content_md5 string, etag string, crc32c bigint, {_OUTCOME_SCHEMA}"""


def copy_whole(copies: DataFrame, tasks: CopyTasks, partitions: int) -> DataFrame:
    """Stage each object as a single-part upload."""
    input_cols = ["address", *_UPLOAD_OPTIONS]
    return with_task_results(
        copies.repartition(partitions), input_cols, _RECEIPT_SCHEMA, tasks.upload_whole
    )


def copy_multipart(copies: DataFrame, tasks: CopyTasks, partitions: int) -> DataFrame:
    """Stage each object in parallel as ``workers`` segments of consecutive parts, then assemble the segments."""
    segment_ranges = copies.selectExpr(
        "*", "explode(sequence(1, workers)) AS worker"
    ).selectExpr(
        "*",
        f"sha2(to_json(struct({', '.join(copies.columns)})), 256) AS name",
        "(parts * (worker - 1) div workers) * chunk_size AS start",
        "if(worker = workers, size, (parts * worker div workers) * chunk_size) AS end",
    )
    segments = with_task_results(
        segment_ranges.repartition(partitions),
        ["name", "address", "size", "start", "end", "chunk_size", *_UPLOAD_OPTIONS],
        f"upload string, crc32c bigint, md5s binary, {_OUTCOME_SCHEMA}",
        tasks.upload_segment,
    )
    segment = F.struct("start", "end", "upload", "crc32c", "md5s", "err_message")
    objects = (
        segments.repartition(partitions, *copies.columns)
        .groupBy(*copies.columns)
        .agg(
            F.sort_array(F.collect_list(segment)).alias("segments"),
            F.max("execution_time").alias("slowest_worker"),
        )
    )
    receipts = with_task_results(
        objects,
        ["segments", "chunk_size", *_UPLOAD_OPTIONS],
        _RECEIPT_SCHEMA,
        tasks.join_segments,
    )
    total_time = F.col("execution_time") + F.col("slowest_worker")
    return receipts.withColumn("execution_time", total_time).drop(
        "segments", "slowest_worker"
    )


_STRATEGIES = {"WHOLE": copy_whole, "MULTIPART": copy_multipart}


@dataclass(frozen=True)
class Copier:
    """Copies objects from a source store to a target store."""

    source: ObjectStore | PackedObjects
    target: ObjectStore
    retry_delay: float = RETRY_DELAY
    wave_bytes: int = WAVE_BYTES

    def run(
        self,
        plan: DataFrame,
        record_results: Callable[[DataFrame, int], None],
        order_by: Sequence[str] = (),
        previous_results: DataFrame | None = None,
        batch_key: str = "target_path",
        journal: VersionedTable | None = None,
    ) -> None:
        """Copy the planned entries in batches of about ``wave_bytes`` to bound staging space.

        ``record_results`` is called with each batch's results and id after the batch commits. Entries with
        the same value in the ``batch_key`` column share a batch. When several copies have the same target,
        the last by ``order_by`` is kept, taking ``previous_results`` into account. With a ``journal``, which
        requires ``order_by``, results are recovered for copies that an interrupted run committed but
        didn't record.

        Results have the plan's columns plus ``status``, ``err_code``, ``err_message``, ``object_size``,
        ``content_md5``, ``etag``, ``checksum_crc32c`` and ``execution_time``.
        """
        plan, workloads = materialize(
            plan,
            **{strategy: _aggregate_workload(strategy) for strategy in _STRATEGIES},
        )
        result_history = [] if previous_results is None else [previous_results]
        journal_df = (
            journal.read()
            if journal and journal.exists() and not journal.read().isEmpty()
            else None
        )
        with self.source.for_reading(
            plan.where("parts IS NOT NULL").selectExpr("source_path AS path")
        ) as source:
            batch_count, partitions = self._divide(plan.sparkSession, workloads, source)
            for batch_id in range(batch_count):
                entries = plan.where(
                    f"pmod(xxhash64({batch_key}), {batch_count}) = {batch_id}"
                )
                entries = entries.withColumn("work", F.expr(_WORK_SQL))
                with self.target.staging(plan.sparkSession) as staging:
                    tasks = CopyTasks(
                        source.open, self.target, staging, self.retry_delay
                    )
                    copies = _deduplicate_copies(entries, order_by)
                    committed = _recover_committed_receipts(
                        copies, journal_df, tasks, order_by
                    )
                    uploads = _upload(
                        source.with_address(copies), committed, tasks, partitions
                    )
                    receipts = _commit(
                        uploads,
                        tasks,
                        max(partitions.values()),
                        order_by,
                        result_history,
                        journal,
                    )
                results = _build_results(entries, receipts)
                record_results(results, batch_id)
                if order_by:
                    result_history.append(results)
        if journal:
            # All results are recorded. Clear the journal so the next run doesn't match stale receipts.
            journal.overwrite(empty_frame(plan.sparkSession, uploads.schema))

    def _divide(
        self, spark: SparkSession, workloads: dict[str, Row], source: ObjectSource
    ) -> tuple[int, dict[str, int]]:
        """Return the batch count, and the task count per batch for each strategy in use."""
        active_workloads = {
            strategy: workloads[strategy]
            for strategy in _STRATEGIES
            if workloads[strategy].copies
        }
        volumes = {
            strategy: source.volume(workload.copies, workload.bytes)
            for strategy, workload in active_workloads.items()
        }
        batch_count = max(1, math.ceil(sum(volumes.values()) / self.wave_bytes))
        task_counts = {
            name: estimate_task_count(
                spark, workload.workers // batch_count, volumes[name] / batch_count
            )
            for name, workload in active_workloads.items()
        }
        return batch_count, task_counts or {"WHOLE": 1}


def _aggregate_workload(strategy: str) -> Column:
    predicate = f"strategy = '{strategy}'"
    return F.expr(f"""struct(
        count_if({predicate}) AS copies,
        sum(if({predicate}, least(workers, {MAX_WORKERS_PER_OBJECT}), 0)) AS workers,
        sum(if({predicate}, double(greatest(size, 0)), 0)) AS bytes)""")


def _deduplicate_copies(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate entries on ``work``, keeping the minimum worker count and the maximum ``order_by`` key."""
    copies = (
        entries.where("work IS NOT NULL")
        .groupBy("work")
        .agg(
            F.least(F.min("workers"), F.lit(MAX_WORKERS_PER_OBJECT)).alias("workers"),
            F.max(F.struct(*order_by)).alias("last"),
        )
    )
    return copies.select(
        "work", "work.*", "workers", *[f"last.{name}" for name in order_by]
    )


def _recover_committed_receipts(
    copies: DataFrame,
    journal_df: DataFrame | None,
    tasks: CopyTasks,
    order_by: Sequence[str],
) -> DataFrame | None:
    """Return receipts for the copies an interrupted run committed, or None if the journal has no matches."""
    if journal_df is None:
        return None
    staged_df = journal_df.where("err_message IS NULL").join(
        copies, ["work", *order_by], "left_semi"
    )
    staged_df, metrics = materialize(staged_df, bytes=F.sum("object_size"))
    if not metrics["rows"]:
        return None
    repartitioned_df = staged_df.repartition(
        estimate_task_count(copies.sparkSession, metrics["rows"], metrics["bytes"])
    )
    input_cols = ["target_path", "object_size", "content_md5", "staged_at"]
    confirmations = with_task_results(
        repartitioned_df, input_cols, "committed boolean", tasks.confirm
    )
    return materialize(confirmations.where("committed").drop("committed", "upload"))[0]


def _upload(
    copies: DataFrame,
    committed: DataFrame | None,
    tasks: CopyTasks,
    partitions: dict[str, int],
) -> DataFrame:
    """Stage pending copies and return a receipt for every copy. ``upload`` is null if already committed."""
    if committed is not None:
        new_receipts = _upload(
            copies.join(committed, "work", "left_anti"), None, tasks, partitions
        )
        return new_receipts.unionByName(committed, allowMissingColumns=True)
    uploads = [
        _STRATEGIES[strategy](copies.where(F.col("strategy") == strategy), tasks, count)
        for strategy, count in partitions.items()
    ]
    return reduce(DataFrame.unionByName, uploads).drop("address")


def _commit(
    uploads: DataFrame,
    tasks: CopyTasks,
    partitions: int,
    order_by: Sequence[str],
    result_history: list[DataFrame],
    journal: VersionedTable | None,
) -> DataFrame:
    staged_file_count = F.expr(
        "count(upload) + zeroifnull(sum(if(parts > 1, workers, 0)))"
    )
    receipts, upload_metrics = materialize(uploads, files=staged_file_count)
    if journal:
        journal.overwrite(receipts)

    candidates = receipts.where("err_message IS NULL").select(
        "target_path", *order_by, "upload", "object_size"
    )
    for results in result_history:
        successful_df = results.where(F.col("status").isin(*SUCCESSFUL)).select(
            "target_path", *order_by
        )
        candidates = candidates.unionByName(
            filter_since_batch_start(successful_df, receipts, order_by[0]),
            allowMissingColumns=True,
        )
    latest_uploads = keep_last(candidates, ["target_path"], order_by).where(
        "upload IS NOT NULL"
    )
    outcomes = with_task_results(
        latest_uploads.repartition(partitions),
        ["upload", "target_path", "object_size"],
        _OUTCOME_SCHEMA,
        tasks.commit,
    )
    outcomes = outcomes.selectExpr("target_path", "err_message AS refusal")
    outcomes, commit_metrics = materialize(outcomes, refused=F.count("refusal"))

    if upload_metrics["files"] - commit_metrics["rows"] > MAX_SERIAL_DELETES:
        tasks.staging.clear_in_tasks(receipts.sparkSession)
    if not commit_metrics["refused"]:
        return receipts
    # If a commit fails, mark every copy to that target as failed.
    joined_df = receipts.join(
        outcomes.where("refusal IS NOT NULL"), "target_path", "left"
    )
    return joined_df.withColumn("err_message", F.coalesce("err_message", "refusal"))


def _build_results(entries: DataFrame, receipts: DataFrame) -> DataFrame:
    target_cols = ["object_size", "content_md5", "etag"]
    joined_df = entries.join(
        receipts.select(
            "work", *target_cols, "crc32c", "execution_time", "err_message"
        ),
        "work",
        "left",
    )
    is_copied = F.expr("work IS NOT NULL AND err_message IS NULL")
    size_matches = F.expr("object_size = size")
    columns = {
        **{name: F.when(is_copied, F.col(name)) for name in (*target_cols, "parts")},
        "checksum_crc32c": F.when(is_copied, crc_to_base64(F.col("crc32c"))),
        "status": F.when(~is_copied, FAILED)
        .when(size_matches, SIZE_MATCHED)
        .otherwise(SIZE_MISMATCHED),
        "err_code": F.when(~is_copied, FAILURE_CODE),
        "err_message": F.coalesce("err_message", F.expr(_REJECTION_REASON_SQL)),
    }
    return joined_df.withColumns(columns).drop("work", "crc32c")
