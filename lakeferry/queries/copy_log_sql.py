"""DuckDB reference SQL for the `copy_log` queries."""

from lakeferry.queries.requests_sql import uri_bucket_sql, uri_path_sql

# CTE that deduplicates the copy log.
COPIES = f"""
WITH copies AS (
    SELECT DISTINCT *, {uri_bucket_sql("source_uri")} AS source_bucket, status = 'COPY_FAILED' AS has_failed,
           status IN ('COPY_SUCCESS_SIZE_MATCHED', 'COPY_SUCCESS_SIZE_MISMATCHED') AS successful,
           if(isfinite(execution_time) AND execution_time > 0, execution_time, NULL) AS seconds
    FROM copy_history)"""

DAILY_REPORT = f"""{COPIES}
SELECT started_at::DATE AS copy_date, source_bucket, count(*) AS copies, count(*) FILTER (has_failed) AS failed,
       count(*) FILTER (status = 'COPY_SUCCESS_SIZE_MISMATCHED') AS mismatched,
       coalesce(sum(object_size) FILTER (successful), 0)::BIGINT AS bytes_copied,
       sum(object_size) FILTER (timed) / 1048576 / sum(seconds) FILTER (timed) AS mib_per_second,
       (list(seconds ORDER BY seconds) FILTER (timed))[ceil(0.95 * count(*) FILTER (timed))::BIGINT] AS p95_seconds
FROM (SELECT *, successful AND object_size IS NOT NULL AND seconds IS NOT NULL AS timed FROM copies)
GROUP BY copy_date, source_bucket"""

FAILURE_CAUSES = f"""{COPIES}
SELECT coalesce(string_split(coalesce(replace(err_message, {uri_path_sql("source_uri")}, '<object>'), err_message),
                             chr(10))[1], 'unknown') AS cause,
       count(*) AS failures, count(DISTINCT source_uri) AS source_count, count(DISTINCT run_id) AS run_count,
       min(started_at) AS first_seen_at, max(started_at) AS last_seen_at,
       rank() OVER (ORDER BY count(*) DESC) AS cause_rank
FROM copies WHERE has_failed GROUP BY cause"""

TIME_BUDGET = f"""{COPIES}
SELECT run_id, count(*) AS copies, sum(micros) / 1e6 AS total_seconds, count(*) FILTER (elapsed > 900e6) AS copies_over,
       min(object_no) FILTER (elapsed > 900e6) AS first_over_no
FROM (SELECT *, coalesce(round(seconds * 1e6), 0) AS micros,
             sum(micros) OVER (PARTITION BY run_id ORDER BY object_no, copy_id) AS elapsed FROM copies)
GROUP BY run_id"""

PEAK_CONCURRENCY = f"""{COPIES},
running AS (
    SELECT copy_id, started_at, epoch_us(started_at) AS start, start + round(seconds * 1e6)::BIGINT AS stop
    FROM copies WHERE round(seconds * 1e6) > 0),
loads AS (
    SELECT own.started_at, count(*) AS load
    FROM running own JOIN running other ON other.start <= own.start AND own.start < other.stop
    GROUP BY own.copy_id, own.started_at)
SELECT started_at::DATE AS copy_date, count(*) AS copies, max(load) AS peak_copies,
       first(started_at ORDER BY load DESC, started_at) AS peak_at
FROM loads GROUP BY copy_date"""

OPTION_COMPARISON = f"""{COPIES}
SELECT chunk_size, max_workers, checksum, count(*) AS copies, avg(has_failed::INT) AS failure_rate,
       median(source_size / 1048576 / seconds) FILTER (successful) AS median_mib_per_second
FROM copies WHERE source_size >= 5242880 GROUP BY ALL"""

OPEN_FAILURES = f"""{COPIES}
SELECT source_uri, target_uri, count(*) AS attempts, count(*) FILTER (is_open) AS open_failures,
       min(started_at) FILTER (is_open) AS failing_since, last(copy_id ORDER BY started_at, copy_id) AS last_copy_id,
       last(err_message ORDER BY started_at, copy_id) AS last_error
FROM (SELECT *, bool_and(has_failed) OVER (PARTITION BY source_uri, target_uri ORDER BY started_at DESC, copy_id DESC)
             AS is_open FROM copies)
GROUP BY source_uri, target_uri HAVING bool_or(is_open)"""

MERGED_LISTING = f"""{COPIES},
logged AS (
    SELECT {uri_path_sql("target_uri")} AS path, object_size AS size, etag,
           if(starts_with(kms_key_arn, 'arn:aws'), 'aws:kms', 'AES256') AS encryption, started_at AS modified_at
    FROM copies WHERE successful AND path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY started_at DESC, copy_id DESC) = 1),
applied AS (
    SELECT logged.*, if(listed.path IS NULL, 'INSERTED', 'UPDATED') AS action
    FROM logged LEFT JOIN target_objects listed ON logged.path = listed.path
    WHERE listed.path IS NULL OR logged.modified_at > listed.modified_at)
FROM applied
UNION ALL SELECT path, size, etag, encryption, modified_at, 'KEPT' FROM target_objects ANTI JOIN applied USING (path)"""
