"""DuckDB reference SQL for the `objects` queries."""

MIRROR_STATES = """
SELECT path, source.size AS source_size, mirror.size AS target_size,
       CASE WHEN target_size IS NULL THEN 'MISSING' WHEN source_size IS NULL THEN 'ORPHAN'
            WHEN source_size <> target_size THEN 'SIZE_DIFFERS'
            WHEN modified_at < updated_at THEN 'STALE' ELSE 'CURRENT' END AS state
FROM source_objects source
FULL JOIN (SELECT path[8:] AS path, size, modified_at FROM target_objects WHERE starts_with(path, 'mirror/')) mirror
USING (path)"""

MIRROR_COPIES = f"""
SELECT path, state AS reason,
       CASE WHEN content IS NULL THEN 'COPY_FAILED' WHEN octet_length(content) = size THEN 'COPY_SUCCESS_SIZE_MATCHED'
            ELSE 'COPY_SUCCESS_SIZE_MISMATCHED' END AS status,
       octet_length(content) AS object_size, md5(content) AS content_md5
FROM ({MIRROR_STATES}) JOIN source_objects USING (path) WHERE state <> 'CURRENT'"""

MIRROR_BATCHES = f"""
SELECT bucket, batch_no, count(*) AS object_count, sum(size)::BIGINT AS total_bytes,
       min(path) AS first_path, max(path) AS last_path,
       json_object('defaults', json_object('checksum', 'true'), 'objects', list(
           json_object('source_uri', 'gs://' || escaped, 'target_uri', 's3://mirror/' || escaped)
           ORDER BY path))::VARCHAR AS payload
FROM (SELECT bucket, path, size, replace(replace(path, '{{', '{{{{'), '}}', '}}}}') AS escaped,
             (row_number() OVER (PARTITION BY bucket ORDER BY path) + 99) // 100 AS batch_no
      FROM ({MIRROR_STATES}) JOIN source_objects USING (path)
      WHERE state <> 'CURRENT' AND NOT regexp_matches(path, '[?#]'))
GROUP BY bucket, batch_no"""

DUPLICATE_GROUPS = """
SELECT first(path ORDER BY updated_at, path) AS keep_path, md5(content) AS content_md5,
       octet_length(content) AS byte_count, count(*) AS object_count, count(DISTINCT bucket) AS bucket_count,
       octet_length(content) * (count(*) - 1) AS redundant_bytes
FROM source_objects WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1"""

PREFIX_USAGE = """
SELECT array_to_string(steps[:depth], '/') || '/' AS prefix, depth::INT AS depth, count(*) AS object_count,
       sum(size)::BIGINT AS total_bytes, max(size) AS max_size, max(updated_at) AS last_updated_at
FROM (SELECT size, updated_at, string_split(path, '/') AS steps, unnest(range(1, len(steps))) AS depth
      FROM source_objects)
GROUP BY ALL"""
