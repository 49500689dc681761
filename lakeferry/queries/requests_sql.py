"""DuckDB SQL equivalents of the queries in `requests`."""

_BUCKET_AND_KEY = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?/*([^?#]*)"


def uri_bucket_sql(uri: str) -> str:
    return f"regexp_extract({uri}, '{_BUCKET_AND_KEY}', 1)"


def uri_key_sql(uri: str) -> str:
    return f"regexp_extract({uri}, '{_BUCKET_AND_KEY}', 2)"


def uri_path_sql(uri: str) -> str:
    return (
        f"(nullif({uri_bucket_sql(uri)}, '') || '/' || nullif({uri_key_sql(uri)}, ''))"
    )


# Explicitly reject trailing commas, NaN and Infinity: they aren't valid JSON, but DuckDB's parser accepts them.
_VIOLATIONS = r"""
WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN payload END AS document
    FROM transfer_requests),
members AS (
    SELECT request_id, member.key, member.value, member.type
    FROM requests, json_each(document) member WHERE json_type(document) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1),
owners AS (
    SELECT request_id, item.key::BIGINT + 1 AS object_no, '$.objects[' || item.key || ']' AS place,
           item.value, item.type
    FROM (FROM members WHERE key = 'objects' AND type = 'ARRAY') list, json_each(list.value) item
    UNION ALL SELECT request_id, 0, '$.defaults', value, type FROM members WHERE key = 'defaults'),
fields AS (
    SELECT request_id, object_no, place, field.key, field.value ->> '$' AS text, field.type
    FROM (FROM owners WHERE type = 'OBJECT') owner, json_each(owner.value) field
    QUALIFY row_number() OVER (PARTITION BY request_id, object_no, field.key ORDER BY field.id DESC) = 1),
violations AS (
    SELECT request_id, if(document IS NULL, '$:json', '$:type') AS error
    FROM requests WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
    UNION ALL SELECT request_id, '$.objects:required' FROM requests
        WHERE json_type(document) = 'OBJECT'
        AND request_id NOT IN (SELECT request_id FROM members WHERE key = 'objects')
    UNION ALL SELECT request_id, if(type = 'ARRAY', '$.objects:min_items', '$.objects:type') FROM members
        WHERE key = 'objects' AND (type <> 'ARRAY' OR json_array_length(value) = 0)
    UNION ALL SELECT request_id, place || ':type' FROM owners WHERE type <> 'OBJECT'
    UNION ALL SELECT request_id, place || '.' || key || ':required'
        FROM (SELECT *, unnest(['source_uri', 'target_uri']) AS key FROM owners WHERE type = 'OBJECT' AND object_no > 0)
        ANTI JOIN fields USING (request_id, object_no, key)
    UNION ALL SELECT request_id, place || '.' || key || ':type' FROM fields
        WHERE CASE WHEN key IN ('checksum', 'kms_key_arn') OR (key IN ('source_uri', 'target_uri') AND object_no > 0)
                   THEN type <> 'VARCHAR'
                   WHEN key IN ('chunk_size', 'max_workers')
                   THEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        OR try_cast(text AS DOUBLE) <> floor(try_cast(text AS DOUBLE)) END)"""

_ENTRIES = _VIOLATIONS + """,
given AS (
    SELECT request_id, object_no, map(list(key), list(text)) AS own
    FROM fields ANTI JOIN violations USING (request_id) GROUP BY ALL),
entries AS (
    SELECT request_id, caller, received_at, entry.object_no,
           entry.own['source_uri'] AS source_uri, entry.own['target_uri'] AS target_uri,
           try_cast(coalesce(entry.own['chunk_size'], defaults.own['chunk_size'], '67108864') AS BIGINT) AS chunk_size,
           try_cast(coalesce(entry.own['max_workers'], defaults.own['max_workers'], '2') AS BIGINT) AS max_workers,
           coalesce(entry.own['checksum'], defaults.own['checksum'], '')
               IN ('True', 'true', 'Yes', 'yes', 'Y', 'y', '1') AS checksum,
           coalesce(entry.own['kms_key_arn'], defaults.own['kms_key_arn']) AS kms_key_arn,
           if(starts_with(kms_key_arn, 'arn:aws'), 'aws:kms', 'AES256') AS encryption
    FROM (FROM given WHERE object_no > 0) entry
    LEFT JOIN (FROM given WHERE object_no = 0) defaults USING (request_id)
    JOIN requests USING (request_id))"""

_RENDERED = _ENTRIES + r""",
templates AS (
    SELECT request_id, object_no, unnest(['source', 'target']) AS side,
           regexp_extract_all(unnest([source_uri, target_uri]), '\{\{|\}\}|\{0?:([^{}%]|%[YymdHMSj%])+\}|[^{}]+|[{}]')
               AS tokens,
           timezone('US/Eastern', timezone('UTC', received_at)) AS clock
    FROM entries),
rendered AS (
    SELECT request_id, object_no, side,
           CASE WHEN list_has_any(tokens, ['{', '}']) THEN NULL
                WHEN len([1 FOR token IN tokens IF starts_with(token, '{:')]) > 0
                     AND len([1 FOR token IN tokens IF regexp_matches(token, '^\{0?:')]) > 1 THEN NULL
                ELSE array_to_string(list_transform(tokens, lambda token:
                    CASE WHEN token IN ('{{', '}}') THEN token[1]
                         WHEN token[1] <> '{' THEN token
                         ELSE array_to_string(list_transform(
                             regexp_extract_all(regexp_extract(token, '(?s):(.*)\}', 1), '%.|[^%]+'), lambda piece:
                             CASE piece WHEN '%Y' THEN strftime(clock, '%Y') WHEN '%y' THEN strftime(clock, '%y')
                                        WHEN '%m' THEN strftime(clock, '%m') WHEN '%d' THEN strftime(clock, '%d')
                                        WHEN '%H' THEN strftime(clock, '%H') WHEN '%M' THEN strftime(clock, '%M')
                                        WHEN '%S' THEN strftime(clock, '%S') WHEN '%j' THEN strftime(clock, '%j')
                                        WHEN '%%' THEN '%' ELSE piece END), '') END), '') END AS uri
    FROM templates)"""

# Common table expressions up to `plan`: every entry of a valid request with its paths, size and strategy.
COPY_PLAN = f"""{_RENDERED},
paths AS (
    SELECT request_id, object_no,
           max({uri_path_sql("uri")}) FILTER (side = 'source') AS source_path,
           max({uri_path_sql("uri")}) FILTER (side = 'target') AS target_path
    FROM rendered GROUP BY ALL),
plan AS (
    SELECT entries.*, source_path, target_path, size,
           CASE WHEN source_path IS NULL OR target_path IS NULL THEN 'BAD_URI'
                WHEN size IS NULL THEN 'SOURCE_MISSING'
                WHEN size < 5242880 OR size <= chunk_size THEN 'WHOLE'
                WHEN chunk_size <= 0 THEN 'BAD_CHUNK' ELSE 'MULTIPART' END AS strategy,
           CASE strategy WHEN 'WHOLE' THEN 1 WHEN 'MULTIPART' THEN (size + chunk_size - 1) // chunk_size END AS parts
    FROM entries JOIN paths USING (request_id, object_no) LEFT JOIN source_objects ON path = source_path)"""

REQUEST_ERRORS = f"""{_VIOLATIONS}
SELECT request_id, if(errors IS NULL, 200, 400) AS status_code, if(errors IS NULL, entry_count, NULL) AS object_count,
       coalesce(error_count, 0) AS error_count, errors
FROM requests
LEFT JOIN (SELECT request_id, count(*) AS error_count, string_agg(error, ';' ORDER BY error) AS errors
           FROM violations GROUP BY ALL) USING (request_id)
LEFT JOIN (SELECT request_id, max(object_no) AS entry_count FROM owners GROUP BY ALL) USING (request_id)"""

MANIFEST = f"{_ENTRIES} SELECT * EXCLUDE (caller, received_at) FROM entries"

OPTION_USE = f"{_ENTRIES} SELECT chunk_size, max_workers, checksum, count(*) AS entry_count FROM entries GROUP BY ALL"

KEY_USE = f"{_ENTRIES} SELECT kms_key_arn, encryption, count(*) AS entry_count FROM entries GROUP BY ALL"

RENDERED_URIS = f"{_RENDERED} SELECT *, {uri_bucket_sql('uri')} AS bucket, {uri_key_sql('uri')} AS object_key FROM rendered"

BUCKET_ROUTES = f"""{COPY_PLAN}
SELECT split_part(source_path, '/', 1) AS source_bucket, split_part(target_path, '/', 1) AS target_bucket,
       count(*) AS entry_count
FROM plan WHERE strategy <> 'BAD_URI' GROUP BY ALL"""

NAMED_OBJECTS = f"""{COPY_PLAN}
SELECT 'source' AS side, source_path AS path, count(*) AS entry_count, etag IS NOT NULL AS found, listed.size, etag
FROM plan LEFT JOIN source_objects listed ON listed.path = source_path WHERE source_path IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'target', target_path, count(*), etag IS NOT NULL, listed.size, etag
FROM plan LEFT JOIN target_objects listed ON listed.path = target_path WHERE target_path IS NOT NULL GROUP BY ALL"""

STRATEGIES = f"""{COPY_PLAN}
SELECT request_id, object_no, source_path, target_path, size, strategy, parts,
       if(parts IS NULL, NULL, least(greatest(max_workers, 1), parts)) AS workers
FROM plan"""

PART_RANGES = f"""{COPY_PLAN}
SELECT request_id, object_no, part_num, parts AS total_parts, (part_num - 1) * chunk_size AS start_byte,
       if(strategy = 'WHOLE', size, least(part_num * chunk_size, size)) - 1 AS end_byte
FROM (SELECT *, unnest(generate_series(1, parts)) AS part_num FROM plan)"""

SIZE_COMPARISON = f"""{COPY_PLAN}
SELECT request_id, object_no, plan.size AS source_size, target.size AS target_size,
       CASE WHEN source_size IS NULL THEN 'SOURCE_MISSING' WHEN target_size IS NULL THEN 'TARGET_MISSING'
            WHEN source_size = target_size THEN 'COPY_SUCCESS_SIZE_MATCHED'
            ELSE 'COPY_SUCCESS_SIZE_MISMATCHED' END AS status
FROM plan LEFT JOIN target_objects target ON path = target_path WHERE strategy <> 'BAD_URI'"""

TARGET_CONFLICTS = f"""{COPY_PLAN}
SELECT target_path, count(*) AS entry_count, count(DISTINCT request_id) AS request_count,
       count(DISTINCT source_path) AS source_count,
       last(request_id ORDER BY received_at, request_id, object_no) AS last_request_id,
       last(object_no ORDER BY received_at, request_id, object_no) AS last_object_no,
       last(source_path ORDER BY received_at, request_id, object_no) AS last_source_path
FROM plan WHERE strategy <> 'BAD_URI' GROUP BY target_path HAVING count(*) > 1"""

ENCRYPTION_OUTCOMES = f"""{COPY_PLAN}
SELECT caller,
       CASE WHEN plan.encryption = 'aws:kms' THEN 'KMS' WHEN plan.kms_key_arn <> '' THEN 'FALLBACK' ELSE 'DEFAULT' END
           AS outcome,
       plan.encryption, count(*) AS entry_count, count(DISTINCT nullif(plan.kms_key_arn, '')) AS key_count,
       count(*) FILTER (plan.encryption = 'AES256' AND target.encryption = 'aws:kms') AS downgrade_count
FROM plan LEFT JOIN target_objects target ON path = target_path GROUP BY ALL"""

PART_LIMIT_VIOLATIONS = f"""{COPY_PLAN},
large AS (
    SELECT request_id, object_no, size, chunk_size,
           CASE WHEN chunk_size > 0 THEN (size + chunk_size - 1) // chunk_size END AS parts
    FROM plan WHERE size >= 5242880 AND size > chunk_size)
SELECT *, CASE WHEN chunk_size <= 0 THEN 'BAD_CHUNK' WHEN parts > 10000 THEN 'TOO_MANY_PARTS'
               WHEN chunk_size < 5242880 THEN 'PART_TOO_SMALL' END AS problem,
       greatest(5242880, (size + 9999) // 10000) AS min_chunk_size
FROM large WHERE problem IS NOT NULL"""

MONTHLY_EGRESS = f"""{COPY_PLAN}
SELECT caller, strftime(received_at, '%Y-%m') AS request_month, count(*) AS entry_count,
       sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (turn > 1) AS repeat_count, coalesce(sum(size) FILTER (turn > 1), 0)::BIGINT AS repeat_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY received_at, request_id, object_no) AS turn
      FROM plan WHERE strategy NOT IN ('BAD_URI', 'SOURCE_MISSING'))
GROUP BY ALL"""
