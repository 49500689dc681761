"""DuckDB reference SQL for the `lake` queries."""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(\.\d+)?([eE][+-]?\d+)?",
    "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
}


def try_cast_sql(value: str, data_type: str) -> str:
    matches_type = f"regexp_full_match({value}, '{_TYPE_PATTERNS[data_type]}') AND NOT starts_with({value}, '0000-')"
    return f"if({matches_type}, try_cast({value} AS {data_type}), NULL)"


def partition_value_sql(key: str) -> str:
    return f"[step[{len(key) + 2}:] FOR step IN partition_steps IF starts_with(step, '{key}=')][1]"


# Aggregate over `cells`: the first type that all non-null values can be cast to, or null if there are no values.
INFERRED_TYPE = "CASE WHEN count(value) = 0 THEN NULL {} ELSE 'string' END".format(
    " ".join(
        f"WHEN count({try_cast_sql('value', name)}) = count(value) THEN '{name}'"
        for name in _TYPE_PATTERNS
    )
)

# CTEs: `files` (data files), `records` (their parsed rows) and `cells` (one row per record and column).
# A header-only file produces one null-valued row per column in `cells`.
LAKE_RECORDS = r"""
WITH parsed AS (
    SELECT path, modified_at, strlen(content) AS size, string_split(path, '/') AS steps, steps[5] AS table_name,
           [step FOR step IN steps[6:-2] IF regexp_matches(step, '^[^=]+=')] AS partition_steps,
           array_to_string(partition_steps, '/') AS partition_spec,
           [regexp_replace(line, '\r?\n$', '') FOR line IN
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                  '("([^"]|"")*")?[^,\n]*(,("([^"]|"")*")?[^,\n]*)*(\n|$)')] AS lines,
           [[if(field LIKE '"%",', replace(field[2:-3], '""', '"'), field[:-2])
             FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*")?[^,]*,')] FOR line IN lines IF line <> '']
               AS table_rows
    FROM lake_files
    WHERE regexp_matches(path, '^hub/data/synth/mdm/[^/]*/') AND NOT regexp_matches(path, '/[_.]') AND content <> ''),
files AS (
    SELECT * EXCLUDE (steps, lines), [lower(trim(name, ' ')) FOR name IN coalesce(table_rows[1], [])] AS header,
           [name FOR name, place IN header IF list_position(header, name) = place] AS names,
           array_to_string(names, ',') AS layout, len(table_rows[2:]) AS record_count
    FROM parsed),
records AS (
    SELECT * EXCLUDE (table_rows), unnest(table_rows[2:]) AS fields, generate_subscripts(table_rows[2:], 1) AS record_no
    FROM files),
cells AS (
    SELECT named.*, nullif(fields[list_position(header, column_name)], '') AS value
    FROM (SELECT path, modified_at, table_name, layout, unnest(names) AS column_name,
                 generate_subscripts(names, 1) AS ordinal FROM files) named
    LEFT JOIN records USING (path))"""

_TABLE_TOTALS = """
SELECT table_name, count(*) AS file_count, sum(record_count)::BIGINT AS record_count FROM files GROUP BY ALL"""

PUBLICATION_ACTIONS = """
SELECT path, strlen(content) AS size, md5(content) AS content_md5,
       CASE WHEN etag IS NULL THEN 'NEW'
            WHEN lower(source_hash) = content_md5 THEN 'UNCHANGED' ELSE 'CHANGED' END AS action
FROM lake_files LEFT JOIN target_objects USING (path)"""

TABLES = f"""{LAKE_RECORDS}
SELECT table_name, 'hub/data/synth/mdm/' || table_name || '/' AS location, count(*) AS file_count,
       sum(size)::BIGINT AS total_bytes, count(DISTINCT nullif(partition_spec, '')) AS partition_count,
       max(modified_at) AS last_modified_at
FROM files GROUP BY ALL"""

LAYOUT_SCHEMAS = f"""{LAKE_RECORDS}
SELECT table_name, layout, column_name, min(ordinal)::INT AS ordinal, coalesce({INFERRED_TYPE}, 'string') AS data_type,
       count(DISTINCT path) AS file_count, count(value) AS value_count
FROM cells GROUP BY table_name, layout, column_name"""

COMBINED_SCHEMAS = f"""{LAKE_RECORDS},
seen AS (
    SELECT table_name, column_name, string_agg(DISTINCT file_type, ',' ORDER BY file_type) AS types_seen,
           count(*) AS files_with
    FROM (SELECT table_name, column_name, {INFERRED_TYPE} AS file_type FROM cells GROUP BY table_name, column_name, path)
    GROUP BY ALL)
SELECT table_name, column_name,
       CASE WHEN NOT contains(types_seen, ',') THEN types_seen
            WHEN types_seen = 'bigint,int' THEN 'bigint'
            WHEN types_seen IN ('double,int', 'bigint,double', 'bigint,double,int') THEN 'double'
            WHEN types_seen = 'date,timestamp' THEN 'timestamp' ELSE 'string' END AS data_type,
       types_seen, files_with, file_count - files_with AS files_without
FROM seen JOIN ({_TABLE_TOTALS}) USING (table_name)"""

CATALOG_COLUMNS = f"""{LAKE_RECORDS}
SELECT table_name, column_name, if(keys.found, 'string', coalesce(stored_type, 'string')) AS data_type,
       coalesce(keys.found, false) AS is_partition, file_count, record_count
FROM (SELECT table_name, column_name, {INFERRED_TYPE} AS stored_type FROM cells GROUP BY table_name, column_name)
FULL JOIN (SELECT DISTINCT table_name, split_part(unnest(partition_steps), '=', 1) AS column_name, true AS found
           FROM files) keys USING (table_name, column_name)
JOIN ({_TABLE_TOTALS}) USING (table_name)"""

COPIED_TABLES = f"""{LAKE_RECORDS}
SELECT table_name, copied_files, copied_bytes, file_count AS data_files,
       (SELECT count(DISTINCT column_name) FROM cells WHERE cells.table_name = totals.table_name) AS column_count,
       record_count
FROM ({_TABLE_TOTALS}) totals
JOIN (SELECT split_part(path, '/', 5) AS table_name, count(*) AS copied_files,
             sum(strlen(content))::BIGINT AS copied_bytes
      FROM lake_files WHERE path LIKE 'hub/data/synth/mdm/%/%' GROUP BY ALL) USING (table_name)"""

CUSTOMER_COUNT = f"""{LAKE_RECORDS}
SELECT 'customer-record-count' AS query_name, count(*) AS record_count FROM records WHERE table_name = 'customer'"""


def field_text_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


FEBRUARY_STATUSES = f"""{LAKE_RECORDS}
SELECT load_date, marital_status, count(*) AS record_count, count(*) FILTER (citizenship <> 'USA') AS abroad_count
FROM (SELECT {partition_value_sql("load_date")} AS load_date, {field_text_sql("marital_status")} AS marital_status,
             {field_text_sql("citizenship")} AS citizenship
      FROM records WHERE table_name = 'customer')
WHERE load_date BETWEEN '2024-02-01' AND '2024-02-29' GROUP BY ALL"""

ACCOUNTS = f"""{LAKE_RECORDS}
SELECT {try_cast_sql(field_text_sql("account_no"), "bigint")} AS account_no, {try_cast_sql(field_text_sql("customer_id"), "bigint")} AS customer_id,
       {try_cast_sql(field_text_sql("balance"), "double")} AS balance, {try_cast_sql(field_text_sql("opened"), "timestamp")} AS opened,
       {field_text_sql("tier")} AS tier, {try_cast_sql(field_text_sql("active"), "boolean")} AS active,
       {partition_value_sql("year")} AS partition_year, {partition_value_sql("month")} AS partition_month
FROM records WHERE table_name = 'account'"""

ADDRESSES = f"""{LAKE_RECORDS}
SELECT nullif({partition_value_sql("country")}, '') AS country, {try_cast_sql(field_text_sql("customer_id"), "bigint")} AS customer_id,
       {field_text_sql("street")} AS street, {field_text_sql("town")} AS town, {field_text_sql("postal_code")} AS postal_code,
       {try_cast_sql(field_text_sql("latitude"), "double")} AS latitude, {try_cast_sql(field_text_sql("longitude"), "double")} AS longitude
FROM records WHERE table_name = 'address'"""

COLUMN_PROFILES = f"""{LAKE_RECORDS}
SELECT table_name, column_name, record_count, record_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       max(length(value)) AS max_length
FROM cells JOIN ({_TABLE_TOTALS}) USING (table_name) GROUP BY table_name, column_name, record_count"""

LAYOUT_GROUPS = f"""{LAKE_RECORDS.replace("WITH", "WITH RECURSIVE", 1)},
layouts AS (
    SELECT table_name, layout, count(*) AS file_count, min(names) AS names,
           row_number() OVER (ORDER BY table_name, layout) AS node
    FROM files GROUP BY table_name, layout),
links AS (
    SELECT one.node, other.node AS neighbour FROM layouts one JOIN layouts other
    ON 10 * len(list_intersect(one.names, other.names)) >= 7 * len(list_distinct(one.names || other.names))),
reach(node, reached) AS (
    SELECT node, node FROM layouts
    UNION SELECT reach.node, neighbour FROM reach JOIN links ON links.node = reached)
SELECT own.table_name, own.layout, own.file_count,
       head.table_name AS group_table, head.layout AS group_layout, group_size
FROM layouts own
JOIN (SELECT node, min(reached) AS smallest, count(*) AS group_size FROM reach GROUP BY ALL) USING (node)
JOIN layouts head ON head.node = smallest"""
