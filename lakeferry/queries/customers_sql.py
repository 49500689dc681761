"""DuckDB reference SQL for the `customers` queries."""

from lakeferry.queries.lake_sql import LAKE_RECORDS, field_text_sql, try_cast_sql

_ATTRIBUTES = ("first_name", "last_name", "dob", "citizenship", "marital_status")
_VALUES = ", ".join(_ATTRIBUTES)

# CTEs: `checked` (all customer records with validation results), `sound` (valid records), `versions` (latest per ID).
CUSTOMER_VERSIONS = f"""{LAKE_RECORDS},
checked AS (
    SELECT path, modified_at, record_no, {try_cast_sql(field_text_sql("id"), "bigint")} AS id,
           {field_text_sql("first_name")} AS first_name, {field_text_sql("last_name")} AS last_name,
           {try_cast_sql(field_text_sql("dob"), "date")} AS dob,
           {field_text_sql("citizenship")} AS citizenship, {field_text_sql("marital_status")} AS marital_status,
           CASE WHEN len(fields) <> len(header) THEN 'FIELD_COUNT' WHEN id IS NULL THEN 'BAD_ID'
                WHEN dob IS NULL AND {field_text_sql("dob")} IS NOT NULL THEN 'BAD_DOB' END AS problem
    FROM records WHERE table_name = 'customer'),
sound AS (FROM checked WHERE problem IS NULL),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS lake_records FROM sound
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, path DESC, record_no DESC) = 1)"""

TYPED_RECORDS = f"""{CUSTOMER_VERSIONS}
SELECT path, record_no, id, {_VALUES}, problem FROM sound
UNION ALL BY NAME SELECT path, record_no, problem FROM checked WHERE problem IS NOT NULL"""

RULE_VIOLATIONS = """
SELECT id, column_name, if(coalesce(trim(bad_value, ' '), '') = '', 'MISSING', 'INVALID') AS problem, bad_value
FROM (
    SELECT id, 'first_name' AS column_name, first_name AS bad_value, true AS allowed FROM mdm_customers
    UNION ALL SELECT id, 'last_name', last_name, true FROM mdm_customers
    UNION ALL SELECT id, 'dob', dob::VARCHAR, dob BETWEEN '1924-01-02' AND '2006-01-01' FROM mdm_customers
    UNION ALL SELECT id, 'citizenship', citizenship, citizenship IN (SELECT country_code FROM countries)
        FROM mdm_customers
    UNION ALL SELECT id, 'marital_status', marital_status,
        marital_status IN ('single', 'married', 'divorced', 'widowed') FROM mdm_customers)
WHERE problem = 'MISSING' OR NOT allowed"""

_DIFFERING = ", ".join(
    f"if(nullif(lake.{name}::VARCHAR, '') IS DISTINCT FROM nullif(master.{name}::VARCHAR, ''), '{name}', NULL)"
    for name in _ATTRIBUTES
)

LAKE_AGAINST_MASTER = f"""{CUSTOMER_VERSIONS}
SELECT coalesce(lake.id, master.id) AS id,
       CASE WHEN master.id IS NULL THEN 'ONLY_LAKE' WHEN lake.id IS NULL THEN 'ONLY_MASTER'
            WHEN concat_ws(',', {_DIFFERING}) = '' THEN 'SAME' ELSE 'DIFFERENT' END AS state,
       if(state = 'DIFFERENT', concat_ws(',', {_DIFFERING}), NULL) AS differing,
       coalesce(lake_records, 0) AS lake_records
FROM versions lake FULL JOIN mdm_customers master ON lake.id = master.id"""

MERGED_MASTER = f"""{CUSTOMER_VERSIONS},
updated AS (
    SELECT id, {", ".join(f"coalesce(lake.{name}, master.{name})" for name in _ATTRIBUTES)}, modified_at, 'UPDATED'
    FROM versions lake JOIN mdm_customers master USING (id) WHERE updated_at IS NULL OR updated_at < modified_at)
SELECT id, {_VALUES}, updated_at, 'KEPT' AS action FROM mdm_customers ANTI JOIN updated USING (id)
UNION ALL FROM updated
UNION ALL SELECT id, {_VALUES}, modified_at, 'INSERTED' FROM versions ANTI JOIN mdm_customers USING (id)"""

VERSION_HISTORY = f"""{CUSTOMER_VERSIONS},
kept AS (FROM sound QUALIFY row_number() OVER (PARTITION BY id, modified_at ORDER BY path DESC, record_no DESC) = 1),
changes AS (
    FROM kept QUALIFY row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER (PARTITION BY id ORDER BY modified_at))
SELECT id, row_number() OVER in_order AS version_no, {_VALUES},
       modified_at AS valid_from, lead(modified_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY modified_at)"""

ORPHAN_COUNTS = f"""{LAKE_RECORDS},
keys AS (
    SELECT table_name, record_no, {field_text_sql("customer_id")} AS text, {try_cast_sql("text", "bigint")} AS number,
           number NOT IN (SELECT id FROM mdm_customers) AS orphan
    FROM records)
SELECT table_name, count(record_no) AS record_count, count(record_no) - count(text) AS null_count,
       count(text) - count(number) AS malformed_count, count(number) FILTER (NOT orphan) AS matched_count,
       count(number) FILTER (orphan) AS orphan_count, count(DISTINCT number) FILTER (orphan) AS orphan_ids
FROM (SELECT DISTINCT table_name FROM files WHERE list_contains(header, 'customer_id'))
LEFT JOIN keys USING (table_name)
GROUP BY table_name"""

PERSON_CLUSTERS = """
WITH RECURSIVE people AS (
    SELECT id, dob, lower(trim(first_name, ' ')) AS first, lower(trim(last_name, ' ')) AS last
    FROM mdm_customers WHERE first <> '' AND last <> ''),
pairs AS (
    SELECT one.id, other.id AS neighbour,
           if(one.first = other.first, one.last, one.first) AS a,
           if(one.first = other.first, other.last, other.first) AS b
    FROM people one JOIN people other ON one.dob = other.dob WHERE one.first = other.first OR one.last = other.last),
links AS (
    FROM pairs WHERE len([1 FOR cut IN range(0, length(a) + 1) IF left(a, cut) = left(b, cut) AND (
        substr(a, cut + 2) IN (substr(b, cut + 1), substr(b, cut + 2))
        OR substr(a, cut + 1) = substr(b, cut + 2))]) > 0),
reach(id, reached) AS (
    SELECT id, id FROM mdm_customers
    UNION SELECT reach.id, neighbour FROM reach JOIN links ON links.id = reached)
SELECT id, min(reached) AS master_id, count(*) AS cluster_size FROM reach GROUP BY id"""

PUBLISHED_CUSTOMER_COLUMNS = """
SELECT 'customer' AS table_name, column_name, ordinal, data_type,
       (SELECT count(*) FROM mdm_customers) AS record_count, 0::BIGINT AS null_count, 0::BIGINT AS republished_files
FROM (VALUES ('id', 1, 'int'), ('first_name', 2, 'string'), ('last_name', 3, 'string'), ('dob', 4, 'date'),
             ('citizenship', 5, 'string'), ('marital_status', 6, 'string')) expected(column_name, ordinal, data_type)"""
