"""Runs saved SQL queries against the catalog and stores each result."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.sql_text import identifier
from lakeferry.plans.extract import LandedTable, land
from lakeferry.scaling import collect_metadata, empty_frame
from lakeferry.session import isolated_session, run_concurrently
from lakeferry.sources import filesystem
from lakeferry.sources.catalog import qualified, unique_names
from lakeferry.sources.file_names import encode_folder

# ANSI SQL uses double quotes for identifiers and has no ${...} variable substitution.
_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.variable.substitute": "false",
    "spark.sql.runSQLOnFiles": "false",
}

# Match comments, literals and quoted identifiers as single tokens, since LIKE isn't a keyword inside them.
_TOKEN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*.*?\*/)|(?:'[^']*')+|(?:"[^"]*")+|(?:`[^`]*`)+|\w+|\|\||::|\S""",
    re.S,
)
_NESTING_DELTAS = {"(": 1, "[": 1, "CASE": 1, ")": -1, "]": -1, "END": -1}
_BINARY_OPERATORS = {"||", ".", "::"}
# After these tokens, LIKE is an identifier rather than an operator.
_TOKENS_BEFORE_IDENTIFIER = {
    "SELECT",
    "DISTINCT",
    "AS",
    "WHERE",
    "AND",
    "OR",
    "BY",
    ".",
    ",",
    "(",
}


@dataclass(frozen=True)
class SavedQuery:
    """A named SQL query with its default database and the workgroup that determines its result folder."""

    name: str
    database: str
    sql: str
    workgroup: str = "primary"


@dataclass(frozen=True)
class QueryOutcome:
    """A query's stored result, or its error message if it failed."""

    query: SavedQuery
    result: LandedTable | None = None
    error: str | None = None


def run_named_query(
    spark: SparkSession, query: SavedQuery, output_folder: str
) -> LandedTable:
    """Run one read-only query in its default database, and store its result as CSV in a new folder.

    The query runs in an isolated session, so the caller's current database doesn't change and the
    caller's temporary views don't shadow tables.
    """
    session = isolated_session(spark, _ANSI_SQL_SETTINGS)
    session.catalog.setCurrentDatabase(qualified(query.database))
    escaped_sql = _escape_backslashes(query.sql)
    # DESCRIBE QUERY accepts only a single query, so any other statement is rejected before it can run.
    session.sql(f"DESCRIBE QUERY {escaped_sql}")
    result_df = session.sql(escaped_sql)
    result_table = land(
        result_df.toDF(*unique_names(result_df.columns)),
        _result_folder(query, output_folder),
    )
    return replace(result_table, spark=spark)


def run_saved_queries(
    saved_queries: DataFrame, output_folder: str
) -> list[QueryOutcome]:
    """Concurrently run queries given as rows of ``query_name``, ``database_name``, ``sql_text`` and ``workgroup``.

    A failed query writes an ``error.json`` instead of a result and doesn't affect the other queries.
    """
    spark = saved_queries.sparkSession

    def try_run_query(query: SavedQuery) -> QueryOutcome:
        try:
            return QueryOutcome(
                query, result=run_named_query(spark, query, output_folder)
            )
        except (PySparkException, Py4JJavaError) as error:
            error_record = {
                "query": query.name,
                "database": query.database,
                "sql": query.sql,
                "message": str(error),
            }
            filesystem.write_json(
                f"{_result_folder(query, output_folder)}/error.json", error_record
            )
            return QueryOutcome(query, error=str(error))

    rows = collect_metadata(
        saved_queries.select("query_name", "database_name", "sql_text", "workgroup"),
        "saved queries",
    )
    return run_concurrently(
        spark, try_run_query, [SavedQuery(*row) for row in sorted(rows)]
    )


def results_as_text(spark: SparkSession, outcomes: list[QueryOutcome]) -> DataFrame:
    """Union all results as ``|``-delimited rows. A failed or empty query yields one row with a null ``result``."""
    result_dfs = []
    for outcome in outcomes:
        row_count = outcome.result.rows_written if outcome.result else None
        df, row_text = spark.range(0, 1, 1, 1), F.lit(None)
        if row_count:
            df = outcome.result.read()
            string_columns = [
                F.col(identifier(name)).cast("string") for name in df.columns
            ]
            row_text = F.array_join(F.array(*string_columns), "|", "NULL")
        status = "SUCCEEDED" if outcome.result else "FAILED"
        result_dfs.append(
            df.select(
                F.lit(outcome.query.name), F.lit(status), F.lit(row_count), row_text
            )
        )
    schema = StructType.fromDDL(
        "query_name string, status string, row_count bigint, result string"
    )
    return reduce(DataFrame.union, result_dfs, empty_frame(spark, schema))


def _escape_backslashes(sql: str) -> str:
    """Make Spark treat backslashes literally, as ANSI SQL does, in strings and in LIKE patterns without ESCAPE."""
    matches = [match for match in _TOKEN.finditer(sql) if not match["comment"]]
    tokens = [match[0].upper() for match in matches]
    insertions = []
    for index, (previous_token, token) in enumerate(pairwise(tokens), 1):
        if (
            token in ("LIKE", "ILIKE")
            and previous_token not in _TOKENS_BEFORE_IDENTIFIER
            and (token_count := _count_like_pattern_tokens(tokens[index + 1 :]))
        ):
            insertions += [
                (matches[index].end(), " replace("),
                (matches[index + token_count].end(), r", '\', '\\')"),
            ]
    for offset, text in sorted(insertions, reverse=True):
        sql = sql[:offset] + text + sql[offset:]
    return sql.replace("\\", "\\\\")


def _count_like_pattern_tokens(tokens: list[str]) -> int:
    """Count the tokens in the pattern after LIKE. Return 0 if it has ESCAPE or is a Spark ALL/ANY/SOME list."""
    depth = 0
    for token_count, (token, next_token) in enumerate(pairwise([*tokens, ""]), 1):
        depth += _NESTING_DELTAS.get(token, 0)
        if (
            depth == 0
            and token not in _BINARY_OPERATORS
            and next_token not in {*_BINARY_OPERATORS, "(", "["}
        ):
            return (
                0
                if next_token == "ESCAPE" or tokens[0] in ("ALL", "ANY", "SOME")
                else token_count
            )
    return 0


def _result_folder(query: SavedQuery, output_folder: str) -> str:
    return f"{output_folder}/{encode_folder(query.workgroup)}/{encode_folder(query.name)}/{uuid.uuid4().hex[:12]}"
