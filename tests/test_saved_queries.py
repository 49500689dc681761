import json

import duckdb
import pytest
from lakeferry.plans.saved_queries import SavedQuery, run_named_query, run_saved_queries
from lakeferry.queries import warehouse
from lakeferry.queries.dataset import create_scratch_database
from tests.support.compare import assert_same_rows, read_table_rows


def test_saved_query_results_match_duckdb(spark, data_dir):
    connection, expected = duckdb.connect(), []
    for schema, tables in warehouse.DATABASES.items():
        connection.execute(f"CREATE SCHEMA {schema}")
        for name, table in tables.items():
            connection.execute(
                f"CREATE VIEW {schema}.{name} AS FROM '{data_dir}/{table}.parquet'"
            )
    for saved_query in read_table_rows(data_dir, "saved_queries"):
        name = saved_query["query_name"]
        try:
            connection.execute(f"USE {saved_query['database_name']}")
            query = saved_query["sql_text"].removesuffix(" -- the end").rstrip("; ")
            rows = connection.sql(f"SELECT * FROM ({query}\n)").fetchall()
        except duckdb.Error:
            expected.append((name, "FAILED", None, None))
            continue
        formatted_rows = [
            "|".join("NULL" if value is None else str(value) for value in row)
            for row in rows
        ]
        expected += [
            (name, "SUCCEEDED", len(rows), row_text)
            for row_text in formatted_rows or [None]
        ]
    assert_same_rows(warehouse.run_saved_queries(spark, data_dir), expected)
