import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeferry.operators.ordering import keep_last, with_window_columns
from lakeferry.queries import copy_log, copy_log_sql, customers, customers_sql
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_window_functions(spark, many_partitions, keys):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, None, None, "hot", "hot", str(index)]),
            index,
            rng.randint(-5, 5),
            rng.choice([None, "x", "y"]),
        )
        for index in range(600)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, amount int, note string"
    )
    amount, note = F.col("amount"), F.col("note")
    result_df = with_window_columns(
        df,
        keys,
        ["at"],
        totals={"a": amount},
        group_totals={"b": amount},
        previous={"c": note},
        following={"d": note},
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("at")
    expected_columns = (
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(group_window),
        F.lag(note).over(ordered_window),
        F.lead(note).over(ordered_window),
    )
    assert_same_rows(result_df, df.select("*", *expected_columns))


def test_skewed_key_is_distributed_evenly_across_partitions(spark, many_partitions):
    result_df = with_window_columns(
        spark.range(8000).withColumn("key", F.lit("hot")),
        ["key"],
        ["id"],
        totals={"n": F.lit(1)},
    )
    partition_spans = (
        result_df.groupBy(F.spark_partition_id()).agg(F.max("n") - F.min("n")).collect()
    )
    assert len(partition_spans) == 8 and all(
        row_span < 2000 for _, row_span in partition_spans
    )


def test_window_columns_handle_empty_input(spark):
    assert with_window_columns(
        spark.range(9).where("id < 0"), [], ["id"], totals={"place": F.lit(1)}
    ).isEmpty()


def test_keep_last_returns_entire_row_and_sorts_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", 1, 9, "x"), ("a", 2, None, "y"), ("a", 2, -1, None)],
        "key string, at int, tie int, note string",
    )
    assert_same_rows(
        keep_last(df, ["key"], ["at", "tie"], rows=F.count("*")),
        [("a", 2, -1, None, 3)],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (copy_log.compare_copy_options, copy_log_sql.OPTION_COMPARISON),
        (copy_log.transfer_daily_report, copy_log_sql.DAILY_REPORT),
        (copy_log.peak_copy_concurrency, copy_log_sql.PEAK_CONCURRENCY),
        (copy_log.run_time_budget, copy_log_sql.TIME_BUDGET),
        (customers.build_customer_history, customers_sql.VERSION_HISTORY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_sql_when_groups_span_partitions(
    spark, data_dir, many_partitions, query, sql
):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
