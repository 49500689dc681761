"""Check physical plans for column pruning, predicate pushdown and skew handling."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeferry import scaling
from lakeferry.operators.copy_plan import plan_copies
from lakeferry.operators.manifest import REQUEST_SCHEMA, build_manifest
from lakeferry.queries import copy_log, customers, lake, objects, requests, warehouse


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tiny_skew_limits(settings, many_partitions):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        requests.stat_objects,
        requests.plan_transfer,
        objects.diff_mirror,
        objects.rollup_prefix_usage,
    ],
    ids=lambda query: query.__name__,
)
def test_listing_queries_prune_content_column(spark, data_dir, plan_of, query):
    schemas = re.findall("ReadSchema: (.*)", plan_of(query(spark, data_dir)))
    assert schemas and not any("content" in schema for schema in schemas)


def test_requests_are_parsed_once_without_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(requests.reconcile_sizes(spark, data_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_lake_files_are_scanned_once_with_filter_pushdown(spark, data_dir, plan_of):
    for query in (
        lake.combine_schemas,
        lake.profile_lake_columns,
        customers.reconcile_customers,
    ):
        (scan,) = re.findall(r"FileScan.*lake_files.*", plan_of(query(spark, data_dir)))
        assert "StringStartsWith(path,hub/data/synth/mdm/" in scan


@pytest.mark.parametrize(
    "query",
    [objects.checksum_objects, objects.checksum_parts, objects.verify_mirror_content],
    ids=lambda query: query.__name__,
)
def test_content_is_hashed_once_and_never_shuffled(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    (udf_node,) = re.findall(r"ArrowEvalPython.*", plan)
    assert udf_node.count("pythonUDF") == 1
    assert not re.search(
        r"\) Exchange\nInput.*content#", plan_of(query(spark, data_dir), "formatted")
    )


def test_content_is_filtered_before_shuffle_for_large_listings(
    spark, data_dir, plan_of, monkeypatch, many_partitions
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    verified_df = objects.verify_mirror_content(spark, data_dir)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput.*content#", plan_of(verified_df, "formatted")
            )
        )
        == 1
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin.*_word.*LeftSemi",
        plan_of(verified_df),
    )


def test_preview_avoids_global_sort(spark, data_dir, plan_of):
    plan = plan_of(warehouse.preview(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_copy_log_filters_are_pushed_down(spark, data_dir, plan_of):
    assert "EqualTo(status,COPY_FAILED)" in plan_of(
        copy_log.rank_failure_causes(spark, data_dir)
    )


def test_skewed_source_path_triggers_skew_join(spark, plan_of, tiny_skew_limits):
    payload = '{"objects": [{"source_uri": "gs://b/%d", "target_uri": "s3://t/%d"}]}'
    rows = [
        (i, None, datetime(2024, 1, 1), payload % (i % 3 and i, i)) for i in range(9000)
    ]
    manifest_df = build_manifest(spark.createDataFrame(rows, REQUEST_SCHEMA))
    planned_df = plan_copies(
        manifest_df, spark.range(9000).selectExpr("'b/' || id AS path", "id AS size")
    )
    planned_df.collect()
    assert "skew=true" in plan_of(planned_df)


def test_joining_skewed_data_with_its_aggregate_triggers_skew_join(
    spark, plan_of, tiny_skew_limits
):
    skewed_df = spark.range(0, 30_000, 1, 6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = skewed_df.join(
        scaling.prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, plan_of, monkeypatch
):
    lookup_df = spark.range(100).withColumn("name", F.expr("repeat('n', 1000)"))
    assert "BroadcastHashJoin" in plan_of(
        spark.range(10**9).join(scaling.broadcast_if_small(lookup_df), "id")
    )
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 100_000)
    assert "SortMergeJoin" in plan_of(
        spark.range(10**9).join(scaling.broadcast_if_small(lookup_df), "id")
    )


def test_collect_metadata_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(scaling, "METADATA_ROWS", 5)
    with pytest.raises(ValueError, match="more than 5 partitions"):
        scaling.collect_metadata(spark.range(6), "partitions")
