"""Publishing, crawling and querying the CSV directory tree in ``lake_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators import layouts, profiling, records, schemas
from lakeferry.operators.copying import Copier
from lakeferry.plans import crawl, saved_queries
from lakeferry.plans.compaction import compact_table
from lakeferry.plans.publish import publish_files
from lakeferry.plans.transfer import require_complete, transfer_folder
from lakeferry.queries import dataset
from lakeferry.queries.dataset import ADDRESS, CUSTOMER, LAKE
from lakeferry.session import scratch_folder
from lakeferry.sources.connectors import load_table
from lakeferry.sources.object_store import ObjectStore

_ACCOUNT_COLUMNS = {
    "account_no": "bigint",
    "customer_id": "bigint",
    "balance": "double",
    "opened": "timestamp",
    "tier": "string",
    "active": "boolean",
}

_STATUS_BY_LOAD_DATE = """
    SELECT load_date, marital_status, count(*) AS record_count, count_if(citizenship <> 'USA') AS abroad_count
    FROM {database}.customer
    WHERE load_date BETWEEN '2024-02-01' AND '2024-02-29'
    GROUP BY ALL"""


def sync_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new or changed files, detected by content hash, and report the action taken for each file."""
    files = load_table(spark, data_dir, "lake_files")
    return publish_files(
        files,
        ObjectStore.scratch(spark, "lake"),
        dataset.create_target_listing(spark, data_dir),
    )


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published lake and group its files into tables, without parsing them."""
    listing = dataset.create_published_lake(spark, data_dir).listing(spark, LAKE.root)
    # The store's modified_at is the publish time, so take the original modification time from lake_files.
    files = listing.drop("modified_at").join(
        load_table(spark, data_dir, "lake_files").drop("content"), "path"
    )
    return schemas.discover_tables(records.select_data_files(files, LAKE), LAKE)


def infer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types per table and file layout."""
    return schemas.infer_schemas(
        schemas.profile_files(dataset.load_lake_data_files(spark, data_dir))
    )


def combine_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge file schemas into one schema per table, reporting missing columns and type drift."""
    return schemas.combine_schemas(
        schemas.profile_files(dataset.load_lake_data_files(spark, data_dir))
    )


def crawl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the published lake into a catalog database, and describe the registered tables."""
    crawl_result = crawl.crawl_files(
        spark,
        dataset.create_published_lake(spark, data_dir),
        LAKE,
        dataset.create_scratch_database(spark),
    )
    return schemas.catalog_columns(crawl_result.findings)


def transfer_and_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the files to a second lake, crawl it and count each table's records through the catalog."""
    copier = Copier(
        dataset.create_published_lake(spark, data_dir),
        ObjectStore.scratch(spark, "lake"),
    )
    require_complete(
        transfer_folder(spark, LAKE.root, copier, scratch_folder(spark, "report"))
    )
    crawl_result = crawl.crawl_files(
        spark, copier.target, LAKE, dataset.create_scratch_database(spark)
    )
    copy_stats = (
        crawl_result.listing.where(LAKE.in_table())
        .groupBy(LAKE.table_name().alias("table_name"))
        .agg(
            F.count("*").alias("copied_files"),
            F.sum("size").alias("copied_bytes"),
            F.count_if(LAKE.holds_data()).alias("data_files"),
        )
    )
    table_stats = copy_stats.join(
        schemas.count_columns(crawl_result.findings), "table_name"
    )
    return table_stats.join(crawl_result.record_counts(), "table_name", "left").fillna(
        {"record_count": 0}
    )


def run_named_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved count query against the customer catalog table and return its stored result."""
    database = dataset.create_database_with_table(spark, data_dir, CUSTOMER)
    query = saved_queries.SavedQuery(
        dataset.CUSTOMER_COUNT_NAME, database, dataset.CUSTOMER_COUNT_SQL
    )
    count_result = saved_queries.run_named_query(
        spark, query, scratch_folder(spark, "results")
    ).read()
    return count_result.toDF("record_count").select(
        F.lit(query.name).alias("query_name"), "record_count"
    )


def query_partition_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer records by load date and marital status, scanning only the February 2024 partitions."""
    return spark.sql(
        _STATUS_BY_LOAD_DATE.format(
            database=dataset.create_database_with_table(spark, data_dir, CUSTOMER)
        )
    )


def read_drifted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account files as one table, handling schema drift in columns, column order and types."""
    files = dataset.load_lake_data_files(spark, data_dir, f"{LAKE.root}/account")
    return records.read_typed(
        files, _ACCOUNT_COLUMNS, {"partition_year": "year", "partition_month": "month"}
    )


def compact_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the address files into Parquet partitioned by country and return the table after the cutover."""
    database = dataset.create_database_with_table(spark, data_dir, ADDRESS)
    blocks = records.split_line_blocks(
        dataset.load_lake_data_files(spark, data_dir, ADDRESS.folder)
    )
    blocks_with_counts = blocks.withColumn("record_count", F.size("lines"))
    folder = scratch_folder(spark, "compacted")
    compact_table(
        spark,
        database,
        ADDRESS.name,
        ADDRESS.partition_keys,
        folder,
        findings=blocks_with_counts,
    )
    return spark.table(f"{database}.{ADDRESS.name}").select(
        *ADDRESS.partition_keys, *ADDRESS.columns
    )


def profile_lake_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and distinct counts, min/max values and maximum length for every column of every table."""
    return profiling.profile_columns(dataset.load_lake_data_files(spark, data_dir))


def group_compatible_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group file layouts across the lake, linking those whose column sets have at least 70% Jaccard similarity."""
    return layouts.group_layouts(dataset.load_lake_data_files(spark, data_dir))
