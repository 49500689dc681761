"""Extracts and SQL queries over the warehouse table ``outbreak_daily``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.operators import profiling, reports, sampling, sql
from lakeferry.plans import extract, saved_queries
from lakeferry.plans.crawl import crawl_files
from lakeferry.queries import dataset
from lakeferry.scaling import repartition_if_needed
from lakeferry.session import scratch_folder
from lakeferry.sources import connectors
from lakeferry.sources.catalog import create_database, register_source
from lakeferry.sources.connectors import dataset_source, load_table
from lakeferry.sources.object_store import ObjectStore

REPORTS = "outbreak_daily"

# Databases available to saved queries, each mapping its table names to the underlying dataset tables.
DATABASES = {
    "warehouse": {"outbreak_daily": REPORTS, "countries": "countries"},
    "master": {"customer": "mdm_customers"},
}

_FIRST_ROWS = "select * from myDataSource limit 10"

_REGION_TOTALS = """
    SELECT countries.world_region, date_format(reports.report_date, 'yyyy-MM') AS report_month,
           count(*) AS row_count, count(DISTINCT reports.location_key) AS location_count,
           sum(reports.new_confirmed) AS confirmed, sum(reports.new_deceased) AS deceased
    FROM reports LEFT JOIN countries ON reports.country_code = countries.country_code
    GROUP BY ALL"""

# The casts are only needed for columns with no values, which the crawler infers as strings.
_COUNTRY_TOTALS = """
    SELECT CAST(country_code AS string) AS country_code, count(*) AS row_count,
           sum(CAST(new_confirmed AS bigint)) AS confirmed,
           min(CAST(report_date AS date)) AS first_date, max(CAST(report_date AS date)) AS last_date
    FROM outbreak_daily GROUP BY 1"""

_COUNTRY_OVERVIEW = """
    SELECT country_code, country_name,
           coalesce(customer_count, 0) AS customer_count, coalesce(address_count, 0) AS address_count,
           coalesce(report_count, 0) AS report_count, last_report_date
    FROM {database}.countries
    LEFT JOIN (SELECT citizenship AS country_code, count(*) AS customer_count
               FROM {database}.mdm_customers GROUP BY 1) USING (country_code)
    LEFT JOIN (SELECT country AS country_code, count(*) AS address_count
               FROM {database}.address GROUP BY 1) USING (country_code)
    LEFT JOIN (SELECT country_code, count(*) AS report_count, max(report_date) AS last_report_date
               FROM {database}.outbreak_daily GROUP BY 1) USING (country_code)"""


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse table through its connector, serializing the ``feeds`` array as JSON."""
    return connectors.read_source(spark, dataset_source(data_dir, REPORTS)).withColumn(
        "feeds", F.to_json("feeds")
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer master as CSV partitioned by marital status, and read it back."""
    customers_df = load_table(spark, data_dir, "mdm_customers")
    return extract.land(
        customers_df, scratch_folder(spark, "extract"), ["marital_status"]
    ).read()


def extract_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trial extract, which writes ten warehouse rows as CSV, and read them back."""
    source = dataset_source(data_dir, REPORTS)
    return extract.extract_to_lake(
        spark, "trial-extract", source, _FIRST_ROWS, scratch_folder(spark, "extract")
    ).read()


def extract_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full warehouse table to CSV and read it back losslessly."""
    return extract.extract_full_table(
        spark, dataset_source(data_dir, REPORTS), scratch_folder(spark, "extract")
    ).read()


def extract_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main columns of the warehouse table, partitioned by country, and read them back."""
    columns = "country_code, location_key, report_date, place_name, new_confirmed, new_deceased, note"
    return extract.extract_to_lake(
        spark,
        "reports-by-country",
        dataset_source(data_dir, REPORTS),
        f"select {columns} from {extract.SOURCE_ALIAS}",
        scratch_folder(spark, "extract"),
        partition_keys=["country_code"],
    ).read()


def extract_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest case count per location and day, with its seven-day rolling average and running total."""
    rolling_df = reports.compute_rolling_confirmed(load_table(spark, data_dir, REPORTS))
    return extract.land(rolling_df, scratch_folder(spark, "extract")).read()


def sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an exact, deterministic 1% sample of the reports, stratified by country."""
    columns = [
        "country_code",
        "location_key",
        "report_date",
        "new_confirmed",
        "loaded_at",
    ]
    reports_df = load_table(spark, data_dir, REPORTS).select(*columns)
    sample_df = sampling.stratified_sample(
        reports_df, "country_code", one_in=100, seed=dataset.SEED
    )
    return extract.land(sample_df, scratch_folder(spark, "extract")).read()


def extract_crawl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the warehouse table to the lake, crawl it and compare a saved query's totals with source row counts."""
    columns = [
        "location_key",
        "report_date",
        "country_code",
        "place_name",
        "new_confirmed",
    ]
    source_df = load_table(spark, data_dir, REPORTS).select(*columns)
    lake = ObjectStore(scratch_folder(spark, "lake"))
    database = dataset.create_scratch_database(spark)
    extract.land(repartition_if_needed(source_df), lake.folder_uri(REPORTS))
    crawl_files(spark, lake, LakeLayout(), database)

    query = saved_queries.SavedQuery("country-totals", database, _COUNTRY_TOTALS)
    totals_df = saved_queries.run_named_query(
        spark, query, scratch_folder(spark, "results")
    ).read()
    join_key = F.coalesce("country_code", F.lit("")).alias("code")
    source_counts_df = source_df.groupBy(join_key).agg(
        F.count("*").alias("source_row_count")
    )
    comparison_df = totals_df.select("*", join_key).join(
        source_counts_df, "code", "full"
    )
    return comparison_df.withColumn("country_code", F.nullif("code", F.lit(""))).drop(
        "code"
    )


def sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals by world region with a single SQL query over two aliased tables."""
    tables = {
        "reports": load_table(spark, data_dir, REPORTS),
        "countries": load_table(spark, data_dir, "countries"),
    }
    return sql.sql_transform(spark, _REGION_TOTALS, tables)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reports by confirmed cases, breaking ties deterministically."""
    reports_df = load_table(spark, data_dir, REPORTS).select(
        "location_key", "report_date", "new_confirmed", "loaded_at"
    )
    tie_breakers = map(F.asc_nulls_last, ("location_key", "report_date", "loaded_at"))
    return sql.preview(
        reports_df, 10, [F.desc_nulls_last("new_confirmed"), *tie_breakers]
    )


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse table in the catalog and count the registered table's rows."""
    database = dataset.create_scratch_database(spark)
    register_source(spark, database, REPORTS, dataset_source(data_dir, REPORTS))
    return sql.record_count(spark, f"{database}.{REPORTS}")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each non-nested warehouse column to help choose partition keys."""
    return profiling.estimate_column_cardinality(
        load_table(spark, data_dir, REPORTS).drop("feeds")
    )


def run_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved query in its default database, and return all stored results and failures."""
    for database, tables in DATABASES.items():
        create_database(spark, database, scratch_folder(spark, "database"))
        for table_name, dataset_table in tables.items():
            register_source(
                spark, database, table_name, dataset_source(data_dir, dataset_table)
            )
    queries_df = load_table(spark, data_dir, "saved_queries")
    outcomes = saved_queries.run_saved_queries(
        queries_df, scratch_folder(spark, "results")
    )
    return saved_queries.results_as_text(spark, outcomes)


def query_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, addresses and reports per country in one query across master data, lake and warehouse."""
    database = dataset.create_database_with_table(spark, data_dir, dataset.ADDRESS)
    for table in ("countries", "mdm_customers", REPORTS):
        register_source(spark, database, table, dataset_source(data_dir, table))
    return spark.sql(_COUNTRY_OVERVIEW.format(database=database))
