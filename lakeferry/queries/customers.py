"""Customer master data queries over ``mdm_customers``, customer files in the lake and synthetic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.operators import customers, duplicates, generation
from lakeferry.operators.generation import Field
from lakeferry.operators.sql import describe_tables
from lakeferry.operators.synthetic_customers import country_pool
from lakeferry.plans import master_data
from lakeferry.plans.crawl import crawl_files
from lakeferry.plans.extract import LandedTable, land
from lakeferry.plans.listing import StoredListing
from lakeferry.plans.publish import publish_folder
from lakeferry.plans.saved_queries import SavedQuery, run_named_query
from lakeferry.queries import dataset
from lakeferry.queries.dataset import AS_OF, CUSTOMER, SEED
from lakeferry.session import scratch_folder
from lakeferry.sources.connectors import load_table
from lakeferry.sources.object_store import ObjectStore

_ACCOUNT_FIELDS = (
    Field("id"),
    Field("country_code", "country"),
    Field("tier", "choice", {"values": ["basic", "plus", "gold"]}),
    Field("opened", "date_between", {"first": "2023-01-01", "last": "2023-12-31"}),
    Field("points", "integer", {"low": 0, "high": 999}),
    Field("active", "boolean", {"probability": 0.9}),
    Field("account_no", expression="concat('AC-', id)"),
)


def generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic account per master record from field specs and write them as CSV."""
    pools = {"country": country_pool(load_table(spark, data_dir, "countries"))}
    accounts = generation.generate_table(
        spark,
        _ACCOUNT_FIELDS,
        _load_master(spark, data_dir).count(),
        seed=7,
        pools=pools,
    )
    return land(accounts, scratch_folder(spark, "generated")).read()


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic customer table with the master table's row count and write it as CSV."""
    return _generated_customers(spark, data_dir).read()


def generate_publish_crawl_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate customers, publish and crawl them twice, and describe the catalog table with its saved-query count."""
    generated = _generated_customers(spark, data_dir)
    lake = ObjectStore.scratch(spark, "lake")
    layout = LakeLayout("data/synth/mdm", table_level=4)
    listing = StoredListing(spark, scratch_folder(spark, "listing"))
    database = dataset.create_scratch_database(spark)

    def publish_and_crawl() -> int:
        published_count = publish_folder(
            generated.folder, lake, f"{layout.root}/{CUSTOMER.name}", listing
        )
        crawl_files(spark, lake, layout, database)
        return published_count

    publish_and_crawl()
    republished_count = publish_and_crawl()
    query = SavedQuery(
        dataset.CUSTOMER_COUNT_NAME, database, dataset.CUSTOMER_COUNT_SQL
    )
    count_result = run_named_query(
        spark, query, scratch_folder(spark, "results")
    ).read()
    return describe_tables(spark, database, [CUSTOMER.name]).select(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        count_result.scalar().alias("record_count"),
        "null_count",
        F.lit(republished_count).cast("bigint").alias("republished_files"),
    )


def fit_customer_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate shareable synthetic data with the master table's age, marital status and citizenship distribution."""
    names = load_table(spark, data_dir, "name_pool")
    folder = scratch_folder(spark, "generated")
    return master_data.synthesize_from_master(
        _load_master(spark, data_dir),
        names,
        SEED,
        AS_OF,
        f"{folder}/distribution",
        f"{folder}/customers",
    ).read()


def read_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published customer folder with its declared schema, flagging and quarantining invalid records."""
    lake = dataset.create_published_lake(spark, data_dir, CUSTOMER.folder)
    records = master_data.read_customer_folder(
        spark, lake, CUSTOMER.folder, scratch_folder(spark, "quarantine")
    )
    return records.select("path", "record_no", *CUSTOMER.columns, "problem")


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the master table that violates a data quality rule."""
    return customers.find_rule_violations(
        _load_master(spark, data_dir), load_table(spark, data_dir, "countries"), AS_OF
    )


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's latest lake record with the master table."""
    latest_records = customers.get_latest_lake_records(
        customers.parse_customer_records(_load_customer_files(spark, data_dir))
    )
    return customers.reconcile_with_master(
        latest_records, _load_master(spark, data_dir)
    )


def merge_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest lake record into a copy of the master table."""
    folder = scratch_folder(spark, "master")
    return master_data.merge_into_master(
        _load_customer_files(spark, data_dir),
        _load_master(spark, data_dir),
        f"{folder}/customers",
        f"{folder}/quarantine",
    )


def build_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table containing every customer version and its validity period."""
    history = customers.build_version_history(
        customers.parse_customer_records(_load_customer_files(spark, data_dir))
    )
    folder = scratch_folder(spark, "history")
    history.write.parquet(folder)
    return spark.read.schema(history.schema).parquet(folder)


def find_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each lake table whose customer ID is missing, malformed or not in the master table."""
    return customers.count_orphan_records(
        dataset.load_lake_data_files(spark, data_dir), _load_master(spark, data_dir)
    )


def cluster_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer IDs in the master table that refer to the same person."""
    return duplicates.cluster_customers(_load_master(spark, data_dir))


def _load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "mdm_customers")


def _load_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.load_lake_data_files(spark, data_dir, CUSTOMER.folder)


def _generated_customers(spark: SparkSession, data_dir: str) -> LandedTable:
    names = load_table(spark, data_dir, "name_pool")
    countries = load_table(spark, data_dir, "countries")
    row_count = _load_master(spark, data_dir).count()
    return master_data.generate_customers(
        names, countries, row_count, SEED, AS_OF, scratch_folder(spark, "generated")
    )
