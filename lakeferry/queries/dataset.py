"""Dataset folder conventions and helpers that prepare its tables as job inputs."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.operators.copying import Copier
from lakeferry.operators.customers import CUSTOMER_COLUMNS, CUSTOMER_TABLE
from lakeferry.operators.manifest import deduplicate_requests
from lakeferry.operators.records import select_data_files
from lakeferry.plans.crawl import declare_table
from lakeferry.plans.listing import StoredListing
from lakeferry.session import scratch_folder
from lakeferry.sources.catalog import create_database
from lakeferry.sources.connectors import load_table
from lakeferry.sources.lake_tables import LakeTable
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.packed_objects import PackedObjects

# Root folder of the master data tables, and the position of the path segment containing the table name.
LAKE = LakeLayout("hub/data/synth/mdm", table_level=5)

CUSTOMER = LakeTable(
    CUSTOMER_TABLE, f"{LAKE.root}/{CUSTOMER_TABLE}", CUSTOMER_COLUMNS, ["load_date"]
)
ADDRESS = LakeTable(
    "address",
    f"{LAKE.root}/address",
    {
        "customer_id": "bigint",
        "street": "string",
        "town": "string",
        "postal_code": "string",
        "latitude": "double",
        "longitude": "double",
    },
    ["country"],
)

# Reference date for calculating customer ages, and the random seed.
AS_OF = date(2024, 1, 1)
SEED = 42

# Demo KMS key that the mirror should be encrypted with.
MIRROR_KEY = "arn:aws:kms:zz-test-1:000000000000:key/demo-00"

# The saved query that counts the customers.
CUSTOMER_COUNT_NAME = "customer-record-count"
CUSTOMER_COUNT_SQL = "SELECT COUNT(*) FROM customer;"


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_requests(load_table(spark, data_dir, "transfer_requests"))


def load_source_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "source_objects").drop("content")


def create_target_listing(spark: SparkSession, data_dir: str) -> StoredListing:
    """Create a stored listing initialized from ``target_objects``."""
    return StoredListing(
        spark,
        scratch_folder(spark, "listing"),
        load_table(spark, data_dir, "target_objects"),
    )


def create_scratch_copier(spark: SparkSession, data_dir: str) -> Copier:
    return Copier(
        PackedObjects(load_table(spark, data_dir, "source_objects")),
        ObjectStore.scratch(spark, "target"),
    )


def load_lake_data_files(
    spark: SparkSession, data_dir: str, folder: str = LAKE.root
) -> DataFrame:
    return select_data_files(_load_files_under(spark, data_dir, folder), LAKE)


def create_published_lake(
    spark: SparkSession, data_dir: str, folder: str = LAKE.root
) -> ObjectStore:
    """Create a scratch lake and publish a folder from ``lake_files`` to it."""
    lake = ObjectStore.scratch(spark, "lake")
    lake.put(_load_files_under(spark, data_dir, folder))
    return lake


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in the shared scratch folder and return its name."""
    database = f"lake_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, scratch_folder(spark, "database"))
    return database


def create_database_with_table(
    spark: SparkSession, data_dir: str, table: LakeTable
) -> str:
    """Publish a lake table, register it in a new catalog database and return the database name."""
    database = create_scratch_database(spark)
    declare_table(
        spark, create_published_lake(spark, data_dir, table.folder), table, database
    )
    return database


def _load_files_under(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return load_table(spark, data_dir, "lake_files").where(
        F.col("path").startswith(f"{folder}/")
    )
