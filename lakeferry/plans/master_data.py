"""Jobs that generate customer data, read it from the lake and merge it into the master table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.operators.customers import (
    merge_versions,
    parse_customer_records,
    get_latest_lake_records,
    get_invalid_records,
)
from lakeferry.operators.merging import with_merge_action
from lakeferry.operators.records import select_data_files
from lakeferry.operators.synthetic_customers import (
    generate_from_distribution,
    fit_distribution,
    generate_synthetic_customers,
)
from lakeferry.plans.extract import LandedTable, land
from lakeferry.scaling import materialize
from lakeferry.sources.lake_texts import read_texts
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.versioned_table import VersionedTable


def generate_customers(
    names: DataFrame,
    countries: DataFrame,
    row_count: int,
    seed: int,
    as_of: date,
    output_folder: str,
) -> LandedTable:
    """Write a synthetic customer table as CSV. The rows are deterministic for the given arguments."""
    return land(
        generate_synthetic_customers(names, countries, row_count, seed, as_of),
        output_folder,
    )


def synthesize_from_master(
    master: DataFrame,
    names: DataFrame,
    seed: int,
    as_of: date,
    distribution_folder: str,
    output_folder: str,
) -> LandedTable:
    """Save the output of `fit_distribution` and write as many synthetic customers as it was fitted on."""
    fitted_distribution = fit_distribution(master, as_of)
    fitted_distribution.write.parquet(distribution_folder)
    distribution = master.sparkSession.read.schema(fitted_distribution.schema).parquet(
        distribution_folder
    )
    (row_count,) = (
        distribution.where("citizenship IS NOT NULL").agg(F.sum("weight")).first()
    )
    return land(
        generate_from_distribution(distribution, names, row_count or 0, seed, as_of),
        output_folder,
    )


def read_customer_folder(
    spark: SparkSession, lake: ObjectStore, folder: str, quarantine_folder: str
) -> DataFrame:
    """Read a folder as the typed customer table and append invalid records to the quarantine folder."""
    files = select_data_files(lake.listing(spark, folder), LakeLayout.of_table(folder))
    return _quarantine_invalid_records(read_texts(lake, files), quarantine_folder)


def merge_into_master(
    files: DataFrame, master: DataFrame, table_folder: str, quarantine_folder: str
) -> DataFrame:
    """Merge the latest valid record per id into the table in ``table_folder``, initialized from ``master``.

    Returns the merged table with each row's ``action``.
    """
    table = VersionedTable(master.sparkSession, table_folder)
    previous_master = table.read_or(master)
    table.overwrite(
        merge_versions(
            previous_master,
            get_latest_lake_records(
                _quarantine_invalid_records(files, quarantine_folder)
            ),
        )
    )
    return with_merge_action(previous_master, table.read(), "id", "updated_at")


def _quarantine_invalid_records(files: DataFrame, quarantine_folder: str) -> DataFrame:
    records, _ = materialize(parse_customer_records(files))
    get_invalid_records(records).write.mode("append").parquet(quarantine_folder)
    return records
