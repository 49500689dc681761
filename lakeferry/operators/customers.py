"""Customer master data: validation rules, and reconciliation of lake files with the relational master table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import sum_or_zero
from lakeferry.functions.providers import birth_date_range
from lakeferry.functions.value_types import typed
from lakeferry.operators.ordering import keep_last, with_window_columns
from lakeferry.operators.records import read_records
from lakeferry.scaling import evaluate_once

# Customer table schema, valid marital statuses and valid age range.
CUSTOMER_COLUMNS = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "dob": "date",
    "citizenship": "string",
    "marital_status": "string",
}
MARITAL_STATUSES = ("single", "married", "divorced", "widowed")
MINIMUM_AGE = 18
MAXIMUM_AGE = 99

CUSTOMER_TABLE = "customer"
ATTRIBUTES = tuple(name for name in CUSTOMER_COLUMNS if name != "id")
# Sort key for the records of one id; the last record is the current one.
RECORD_ORDER = ("modified_at", "path", "record_no")


def parse_customer_records(files: DataFrame) -> DataFrame:
    """Parse customer files into typed records. Invalid records have ``problem`` and ``raw`` values instead."""
    records = read_records(files, list(CUSTOMER_COLUMNS))
    typed_cols = {
        name: F.expr(typed(f"text.{name}", data_type))
        for name, data_type in CUSTOMER_COLUMNS.items()
    }
    error_code = (
        F.when(F.size("fields") != F.size("header"), "FIELD_COUNT")
        .when(F.isnull("id"), "BAD_ID")
        .when(F.isnull("dob") & F.col("text.dob").isNotNull(), "BAD_DOB")
    )
    validated_df = evaluate_once(records, **typed_cols).withColumn(
        "problem", error_code
    )
    is_valid = F.isnull("problem")
    return validated_df.select(
        *RECORD_ORDER,
        *[F.when(is_valid, F.col(name)).alias(name) for name in CUSTOMER_COLUMNS],
        "problem",
        F.when(~is_valid, F.struct("header", "fields", "line")).alias("raw"),
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    return records.where("problem IS NULL").select(*CUSTOMER_COLUMNS, *RECORD_ORDER)


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return invalid records with their source location and raw values."""
    return records.where("problem IS NOT NULL").select(
        "path", "record_no", "problem", "raw.*"
    )


def get_latest_lake_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each id, with its valid record count in ``lake_records``."""
    return keep_last(
        get_valid_records(records), ["id"], RECORD_ORDER, lake_records=F.count("*")
    )


def find_rule_violations(
    master: DataFrame, countries: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per value that is missing or violates a master data rule."""
    country_codes = countries.selectExpr(
        "country_code AS citizenship", "true AS is_country"
    )
    rules = {
        "dob": F.col("dob").between(*birth_date_range(as_of, MINIMUM_AGE, MAXIMUM_AGE)),
        "citizenship": F.col("is_country").isNotNull(),
        "marital_status": F.col("marital_status").isin(*MARITAL_STATUSES),
    }
    checks = []
    for name in ATTRIBUTES:
        value = F.col(name).cast("string")
        error_code = F.when(value.isNull() | (F.trim(value) == ""), "MISSING")
        if name in rules:
            error_code = error_code.when(~rules[name], "INVALID")
        checks.append(
            F.struct(
                F.lit(name).alias("column_name"),
                error_code.alias("problem"),
                value.alias("bad_value"),
            )
        )
    check_results = master.join(country_codes, "citizenship", "left").select(
        "id", F.inline(F.array(*checks))
    )
    return check_results.where("problem IS NOT NULL")


def reconcile_with_master(versions: DataFrame, master: DataFrame) -> DataFrame:
    """Compare each id's lake version with the master, column by column, treating empty strings as null."""

    def get_name_if_different(name: str) -> Column:
        return F.expr(
            f"if(coalesce(string(lake.{name}), '') <> coalesce(string(master.{name}), ''), '{name}', NULL)"
        )

    differing_cols = F.concat_ws(",", *map(get_name_if_different, ATTRIBUTES))
    state = (
        F.when(F.isnull("master"), "ONLY_LAKE")
        .when(F.isnull("lake"), "ONLY_MASTER")
        .when(differing_cols == "", "SAME")
        .otherwise("DIFFERENT")
    )
    return _join_lake_and_master(
        versions.select(*CUSTOMER_COLUMNS, "lake_records"),
        master.select(*CUSTOMER_COLUMNS),
    ).select(
        "id",
        state.alias("state"),
        F.when(state == "DIFFERENT", differing_cols).alias("differing"),
        F.zeroifnull("lake.lake_records").alias("lake_records"),
    )


def merge_versions(master: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert lake versions into the master. Only non-null values of a newer version overwrite existing ones."""
    is_newer = F.isnull("master.updated_at") | (
        F.col("master.updated_at") < F.col("lake.updated_at")
    )
    updates = versions.select(
        *CUSTOMER_COLUMNS, F.col("modified_at").alias("updated_at")
    )
    merged_cols = [
        F.coalesce(
            F.when(is_newer, F.col(f"lake.{name}")), F.col(f"master.{name}")
        ).alias(name)
        for name in (*ATTRIBUTES, "updated_at")
    ]
    return _join_lake_and_master(updates, master).select("id", *merged_cols)


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per period in which a customer's attributes were unchanged."""
    deduplicated_df = keep_last(
        get_valid_records(records), ["id", "modified_at"], ["path", "record_no"]
    )
    states = deduplicated_df.select(
        "id",
        F.col("modified_at").alias("valid_from"),
        F.struct(*ATTRIBUTES).alias("state"),
    )
    lagged_df = with_window_columns(
        states, ["id"], ["valid_from"], previous={"state_before": F.col("state")}
    )
    changes = lagged_df.where("NOT state <=> state_before").drop("state_before")
    versions = with_window_columns(
        changes,
        ["id"],
        ["valid_from"],
        totals={"version_no": F.lit(1)},
        following={"valid_to": F.col("valid_from")},
    )
    return versions.select("id", "version_no", "state.*", "valid_from", "valid_to")


def count_orphan_records(
    files: DataFrame, master: DataFrame, foreign_key: str = "customer_id"
) -> DataFrame:
    """Count matched, orphaned, null and malformed customer references in each table with the foreign key.

    Records are pre-aggregated by id before the join with the master, so a skewed id joins once per table.
    """
    records = read_records(files, [foreign_key], keep_empty_files=True).withColumn(
        "key", F.col("text")[foreign_key]
    )
    counts_by_id = records.groupBy(
        "table_name", F.expr(typed("key", "bigint")).alias("id")
    ).agg(
        F.count("record_no").alias("records"),
        F.count("key").alias("filled"),
        F.bool_or(F.array_contains("header", foreign_key)).alias("has_key"),
    )
    is_orphan = F.col("id").isNotNull() & F.isnull("known")
    counts_by_table = (
        counts_by_id.join(master.selectExpr("id", "true AS known"), "id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(F.col("records") - F.col("filled")).alias("null_count"),
            sum_or_zero(F.when(F.isnull("id"), F.col("filled"))).alias(
                "malformed_count"
            ),
            sum_or_zero(F.when(F.col("known"), F.col("records"))).alias(
                "matched_count"
            ),
            sum_or_zero(F.when(is_orphan, F.col("records"))).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_ids"),
            F.bool_or("has_key").alias("has_key"),
        )
    )
    return counts_by_table.where("has_key").drop("has_key")


def _join_lake_and_master(lake: DataFrame, master: DataFrame) -> DataFrame:
    """Full outer join on id into ``lake`` and ``master`` structs; a struct is null if its side has no match."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(*df.drop("id").columns).alias(name))

    return pack_as_struct(lake, "lake").join(
        pack_as_struct(master, "master"), "id", "full"
    )
