"""Synthetic customer tables, generated from fixed rules or modeled on master data that can't be shared."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.providers import birth_date_range
from lakeferry.operators.customers import MARITAL_STATUSES, MAXIMUM_AGE, MINIMUM_AGE
from lakeferry.operators.generation import Field, generate_table

# Default citizenship and its probability; the remaining customers get a random country.
HOME_COUNTRY = "USA"
HOME_SHARE = 0.95

_IDENTITY_FIELDS = (
    Field("id"),
    Field("first_name", "first_name"),
    Field("last_name", "last_name"),
)


def country_pool(countries: DataFrame) -> DataFrame:
    return countries.selectExpr("country_code AS value", "1 AS weight")


def generate_synthetic_customers(
    names: DataFrame, countries: DataFrame, num_rows: int, seed: int, as_of: date
) -> DataFrame:
    """Generate adult customers with names sampled by weight from ``names`` (``name_text``, ``kind``, ``weight``)."""
    fields = [
        *_IDENTITY_FIELDS,
        Field(
            "dob",
            "birth_date",
            {"as_of": as_of, "minimum_age": MINIMUM_AGE, "maximum_age": MAXIMUM_AGE},
        ),
        Field("_at_home", "boolean", {"probability": HOME_SHARE}),
        Field("_country", "country"),
        Field("citizenship", expression=f"if(_at_home, '{HOME_COUNTRY}', _country)"),
        Field("marital_status", "choice", {"values": MARITAL_STATUSES}),
    ]
    pools = {**_name_pools(names), "country": country_pool(countries)}
    return generate_table(names.sparkSession, fields, num_rows, seed, pools)


def fit_distribution(customer_master: DataFrame, as_of: date) -> DataFrame:
    """Count valid customers by citizenship, and by birth year and marital status.

    The groupings are counted separately and birth dates are truncated to years to avoid identifying individuals.
    """
    valid_customers = customer_master.where(
        F.col("dob").between(*birth_date_range(as_of, MINIMUM_AGE, MAXIMUM_AGE))
        & F.col("citizenship").isNotNull()
        & F.col("marital_status").isin(*MARITAL_STATUSES)
    )
    cohort_columns = ["birth_year", "marital_status"]
    return (
        valid_customers.withColumn("birth_year", F.year("dob"))
        .groupingSets([["citizenship"], cohort_columns], "citizenship", *cohort_columns)
        .agg(F.count("*").alias("weight"))
    )


def generate_from_distribution(
    distribution: DataFrame, names: DataFrame, num_rows: int, seed: int, as_of: date
) -> DataFrame:
    """Generate customers from a fitted distribution, with names sampled independently of the master data."""
    min_dob, max_dob = birth_date_range(as_of, MINIMUM_AGE, MAXIMUM_AGE)
    fields = [
        *_IDENTITY_FIELDS,
        Field("_cohort", "cohort"),
        Field(
            "_first_day",
            expression=f"greatest(make_date(_cohort.birth_year, 1, 1), date '{min_dob}')",
        ),
        Field(
            "_last_day",
            expression=f"least(make_date(_cohort.birth_year, 12, 31), date '{max_dob}')",
        ),
        Field("_into_year", "uniform"),
        Field(
            "dob",
            expression="date_add(_first_day, int(_into_year * (datediff(_last_day, _first_day) + 1)))",
        ),
        Field("citizenship", "citizenship"),
        Field("marital_status", expression="_cohort.marital_status"),
    ]
    is_citizenship_group = F.col("citizenship").isNotNull()
    pools = {
        **_name_pools(names),
        "cohort": distribution.where(~is_citizenship_group).selectExpr(
            "struct(birth_year, marital_status) AS value", "weight"
        ),
        "citizenship": distribution.where(is_citizenship_group).selectExpr(
            "citizenship AS value", "weight"
        ),
    }
    return generate_table(names.sparkSession, fields, num_rows, seed, pools)


def _name_pools(names: DataFrame) -> dict[str, DataFrame]:
    return {
        kind: names.where(F.col("kind") == kind).selectExpr(
            "name_text AS value", "weight"
        )
        for kind in ("first_name", "last_name")
    }
