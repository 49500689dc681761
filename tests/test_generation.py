from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from lakeferry.functions.providers import birth_date_range
from lakeferry.operators import generation
from lakeferry.operators.customers import MARITAL_STATUSES
from lakeferry.operators.generation import Field, generate_table
from lakeferry.operators.synthetic_customers import fit_distribution
from lakeferry.queries import customers
from lakeferry.sources.connectors import load_table
from tests.support.compare import (
    assert_counts_within_tolerance,
    assert_same_rows,
    read_table_rows,
)

OLDEST = date(1924, 1, 2)
YOUNGEST = date(2006, 1, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def compute_expected_counts(weights, rows):
    total_weight = sum(weights.values())
    return {
        value: len(rows) * weight / total_weight for value, weight in weights.items()
    }


def days(start_date, end_date):
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def assert_row_count_and_no_nulls(rows, expected_count):
    assert sorted(row.id for row in rows) == list(range(expected_count))
    assert not any(None in tuple(row) for row in rows)


def test_generated_customers_match_expected_distributions(spark, large_dir):
    rows = customers.generate_customers(spark, large_dir).collect()
    assert_row_count_and_no_nulls(
        rows, len(read_table_rows(large_dir, "mdm_customers"))
    )
    for kind in ("first_name", "last_name"):
        name_weights = {
            name["name_text"]: name["weight"]
            for name in read_table_rows(large_dir, "name_pool")
            if name["kind"] == kind
        }
        assert_counts_within_tolerance(
            Counter(row[kind] for row in rows),
            compute_expected_counts(name_weights, rows),
        )

    country_codes = [
        country["country_code"] for country in read_table_rows(large_dir, "countries")
    ]
    country_weights = Counter(
        dict.fromkeys(country_codes, 0.05 / len(country_codes))
    ) + Counter(USA=0.95)
    assert_counts_within_tolerance(
        Counter(row.citizenship for row in rows),
        compute_expected_counts(country_weights, rows),
    )

    cohort_weights = Counter(
        (day.year, status)
        for day in days(OLDEST, YOUNGEST)
        for status in MARITAL_STATUSES
    )
    assert_counts_within_tolerance(
        Counter((row.dob.year, row.marital_status) for row in rows),
        compute_expected_counts(cohort_weights, rows),
    )
    assert all(OLDEST <= row.dob <= YOUNGEST for row in rows)


def test_generated_accounts_match_field_specs(spark, large_dir):
    rows = customers.generate_table(spark, large_dir).collect()
    assert_row_count_and_no_nulls(
        rows, len(read_table_rows(large_dir, "mdm_customers"))
    )
    uniform_columns = {
        "country_code": [
            country["country_code"]
            for country in read_table_rows(large_dir, "countries")
        ],
        "opened": days(date(2023, 1, 1), date(2023, 12, 31)),
        "points": range(1000),
    }
    for column, values in uniform_columns.items():
        counts = Counter(row[column] for row in rows)
        assert set(counts) == set(values)
        assert_counts_within_tolerance(
            counts, compute_expected_counts(Counter(values), rows)
        )
    joint_weights = {
        (tier, active): 9 if active else 1
        for tier in ("basic", "plus", "gold")
        for active in (True, False)
    }
    assert_counts_within_tolerance(
        Counter((row.tier, row.active) for row in rows),
        compute_expected_counts(joint_weights, rows),
    )
    assert all(row.account_no == f"AC-{row.id}" for row in rows)


def test_synthetic_customers_match_master_data_distribution(spark, large_dir):
    training_rows = [
        row
        for row in read_table_rows(large_dir, "mdm_customers")
        if row["dob"]
        and OLDEST <= row["dob"] <= YOUNGEST
        and row["citizenship"] is not None
        if row["marital_status"] in MARITAL_STATUSES
    ]
    rows = customers.fit_customer_generator(spark, large_dir).collect()
    assert_row_count_and_no_nulls(rows, len(training_rows))
    for key_fn in (
        lambda row: row["citizenship"],
        lambda row: (row["dob"].year // 10, row["marital_status"]),
    ):
        assert_counts_within_tolerance(
            Counter(map(key_fn, rows)), Counter(map(key_fn, training_rows))
        )
    assert all(OLDEST <= row.dob <= YOUNGEST for row in rows)


def test_fitted_distribution_excludes_personal_identifiers(spark, data_dir):
    distribution_df = fit_distribution(
        load_table(spark, data_dir, "mdm_customers"), date(2024, 1, 1)
    )
    assert distribution_df.columns == [
        "citizenship",
        "birth_year",
        "marital_status",
        "weight",
    ]


def test_generated_values_depend_only_on_seed_and_field_spec(spark, monkeypatch):
    pool_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 10**12), ("c", 10**12), ("never", 0)],
        ["value", "weight"],
    )
    fields = [Field("id"), Field("letter", "letters"), Field("share", "uniform")]
    rows = generate_table(spark, fields, 500, 1, {"letters": pool_df}).collect()
    assert {row.letter for row in rows} == {"b", "c"}

    monkeypatch.setattr(generation, "ROWS_PER_FILE", 37)
    extended_fields = [Field("flag", "boolean"), *fields]
    assert_same_rows(
        generate_table(
            spark, extended_fields, 500, 1, {"letters": pool_df.repartition(3)}
        ).drop("flag"),
        rows,
    )
    assert set(
        generate_table(spark, fields, 500, 2, {"letters": pool_df}).collect()
    ).isdisjoint(rows)


@pytest.mark.parametrize(
    "fields",
    [
        [Field("a", "no_such_provider")],
        [Field("a"), Field("A")],
        [Field("a", "uniform", expression="1")],
        [Field("a", "choice", {"values": []})],
    ],
)
def test_rejects_invalid_field_specs_before_execution(spark, fields):
    with pytest.raises(ValueError):
        generate_table(spark, fields, 10, 1)


def test_empty_pool_raises_instead_of_dropping_rows(spark):
    pools = {"none": spark.createDataFrame([("a", 0)], ["value", "weight"])}
    assert generate_table(spark, [Field("a", "none")], 0, 1, pools).isEmpty()
    with pytest.raises(PySparkException, match="no value with a positive weight"):
        generate_table(spark, [Field("a", "none")], 1, 1, pools).collect()


def test_birth_date_range_handles_leap_day():
    assert birth_date_range(date(2024, 1, 1), 18, 99) == (OLDEST, YOUNGEST)
    assert birth_date_range(date(2024, 2, 29), 18, 18) == (
        date(2005, 3, 1),
        date(2006, 2, 28),
    )
