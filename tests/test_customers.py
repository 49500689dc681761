import random
from datetime import date

import pytest

from lakeferry.operators import duplicates
from lakeferry.plans.master_data import merge_into_master, read_customer_folder
from lakeferry.queries import dataset
from lakeferry.sources.connectors import load_table
from lakeferry.sources.object_store import ObjectStore
from tests.support import models
from tests.support.compare import assert_same_rows


def test_invalid_records_are_quarantined_with_source_and_raw_values(spark, tmp_path):
    (tmp_path / "lake/customer").mkdir(parents=True)
    (tmp_path / "lake/customer/a.csv").write_text(
        'DOB,id\n1987-02-28,1\n1987-02-30,2\n,"12.0"\n,4,surplus\n'
    )
    records_df = read_customer_folder(
        spark,
        ObjectStore(str(tmp_path / "lake")),
        "customer",
        str(tmp_path / "quarantine"),
    )
    assert_same_rows(
        records_df.select("record_no", "id"), [(1, 1), (2, None), (3, None), (4, None)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [
            (
                "customer/a.csv",
                2,
                "BAD_DOB",
                ["dob", "id"],
                ["1987-02-30", "2"],
                "1987-02-30,2",
            ),
            ("customer/a.csv", 3, "BAD_ID", ["dob", "id"], ["", "12.0"], ',"12.0"'),
            (
                "customer/a.csv",
                4,
                "FIELD_COUNT",
                ["dob", "id"],
                ["", "4", "surplus"],
                ",4,surplus",
            ),
        ],
    )


def test_merge_into_master_is_idempotent(spark, data_dir, tmp_path):
    files_df = dataset.load_lake_data_files(spark, data_dir, dataset.CUSTOMER.folder)
    merge_args = (
        files_df,
        load_table(spark, data_dir, "mdm_customers"),
        str(tmp_path / "master"),
        str(tmp_path / "quarantine"),
    )
    first_run_df = merge_into_master(*merge_args)
    second_run_df = merge_into_master(*merge_args)
    assert {row.action for row in first_run_df.collect()} == {
        "INSERTED",
        "UPDATED",
        "KEPT",
    }
    assert_same_rows(
        second_run_df, [(*row, "KEPT") for row in first_run_df.drop("action").collect()]
    )


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_clusters_are_independent_of_name_segment_length(spark, monkeypatch, letters):
    def generate_single_edits(name):
        splits = [
            (name[:start], name[end:])
            for start in range(len(name) + 1)
            for end in (start, start + 1)
        ]
        return {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ("", *"abé")
        }

    rng = random.Random(letters)
    names = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(250)]
    edges = [
        (i, j)
        for i, edits in enumerate(map(generate_single_edits, names))
        for j in range(250)
        if names[j] in edits
    ]
    rows = [
        (customer_id, "Same", name, date(1970, 1, 1))
        for customer_id, name in enumerate(names)
    ]

    monkeypatch.setattr(duplicates, "STRETCH_LETTERS", letters)
    clusters_df = duplicates.cluster_customers(
        spark.createDataFrame(rows, ["id", "first_name", "last_name", "dob"])
    )
    assert_same_rows(
        clusters_df.select("id", "master_id"),
        models.find_connected_components(edges).items(),
    )


def test_long_names_are_compared_without_truncation(spark):
    name = "ab" * 20_000
    names = [
        name,
        name[:-1] + "x",
        name[:30_000] + name[30_001:],
        "x" + name[1:-1] + "y",
    ]
    rows = [
        (customer_id, first_name, "Same", date(1970, 1, 1))
        for customer_id, first_name in enumerate(names)
    ]
    master_df = spark.createDataFrame(rows, ["id", "first_name", "last_name", "dob"])
    assert_same_rows(
        duplicates.cluster_customers(master_df),
        [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1)],
    )
