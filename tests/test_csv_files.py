import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from lakeferry.sources.csv_files import read_csv, write_csv
from tests.support.awkward_dataset import BOM
from tests.support.compare import assert_same_rows

TEXT_FRAGMENTS = [
    "a",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\0",
    "#",
    "\t",
    BOM,
    "é",
    "N",
    "\\N",
    "NULL",
    "'",
    "\x1a",
]


def round_trip(df, directory, partition_keys=()):
    assert write_csv(df, str(directory), partition_keys) == df.count()
    return read_csv(df.sparkSession, str(directory), df.schema, partition_keys)


@pytest.mark.parametrize("width", [1, 3])
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, width):
    rng = random.Random(width)

    def make_random_text():
        return rng.choice(
            [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 4)))] * 5]
        )

    rows = [tuple(make_random_text() for _ in range(width)) for _ in range(8000)]
    df = spark.createDataFrame(
        rows, ", ".join(f"c{index} string" for index in range(width))
    )
    assert_same_rows(round_trip(df, tmp_path), rows)


def test_round_trip_preserves_nulls_in_single_non_partition_column(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", 1), ("a", None), ("b", None)], "key string, value int"
    )
    assert_same_rows(round_trip(df, tmp_path, ["key"]), df)


def test_unsupported_csv_types_are_serialized_as_strings(spark, tmp_path):
    timestamp = datetime(2024, 11, 3, 9, 30, 0, 1, UTC)
    df = spark.createDataFrame(
        [([1, None], {"k": "v"}, b"\0\xff", Decimal("1.50"), timestamp)],
        "`a.list` array<int>, pairs map<string,string>, raw binary, amount decimal(5,2), at timestamp",
    ).selectExpr("*", "NULL AS nothing")
    (row,) = round_trip(df, tmp_path).collect()
    assert (*row[:4], row.at.astimezone(UTC), row.nothing) == (
        "[1,null]",
        '{"k":"v"}',
        "00FF",
        Decimal("1.50"),
        timestamp,
        None,
    )


def test_writes_plain_csv_to_partition_directories(spark, tmp_path):
    write_csv(
        spark.createDataFrame(
            [("x", None, "", 'a "b"')], "key string, a string, b string, c string"
        ),
        str(tmp_path),
        ["key"],
    )
    (file,) = tmp_path.glob("key=x/*.csv")
    assert file.read_text() == 'a,b,c\n,"","a ""b"""\n'


@pytest.mark.parametrize("partition_keys", [(), ("key",)])
def test_round_trip_handles_empty_table(spark, tmp_path, partition_keys):
    empty_df = spark.createDataFrame([], "key string, a int, b int")
    assert round_trip(empty_df, tmp_path, partition_keys).isEmpty()
