import csv
import gzip
import io
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.operators import records, schemas
from lakeferry.plans.compaction import compact_table
from lakeferry.plans.crawl import crawl_files, declare_table
from lakeferry.queries.dataset import create_scratch_database
from lakeferry.sources.csv_files import write_csv
from lakeferry.sources.lake_tables import MAX_WHOLE_FILE_BYTES, LakeTable
from lakeferry.sources.lake_texts import split_into_chunks, read_texts
from lakeferry.sources.object_store import ObjectStore
from tests.support import models
from tests.support.awkward_dataset import BOM
from tests.support.compare import assert_same_rows, snapshot_files
from tests.support.faulty_files import FaultInjectingHandler

LAYOUT = LakeLayout("raw", table_level=2)
ORDER_FILES = {
    "raw/orders/day=1/a.csv": "id,placed\r\n1,2024-01-01\r\n2,\r\n",
    "raw/orders/day=2/b c+.csv": BOM
    + 'Note, ID ,placed\n"two\nlines, ""quoted""",3000000000,2024-03-10 02:30:00\n',
    "raw/orders/day=2/c.csv": "id\n4\n",
    "raw/orders/undated/d.csv": "placed,id\n2024-01-05\n",
    "raw/orders/day=2/_SUCCESS": "id\n9\n",
    "raw/stray.csv": "id\n9\n",
}
ORDER_ROWS = [
    (1, datetime(2024, 1, 1), None, "1"),
    (2, None, None, "1"),
    (3_000_000_000, datetime(2024, 3, 10, 2, 30), 'two\nlines, "quoted"', "2"),
    (4, None, None, "2"),
    (None, datetime(2024, 1, 5), None, None),
]


@pytest.fixture
def lake(tmp_path):
    return ObjectStore(str(tmp_path / "lake"))


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


def add_files(tmp_path, files):
    for path, content in files.items():
        (tmp_path / "lake" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "lake" / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def to_csv(rows, line_ending):
    lines = []
    for row in rows:
        line = io.StringIO()
        csv.writer(line).writerow(row)
        lines.append(line.getvalue().removesuffix("\r\n"))
    return line_ending.join(lines)


def parse_csv(text):
    return [
        row
        for row in csv.reader(io.StringIO(text.removeprefix(BOM), newline=""))
        if row
    ]


@given(
    st.lists(st.lists(st.text('a,"\n\ré', max_size=4), max_size=3), max_size=8),
    st.sampled_from(["", BOM]),
    st.sampled_from(["\n", "\r\n"]),
    st.integers(1, 12),
)
def test_chunks_repeat_header_and_contain_each_record_once(
    rows, prefix, line_ending, block_bytes
):
    text = prefix + to_csv(rows, line_ending)
    parsed_records = []
    for chunk, record_offset in split_into_chunks(
        models.cut(text.encode(), block_bytes)
    ):
        assert (
            record_offset == len(parsed_records)
            and parse_csv(chunk)[:1] == parse_csv(text)[:1]
        )
        parsed_records += parse_csv(chunk)[1:]
    assert parsed_records == parse_csv(text)[1:]


def test_records_match_csv_module_regardless_of_chunk_size(spark, lake, tmp_path):
    rng = random.Random(5)

    def make_random_row():
        return [
            "".join(rng.choices(' a,"\n\r\\é', k=rng.randint(0, 3)))
            for _ in range(rng.randint(0, 4))
        ]

    row_counts = [0, 1, 2, 50, records.LINES_PER_BLOCK * 3]
    texts = {
        f"{count}{len(newline)}": BOM * (count % 2)
        + to_csv([make_random_row() for _ in range(count)], newline)
        for count in row_counts
        for newline in ("\n", "\r\n")
    }
    add_files(tmp_path, texts)
    expected = [
        (path, number, fields)
        for path, text in texts.items()
        for number, fields in enumerate(parse_csv(text)[1:], 1)
    ]
    for chunk_bytes in (300, 1 << 20):
        actual_df = records.read_records(
            read_texts(lake, lake.listing(spark), chunk_bytes), ["a"]
        )
        assert_same_rows(actual_df.select("path", "record_no", "fields"), expected)


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 10, 0])
def test_crawled_table_resolves_schema_drift_by_column_name(
    spark, lake, database, tmp_path, whole_file_bytes
):
    add_files(tmp_path, ORDER_FILES)
    crawl = crawl_files(spark, lake, LAYOUT, database, whole_file_bytes)
    orders_df = spark.table(crawl.tables["orders"]).select(
        "id", "placed", "note", "day"
    )
    assert list(crawl.tables) == ["orders"]
    assert [data_type for _, data_type in orders_df.dtypes] == [
        "bigint",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert_same_rows(orders_df, ORDER_ROWS)


def test_large_file_without_multiline_records_is_split_across_tasks(
    spark, lake, database, tmp_path, settings
):
    add_files(
        tmp_path,
        {
            "raw/numbers/all.csv": "id,twice\n"
            + "".join(f"{n},{2 * n}\n" for n in range(5000))
        },
    )
    table = LakeTable("numbers", "raw/numbers", {"twice": "int", "absent": "date"})
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    df = spark.table(declare_table(spark, lake, table, database, whole_file_bytes=1000))
    assert_same_rows(df, [(2 * number, None) for number in range(5000)])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_small_large_and_compressed_files_parse_consistently(
    spark, lake, database, tmp_path
):
    notes = ["a\r\nb", "a\rb", "x\ny", "   ", "lone\rreturn", "z" * 20_000]
    body = '"{}"\n"{}"\r\n"{}"\n{}\r\n\r\n{}\n{}\r\n'.format(*notes).encode()
    repeats = MAX_WHOLE_FILE_BYTES // len(body) + 1
    files = {
        "small/a.csv": b"note\r\n" + body,
        "large/a.csv": b"note\r\n" + body * repeats,
    }
    files["packed/a.csv.gz"] = gzip.compress(files["small/a.csv"])
    add_files(
        tmp_path, {f"raw/notes/kind={name}": content for name, content in files.items()}
    )
    table = declare_table(
        spark,
        lake,
        LakeTable("notes", "raw/notes", {"note": "string"}, ["kind"]),
        database,
    )
    counts = {"small": 1, "large": repeats, "packed": 1}
    expected = [(kind, note, count) for kind, count in counts.items() for note in notes]
    assert_same_rows(spark.table(table).groupBy("kind", "note").count(), expected)


def test_refresh_picks_up_late_files_but_rewritten_large_file_requires_recrawl(
    spark, lake, database, tmp_path
):
    def count_after_adding(row_counts):
        add_files(
            tmp_path,
            {
                f"raw/orders/{name}.csv": "id\n" + "1\n" * count
                for name, count in row_counts.items()
            },
        )
        spark.catalog.refreshTable(f"{database}.orders__files")
        return spark.table(f"{database}.orders").count()

    add_files(tmp_path, {"raw/orders/cut.csv": "id\n" + "1\n" * 100})
    crawl_files(spark, lake, LAYOUT, database, whole_file_bytes=100)
    assert count_after_adding({"small": 1, "large": 200}) == 301
    with pytest.raises(RuntimeError, match="record count differs"):
        compact_table(spark, database, "orders", [], str(tmp_path / "compact"))
    with pytest.raises(Exception, match="crawl again"):
        count_after_adding({"cut": 150})


@pytest.mark.parametrize(
    "long_part", ["day=2/{}.csv", "{}/day=2/b.csv"], ids=["file", "folder"]
)
def test_crawl_includes_files_with_long_object_keys(spark, database, long_part):
    lake = ObjectStore.scratch(spark, "lake")
    path = "raw/orders/" + long_part.format("漢" * 400)
    files = [("raw/orders/day=1/a.csv", "id\n1\n"), (path, "id\n2\n")]
    lake.put(spark.createDataFrame(files, ["path", "content"]))
    assert_same_rows(
        spark.table(crawl_files(spark, lake, LAYOUT, database).tables["orders"]),
        [(1, "1"), (2, "2")],
    )
    assert_same_rows(
        lake.listing(spark, path.rpartition("/")[0]).select("path"), [(path,)]
    )


def test_crawl_preserves_extract_timestamps(spark, lake, database):
    extract_df = spark.createDataFrame(
        [(1, datetime(2024, 3, 10, 2, 30)), (2, None)], "id int, placed timestamp_ntz"
    )
    write_csv(extract_df, lake.folder_uri("raw/orders"))
    assert_same_rows(
        spark.table(crawl_files(spark, lake, LAYOUT, database).tables["orders"]),
        extract_df,
    )


def test_crawl_reads_compressed_files(spark, lake, database, tmp_path):
    add_files(tmp_path, {"raw/days/a.csv.gz": gzip.compress(b"day\n2024-02-29\n")})
    assert_same_rows(
        spark.table(crawl_files(spark, lake, LAYOUT, database).tables["days"]),
        [(date(2024, 2, 29),)],
    )


def test_partition_filter_prunes_other_partitions(spark, lake, database, tmp_path):
    add_files(
        tmp_path,
        {
            "raw/orders/day=1/a.csv": "id\n1\n",
            "raw/orders/day=2/unreadable.csv": "id\n2\n",
        },
    )
    # Add a deliberately incorrect Hadoop checksum file so that any read of the second file fails.
    add_files(
        tmp_path,
        {
            "raw/orders/day=2/.unreadable.csv.crc": b"crc\0"
            + (512).to_bytes(4)
            + bytes(4)
        },
    )
    df = spark.table(
        declare_table(
            spark,
            lake,
            LakeTable("orders", "raw/orders", {"id": "int"}, ["day"]),
            database,
        )
    )
    assert_same_rows(df.where("day < '2'"), [(1, "1")])
    with pytest.raises(Exception, match="unreadable"):
        df.collect()


def test_incremental_crawl_reads_only_new_files_and_matches_full_crawl(
    spark, database, tmp_path
):
    handler = FaultInjectingHandler(tmp_path / "events", {})
    lake = ObjectStore(str(tmp_path / "lake"), system=handler.system())
    initial_files = {
        path: content
        for path, content in ORDER_FILES.items()
        if path.endswith(("a.csv", "/c.csv"))
    }
    add_files(tmp_path, initial_files)
    assert (
        spark.table(crawl_files(spark, lake, LAYOUT, database).tables["orders"]).count()
        == 3
    )

    add_files(
        tmp_path,
        {path: ORDER_FILES[path] for path in ORDER_FILES.keys() - initial_files}
        | {"raw/items/k=1/e.csv": "sku\n"},
    )
    initial_read_count = len(handler.events("read"))
    crawl = crawl_files(spark, lake, LAYOUT, database)
    assert {read["name"] for read in handler.events("read")[initial_read_count:]} == {
        "b c+.csv",
        "d.csv",
        "e.csv",
    }
    assert_same_rows(
        schemas.diff_schemas(crawl.earlier_findings, crawl.findings),
        [
            ("items", "sku", "NEW_TABLE", None, "string"),
            ("orders", "note", "NEW_COLUMN", None, "string"),
            ("orders", "id", "TYPE_CHANGED", "int", "bigint"),
            ("orders", "placed", "TYPE_CHANGED", "date", "timestamp"),
        ],
    )
    assert_same_rows(
        schemas.diff_partitions(crawl.earlier_findings, crawl.findings),
        [
            ("orders", "day=1", "UNCHANGED", 1, 2, 3),
            ("orders", "day=2", "UPDATED", 2, 2, 3),
            ("items", "k=1", "ADDED", 1, 0, 1),
        ],
    )
    incremental_df = spark.table(crawl.tables["orders"])
    full_crawl_df = spark.table(
        crawl_files(spark, lake, LAYOUT, create_scratch_database(spark)).tables[
            "orders"
        ]
    )
    assert incremental_df.dtypes == full_crawl_df.dtypes
    assert_same_rows(incremental_df, full_crawl_df)

    noop_crawl = crawl_files(spark, lake, LAYOUT, database)
    assert sorted(noop_crawl.findings.inputFiles()) == sorted(
        crawl.findings.inputFiles()
    )


def test_recrawl_alters_only_new_and_emptied_partitions(
    spark, lake, database, tmp_path, partition_changes
):
    add_files(
        tmp_path,
        {"raw/orders/day=1/a.csv": "id\n1\n", "raw/orders/day=2/a.csv": "id\n2\n"},
    )
    crawl_files(spark, lake, LAYOUT, database)
    partition_changes.clear()
    add_files(
        tmp_path, {"raw/orders/day=2/a.csv": "", "raw/orders/day=3/a.csv": "id\n3\n"}
    )
    source_snapshot = snapshot_files(tmp_path / "lake")
    assert_same_rows(
        spark.table(crawl_files(spark, lake, LAYOUT, database).tables["orders"]),
        [(1, "1"), (3, "3")],
    )
    assert partition_changes == [
        ("DROP", "raw/orders/day=2"),
        ("ADD", "raw/orders/day=3"),
    ]
    assert snapshot_files(tmp_path / "lake") == source_snapshot


def test_recrawl_narrows_column_type_after_file_is_rewritten(
    spark, lake, database, tmp_path
):
    for content, data_type in (("id\nx\n", "string"), ("id\n12\n", "int")):
        add_files(tmp_path, {"raw/orders/a.csv": content})
        assert spark.table(
            crawl_files(spark, lake, LAYOUT, database).tables["orders"]
        ).dtypes == [("id", data_type)]


def test_recrawl_updates_table_location_when_lake_root_changes(
    spark, database, tmp_path
):
    add_files(
        tmp_path,
        {"old/raw/orders/a.csv": "id\n1\n", "new/raw/orders/a.csv": "id\n22\n"},
    )
    for root, value in (("old", 1), ("new", 22)):
        crawl = crawl_files(
            spark, ObjectStore(str(tmp_path / "lake" / root)), LAYOUT, database
        )
        assert_same_rows(spark.table(crawl.tables["orders"]), [(value,)])


def test_empty_lake_has_no_crawled_tables_and_declared_table_is_empty(
    spark, lake, database
):
    assert crawl_files(spark, lake, LAYOUT, database).tables == {}
    assert (
        spark.table(
            declare_table(
                spark, lake, LakeTable("orders", "raw/orders", {"id": "int"}), database
            )
        ).count()
        == 0
    )


def test_compaction_switches_to_one_file_per_partition_and_preserves_source_files(
    spark, lake, database, tmp_path
):
    add_files(tmp_path, ORDER_FILES)
    table = crawl_files(spark, lake, LAYOUT, database).tables["orders"]
    source_snapshot = snapshot_files(tmp_path / "lake")
    for output_dir in ("once", "twice"):
        compact_table(spark, database, "orders", ["day"], str(tmp_path / output_dir))
        assert len(list((tmp_path / output_dir).rglob("*.parquet"))) == 3
        assert all(
            f"/{output_dir}/" in file for file in spark.table(table).inputFiles()
        )
        assert_same_rows(
            spark.table(table).select("id", "placed", "note", "day"), ORDER_ROWS
        )
    assert snapshot_files(tmp_path / "lake") == source_snapshot

    crawl_files(spark, lake, LAYOUT, database)
    assert all("/twice/" in file for file in spark.table(table).inputFiles())
    add_files(tmp_path, {"raw/orders/day=1/late.csv": "id\n5\n"})
    crawl_files(spark, lake, LAYOUT, database)
    assert spark.table(table).count() == len(ORDER_ROWS) + 1


def test_crawl_and_compaction_preserve_null_partition(spark, lake, database, tmp_path):
    rows = [(1, None), (2, "a")]
    write_csv(
        spark.createDataFrame(rows, "id int, day string"),
        lake.folder_uri("raw/orders"),
        ["day"],
    )
    add_files(tmp_path, {"raw/orders/undated.csv": "id\n3\n"})
    table = crawl_files(spark, lake, LAYOUT, database).tables["orders"]
    compact_table(spark, database, "orders", ["day"], str(tmp_path / "compact"))
    assert_same_rows(spark.table(table), [*rows, (3, None)])


def test_layout_rejects_table_level_above_root():
    with pytest.raises(ValueError):
        LakeLayout("a/b/c", table_level=2)


def test_binary_file_raises_error_with_path_and_leaves_catalog_unchanged(
    spark, tmp_path, lake, database
):
    add_files(tmp_path, {"raw/authors/a.csv": "ORCID,name\n1,José\n".encode("latin-1")})
    view = crawl_files(spark, lake, LAYOUT, database).tables["authors"]
    pq.write_table(pa.table({"orcid": range(300)}), tmp_path / "lake/raw/authors/b.csv")
    with pytest.raises(PySparkException, match="raw/authors/b.csv is parquet"):
        crawl_files(spark, lake, LAYOUT, database)
    assert spark.table(view).columns == ["orcid", "name"]


def test_crawl_preserves_nulls_and_type_of_single_column_extract(
    spark, tmp_path, lake, database
):
    ids_df = spark.createDataFrame([(1,), (None,), (3,)], "id int")
    write_csv(ids_df, str(tmp_path / "lake/raw/ids"))
    crawled_df = spark.table(crawl_files(spark, lake, LAYOUT, database).tables["ids"])
    assert crawled_df.dtypes == ids_df.dtypes
    assert_same_rows(crawled_df, ids_df)
