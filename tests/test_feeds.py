"""Tests for feed crawling and loading. The input files are synthetic, and some are deliberately corrupt."""

import gzip
import io
import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.plans.deliveries import DeliveryTable
from lakeferry.plans.feed_crawl import crawl_feeds
from lakeferry.queries.dataset import create_scratch_database
from lakeferry.sources.object_store import ObjectStore
from tests.support.compare import assert_same_rows, snapshot_files


def parquet(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


CSV_CONTENT = '\ufeff Day ,ID,note\r\n2024-01-01,1,"a,\r\n""b"""\n\n2024-02-30,2,x\n,3\r\n,4, lone\rreturn '.encode()
JSON_CONTENT = b'{"ID": 7, "note": "", "extra": null}\r\n{"id": "8"}\n{"id": 1} x\n{"id": 9, "note": "\\"", "rate": 1.0}\n'
FILES = {
    "m=1/commas.txt": CSV_CONTENT,
    "m=1/again.gz": gzip.compress(CSV_CONTENT[:9]) + gzip.compress(CSV_CONTENT[9:]),
    "m=1/headless": b'5;2024-01-05;"x;y"\n6;;""\n',
    "m=2/lines.csv": JSON_CONTENT,
    "m=2/table": gzip.compress(
        parquet(id=pa.array([10], pa.int8()), day=[date(2024, 1, 10)], note=[""])
    ),
    "m=3/no rows": parquet(seen=pa.array([], pa.timestamp("us"))),
    "late.parquet": parquet(id=[11], day=[datetime(2024, 1, 11, 1, 2, 3)]),
    "cut.gz": gzip.compress(CSV_CONTENT)[:-4],
    "wide.csv": "id,day\n1,2\n".encode("utf-16"),
    "quotes.csv": b'id,note\n1,a"b\n',
    "blank.gz": gzip.compress(b"\r\n"),
}
REFUSED = {
    "cut.gz": "unreadable",
    "wide.csv": "binary",
    "quotes.csv": "text",
    "blank.gz": "empty",
}


@pytest.fixture
def lake(tmp_path):
    for mtime, (name, content) in enumerate(FILES.items()):
        file_path = tmp_path / "lake/in/feed" / name
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(content)
        os.utime(file_path, (mtime, mtime))
    return ObjectStore(str(tmp_path / "lake"))


def test_crawl_merges_mixed_format_feed_into_one_table(
    spark, lake, tmp_path, partition_changes
):
    database = create_scratch_database(spark)
    layout = LakeLayout("in", table_level=2)
    crawl = crawl_feeds(spark, lake, layout, database)
    assert_same_rows(
        crawl.refused(),
        [(f"in/feed/{name}", file_format) for name, file_format in REFUSED.items()],
    )
    columns = [
        ("day", "string", 6),
        ("id", "string", 13),
        ("note", "string", 9),
        ("extra", "string", 0),
    ]
    columns += [("rate", "double", 1), ("seen", "timestamp", 0), ("m", "string", None)]
    columns += [("col0", "int", 2), ("col1", "date", 1), ("col2", "string", 1)]
    table_stats = ("csv,jsonl,parquet", 7, 4, 16)
    expected = [
        ("feed", name, data_type, name == "m", value_count, *table_stats)
        for name, data_type, value_count in columns
    ]
    assert_same_rows(crawl.describe(), expected)

    unchanged_files = (
        spark.table(f"{database}.feed")
        .where("m = '1'")
        .selectExpr("input_file_name()")
        .distinct()
        .collect()
    )
    (tmp_path / "lake/in/feed/m=2/more.tsv").write_text("rate\tok\n2.5\tTRUE\n")
    partition_changes.clear()
    crawl_feeds(spark, lake, layout, database)
    assert [(action, name.split("/")[2]) for action, name in partition_changes] == [
        ("DROP", "m=2"),
        ("ADD", "m=2"),
    ]
    feed_df = spark.table(f"{database}.feed")
    assert_same_rows(
        feed_df.where("rate > 0").select("rate", "ok", "m"),
        [(1.0, None, "2"), (2.5, True, "2")],
    )
    assert_same_rows(
        feed_df.where("m = '1'").selectExpr("input_file_name()").distinct(),
        unchanged_files,
    )


def test_each_delivery_is_loaded_once_regardless_of_chunk_size(spark, lake, tmp_path):
    table = DeliveryTable(
        spark,
        str(tmp_path / "table"),
        {"id": "bigint", "day": "date", "note": "string"},
    )
    table.load(lake, "in/feed", piece_bytes=7)
    assert_same_rows(
        table.records().drop("path"),
        [
            (1, 1, date(2024, 1, 1), 'a,\r\n"b"'),
            (4, 4, None, " lone\rreturn "),
            (1, 5, date(2024, 1, 5), "x;y"),
            (2, 6, None, None),
            (1, 7, None, ""),
            (4, 9, None, '"'),
            (1, 10, date(2024, 1, 10), ""),
        ],
    )
    quarantine_reasons = [
        (2, "day is no date"),
        (3, "malformed"),
        (2, "id is no bigint"),
        (3, "malformed"),
        (1, "day is no date"),
    ]
    assert_same_rows(
        table.quarantine().select("record_no", "reason"), quarantine_reasons
    )
    skipped_files = [
        ("in/feed/m=1/again.gz", "REDELIVERED"),
        *[(f"in/feed/{name}", "REFUSED") for name in REFUSED],
    ]
    assert_same_rows(
        table.files().where("outcome <> 'LOADED'").select("path", "outcome"),
        skipped_files,
    )

    files_before = snapshot_files(tmp_path)
    table.load(lake, "in/feed")
    assert snapshot_files(tmp_path) == files_before
    (tmp_path / "lake/in/feed/copy.json").write_bytes(JSON_CONTENT)
    (tmp_path / "lake/in/feed/new.csv").write_bytes(b"id|note\n12|z")
    table.load(lake, "in/feed")
    assert_same_rows(table.records().select("id"), zip([1, 4, 5, 6, 7, 9, 10, 12]))
