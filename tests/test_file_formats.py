import gzip
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.operators.file_formats import classify_files
from lakeferry.queries import objects
from tests.support.compare import assert_same_rows, read_table_rows


def parquet_bytes():
    buffer = io.BytesIO()
    pq.write_table(pa.table({"a": [1]}), buffer)
    return buffer.getvalue()


def test_detects_formats_delimiters_and_headers(spark):
    expected = {
        None: ("unreadable", None, None, None, None),
        b"": ("empty", None, None, None, None),
        parquet_bytes(): ("parquet", None, None, None, None),
        gzip.compress(b"a,b\n"): ("gzip", None, None, None, None),
        random.Random(1).randbytes(200): ("binary", None, None, None, None),
        b"a,b\n" * 50_000 + b"\0": ("binary", None, None, None, None),
        b'{\n "a": [1, 2],\n "b": 3\n}\n': ("json", None, None, None, None),
        b'{"a": 1, "b": 2}\r\n{"a": 3, "b": 4}\r\n{"a": 5, "': (
            "json_lines",
            None,
            None,
            None,
            3,
        ),
        b'<?xml version="1.0"?>\n<a>1,2</a>\n': ("xml", None, None, None, None),
        b'\xef\xbb\xbfid,note\r\n1,"a;b\nc;d"\r\n2,e\r\n': ("csv", ",", True, 2, 2),
        b"name|town\nAda Lind|New Town\n": ("csv", "|", True, 2, 1),
        b"1\ta,b\tc\n2\td\te\n3\t\xc3": ("csv", "\t", False, 3, 3),
        b"a;1,5;x\nb;2,5;caf\xe9\n": ("csv", ";", False, 3, 2),
        b"id,name\n": ("csv", ",", True, 2, 0),
        b"ORCHARD,1\nPLAIN,2\n": ("csv", ",", False, 2, 2),
        b"Hello, world": ("text", None, None, None, 1),
        b"[INFO] one, two\n[WARN] three\n": ("text", None, None, None, 2),
        b"a,b\n" * 1000 + b"prose\n" * 1000: ("text", None, None, None, 2000),
    }
    files_df = spark.createDataFrame(
        [(str(index), content) for index, content in enumerate(expected)],
        "path string, content binary",
    )
    assert_same_rows(
        classify_files(files_df),
        [(str(index), *row) for index, row in enumerate(expected.values())],
    )


def test_classifies_every_source_object(spark, data_dir):
    format_by_path = {
        row.path: row.format
        for row in objects.classify_files(spark, data_dir).collect()
    }
    for source in read_table_rows(data_dir, "source_objects"):
        assert (format_by_path.pop(source["path"]) == "unreadable") == (
            source["content"] is None
        )
    assert not format_by_path
