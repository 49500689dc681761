import gzip

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.streaming.lake import CatalogUpdate, read_landing_stream
from tests.support.compare import assert_same_rows

LAYOUT = LakeLayout("raw", 2)


def test_stream_reads_compressed_and_oversized_files_in_full(spark, tmp_path, settings):
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})
    csv_content = b"id,note\r\n" + b"".join(
        b'%d,"two\nlines"\n' % number for number in range(500)
    )
    files = {
        "plain/a b%20.csv": csv_content,
        "packed/a.csv.gz": gzip.compress(csv_content),
    }
    for name, content in files.items():
        (tmp_path / "lake/raw" / name).parent.mkdir(parents=True)
        (tmp_path / "lake/raw" / name).write_bytes(content)

    job = CatalogUpdate(spark, str(tmp_path / "job"), LAYOUT)
    job.start(
        read_landing_stream(spark, str(tmp_path / "lake"), LAYOUT, piece_bytes=700)
    ).awaitTermination()
    assert_same_rows(
        job.partitions().select(
            "table_name", "file_count", "total_bytes", "record_count", "table_columns"
        ),
        [
            (name.split("/")[0], 1, len(content), 500, "id,note")
            for name, content in files.items()
        ],
    )
