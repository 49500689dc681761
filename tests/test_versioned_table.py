import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lakeferry.sources.versioned_table import VersionedTable
from tests.support.compare import assert_same_rows, snapshot_files

SCHEMA = "part string, id int, note string"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_merge_rewrites_only_affected_partitions(spark, tmp_path, file_format):
    table = VersionedTable(spark, str(tmp_path), "part", file_format)
    rows = [("a/*:", 1, ""), (None, 2, None), ("007", 3, "x")]
    table.overwrite(spark.createDataFrame(rows, SCHEMA))
    previous_df = table.read()
    unaffected_files = table.read({"007"}).inputFiles()

    table.merge(
        spark.createDataFrame([*rows[:2], ("new", 4, "")], SCHEMA), DataFrame.distinct
    )
    assert_same_rows(table.read(), [*rows, ("new", 4, "")])
    assert table.read({"007"}).inputFiles() == unaffected_files
    assert_same_rows(previous_df, rows)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(3))
    snapshot_before = snapshot_files(tmp_path)
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(table.read(), spark.range(3))
    assert snapshot_before.items() <= snapshot_files(tmp_path).items()
    assert len(table.unused_folders()) == 1


def test_replayed_batch_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1, 0):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2


def test_empty_table_preserves_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "part")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(spark.createDataFrame([], SCHEMA), DataFrame.distinct)
    assert table.read().columns == ["part", "id", "note"] and table.read().isEmpty()


@pytest.mark.parametrize(
    "partition_by, file_format", [(None, "parquet"), ("part", "csv")]
)
def test_appends_are_compacted_without_rewriting_base_files(
    spark, tmp_path, partition_by, file_format
):
    table = VersionedTable(
        spark, str(tmp_path), partition_by, file_format, folders_per_tier=2
    )
    rows = [("a/*:", -1, "base")]
    table.overwrite(spark.createDataFrame(rows, SCHEMA))
    base_files = set(table.read().inputFiles())
    for batch_id in range(5):
        batch = [("a/*:", batch_id, ""), (None, batch_id, None)]
        table.append(spark.createDataFrame(batch, SCHEMA), batch_id)
        table.append(spark.createDataFrame(batch, SCHEMA), batch_id)
        rows += batch
    assert_same_rows(table.read(), rows)
    assert max(map(len, table.current().folders.values())) == 3
    assert base_files < set(table.read().inputFiles())
