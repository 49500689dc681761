from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeferry.operators.copy_plan import choose_strategy
from lakeferry.operators.copying import Copier
from lakeferry.operators.manifest import build_manifest_from_listing
from lakeferry.sources import filesystem
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.packed_objects import PackedObjects


def create_packed_objects(spark, contents):
    objects_df = spark.createDataFrame(contents, "path string, content binary")
    return PackedObjects(objects_df.selectExpr("*", "1L AS size", "'etag' AS etag"))


def list_staged_entries(spark):
    return list(
        Path(filesystem.resolve(spark.sparkContext.getCheckpointDir())[1]).glob(
            "*/_uploads-*/**/*"
        )
    )


def test_many_objects_are_read_from_a_few_temporary_files(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    contents = {f"b/{i}/a:b": str(i).encode() * (i % 7) for i in range(1000)}
    source = create_packed_objects(
        spark,
        [*contents.items(), ("b/1/a:b", b"1"), ("b/null", None), ("b/unwanted", b"?")],
    )
    paths_df = spark.createDataFrame(zip([*contents, "b/null"]), "path string")
    with source.for_reading(paths_df) as reader:
        staged_entries = list_staged_entries(spark)
        assert len(staged_entries) < 30
        assert (
            sum(file.stat().st_size for file in staged_entries if file.is_file())
            == sum(map(len, contents.values())) + 1
        )
        rows = reader.with_address(paths_df.toDF("source_path")).collect()
        addresses = dict(rows)
        assert len(rows) == len(contents) + 1
        for path, content in contents.items():
            with closing(reader.open(addresses[path])) as stream:
                assert (stream.size(), stream.read_at(99, 0)) == (len(content), content)
                assert not content or stream.read_at(2, 1) == content[1:3]
        with pytest.raises(FileNotFoundError):
            reader.open(addresses["b/null"])
    assert list_staged_entries(spark) == []


@pytest.mark.parametrize(("copies_of_each", "waves"), [(1, 1), (3, 2)])
def test_waves_are_sized_by_actual_bytes_copied(spark, tmp_path, copies_of_each, waves):
    source = create_packed_objects(
        spark, [("b/large", b"." * 1000), *[(f"b/{i}", b".") for i in range(3)]]
    )
    listing_df = source.objects.selectExpr("path", "1000L AS size").crossJoin(
        spark.range(copies_of_each)
    )
    plan_df = choose_strategy(
        build_manifest_from_listing(listing_df, F.concat_ws("/", "id", "path"))
    )
    success_counts = []
    copier = Copier(source, ObjectStore(str(tmp_path)), wave_bytes=2000)
    copier.run(
        plan_df,
        lambda results_df, _: success_counts.append(
            results_df.where("err_message IS NULL").count()
        ),
    )
    assert (len(success_counts), sum(success_counts)) == (waves, 4 * copies_of_each)


def test_copying_many_objects_creates_few_temporary_files(spark, tmp_path):
    contents = {f"b/{i}/key": str(i).encode() for i in range(500)}
    source = create_packed_objects(spark, contents.items())
    staged_entries = []
    plan_df = choose_strategy(
        build_manifest_from_listing(
            source.objects.select("path", "size"), F.col("path")
        )
    )
    Copier(source, ObjectStore(str(tmp_path))).run(
        plan_df, lambda *_: staged_entries.extend(list_staged_entries(spark))
    )
    assert 0 < len(staged_entries) < 30
    assert {path: (tmp_path / path).read_bytes() for path in contents} == contents
