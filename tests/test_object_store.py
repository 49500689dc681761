import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import epoch_micros
from lakeferry.sources import file_names, filesystem
from lakeferry.sources.file_names import decode_path, encode_path
from lakeferry.sources.object_store import (
    FIRST_WALK_ENTRIES,
    ENTRIES_PER_FOLDER,
    ENTRIES_PER_PAGE,
    ObjectStore,
)
from tests.support import models
from tests.support.awkward_dataset import EDGE_CASE_KEYS
from tests.support.compare import assert_same_rows

keys = st.lists(
    st.sampled_from([*"a./~+%_=é", "%2E", ".gz", "x" * 239]), max_size=8
).map("".join)


@given(keys)
def test_encoded_paths_are_valid_and_round_trip(key):
    encoded_path = encode_path(key)
    assert decode_path(encoded_path) == key
    assert all(
        segment not in ("", ".", "..") and len(segment) <= 255 and segment.isascii()
        for segment in encoded_path.split("/")
    )


@given(keys, keys)
def test_encoded_file_paths_do_not_collide_with_directories(key, suffix):
    assert not encode_path(key + suffix).startswith(encode_path(key) + "/")


def test_safe_keys_are_not_escaped():
    assert (
        encode_path("lake/orders/day=2024-01-01/part-0.csv")
        == "lake/orders/day=2024-01-01/part-0.csv"
    )


@given(keys | st.text("aZ9./-=_\n", max_size=8))
def test_encoding_fast_path_matches_full_escaping(key):
    assert encode_path(key) == file_names._escape_path(key)


def test_locations_are_not_percent_decoded():
    assert {
        filesystem.resolve(prefix + "/a%20b")[1] for prefix in ("", "file:", "file://")
    } == {"/a%20b"}


def test_edge_case_keys_can_be_stored_listed_and_read(spark, tmp_path):
    store = ObjectStore(str(tmp_path / "store"), escape_keys=True)
    assert store.put(
        spark.createDataFrame(
            [(f"b/{key}", key) for key in EDGE_CASE_KEYS], ["path", "content"]
        )
    ).objects == len(EDGE_CASE_KEYS)
    assert_same_rows(
        store.with_md5(store.listing(spark)).select("path", "size", "content_md5"),
        [
            (f"b/{key}", len(key.encode()), models.etag(key.encode()))
            for key in EDGE_CASE_KEYS
        ],
    )
    assert [entry.name for entry in tmp_path.glob("*/*")] == ["b"]


def test_lists_directory_tree_too_large_for_one_task(spark, tmp_path):
    paths = [
        f"b/{number % 40}/{number}/file"
        for number in range(2 * FIRST_WALK_ENTRIES // ENTRIES_PER_FOLDER + 100)
    ]
    for path in [*paths, "other/file"]:
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).touch()
    assert_same_rows(
        ObjectStore(str(tmp_path)).listing(spark, "b").select("path"), zip(paths)
    )
    assert ObjectStore(str(tmp_path)).listing(spark, "absent").isEmpty()


def test_large_directory_listing_is_paginated_and_matches_file_info(spark, tmp_path):
    names = [f"{number}.csv" for number in range(FIRST_WALK_ENTRIES + 10)] + [
        "inner/file"
    ]
    (tmp_path / "inner").mkdir()
    for name in names:
        (tmp_path / name).write_text(name)
    (tmp_path / "broken").symlink_to(tmp_path / "absent")
    store = ObjectStore(str(tmp_path))
    assert_same_rows(
        store.listing(spark).select("path", "size", epoch_micros(F.col("modified_at"))),
        [(name, len(name), store.info(name).mtime_ns // 1000) for name in names],
    )
    pages = store._walk(
        FIRST_WALK_ENTRIES, [pa.record_batch({"path": [str(tmp_path)]})]
    )
    assert max(page.num_rows for page in pages) == ENTRIES_PER_PAGE


def test_stat_finds_only_files_under_root(spark, tmp_path):
    (tmp_path / "store/b/folder").mkdir(parents=True)
    (tmp_path / "store/b/key").write_text("abc")
    (tmp_path / "outside").write_text("abc")
    paths = ["b/key", "b/key", "b/absent", "b/folder", "b/../../outside", None]
    metadata_df = ObjectStore(str(tmp_path / "store")).stat(
        spark.createDataFrame(zip(paths), "path string")
    )
    assert_same_rows(metadata_df, [("b/key", 3, None)])


def test_commit_is_idempotent_but_raises_on_missing_upload(spark, tmp_path):
    with ObjectStore(str(tmp_path)).staging(spark) as staging:
        upload_path = f"{staging.folder}/upload"
        filesystem.write_bytes(upload_path, b"abc")
        staging.commit(upload_path, f"{tmp_path}/b/key")
        staging.commit(upload_path, f"{tmp_path}/b/key")
        with pytest.raises(OSError):
            staging.commit(upload_path, f"{tmp_path}/b/other")
    assert (tmp_path / "b/key").read_bytes() == b"abc"
