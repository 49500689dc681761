from datetime import datetime

import pytest

from lakeferry import scaling
from lakeferry.operators import copy_log, manifest, mirror
from lakeferry.operators.copying import Copier
from lakeferry.plans import listing, publish
from lakeferry.plans.listing import StoredListing
from lakeferry.queries import dataset, objects
from lakeferry.sources.connectors import load_table
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.packed_objects import PackedObjects
from tests.support import models
from tests.support.compare import assert_same_rows, snapshot_files, read_table_rows


@pytest.mark.parametrize("broadcast_bytes", [scaling.BROADCAST_BYTES, 0])
def test_verify_mirror_content(spark, data_dir, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", broadcast_bytes)
    targets_by_path = {
        row["path"]: row for row in read_table_rows(data_dir, "target_objects")
    }
    expected = []
    for source in read_table_rows(data_dir, "source_objects"):
        content = source["content"]
        target = targets_by_path.get("mirror/" + source["path"])
        if content is None or target is None:
            continue
        part_size = max(target["chunk_size"] or 0, 0) if content else 0
        status = (
            "VERIFIED"
            if target["etag"].lower().strip('"') == models.etag(content, part_size)
            else "CONTENT_DIFFERS"
        )
        part_count = len(models.cut(content, part_size)) if part_size else None
        expected.append(
            (
                source["path"],
                len(content),
                part_count,
                status if target["size"] == len(content) else "SIZE_DIFFERS",
            )
        )
    assert {row[3] for row in expected} == {
        "VERIFIED",
        "CONTENT_DIFFERS",
        "SIZE_DIFFERS",
    }
    assert_same_rows(objects.verify_mirror_content(spark, data_dir), expected)


def test_sync_copies_only_outdated_objects_and_preserves_mirror_on_failure(
    spark, tmp_path
):
    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 2, 1)
    source_df = spark.createDataFrame(
        [
            ("b/current", 3, earlier_ts, b"new"),
            ("b/stale", 3, later_ts, b"new"),
            ("b/broken", 3, later_ts, None),
            ("b/missing", 0, earlier_ts, b""),
        ],
        "path string, size bigint, updated_at timestamp_ntz, content binary",
    )
    mirror_paths = [
        f"mirror/b/{name}" for name in ("current", "stale", "broken", "orphan")
    ]
    store = ObjectStore(str(tmp_path / "store"))
    store.put(
        spark.createDataFrame(
            [(path, "old") for path in mirror_paths], ["path", "content"]
        )
    )
    listing_df = spark.createDataFrame(
        [(path, 3, earlier_ts) for path in mirror_paths],
        "path string, size bigint, modified_at timestamp_ntz",
    )
    target_listing = StoredListing(spark, str(tmp_path / "listing"), listing_df)
    copier = Copier(PackedObjects(source_df), store)

    def run_sync():
        return listing.sync_mirror(
            source_df.drop("content"), target_listing, copier, str(tmp_path / "report")
        ).select("path")

    assert_same_rows(run_sync(), zip(["b/stale", "b/broken", "b/missing"]))
    contents = {
        name: content
        for name, (_, content) in snapshot_files(tmp_path / "store/mirror/b").items()
    }
    assert contents == {
        "current": b"old",
        "stale": b"new",
        "broken": b"old",
        "orphan": b"old",
        "missing": b"",
    }
    assert_same_rows(run_sync(), [("b/broken",)])


def test_mirror_requests_are_valid_and_include_each_outdated_object_once(
    spark, data_dir, many_partitions
):
    outdated_df = mirror.find_outdated_objects(
        dataset.load_source_listing(spark, data_dir),
        load_table(spark, data_dir, "target_objects"),
    )
    manifest_df = manifest.build_manifest(
        manifest.build_requests(
            mirror.build_mirror_batches(outdated_df, batch_size=3), "test"
        )
    )
    paths = [
        row.path
        for row in outdated_df.collect()
        if "/" in row.path and not {"?", "#"} & set(row.path)
    ]
    requested_df = manifest_df.where("source_path IS NOT NULL").select(
        "source_path", "target_path", "checksum"
    )
    assert_same_rows(requested_df, [(path, f"mirror/{path}", True) for path in paths])
    assert manifest_df.agg({"object_no": "max"}).first()[0] == 3


def test_retry_requests_use_logged_uris_and_latest_non_null_options(spark, data_dir):
    failures_df = copy_log.find_unresolved_failures(
        load_table(spark, data_dir, "copy_history")
    )
    manifest_df = manifest.build_manifest(
        manifest.build_requests(
            copy_log.build_retry_payloads(failures_df, batch_size=7), "test"
        )
    )
    latest_by_uri_pair = {}
    for row in sorted(
        read_table_rows(data_dir, "copy_history"),
        key=lambda row: (row["started_at"], row["copy_id"]),
    ):
        latest_values = latest_by_uri_pair.setdefault(
            (row["source_uri"], row["target_uri"]), {}
        )
        latest_values.update(
            {name: value for name, value in row.items() if value is not None}
        )
    defaults = {
        "chunk_size": 64 << 20,
        "max_workers": 2,
        "checksum": False,
        "kms_key_arn": None,
    }
    expected = [
        (
            *uri_pair,
            *[latest_values.get(name, default) for name, default in defaults.items()],
        )
        for uri_pair, latest_values in latest_by_uri_pair.items()
        if latest_values["status"] == "COPY_FAILED"
    ]
    assert_same_rows(
        manifest_df.select("source_uri", "target_uri", *defaults), expected
    )


def test_merge_copy_log_is_idempotent(spark, data_dir):
    target_listing = dataset.create_target_listing(spark, data_dir)
    log_df = load_table(spark, data_dir, "copy_history")
    first_merge_df = listing.merge_copy_log(target_listing, log_df)
    second_merge_df = listing.merge_copy_log(target_listing, log_df)
    assert_same_rows(
        second_merge_df,
        [(*row, "KEPT") for row in first_merge_df.drop("action").collect()],
    )


def test_publishing_writes_only_changed_files(spark, tmp_path):
    lake = ObjectStore(str(tmp_path / "lake"))
    published_listing = StoredListing(spark, str(tmp_path / "listing"))

    def publish_and_get_actions(files):
        files_df = spark.createDataFrame(files.items(), ["path", "content"])
        return {
            row.path: row.action
            for row in publish.publish_files(
                files_df, lake, published_listing
            ).collect()
        }

    assert set(
        publish_and_get_actions(
            {"b/same": "é\r\n", "b/edited": "abc", "b/gone": ""}
        ).values()
    ) == {"NEW"}
    files_before = snapshot_files(tmp_path / "lake")
    assert publish_and_get_actions({"b/same": "é\r\n", "b/edited": "abd"}) == {
        "b/same": "UNCHANGED",
        "b/edited": "CHANGED",
    }
    files_after = snapshot_files(tmp_path / "lake")
    assert (
        files_after.pop("b/edited")[1] == b"abd"
        and files_before["b/same"][1] == "é\r\n".encode()
    )
    assert files_after == {name: files_before[name] for name in ("b/same", "b/gone")}
