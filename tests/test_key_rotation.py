from dataclasses import replace

from lakeferry.plans.key_rotation import rotate_mirror_key
from lakeferry.plans.listing import StoredListing
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.packed_objects import PackedObjects
from lakeferry.sources.upload_api import SimulatedUploadClient
from tests.support import models
from tests.support.compare import assert_same_rows, snapshot_files
from tests.support.faulty_files import FaultInjectingHandler

PART_BYTES = 5 << 20
# Dummy KMS key ARNs for testing.
KEY = "arn:aws:kms:test:key/new"
OLD_KEY = "arn:aws:kms:test:key/old"


def test_rotation_reencrypts_mirrors_and_preserves_metadata_on_failure(spark, tmp_path):
    large_content = bytes(range(256)) * (2 * PART_BYTES // 256) + b"!"
    sources = {
        "small": (2, b"ab"),
        "empty": (0, b""),
        "resized": (9, b"abc"),
        "large": (len(large_content), large_content),
    }
    sources |= {
        "unreadable": (1, None),
        "cut": (PART_BYTES + 1, b"x"),
        "done": (1, b"d"),
    }
    source_rows = [
        (f"b/{name}", size, "etag", content)
        for name, (size, content) in sources.items()
    ]
    source = PackedObjects(
        spark.createDataFrame(
            source_rows, "path string, size bigint, etag string, content binary"
        )
    )
    listing_rows = [
        (f"mirror/b/{name}", 5, "old", "aws:kms", KEY if name == "done" else OLD_KEY)
        for name in sources
    ]
    listing_rows += [
        ("mirror/b/orphan", 5, "old", "AES256", None),
        ("other/b/small", 5, "old", "AES256", None),
    ]
    initial_df = spark.createDataFrame(
        listing_rows, ["path", "size", "etag", "encryption", "kms_key_arn"]
    )
    target = ObjectStore(str(tmp_path / "target"))
    fault_handler = FaultInjectingHandler(tmp_path / "events", {}, failing_uploads=3)

    def run_rotation(listing):
        with replace(target, system=fault_handler.system()).staging(spark) as staging:
            client = SimulatedUploadClient(target, staging)
            return rotate_mirror_key(
                source, lambda: client, listing, KEY, retry_delay=0
            ).drop("err_message")

    def build_rotated_row(name, status, part_size=None):
        size = len(sources[name][1])
        etag = models.etag(sources[name][1], part_size)
        return f"mirror/b/{name}", f"COPY_SUCCESS_{status}", size, etag, "aws:kms", KEY

    expected = [
        build_rotated_row("small", "SIZE_MATCHED"),
        build_rotated_row("empty", "SIZE_MATCHED"),
    ]
    expected += [
        build_rotated_row("resized", "SIZE_MISMATCHED"),
        build_rotated_row("large", "SIZE_MATCHED", PART_BYTES),
    ]
    expected += [
        (f"mirror/b/{name}", "COPY_FAILED", 5, "old", "aws:kms", OLD_KEY)
        for name in ("unreadable", "cut")
    ]
    expected += [("mirror/b/orphan", "SOURCE_MISSING", 5, "old", "AES256", None)]
    listing = StoredListing(spark, str(tmp_path / "listing"), initial_df)
    assert_same_rows(run_rotation(listing), expected)
    assert (tmp_path / "target/mirror/b/large").read_bytes() == large_content
    assert listing.read().where(f"kms_key_arn = '{KEY}'").count() == 5

    files_before = snapshot_files(tmp_path / "target")
    assert_same_rows(
        run_rotation(StoredListing(spark, str(tmp_path / "stale listing"), initial_df)),
        expected,
    )
    assert snapshot_files(tmp_path / "target") == files_before


def test_simulated_rotation_bounds_metadata_directory_count(spark, tmp_path):
    objects_df = spark.range(400).selectExpr(
        "concat('b/', id, '/key') AS path", "1L AS size", "'old' AS etag"
    )
    source = PackedObjects(objects_df.selectExpr("*", "binary('x') AS content"))
    target = ObjectStore(str(tmp_path / "t"))
    listing = StoredListing(
        spark,
        str(tmp_path / "listing"),
        objects_df.selectExpr("concat('mirror/', path) AS path"),
    )
    with target.staging(spark) as staging:
        client = SimulatedUploadClient(target, staging)
        rotated_df = rotate_mirror_key(
            source, lambda: client, listing, KEY, retry_delay=0
        )
    assert_same_rows(
        rotated_df.select("status", "kms_key_arn"),
        [("COPY_SUCCESS_SIZE_MATCHED", KEY)] * 400,
    )
    assert sum(entry.is_dir() for entry in (tmp_path / "t/_heads").rglob("*")) <= 256
