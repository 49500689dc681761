import json
from dataclasses import replace
from datetime import datetime

import pytest

from lakeferry.operators import copying
from lakeferry.operators.copy_plan import MAX_PARTS
from lakeferry.operators.copy_tasks import ENCRYPTION_HEADER, KEY_HEADER
from lakeferry.operators.copying import Copier
from lakeferry.operators.manifest import REQUEST_SCHEMA, build_requests
from lakeferry.plans import transfer
from lakeferry.queries import dataset, objects
from lakeferry.sources.connectors import load_table
from lakeferry.sources.object_store import ObjectStore
from lakeferry.sources.versioned_table import VersionedTable
from tests.support import models
from tests.support.compare import assert_same_rows, snapshot_files, read_table_rows
from tests.support.faulty_files import FaultInjectingHandler

MIB = 1 << 20
LARGE_CONTENT = b"." * (5 * MIB) + b"tail"
MATCHED = "COPY_SUCCESS_SIZE_MATCHED"


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def files(tmp_path):
    return FaultInjectingHandler(tmp_path / "events", {})


@pytest.fixture
def copier(tmp_path, files):
    (tmp_path / "source/b").mkdir(parents=True)
    for name, content in {
        "one": b"1",
        "two": b"22",
        "three": b"tail",
        "large": LARGE_CONTENT,
        "larger": LARGE_CONTENT + b"!",
    }.items():
        (tmp_path / "source/b" / name).write_bytes(content)
    source, target = (
        ObjectStore(str(tmp_path / name), system=files.system())
        for name in ("source", "target")
    )
    return Copier(source, target, retry_delay=0)


@pytest.fixture
def serve(spark, tmp_path, copier):
    """Return a function that runs requests given as {id: [(source key, target key)]}; higher IDs arrive later."""

    def run_requests(
        requests: dict[int, list[tuple[str, str]]], copier=copier, **defaults
    ):
        rows = []
        for request_id, pairs in requests.items():
            entries = [
                {"source_uri": f"gs://b/{source}", "target_uri": f"s3://t/{target}"}
                for source, target in pairs
            ]
            rows.append(
                (
                    request_id,
                    None,
                    datetime(2024, 1, request_id),
                    json.dumps({"objects": entries, "defaults": defaults}),
                )
            )
        report_df = transfer.run_transfer(
            spark.createDataFrame(rows, REQUEST_SCHEMA),
            copier,
            str(tmp_path / "report"),
        )
        return sorted(
            report_df.collect(), key=lambda row: (row.request_id, row.object_no)
        )

    return run_requests


def read_target_objects(tmp_path):
    return {
        name: content
        for name, (_, content) in snapshot_files(tmp_path / "target").items()
    }


def test_results_match_serial_reference_model(spark, data_dir):
    expected, _ = models.simulate_transfer(
        read_table_rows(data_dir, "transfer_requests"),
        read_table_rows(data_dir, "source_objects"),
    )
    assert any(row[8] and row[8] > 1 and row[10] for row in expected)
    assert_same_rows(objects.run_transfer(spark, data_dir), expected)


def test_target_matches_serial_reference_model_regardless_of_request_order(
    spark, data_dir, tmp_path
):
    _, expected_objects = models.simulate_transfer(
        read_table_rows(data_dir, "transfer_requests"),
        read_table_rows(data_dir, "source_objects"),
    )
    requests_df = load_table(spark, data_dir, "transfer_requests")
    copier = dataset.create_scratch_copier(spark, data_dir)
    transfer.run_transfer(
        requests_df.where("request_id % 2 = 0"), copier, str(tmp_path)
    )
    report_df = transfer.run_transfer(requests_df, copier, str(tmp_path))
    assert_same_rows(
        transfer.inspect_target_objects(report_df, copier.target).select(
            "target_path", "object_size", "content_md5"
        ),
        [
            (path, len(content), models.etag(content))
            for path, content in expected_objects.items()
        ],
    )
    assert_same_rows(copier.target.listing(spark).select("path"), zip(expected_objects))
    assert (
        report_df.count()
        == report_df.select("request_id", "object_no").distinct().count()
    )


@pytest.mark.parametrize(
    ("query", "part_size"),
    [(objects.copy_whole, None), (objects.copy_multipart, 102400)],
)
def test_listed_objects_are_copied_with_expected_digests(
    spark, data_dir, query, part_size
):
    expected = []
    for row in read_table_rows(data_dir, "source_objects"):
        path = row["path"]
        size = row["size"]
        content = row["content"]
        if (size >= 5 * MIB) != bool(part_size):
            continue
        if content is None or (part_size and len(content) != size):
            expected.append((path, "COPY_FAILED", *[None] * 5))
            continue
        status = MATCHED if len(content) == size else "COPY_SUCCESS_SIZE_MISMATCHED"
        part_count = len(models.cut(content, part_size)) if part_size else 1
        digests = (
            models.etag(content),
            models.etag(content, part_size),
            models.checksum(content, part_size),
        )
        expected.append((path, status, part_count, len(content), *digests))
    assert_same_rows(query(spark, data_dir), expected)


def test_reads_are_retried_once_and_failed_copies_leave_no_files(
    serve, files, tmp_path
):
    files.failing_reads.update(one=1, two=2, large=1, larger=2)
    report = serve(
        {1: [(name, name) for name in ("one", "two", "large", "larger", "absent")]},
        chunk_size=MIB,
        max_workers=1,
    )
    assert [row.status for row in report] == [
        MATCHED,
        "COPY_FAILED",
        MATCHED,
        "COPY_FAILED",
        "COPY_FAILED",
    ]
    assert (
        "reset" in report[1].err_message and report[4].err_message == "source not found"
    )
    assert read_target_objects(tmp_path) == {"t/one": b"1", "t/large": LARGE_CONTENT}


def test_multipart_copy_uses_ranged_reads_and_respects_max_workers(serve, files):
    (result,) = serve(
        {1: [("large", "large")]}, chunk_size=MIB, max_workers=4, checksum="y"
    )
    ranges = sorted(
        (event["start"], event["size"])
        for event in files.events("read")
        if event["name"] == "large"
    )
    assert ranges == [*[(part * MIB, MIB) for part in range(5)], (5 * MIB, 4)]
    assert len(files.events("upload")) == 4 + 1
    assert (result.parts, result.etag, result.checksum_crc32c) == (
        6,
        models.etag(LARGE_CONTENT, MIB),
        models.checksum(LARGE_CONTENT, MIB),
    )
    assert result.execution_time > 0


def test_etags_are_correct_above_and_within_max_parts(serve):
    for request_id, chunk_size in enumerate(
        [len(LARGE_CONTENT) // MAX_PARTS, len(LARGE_CONTENT) // MAX_PARTS + 1], 1
    ):
        result = serve(
            {request_id: [("large", "large")]}, chunk_size=chunk_size, max_workers=3
        )[-1]
        assert (result.parts > MAX_PARTS) == (
            request_id == 1
        ) and result.etag == models.etag(LARGE_CONTENT, chunk_size)


def test_duplicate_entries_share_one_upload(serve, files, tmp_path):
    report = serve(
        {1: [("one", "hot")] * 300, 2: [("two", "hot")], 3: [("one", "hot")] * 300}
    )
    assert [row.object_size for row in report] == [1] * 300 + [2] + [1] * 300
    assert len(files.events("upload")) == 2 and read_target_objects(tmp_path) == {
        "t/hot": b"1"
    }


def test_checksums_detect_corrupted_writes(serve, files, tmp_path):
    files.corrupt = b"tail"
    report = serve(
        {1: [("three", "three"), ("large", "large"), ("one", "one")]},
        chunk_size=MIB,
        checksum="true",
    )
    assert ["checksum" in (row.err_message or "") for row in report] == [
        True,
        True,
        False,
    ]
    assert read_target_objects(tmp_path) == {"t/one": b"1"}


@pytest.mark.parametrize(
    ("key", "headers"),
    [
        ("arn:aws:test", {ENCRYPTION_HEADER: "aws:kms", KEY_HEADER: "arn:aws:test"}),
        ("other", {ENCRYPTION_HEADER: "AES256"}),
    ],
)
def test_uploads_request_encryption(serve, files, key, headers):
    # The KMS key IDs are dummy test values.
    (result,) = serve({1: [("one", "one")]}, kms_key_arn=key)
    assert files.events("upload") == [{"kind": "upload", **headers}]
    assert (result.requested_encryption, result.kms_key_arn) == (
        headers[ENCRYPTION_HEADER],
        key,
    )


def test_invalid_target_paths_fail_without_affecting_other_copies(serve, tmp_path):
    report = serve(
        {
            1: [
                ("one", "../../escaped"),
                ("two", "../../escaped"),
                ("one", "x" * 300),
                ("one", "fine"),
            ]
        }
    )
    assert [row.status for row in report] == ["COPY_FAILED"] * 3 + [MATCHED]
    assert (
        read_target_objects(tmp_path) == {"t/fine": b"1"}
        and not (tmp_path / "escaped").exists()
    )


@pytest.mark.parametrize("step", ["upload", "commit"])
def test_task_retries_are_idempotent(serve, files, tmp_path, monkeypatch, step):
    monkeypatch.setattr(copying, "MAX_SERIAL_DELETES", 0)
    files.fatal = step
    report = serve(
        {1: [("one", "shared"), ("two", "shared"), ("large", "large")]},
        chunk_size=MIB,
        checksum="y",
    )
    assert [row.status for row in report] == [MATCHED] * 3
    assert read_target_objects(tmp_path) == {
        "t/shared": b"22",
        "t/large": LARGE_CONTENT,
    }
    assert len(files.events("commit")) == 2


def test_interrupted_transfer_resumes_without_repeating_completed_waves(
    spark, serve, copier, files, tmp_path, monkeypatch
):
    requests = {
        request_id: [
            ("one", f"own-{request_id}"),
            ("two" if request_id == 8 else "one", "shared"),
        ]
        for request_id in range(1, 9)
    }
    report_table = VersionedTable(spark, str(tmp_path / "report"))
    original_keep_last = copying.keep_last

    def interrupt_after_first_wave(*args):
        if report_table.exists() and not report_table.read().isEmpty():
            raise SimulatedInterruption
        return original_keep_last(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(copying, "keep_last", interrupt_after_first_wave)
        serve(requests, copier=replace(copier, wave_bytes=6))
    completed_ids = {row.request_id for row in report_table.read().collect()}
    upload_count = len(files.events("upload"))
    assert (
        0
        < len({pair for request_id in completed_ids for pair in requests[request_id]})
        < upload_count
    )
    assert copier.target.staging_folders() == []

    assert [row.status for row in serve(requests)] == [MATCHED] * 16
    pending_copies = {
        pair
        for request_id in requests.keys() - completed_ids
        for pair in requests[request_id]
    }
    assert len(files.events("upload")) - upload_count == len(pending_copies)
    assert read_target_objects(tmp_path) == {
        "t/shared": b"22",
        **{f"t/own-{request_id}": b"1" for request_id in requests},
    }

    snapshot_before = snapshot_files(tmp_path / "target")
    assert len(serve(requests)) == 16
    assert snapshot_files(tmp_path / "target") == snapshot_before


def test_resumed_transfer_skips_committed_copies(serve, files, tmp_path, monkeypatch):
    requests = {
        1: [("one", "a"), ("large", "b")],
        2: [("two", "c"), ("three", "never committed")],
    }

    def interrupt(*args):
        raise SimulatedInterruption

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(VersionedTable, "append", interrupt)
        serve(requests, chunk_size=MIB)
    (tmp_path / "target/t/never committed").write_bytes(b"old!")
    snapshot_before = snapshot_files(tmp_path / "target")
    upload_count = len(files.events("upload"))

    report = serve(requests, chunk_size=MIB)
    assert [row.status for row in report] == [MATCHED] * 4 and report[
        1
    ].etag == models.etag(LARGE_CONTENT, MIB)
    assert len(files.events("upload")) == upload_count + 1
    changed_files = (
        snapshot_files(tmp_path / "target").items() - snapshot_before.items()
    )
    assert [(name, content) for name, (_, content) in changed_files] == [
        ("t/never committed", b"tail")
    ]


def test_completed_transfer_clears_journal(spark, serve, tmp_path):
    serve({1: [("one", "a")]})
    assert VersionedTable(spark, str(tmp_path / "report/journal")).read().isEmpty()
    assert [row.status for row in serve({1: [("one", "a")], 2: [("two", "b")]})] == [
        MATCHED
    ] * 2
    assert read_target_objects(tmp_path) == {"t/a": b"1", "t/b": b"22"}


def test_lookups_are_retried_once_and_writes_three_times(serve, files, tmp_path):
    files.failing_lookups.update(one=1, two=2)
    files.failing_uploads = 3
    report = serve({1: [("one", "a"), ("two", "b")]})
    assert [row.status for row in report] == [
        MATCHED,
        "COPY_FAILED",
    ] and "slow down" in report[1].err_message
    assert read_target_objects(tmp_path) == {"t/a": b"1"}


def test_parts_are_written_in_place_on_local_target(
    serve, copier, tmp_path, monkeypatch
):
    staged_inodes = []
    original_keep_last = copying.keep_last

    def record_staged_inodes(*args):
        staged_inodes.extend(
            file.stat().st_ino
            for file in (tmp_path / "target").rglob("*")
            if file.is_file()
        )
        return original_keep_last(*args)

    monkeypatch.setattr(copying, "keep_last", record_staged_inodes)
    local_copier = replace(copier, target=ObjectStore(str(tmp_path / "target")))
    (result,) = serve(
        {1: [("large", "large")]},
        local_copier,
        chunk_size=MIB,
        max_workers=4,
        checksum="y",
    )
    assert staged_inodes == [(tmp_path / "target/t/large").stat().st_ino]
    assert read_target_objects(tmp_path) == {
        "t/large": LARGE_CONTENT
    } and result.checksum_crc32c == models.checksum(LARGE_CONTENT, MIB)


def test_request_ids_are_unique_across_callers_and_runs(spark):
    payloads_df = spark.createDataFrame([("a",), ("b",)], ["payload"])
    ids = [
        row.request_id
        for caller in ("retry", "retry", "mirror")
        for row in build_requests(payloads_df, caller).collect()
    ]
    assert len(set(ids)) == 6 and min(ids) > 1 << 32


def test_rejected_requests_are_quarantined_with_payload_and_errors(
    spark, data_dir, tmp_path
):
    transfer.validate_and_quarantine_requests(
        load_table(spark, data_dir, "transfer_requests"), str(tmp_path)
    )
    payloads = {
        row["request_id"]: row["payload"]
        for row in read_table_rows(data_dir, "transfer_requests")
    }
    expected = [
        (request_id, payload, errors)
        for request_id, payload in payloads.items()
        if (errors := models.get_payload_errors(payload))
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("request_id", "payload", "errors"),
        expected,
    )
