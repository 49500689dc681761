"""Test each streaming job with out-of-order rows, restarts between batches and a replay of the last batch."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from lakeferry.functions.lake_paths import LakeLayout
from lakeferry.operators.copying import Copier
from lakeferry.sources.object_store import ObjectStore
from lakeferry.streaming.copy_log import FailureBursts, HourlyMetrics
from lakeferry.streaming.lake import CatalogUpdate, CustomerIngest
from lakeferry.streaming.reports import CountryTotals
from lakeferry.streaming.requests import ContinuousTransfer, RequestIntake
from tests.support.compare import assert_same_rows
from tests.support.faulty_files import FaultInjectingHandler

START = datetime(2024, 3, 10, 2)
LAYOUT = LakeLayout("lake", 2)


def at(minutes, **timedelta_kwargs):
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    def run_batches(job, *batches):
        input_dir = str(tmp_path / "inbox")
        schema = StructType.fromDDL(job.input_schema)
        original_apply = job.apply

        def apply_then_fail(*args):
            original_apply(*args)
            raise RuntimeError("stopped before the batch was committed")

        for batch in batches:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
            if batch is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped before"
                ):
                    patch.setattr(job, "apply", apply_then_fail)
                    job.watch(input_dir).awaitTermination()
            job.watch(input_dir).awaitTermination()
        return job

    return run_batches


def create_request(request_id, *sources, **defaults):
    entries = [
        {"source_uri": f"gs://b/{source}", "target_uri": "s3://t/shared"}
        for source in sources
    ]
    return {
        "request_id": request_id,
        "received_at": at(request_id),
        "payload": json.dumps({"objects": entries, "defaults": defaults}),
    }


def test_request_intake(spark, folder, feed):
    accepted = create_request(1, "a", "a", checksum="y")
    rejected = create_request(2)
    job = feed(
        RequestIntake(spark, folder),
        [accepted, rejected, accepted],
        [accepted, rejected, create_request(3, "b")],
    )
    assert_same_rows(job.daily_counts(), [(START.date(), None, 2, 1, 3, 2)])
    assert_same_rows(
        job.quarantine.read().select("request_id", "errors"),
        [(2, ["$.objects:min_items"])],
    )


def test_continuous_transfer(spark, folder, feed, tmp_path):
    (tmp_path / "source/b").mkdir(parents=True)
    for name in ("old", "newer"):
        (tmp_path / "source/b" / name).write_text(name)
    handler = FaultInjectingHandler(tmp_path / "events", {})
    copier = Copier(
        ObjectStore(str(tmp_path / "source")),
        ObjectStore(str(tmp_path / "target"), system=handler.system()),
    )
    newer_request = create_request(5, "newer", "absent")
    job = feed(
        ContinuousTransfer(spark, folder, copier),
        [newer_request, create_request(6)],
        [create_request(1, "old"), newer_request, create_request(6)],
    )
    assert_same_rows(
        job.request_totals(),
        [(1, 200, 1, 0, 0, 3), (5, 200, 1, 0, 1, 5), (6, 400, 0, 0, 0, 0)],
    )
    assert (tmp_path / "target/t/shared").read_text() == "newer"
    assert len(handler.events("upload")) == 2


@pytest.mark.parametrize("compact_every", [16, 2])
def test_customer_ingest(spark, folder, feed, compact_every):
    job = feed(
        CustomerIngest(spark, folder, LAYOUT, compact_every),
        [
            ("lake/customer/new", at(9), "id,first_name\n1,Ann\n01,\n"),
            ("lake/other/a", at(9), "id\n7\n"),
        ],
        [("lake/customer/late", at(1), "first_name,id\nOld,1\nBo,2\nBad,x\n")],
    )
    expected = [(1, None, "lake/customer/new"), (2, "Bo", "lake/customer/late")]
    assert_same_rows(job.customers().select("id", "first_name", "path"), expected)
    assert_same_rows(job.quarantine.read().select("line"), [("Bad,x",)])
    assert job.layers.read().count() == (2 if compact_every == 2 else 3)


def test_catalog_update(spark, folder, feed):
    job = feed(
        CatalogUpdate(spark, folder, LAYOUT),
        [("lake/t/k=1/a", at(5), "b\n1\n2\n"), ("lake/t/_hidden", at(9), "z\n1\n")],
        [("lake/t/k=1/b", at(1), "b\n"), ("lake/t/c", at(2), "b,a\n1.5,x\n")],
    )
    assert_same_rows(
        job.partitions(),
        [("t", "k=1", 2, 8, 2, at(5), "a,b"), ("t", "", 1, 10, 1, at(2), "a,b")],
    )
    assert_same_rows(job.columns(), [("t", "a", "string"), ("t", "b", "double")])


def test_country_totals(spark, folder, feed):
    def create_report(location, day, country, confirmed, minute):
        values = location, day, country, confirmed, at(minute)
        return dict(
            zip(
                [
                    "location_key",
                    "report_date",
                    "country_code",
                    "new_confirmed",
                    "loaded_at",
                ],
                values,
            )
        )

    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    job = feed(
        CountryTotals(spark, folder),
        [
            create_report("a", january, "OLD", 5, 1),
            create_report("b", january, "NEW", 1, 9),
            create_report("a", march, None, None, 1),
        ],
        [
            create_report("a", january, "NEW", 2, 2),
            create_report("b", january, "OLD", 70, 3),
            create_report(None, january, "NEW", 9, 9),
        ],
    )
    assert_same_rows(
        job.daily_totals(), [("NEW", january, 2, 3), (None, march, 1, None)]
    )


def copy(copy_id, started_at, run_id=1, status="COPY_FAILED", **extra_fields):
    return {
        "copy_id": copy_id,
        "run_id": run_id,
        "started_at": started_at,
        "source_uri": "gs://b/k",
        "status": status,
        **extra_fields,
    }


def test_hourly_metrics(spark, folder, feed):
    first_copy = copy(1, at(59), object_size=4, execution_time=2.0)
    job = feed(
        HourlyMetrics(spark, folder),
        [first_copy, copy(2, at(60))],
        [first_copy, copy(3, at(0), execution_time=float("inf"))],
    )
    assert_same_rows(
        job.hours(),
        [(at(0), "COPY_FAILED", 2, 4, 2.0), (at(60), "COPY_FAILED", 1, 0, None)],
    )


def test_late_arriving_failure_merges_two_bursts(spark, folder, feed):
    month_end_failures = [
        copy(10 + i, datetime(2024, 1, 31, 23, 55) + timedelta(minutes=4 * i), i)
        for i in range(3)
    ]
    job = feed(
        FailureBursts(spark, folder),
        [
            copy(1, at(0)),
            copy(2, at(20), run_id=2),
            copy(3, at(30, microseconds=1)),
            *month_end_failures,
        ],
        [copy(4, at(25), status="COPY_SUCCESS_SIZE_MATCHED")],
        [copy(5, at(10)), copy(1, at(0))],
    )
    assert_same_rows(
        job.bursts(),
        [
            ("b", at(0), at(20), 3, 2),
            (
                "b",
                month_end_failures[0]["started_at"],
                month_end_failures[2]["started_at"],
                3,
                3,
            ),
        ],
    )
    assert job.bursts(min_failures=1).count() == 3


def test_unaffected_month_partitions_are_not_rewritten(spark, folder):
    def apply_batch(job, batch_id, rows):
        job.apply(
            job.with_state(spark.createDataFrame(rows, job.input_schema)), batch_id
        )

    december = datetime(2023, 12, 5)
    month_end = datetime(2024, 1, 31, 23, 55)
    metrics_job = HourlyMetrics(spark, folder)
    bursts_job = FailureBursts(spark, folder)
    for job, table in [
        (metrics_job, metrics_job.metrics),
        (bursts_job, bursts_job.series),
    ]:
        apply_batch(job, 0, [copy(1, december), copy(2, month_end)])
        files_before = table.read({"2023-12"}).inputFiles()
        apply_batch(job, 1, [copy(3, month_end + timedelta(minutes=10), run_id=2)])
        assert table.read({"2023-12"}).inputFiles() == files_before != []
    assert metrics_job.hours().count() == 3
    assert_same_rows(
        bursts_job.bursts(1),
        [
            ("b", december, december, 1, 1),
            ("b", month_end, month_end + timedelta(minutes=10), 2, 2),
        ],
    )


def test_deduplication_state_uses_rocksdb_with_changelog_checkpointing(
    spark, folder, tmp_path
):
    job = RequestIntake(spark, folder)
    input_dir = str(tmp_path / "inbox")
    spark.createDataFrame(
        [create_request(1, "one")], StructType.fromDDL(job.input_schema)
    ).write.parquet(input_dir)
    query = job.watch(input_dir, state_partitions=1)
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert list(tmp_path.glob("job/checkpoint/state/**/*.changelog"))
