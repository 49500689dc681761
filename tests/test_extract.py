from collections import Counter
from datetime import date, datetime

import pytest
from lakeferry.plans import extract
from lakeferry.plans.incremental import IncrementalExtract
from lakeferry.queries import warehouse, warehouse_sql
from lakeferry.sources import filesystem
from lakeferry.sources.connectors import dataset_source
from tests.support.compare import assert_same_rows, connect_duckdb, snapshot_files


class SimulatedInterruption(Exception):
    pass


def test_trial_extract_writes_ten_source_rows(spark, data_dir):
    extracted_counts = Counter(
        repr(tuple(row)) for row in warehouse.extract_to_lake(spark, data_dir).collect()
    )
    source_counts = Counter(
        map(repr, connect_duckdb(data_dir).sql(warehouse_sql.ALL_REPORTS).fetchall())
    )
    assert extracted_counts.total() == 10 and extracted_counts <= source_counts


def test_extract_preserves_files_from_previous_runs(spark, data_dir, tmp_path):
    def run_extract():
        source = dataset_source(data_dir, "countries")
        return extract.extract_to_lake(
            spark, "test", source, "select * from myDataSource limit 7", str(tmp_path)
        )

    run_extract()
    first_run_files = {
        name: file
        for name, file in snapshot_files(tmp_path).items()
        if name.endswith(".csv")
    }
    result = run_extract()
    assert (result.rows_written, result.read().count()) == (7, 14)
    assert first_run_files.items() <= snapshot_files(tmp_path).items()
    with pytest.raises(FileExistsError):
        extract.extract_full_table(
            spark, dataset_source(data_dir, "countries"), str(tmp_path)
        )


def test_extract_rejects_missing_arguments(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="job name, SQL"):
        extract.extract_to_lake(
            spark, "", dataset_source(data_dir, "countries"), None, str(tmp_path)
        )
    assert not snapshot_files(tmp_path)


@pytest.mark.parametrize(
    ("step", "calls"), [("write_json", 0), ("move_file", 1), ("write_json", 1)]
)
def test_incremental_extract_recovers_from_interruption_at_any_step(
    spark, tmp_path, monkeypatch, step, calls
):
    rows = [
        (number // 2, datetime(2024, 3, 10, 2, 30, 0, number // 2))
        for number in range(20)
    ]
    source_df = spark.createDataFrame(rows, "id int, loaded_at timestamp_ntz")
    job = IncrementalExtract(spark, str(tmp_path))
    assert job.run(source_df.where("id < 2")) == 4
    first_run_files = snapshot_files(tmp_path / "run_no=1")

    original_step = getattr(filesystem, step)
    allowed_calls = iter(range(calls))

    def fail_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise SimulatedInterruption
        original_step(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(filesystem, step, fail_after_allowed_calls)
        job.run(source_df)
    assert job.bookmark() == "2024-03-10 02:30:00.000001"

    assert [job.run(source_df), job.run(source_df)] == [16, 0]
    assert_same_rows(job.read(), [(*row, 1 if row[0] < 2 else 2) for row in rows])
    assert snapshot_files(tmp_path / "run_no=1") == first_run_files


def test_bookmark_does_not_advance_before_write(spark, tmp_path):
    with pytest.raises(RuntimeError):
        IncrementalExtract(spark, str(tmp_path)).save_bookmark()


def test_backfill_overwrites_only_target_partition_even_with_no_rows(spark, tmp_path):
    report_dates = [
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 2, 2),
        date(2024, 3, 1),
        None,
        None,
    ]
    source_df = spark.createDataFrame(
        enumerate(report_dates), "id int, report_date date"
    )
    initial_files = extract.extract_by_month(
        source_df.where("id % 2 = 0"), str(tmp_path)
    ).inputFiles()
    for _ in range(2):
        extract.backfill_month(source_df, str(tmp_path), "2024-01")
    backfilled_df = extract.backfill_month(
        source_df.where("id <> 4"), str(tmp_path), "2024-03"
    )
    assert_same_rows(
        backfilled_df.drop("report_date"),
        [(0, "2024-01"), (1, "2024-01"), (2, "2024-02"), (6, "unknown")],
    )
    assert len(set(initial_files) & set(backfilled_df.inputFiles())) == 2


def test_merge_reports_is_independent_of_batch_order(spark, tmp_path):
    report_date = date(2024, 1, 1)
    earlier_ts = datetime(2024, 1, 2)
    later_ts = datetime(2024, 1, 3)
    first_batch = [
        ("a", report_date, 9, earlier_ts),
        ("b", report_date, None, later_ts),
        (None, report_date, 1, earlier_ts),
    ]
    second_batch = [
        ("a", report_date, None, later_ts),
        ("b", report_date, -1, later_ts),
        ("a", date(2024, 2, 1), 2, later_ts),
    ]
    schema = "location_key string, report_date date, new_confirmed bigint, loaded_at timestamp_ntz"
    for name, batches in {
        "forwards": (first_batch, second_batch),
        "backwards": (second_batch, first_batch),
    }.items():
        output_dirs = str(tmp_path / name / "table"), str(
            tmp_path / name / "quarantine"
        )
        for batch in batches:
            merged_df = extract.merge_reports(
                spark.createDataFrame(batch, schema), *output_dirs, ["new_confirmed"]
            )
        assert_same_rows(merged_df, second_batch)
        assert_same_rows(spark.read.parquet(output_dirs[1]), first_batch[2:])
