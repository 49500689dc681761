"""Incremental extract that appends only the rows loaded since its last run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.sources import filesystem
from lakeferry.sources.csv_files import read_csv, write_csv


@dataclass(frozen=True)
class IncrementalExtract:
    """Maintains a CSV folder with one ``run_no=`` partition per run and a bookmark (high-water mark).

    A run writes to a hidden staging folder, saves a commit marker, moves the files into their partition
    and then advances the bookmark. If it is interrupted before the marker is saved, no output is visible
    and the run is repeated. If it is interrupted later, a restart completes it without rewriting its rows.
    """

    spark: SparkSession
    folder: str
    bookmark_column: str = "loaded_at"

    def run(self, source: DataFrame) -> int:
        """Execute the next run, or resume an interrupted one, and return its row count."""
        row_count = self.land(source)
        self.save_bookmark()
        return row_count

    def land(self, source: DataFrame) -> int:
        """Stage and publish the source rows after the bookmark. This is the first phase of a run."""
        last_run = self._last_run()
        run = self._written_run(last_run["run_no"] + 1) or self._write(source, last_run)
        staging_folder = f"{self.folder}/{run['staged']}"
        for name in filesystem.list_child_names(staging_folder) if run["rows"] else ():
            filesystem.move_file(
                f"{staging_folder}/{name}",
                f"{self.folder}/run_no={run['run_no']}/{name}",
            )
        return run["rows"]

    def save_bookmark(self) -> None:
        """Advance the bookmark after a completed write. This is the second phase of a run."""
        run = self._written_run(self._last_run()["run_no"] + 1)
        if run is None:
            raise RuntimeError("the bookmark can only advance after a complete write")
        filesystem.write_json(f"{self.folder}/_bookmark.json", run)

    def bookmark(self) -> str | None:
        return self._last_run()["bookmark"]

    def read(self) -> DataFrame:
        """Return all extracted rows with their ``run_no``."""
        schema = StructType.fromJson(self._last_run()["schema"]).add(
            "run_no", "integer"
        )
        return read_csv(self.spark, self.folder, schema, ["run_no"])

    def _last_run(self) -> dict:
        return filesystem.read_json(f"{self.folder}/_bookmark.json") or {
            "run_no": 0,
            "bookmark": None,
        }

    def _written_run(self, run_no: int) -> dict | None:
        return filesystem.read_json(f"{self.folder}/_runs/{run_no}.json")

    def _write(self, source: DataFrame, last_run: dict) -> dict:
        bookmark_col = F.col(self.bookmark_column)
        if last_run["bookmark"] is not None:
            source = source.where(
                bookmark_col
                > F.lit(last_run["bookmark"]).cast(
                    source.schema[self.bookmark_column].dataType
                )
            )
        staging_subfolder = f"_staging/{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = source.observe(
            observation, F.max(bookmark_col).cast("string").alias("greatest")
        )
        row_count = write_csv(observed_df, f"{self.folder}/{staging_subfolder}")
        run = {
            "run_no": last_run["run_no"] + 1,
            "bookmark": observation.get["greatest"] or last_run["bookmark"],
            "rows": row_count,
            "staged": staging_subfolder,
            "schema": source.schema.jsonValue(),
        }
        filesystem.write_json(f"{self.folder}/_runs/{run['run_no']}.json", run)
        return run
