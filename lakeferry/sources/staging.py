"""A hidden staging directory where tasks write uploads before they are committed as objects."""

from __future__ import annotations

import os
import posixpath
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JError
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from lakeferry.scaling import estimate_task_count, with_task_results
from lakeferry.sources import filesystem

STAGING_NAME_PATTERN = re.compile(r"_uploads-[0-9a-f]{32}")

_TASK_STOP_TIMEOUT_SECONDS = 30


@contextmanager
def new_staging(
    spark: SparkSession, file_system: fs.FileSystem, parent_dir: str
) -> Iterator[StagingArea]:
    """Create a staging directory and delete it, with any uncommitted uploads, on success or failure."""
    name = f"_uploads-{uuid.uuid4().hex}"
    staging_dir = posixpath.join(parent_dir, name)
    file_system.create_dir(staging_dir)
    spark.sparkContext.addJobTag(name)
    try:
        yield StagingArea(file_system, staging_dir)
    except BaseException:
        # Cancelled tasks keep writing briefly, so the delete may need to be retried.
        with suppress(Py4JError):
            spark.sparkContext.cancelJobsWithTag(name)
        for _ in range(_TASK_STOP_TIMEOUT_SECONDS):
            with suppress(OSError):
                file_system.delete_dir(staging_dir)
                break
            time.sleep(1)
        raise
    else:
        file_system.delete_dir(staging_dir)
    finally:
        spark.sparkContext.removeJobTag(name)


@dataclass(frozen=True)
class StagingArea:
    """Stages each upload attempt in its own file and commits it with a rename."""

    system: fs.FileSystem
    folder: str

    def create(
        self, metadata: dict[str, str] | None = None
    ) -> tuple[str, pa.NativeFile]:
        """Create a staged file and return its path and output stream."""
        task_dir = self._task_folder(TaskContext.get().partitionId())
        staged_path = f"{task_dir}/{uuid.uuid4().hex}"
        try:
            return staged_path, self.system.open_output_stream(
                staged_path, compression=None, metadata=metadata
            )
        except FileNotFoundError:
            # Not recursive, so a task that outlives its job can't recreate the staging directory.
            self.system.create_dir(task_dir, recursive=False)
            return staged_path, self.system.open_output_stream(
                staged_path, compression=None, metadata=metadata
            )

    def create_part(
        self, name: str, offset: int, metadata: dict[str, str]
    ) -> tuple[str, BinaryIO | pa.NativeFile]:
        """Like `create`, but for the part at ``offset`` of a multipart upload whose tasks share a hex ``name``.

        On a mounted file system all tasks write to the same file, so the parts need no concatenation.
        Other stores can't write at an offset, so each task gets its own file.
        """
        if not isinstance(self.system, fs.LocalFileSystem):
            return self.create(metadata)
        task_dir = self._task_folder(int(name[:2], 16))
        self.system.create_dir(task_dir, recursive=False)
        stream = os.fdopen(
            os.open(f"{task_dir}/{name}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        )
        stream.seek(offset)
        return f"{task_dir}/{name}", stream

    def commit(self, staged_path: str, target_path: str) -> None:
        """Move a staged file to its final path. Idempotent, so task retries are safe."""
        try:
            self.system.move(staged_path, target_path)
        except OSError:
            if (
                self.system.get_file_info(staged_path).is_file
                or not self.system.get_file_info(target_path).is_file
            ):
                filesystem.create_parent_dir(self.system, target_path)
                self.system.move(staged_path, target_path)

    def clear_in_tasks(self, spark: SparkSession) -> None:
        """Delete uncommitted uploads in parallel, for when there are too many for a single process."""

        def delete_task_dir(task: int) -> dict:
            with suppress(FileNotFoundError):
                self.system.delete_dir(self._task_folder(task))
            return {}

        task_ids = [
            int(info.base_name)
            for info in self.system.get_file_info(fs.FileSelector(self.folder))
        ]
        tasks_df = spark.range(
            0,
            max(task_ids, default=0) + 1,
            1,
            estimate_task_count(spark, len(task_ids)),
        ).toDF("task")
        with_task_results(
            tasks_df, ["task"], "cleared boolean", delete_task_dir
        ).count()

    def _task_folder(self, task: int) -> str:
        return f"{self.folder}/{task:d}"
