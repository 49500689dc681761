"""A local file system that logs task I/O and injects configurable faults."""

from __future__ import annotations

import io
import json
import sys
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

# Python workers can't import the tests package, so pickle this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FaultInjectingHandler:
    """File system handler that logs I/O events and injects faults.

    ``failing_reads`` maps file names to the number of reads that fail. Writes containing the ``corrupt`` bytes are
    corrupted. A task's first attempt fails immediately after logging an event whose kind matches ``fatal``.
    """

    log: Path
    failing_reads: dict[str, int]
    corrupt: bytes | None = None
    fatal: str | None = None
    failing_lookups: dict[str, int] = field(default_factory=dict)
    failing_uploads: int = 0

    def system(self) -> fs.FileSystem:
        return _as_file_system(self)

    def events(self, kind: str) -> list[dict]:
        lines = self.log.read_text().splitlines() if self.log.exists() else []
        return [event for event in map(json.loads, lines) if event["kind"] == kind]

    def note(self, kind: str, **details) -> None:
        with self.log.open("a") as log:
            log.write(json.dumps({"kind": kind, **details}) + "\n")
        if kind == self.fatal and TaskContext.get().attemptNumber() == 0:
            raise SystemError("the executor is lost")

    def move(self, source: str, target: str) -> None:
        fs.LocalFileSystem().move(source, target)
        self.note("commit")

    def get_type_name(self) -> str:
        return "faulty"

    def get_file_info(self, paths: list[str]):
        for name in {Path(path).name for path in paths} & self.failing_lookups.keys():
            self.note("lookup", name=name)
            if (
                self.events("lookup").count({"kind": "lookup", "name": name})
                <= self.failing_lookups[name]
            ):
                raise OSError("please slow down")
        return fs.LocalFileSystem().get_file_info(paths)

    def get_file_info_selector(self, selector):
        return fs.LocalFileSystem().get_file_info(selector)

    def create_dir(self, path: str, recursive: bool) -> None:
        fs.LocalFileSystem().create_dir(path, recursive=recursive)

    def open_input_file(self, path: str):
        return pa.PythonFile(_FaultyReader(path, self), mode="r")

    def open_input_stream(self, path: str):
        return self.open_input_file(path)

    def open_output_stream(self, path: str, metadata):
        writer = _FaultyWriter(path, self)
        self.note(
            "upload",
            **{key.decode(): value.decode() for key, value in (metadata or {}).items()},
        )
        if self.failing_uploads and len(self.events("upload")) <= self.failing_uploads:
            raise OSError("the store is busy")
        return pa.PythonFile(writer, mode="w")

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(fs.LocalFileSystem(), name)


class _FileSystem(fs.PyFileSystem):
    def __reduce__(self):
        return _as_file_system, (self.handler,)


def _as_file_system(files: FaultInjectingHandler) -> fs.FileSystem:
    fs.FileSystemHandler.register(type(files))
    return _FileSystem(files)


class _FaultyReader(io.FileIO):
    def __init__(self, path: str, files: FaultInjectingHandler) -> None:
        super().__init__(path)
        self.files = files

    def read(self, size: int = -1) -> bytes:
        name = Path(self.name).name
        self.files.note("read", name=name, start=self.tell(), size=size)
        max_failures = self.files.failing_reads.get(name)
        if (
            max_failures
            and sum(event["name"] == name for event in self.files.events("read"))
            <= max_failures
        ):
            raise OSError("the connection was reset")
        return super().read(size)


class _FaultyWriter(io.FileIO):
    def __init__(self, path: str, files: FaultInjectingHandler) -> None:
        super().__init__(path, "w")
        self.corrupt = files.corrupt

    def write(self, data) -> int:
        return super().write(
            bytes(data).replace(self.corrupt, self.corrupt.upper())
            if self.corrupt
            else data
        )
