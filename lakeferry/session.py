"""SparkSession setup and scratch storage shared by all executors."""

from __future__ import annotations

import io
import posixpath
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from lakeferry.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings that are fixed at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings required by the jobs; `prepare_session` applies them to any session.
RUNTIME_SETTINGS = {
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_prepared_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings, or return the active one."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare_session(builder.getOrCreate())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings and configure checkpointing. Repeated calls are no-ops."""
    if spark not in _prepared_sessions:
        for key, value in RUNTIME_SETTINGS.items():
            spark.conf.set(key, value)
        _configure_checkpoint_dir(spark)
        _prepared_sessions.add(spark)
    return spark


def _configure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory from ``spark.checkpoint.dir``. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not posixpath.dirname(current_dir or "").endswith(
        urlsplit(configured_dir).path.rstrip("/") or configured_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder URI under this application's shared checkpoint directory."""
    return f"{prepare_session(spark).sparkContext.getCheckpointDir()}/{prefix}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was submitted with --py-files and is already on the executors.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    archive_uri = f"{scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
    filesystem.write_bytes(archive_uri, buffer.getvalue())
    sc.addPyFile(archive_uri)
    _contexts_with_package.add(sc)


def isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the same catalog and SQL settings, but its own current database and temporary views."""
    session = spark.newSession()
    defaults = session.conf.getAll
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if defaults.get(key) != value
        and (key.startswith("spark.sql.catalog.") or spark.conf.isModifiable(key))
    }
    for key, value in {**inherited_settings, **(settings or {})}.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run one independent Spark action per item in a thread pool, under the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
