from __future__ import annotations

import os
import re
from pathlib import Path

import hypothesis
import pytest

from lakeferry.session import build_session
from tests.support import awkward_dataset

# Disable timing checks, which are unreliable with a busy JVM running alongside the tests.
hypothesis.settings.register_profile(
    "beside-spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("lakeferry-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added to every table."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_dataset.write(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic large datasets."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def partition_changes(spark, monkeypatch):
    """Record each partition ``ADD`` or ``DROP`` sent to the catalog, with the partition's folder."""
    changes, original_sql = [], spark.sql

    def spy_sql(statement: str, *args, **kwargs):
        if action := re.match(r"ALTER TABLE \S+ (ADD|DROP)", statement):
            changes.extend(
                (action[1], folder)
                for folder in re.findall(r"folder = '(.*?)'", statement)
            )
        return original_sql(statement, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", spy_sql)
    return changes
