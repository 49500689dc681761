"""Read external tables through any Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeferry.session import prepare_session
from lakeferry.sources import filesystem


@dataclass(frozen=True)
class Source:
    """A connector's format name and its options, such as ``path``, ``table`` or ``url``."""

    format: str
    options: Mapping[str, str] = field(repr=False)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read an external table with its source schema. Filters and projections are pushed down to the connector."""
    return (
        prepare_session(spark)
        .read.format(source.format)
        .options(**source.options)
        .load()
    )


def dataset_source(data_dir: str, table: str) -> Source:
    """Return the `Source` for a table in ``data_dir``, which holds one Parquet file or folder per table."""
    return Source(
        "parquet",
        {"path": f"{filesystem.to_absolute_location(data_dir)}/{table}.parquet"},
    )


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_source(spark, dataset_source(data_dir, table))
