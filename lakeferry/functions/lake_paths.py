"""Expressions that derive tables and partitions from file paths and identify data files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.sql_text import literal

# Spark's placeholder for null and empty values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LakeLayout:
    """Directory layout of the tables in a data lake. Methods read the ``path`` and ``size`` columns.

    Only files under ``root`` are considered. ``table_level`` is the 1-based index of the path segment that
    names the table, starting at the bucket: level 3 under ``lake/raw`` makes ``lake/raw/orders`` a table.
    """

    root: str = ""
    table_level: int = 1

    def __post_init__(self) -> None:
        if self.table_level < max(1, self.prefix.count("/")):
            raise ValueError(
                f"table level {self.table_level} lies above the folder {self.root!r}"
            )

    @classmethod
    def of_table(cls, table_dir: str) -> LakeLayout:
        """Create a layout with ``table_dir`` as its only table."""
        return cls(table_dir, table_dir.strip("/").count("/") + 1)

    @property
    def prefix(self) -> str:
        return f"{self.root.strip('/')}/" if self.root else ""

    def in_table(self) -> Column:
        """Check whether the file is under a table directory, at any depth."""
        return F.col("path").startswith(self.prefix) & (
            F.size(F.split("path", "/")) > self.table_level
        )

    def holds_data(self) -> Column:
        """Check whether the file is in a table, is non-empty and has no path segment starting with ``_`` or ``.``."""
        return (
            self.in_table()
            & ~F.col("path").rlike(r"(?:\A|/)[_.]")
            & (F.col("size") > 0)
        )

    def table_name(self) -> Column:
        return F.expr(f"split_part(path, '/', {self.table_level})")

    def table_folder(self) -> Column:
        return F.substring_index("path", "/", self.table_level)

    def partition_spec(self) -> Column:
        """Return the slash-separated ``name=value`` directories under the table, or an empty string if none."""
        relative_path = (
            f"substr(path, length(substring_index(path, '/', {self.table_level})) + 1)"
        )
        return F.expr(
            f"array_join(regexp_extract_all({relative_path}, '/([^/=]+=[^/]*)(?=/)', 1), '/')"
        )


def partition_names(spec: str) -> Column:
    """Return the distinct keys of a partition spec."""
    return F.array_distinct(F.regexp_extract_all(spec, F.lit(r"(?:\A|/)([^/=]+)="), 1))


def partition_value(dir_path: str, name: str) -> str:
    """Build SQL that extracts the value of the first ``name=`` segment in a directory path, or null if absent."""
    pattern = literal(rf"(?:\A|/){re.escape(name)}=([^/]*)")
    return f"get(regexp_extract_all({dir_path}, {pattern}, 1), 0)"


def parent_folder(path: str) -> str:
    """Build SQL that extracts the parent directory: everything before the path's last slash."""
    return (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def stored_partition(value: Column) -> Column:
    """Normalize a partition value as Spark reads it back: empty strings and `NULL_PARTITION` become null."""
    return F.when(~value.cast("string").isin("", NULL_PARTITION), value)
