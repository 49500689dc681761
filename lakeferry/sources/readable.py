"""Interfaces that copy tasks use to read source objects."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class OpenObject(Protocol):
    """The subset of the Arrow file interface required for byte-range reads."""

    def size(self) -> int: ...

    def read_at(self, nbytes: int, offset: int) -> bytes: ...

    def close(self) -> None: ...


Opener = Callable[[str | None], OpenObject]


@dataclass(frozen=True)
class ObjectSource:
    """A source of objects that tasks can ``open`` by address, each at most ``max_object_bytes`` in size.

    An address is the object's path, unless ``addresses`` maps each ``source_path`` to an ``address``.
    ``max_total_bytes`` is an upper bound on the total bytes read, including repeated reads of an object.
    """

    open: Opener
    max_object_bytes: float = math.inf
    addresses: DataFrame | None = None
    max_total_bytes: float = math.inf

    def volume(self, num_copies: int, listed_bytes: float) -> float:
        """Estimate the bytes to copy: the listed total, capped by the source's known size limits."""
        return min(
            listed_bytes, num_copies * self.max_object_bytes, self.max_total_bytes
        )

    def with_address(self, copies: DataFrame) -> DataFrame:
        """Add the ``address`` of each row's ``source_path``. Adaptive query execution handles skew from hot sources."""
        if self.addresses is None:
            return copies.withColumn("address", F.col("source_path"))
        return copies.join(self.addresses, "source_path", "left")
