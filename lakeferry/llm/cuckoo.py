"""Cuckoo filters: compact probabilistic sets of 64-bit hashes that support deletion.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
With four 16-bit fingerprints per bucket, the false positive rate is about 1 in 8,000.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from lakeferry.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_EVICTION_ROUNDS = 200


class CuckooFilter:
    """A cuckoo filter with a power-of-two bucket count. Each fingerprint is stored in one of two candidate buckets."""

    def __init__(self, table: bytes):
        self._buckets = (
            np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct hashes with a load factor of at most 0.5."""
        num_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if they don't fit, in which case the filter must be rebuilt."""
        fingerprints = _fingerprints(hashes)
        bucket_ids = hashes & (len(self._buckets) - 1)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS):
            if not len(fingerprints):
                return True
            buckets, first_indices = np.unique(bucket_ids, return_index=True)
            is_empty = self._buckets[buckets] == _EMPTY_SLOT
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(buckets)),
            )
            fingerprints[first_indices], self._buckets[buckets, slots] = (
                self._buckets[buckets, slots],
                fingerprints[first_indices],
            )
            fingerprints, bucket_ids = (
                fingerprints[fingerprints != _EMPTY_SLOT],
                bucket_ids[fingerprints != _EMPTY_SLOT],
            )
            bucket_ids = _alternate_bucket(
                bucket_ids, fingerprints, len(self._buckets) - 1
            )
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Remove previously inserted hashes."""
        fingerprints = _fingerprints(hashes)
        bucket_ids = hashes & (len(self._buckets) - 1)
        while len(fingerprints):
            in_bucket = (self._buckets[bucket_ids] == fingerprints[:, None]).any(axis=1)
            bucket_ids = np.where(
                in_bucket,
                bucket_ids,
                _alternate_bucket(bucket_ids, fingerprints, len(self._buckets) - 1),
            )
            buckets, first_indices = np.unique(bucket_ids, return_index=True)
            is_match = self._buckets[buckets] == fingerprints[first_indices, None]
            if not is_match.any(axis=1).all():
                raise KeyError("a hash to delete isn't in the filter")
            self._buckets[buckets, is_match.argmax(axis=1)] = _EMPTY_SLOT
            fingerprints = np.delete(fingerprints, first_indices)
            bucket_ids = np.delete(bucket_ids, first_indices)


class ShardedFilters:
    """Per-shard filters concatenated for vectorized lookups across all shards.

    A shard missing from ``tables`` is empty. A shard whose table is None wasn't loaded and may contain any hash.
    """

    def __init__(self, shards: int, tables: Mapping[int, bytes | None]):
        self._unknown = np.array(
            [tables.get(shard, b"") is None for shard in range(shards)]
        )
        shard_tables = [
            tables.get(shard) or bytes(2 * _SLOTS_PER_BUCKET) for shard in range(shards)
        ]
        bucket_counts = np.array(
            [len(table) // (2 * _SLOTS_PER_BUCKET) for table in shard_tables]
        )
        self._firsts = np.cumsum(bucket_counts) - bucket_counts
        self._masks = bucket_counts - 1
        self._buckets = np.frombuffer(b"".join(shard_tables), "<u2").reshape(
            -1, _SLOTS_PER_BUCKET
        )

    def may_hold(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        fingerprints = _fingerprints(hashes)
        masks = self._masks[shards]
        maybe_present = self._unknown[shards]
        for bucket_ids in (
            hashes & masks,
            _alternate_bucket(hashes & masks, fingerprints, masks),
        ):
            maybe_present |= (
                self._buckets[self._firsts[shards] + bucket_ids]
                == fingerprints[:, None]
            ).any(axis=1)
        return maybe_present


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return np.maximum((hashes >> 48).astype(np.uint16), 1)


def _alternate_bucket(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, masks: np.ndarray | int
) -> np.ndarray:
    return (bucket_ids ^ mix64(fingerprints.astype(np.int64)).view(np.int64)) & masks
