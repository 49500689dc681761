import base64
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.functions.crc32c import crc32c, part_crcs
from lakeferry.functions.digests import MultipartChecksum, MultipartEtag
from lakeferry.queries import objects
from tests.support import models
from tests.support.compare import assert_same_rows, read_table_rows


@pytest.mark.parametrize(
    ("data", "expected"),
    [
        (b"", 0),
        (b"123456789", 3808858755),
        (bytes(32), 2324772522),
        (b"\xff" * 32, 1655221059),
    ],
)
def test_crc32c_matches_published_test_vectors(data, expected):
    assert crc32c(data) == expected


@pytest.mark.parametrize(
    "length", [1, 4, 251, 252, 253, 256, 16_380, 16_381, 1_100_000]
)
def test_crc32c_across_block_boundaries(length):
    data = random.Random(length).randbytes(length)
    assert crc32c(data) == models.crc32c(data)


@given(st.binary(max_size=600), st.binary(max_size=600))
def test_crc32c_supports_incremental_updates(first, second):
    assert crc32c(second, crc32c(first)) == models.crc32c(first + second)


@given(st.binary(max_size=2000), st.integers(1, 700))
def test_part_crcs(data, part_size):
    assert part_crcs(data, part_size).tolist() == list(
        map(models.crc32c, models.cut(data, part_size))
    )


@given(st.lists(st.binary(max_size=40), max_size=6), st.integers(1, 30))
def test_multipart_digests_are_independent_of_chunk_boundaries(chunks, part_size):
    etag = MultipartEtag(part_size)
    checksum = MultipartChecksum(part_size)
    for chunk in chunks:
        etag.update(chunk)
        checksum.update(chunk)
    assert etag.finish() == models.etag(b"".join(chunks), part_size)
    assert base64.b64encode(
        checksum.end_segment().to_bytes(4)
    ).decode() == models.checksum(b"".join(chunks), part_size)


def test_reference_multipart_digests_match_known_values():
    assert models.etag(b"123456789", 4) == "393e928fcf5925fcbd3a06aaf20b2d38-3"
    assert models.checksum(b"123456789", 4) == "uSVqcA=="


def test_checksum_objects(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "source_objects"):
        digest_fns = (len, models.crc32c, models.checksum, models.etag)
        expected.append(
            (
                row["path"],
                *[
                    None if row["content"] is None else fn(row["content"])
                    for fn in digest_fns
                ],
            )
        )
    assert_same_rows(objects.checksum_objects(spark, data_dir), expected)


def test_checksum_parts(spark, data_dir):
    expected = [
        (
            row["path"],
            index + 1,
            index * 1024,
            index * 1024 + len(part) - 1,
            models.checksum(part),
            models.etag(part),
        )
        for row in read_table_rows(data_dir, "source_objects")
        for index, part in enumerate(models.cut(row["content"] or b"", 1024))
    ]
    assert_same_rows(objects.checksum_parts(spark, data_dir), expected)
