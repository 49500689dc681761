from datetime import datetime

from lakeferry.plans.listing import StoredListing
from tests.support.compare import assert_same_rows

SCHEMA = "path string, size bigint, modified_at timestamp_ntz"
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


def test_small_upserts_are_stored_as_deltas_and_compacted_at_threshold(spark, tmp_path):
    listing = StoredListing(spark, str(tmp_path))
    expected = {}

    def upsert_and_verify(rows, ignored=(), **options):
        listing.record(spark.createDataFrame([*rows, *ignored], SCHEMA), **options)
        expected.update({row[0]: row for row in rows})
        assert_same_rows(
            listing.read().select("path", "size", "modified_at"), expected.values()
        )
        return set(listing.read().inputFiles())

    base_files = upsert_and_verify([(f"b/{number}", 1, EARLY) for number in range(100)])
    upsert_and_verify([("b/1", 9, LATE), ("b/2", 9, LATE)])
    upsert_and_verify([("b/1", 3, EARLY)])
    upsert_and_verify(
        [("b/3", 4, LATE), ("b/new", 4, None)],
        ignored=[("b/2", 4, LATE)],
        only_newer=True,
    )
    assert base_files < upsert_and_verify(
        [(f"c/{number}", 5, LATE) for number in range(20)]
    )
    assert not base_files & upsert_and_verify([("b/1", 6, LATE)])
