import pyarrow as pa

from lakeferry.llm.batches import rebatch_by_key
from lakeferry.llm.rows import deduplicate_by_id
from tests.llm.support import create_documents_df
from tests.support.compare import assert_same_rows


def test_deduplicate_keeps_one_row_per_non_null_id(spark):
    documents_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d")]
    )
    deduplicated_df = deduplicate_by_id(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "b"), (2, None), (3, "c")]
    )


def test_rebatch_does_not_split_keys_across_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    batches = pa.table({"key": keys, "text": ["x"] * len(keys)}).to_batches(2)
    assert [
        group["key"].to_pylist() for group in rebatch_by_key(batches, "key", 1)
    ] == [[1] * 5, [2], [3] * 3, [4]]
