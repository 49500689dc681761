"""Base class and shared helpers for streaming jobs.

Results must not depend on how late a row arrives, so no job uses a watermark, which would drop late
rows. Jobs that deduplicate redeliveries therefore keep every ID in Spark's state store, which
`StreamJob.watch` keeps on disk with RocksDB. Outputs are versioned tables, which ignore replayed batches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeferry.scaling import empty_frame, materialize
from lakeferry.session import isolated_session, prepare_session
from lakeferry.sources.versioned_table import VersionedTable

# Store state on disk instead of the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer key, keeping the first row for each key.

    Spark shuffles every duplicate to its key's state partition, so a hot key would cause skew.
    Duplicates within an Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder and resumes on restart."""

    # Input schema as a DDL string.
    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = prepare_session(spark)
        self.folder = folder

    def with_state(self, stream_df: DataFrame) -> DataFrame | None:
        """Apply the job's stateful transformations, or return None if it has none."""
        return None

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. A batch may be replayed after a restart."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every ``interval``; if omitted, process the available data and stop."""
        stateful_df = self.with_state(stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # AQE is disabled in the stream's session, so rebind the batch to the job's session.
            batch_df = empty_frame(self.spark, batch_df.schema).union(batch_df)
            # State must advance exactly once per batch, even if `apply` reads it repeatedly or not at all.
            self.apply(
                batch_df if stateful_df is None else materialize(batch_df)[0], batch_id
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            (stream_df if stateful_df is None else stateful_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .start()
        )

    def watch(
        self,
        input_path: str,
        files_per_batch: int = 1000,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Call `start` on a stream of the Parquet files arriving in ``input_path``.

        ``state_partitions`` is fixed on the first run and defaults to the number of shuffle partitions.
        """
        settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        reader = isolated_session(
            self.spark, STATE_SETTINGS | settings
        ).readStream.schema(self.input_schema)
        return self.start(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_path),
            interval,
        )

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        """Return a versioned table under the job's folder."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition_by)
