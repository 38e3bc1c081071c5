"""Shared infrastructure for streaming jobs: a file source, checkpointing and a ``foreachBatch`` sink."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.partitioning import (
    SHUFFLE_PARTITIONS_SETTING,
    get_partition_count,
)
from marketframe.session import changed_settings, is_local
from marketframe.sources.filesystem import require_paths
from marketframe.sources.tables import SCHEMAS

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# File and micro-batch sizing for ``replay``.
MAX_ROWS_PER_FILE = 500_000
MIN_FILES_PER_BATCH = 3
MAX_FILES_PER_TASK = 4


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of the input table ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def replay(
    df: DataFrame, table_name: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Write ``df`` to ``staging_dir``, which must not exist, and read it back as a stream, e.g. for a backfill.

    Rows arrive in ``num_batches`` micro-batches, or more if a batch would be too large for the cluster.
    """
    spark = df.sparkSession
    rows_per_file = min(
        math.ceil(df.count() / (num_batches * MIN_FILES_PER_BATCH)), MAX_ROWS_PER_FILE
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    num_files = spark.read.format("binaryFile").load(staging_dir).count()
    return read_stream(
        spark,
        staging_dir,
        table_name,
        min(
            math.ceil(num_files / num_batches),
            MAX_FILES_PER_TASK * get_partition_count(df),
        ),
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a stream of ``changes``, a micro-batch handler and a reader for its output.

    On restart Spark replays the uncommitted batch. Every ``apply_batch`` must be idempotent,
    so that no rows are lost or duplicated regardless of where the job stopped.
    """

    changes: DataFrame
    output_path: str
    apply_batch: Callable[[DataFrame], object]
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the job at ``trigger_interval`` (e.g. ``'30 seconds'``), or with ``availableNow`` if unset."""
        require_paths(output_path=self.output_path)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_path}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with changed_settings(self.changes.sparkSession, self._state_settings()):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _state_settings(self) -> dict[str, str]:
        """Return the state partition count and state store provider settings, which are fixed at the first start."""
        spark = self.changes.sparkSession
        settings = {SHUFFLE_PARTITIONS_SETTING: str(get_partition_count(self.changes))}
        if not is_local(spark):
            settings[STATE_STORE_SETTING] = (
                spark.conf.get(STATE_STORE_SETTING, None) or ROCKSDB_STATE_STORE
            )
        return settings

    def _on_batch(self, batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            self.apply_batch(batch)
        finally:
            batch.unpersist()
