"""Publish bars as plain Parquet files, ``<folder>/yyyy-MM/part-NNNNN.parquet``, for any Parquet reader.

The files contain exactly the bars of the current edition, without duplicates. A new edition replaces the
files of changed months, each one atomically. Files are never deleted: a month without bars keeps empty
files. The ``_EDITION`` marker file records the published edition and whether it is complete.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.operators.partitioning import get_partition_count
from marketframe.sources.filesystem import (
    list_names,
    make_arrow_folder,
    overwrite_small_file,
)
from marketframe.sources.monthly_table import format_month
from marketframe.sources.scratch import checkpoint

PUBLISHED_BARS_SCHEMA = (
    "symbol STRING, trade_date DATE, open_price DOUBLE, adj_close DOUBLE, volume BIGINT"
)
EDITION_MARKER_FILE = "_EDITION"
ROWS_PER_FILE = 5_000_000


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read all data files under ``folder``, as an external reader would."""
    return spark.read.schema(PUBLISHED_BARS_SCHEMA).parquet(
        str(folder), recursiveFileLookup=True
    )


def publish_months(bars: DataFrame, folder: str, edition: int) -> set[str]:
    """Sync ``folder`` to contain exactly ``bars`` and return the months that were rewritten.

    Rerunning after an interruption rewrites only the months that still differ.
    """
    spark = bars.sparkSession
    schema = StructType.fromDDL(PUBLISHED_BARS_SCHEMA)
    uri = make_arrow_folder(spark, folder)
    bars = bars.select(*schema.names)
    file_schema = to_arrow_schema(schema)
    old_stats = _compute_monthly_checksums(read_published(spark, folder))
    new_stats = _compute_monthly_checksums(bars)
    changed_months = {
        month
        for month in old_stats.keys() | new_stats.keys()
        if old_stats.get(month) != new_stats.get(month)
    }

    def get_file_count(month: str) -> int:
        part_numbers = [
            int(name[5:-8])
            for name in list_names(spark, f"{folder}/{month}")
            if name.startswith("part-")
        ]
        return max(
            math.ceil(new_stats.get(month, [0])[0] / ROWS_PER_FILE),
            max(part_numbers, default=-1) + 1,
        )

    def write_part_file(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (month, part), (fs, root) = (
            value.as_py() for value in key
        ), FileSystem.from_uri(uri)
        fs.create_dir(f"{root}/{month}")
        temp_path = f"{root}/{month}/.{uuid.uuid4().hex}.draft"
        with pq.ParquetWriter(temp_path, file_schema, filesystem=fs) as writer:
            for batch in batches:
                writer.write_batch(
                    batch.filter(batch["trade_date"].is_valid()).select(
                        file_schema.names
                    )
                )
        fs.move(temp_path, f"{root}/{month}/part-{part:05d}.parquet")
        yield pa.record_batch({"month": [month]})

    file_counts = spark.createDataFrame(
        [(month, get_file_count(month)) for month in changed_months],
        "month STRING, files INT",
    )
    bucketed = bars.withColumn("month", format_month()).join(
        F.broadcast(file_counts), "month"
    )
    bucketed = bucketed.withColumn(
        "part", F.pmod(F.hash("symbol", "trade_date"), "files")
    )
    all_parts = file_counts.selectExpr(
        "month", "explode(sequence(0, files - 1)) AS part"
    )
    partitioned = bucketed.unionByName(all_parts, allowMissingColumns=True).repartition(
        get_partition_count(bars), "month", "part"
    )

    overwrite_small_file(
        spark, f"{folder}/{EDITION_MARKER_FILE}", f"{edition} incomplete\n"
    )
    checkpoint(
        partitioned.groupBy("month", "part").applyInArrow(
            write_part_file, "month STRING"
        )
    )
    overwrite_small_file(
        spark, f"{folder}/{EDITION_MARKER_FILE}", f"{edition} complete\n"
    )
    return changed_months


def _compute_monthly_checksums(bars: DataFrame) -> dict[str, tuple]:
    """Return the row count and an order-independent checksum for each month."""
    checksum = F.xxhash64(*bars.columns, F.col("volume").isNull()).cast(
        "decimal(28, 0)"
    )
    monthly_stats = bars.groupBy(format_month()).agg(F.count("*"), F.sum(checksum))
    return {month: tuple(stats) for month, *stats in monthly_stats.collect()}
