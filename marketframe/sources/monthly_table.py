"""A large table partitioned by calendar month, so a merge rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.sources.filesystem import list_names
from marketframe.sources.versions import VersionLog


def format_month(date_col: Column | str = "trade_date") -> Column:
    """Format a date column as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def collect_distinct_months(df: DataFrame) -> set[str]:
    """Collect the distinct months of ``trade_date``. The result size is bounded by the date range."""
    return {
        month
        for (month,) in df.select("trade_date")
        .distinct()
        .select(format_month())
        .collect()
    }


class MonthlyTable:
    """A table at ``path``, partitioned by the month of ``trade_date``.

    Each month's current rows are plain Parquet files in one directory, so reads need no join or shuffle.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionLog(spark, path, "MonthlyTable")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.manifest() is not None

    def folders(self) -> dict[str, str]:
        """Map each non-empty month to its current partition directory. All other partition directories are obsolete."""
        month_versions = self._versions.required_manifest()["months"]
        return {
            month: f"{self._versions.folder(version)}/month={month}"
            for month, version in month_versions.items()
        }

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``months``. Later writes do not change the result."""
        schema = StructType.fromJson(self._versions.required_manifest()["schema"])
        partition_dirs = [
            path
            for month, path in self.folders().items()
            if months is None or month in months
        ]
        return self.spark.read.schema(schema).parquet(*partition_dirs)

    def replace(self, rows: DataFrame) -> MonthlyTable:
        """Overwrite the table with ``rows``."""
        return self._write(rows, staying={})

    def merge(self, changes: DataFrame, keys: Sequence[str]) -> MonthlyTable:
        """Upsert ``changes`` on ``keys``. Materialize ``changes`` first, as it is read several times.

        Only the affected partitions are read and rewritten, and they are committed atomically.
        """
        if not (months := collect_distinct_months(changes)):
            return self
        unchanged = self.read(months).join(changes, list(keys), "left_anti")
        month_versions = self._versions.required_manifest()["months"]
        return self._write(
            changes.unionByName(unchanged),
            {month: month_versions[month] for month in month_versions.keys() - months},
        )

    def _write(self, rows: DataFrame, staying: dict[str, int]) -> MonthlyTable:
        version = self._versions.start()
        version_dir = self._versions.folder(version)
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        rebalanced = rows.withColumn("month", format_month()).hint("rebalance", "month")
        rebalanced.write.parquet(version_dir, mode="append", partitionBy="month")
        written_months = [
            name.removeprefix("month=")
            for name in list_names(self.spark, version_dir)
            if name.startswith("month=")
        ]
        month_versions = dict(
            sorted((staying | dict.fromkeys(written_months, version)).items())
        )
        self._versions.finish(
            version, {"months": month_versions, "schema": rows.schema.jsonValue()}
        )
        return self
