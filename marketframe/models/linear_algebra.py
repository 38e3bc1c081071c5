"""Matrix products on the row-distributed, symbols-by-dates return matrix.

Only arrays whose size depends on the number of dates are transferred between the driver and the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from marketframe.functions.matrices import centre_rows, build_return_matrix

MatrixFunction = Callable[[np.ndarray], np.ndarray]


class CentredReturnMatrix:
    """Return histories (``days``, ``moves``) aligned to a shared calendar, then zero-filled and mean-centred by row.

    Every operation rescans the histories, so they should be checkpointed.
    """

    def __init__(self, histories: DataFrame):
        self.histories = histories
        self.calendar = np.sort(
            histories.selectExpr("explode(days) AS day")
            .distinct()
            .toArrow()["day"]
            .to_numpy()
        )

    def sum_over_rows(self, aggregate_fn: MatrixFunction) -> np.ndarray:
        """Sum ``aggregate_fn(rows)`` over all row batches, first within each partition and then by tree reduction."""
        calendar = self.calendar
        zero = aggregate_fn(np.empty((0, len(calendar))))

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (
                    aggregate_fn(centre_rows(build_return_matrix(batch, calendar)))
                    for batch in batches
                ),
                zero,
            )
            yield pa.record_batch([[total.tobytes()]], ["total"])

        partial_sums = self.histories.select("days", "moves").mapInArrow(
            sum_partition, "total BINARY"
        )
        return (
            partial_sums.rdd.map(lambda row: np.frombuffer(row.total))
            .treeReduce(np.add, depth=3)
            .reshape(zero.shape)
        )

    def with_row_values(self, **column_fns: MatrixFunction) -> DataFrame:
        """Add one column to the histories for each function, which must return one number per row."""
        calendar = self.calendar

        def append_columns(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = centre_rows(build_return_matrix(batch, calendar))
                values = [fn(rows) for fn in column_fns.values()]
                yield pa.record_batch(
                    [*batch.columns, *values], [*batch.column_names, *column_fns]
                )

        new_fields = (StructField(name, DoubleType()) for name in column_fns)
        return self.histories.mapInArrow(
            append_columns, StructType([*self.histories.schema.fields, *new_fields])
        )
