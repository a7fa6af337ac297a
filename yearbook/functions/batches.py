"""Helpers for building Arrow UDFs that process batches in bounded chunks of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from yearbook.runtime import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 1024 * 1024


def chunked_udf(
    setup: Callable[[], Callable], return_type: str
) -> Callable[..., Column]:
    """Create a chunked Arrow UDF that returns the SQL type ``return_type``.

    Each task calls ``setup`` once. It must return a function that takes one Arrow array per
    input column and returns one value per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = setup()
        for batch in batches:
            rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
            for offset in range(0, len(batch), rows_per_chunk):
                yield pa.array(
                    process_chunk(*batch.slice(offset, rows_per_chunk).flatten()),
                    arrow_type,
                )

    # Mark as nondeterministic so the optimizer does not copy the UDF into each filter on its result.
    udf = F.arrow_udf(process_batches, spark_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function with ``chunked_udf``. Array values are passed as NumPy arrays."""
    return chunked_udf(
        lambda: lambda *columns: list(map(func, *map(values, columns))), return_type
    )


def values(column: pa.Array) -> Sequence:
    """Return an Arrow array's row values. Lists become NumPy views, which are empty for nulls."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    flat_values = column.values.to_numpy(zero_copy_only=False)
    return [
        flat_values[start:end]
        for start, end in pairwise(column.offsets.to_numpy().tolist())
    ]
