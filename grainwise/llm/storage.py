"""Intermediate tables in the cluster's shared folder, and Arrow helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainwise.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Costly rows that several later steps read are computed once, and a lost
    executor takes nothing with it.
    """
    path = work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for functions that yield ``{column: values}`` dictionaries."""
    columns = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in function(batches):
            arrays = [_array(values[field.name], field.type) for field in arrow]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, columns)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def chunked(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``text``, one row at least.

    Working memory then follows the longest text, not the number of rows that
    Spark happens to put in a batch.
    """
    for batch in batches:
        start = size = 0
        for row, value in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
            if size and size + (value or 0) > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += value or 0
        if start < batch.num_rows:
            yield batch.slice(start)
