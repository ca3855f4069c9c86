"""Apply a Python generator to rows that each represent a file or a folder."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum Arrow bytes converted to Python objects at once, unless a single row is larger. Python
# objects use many times more memory than the Arrow data.
_MAX_CONVERSION_BYTES = 1 << 19


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    batch_size: int = 1000,
    size_of: Callable[[dict], int] = lambda record: 1,
) -> DataFrame:
    """Apply `transform` to each partition's rows as dicts. Missing output fields become null.

    Results are flushed to Spark once their total size, measured by `size_of`, reaches `batch_size`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in transform(
            record for batch in batches for record in _iter_records(batch)
        ):
            buffer.append(result)
            buffer_size += size_of(result)
            if buffer_size >= batch_size:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def _iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
    midpoint = len(batch) // 2
    if midpoint and batch.nbytes > _MAX_CONVERSION_BYTES:
        yield from _iter_records(batch[:midpoint])
        yield from _iter_records(batch[midpoint:])
    else:
        yield from batch.to_pylist()
