"""Pack many small records into binary rows to group them by bucket with less per-row overhead."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from pulsefold.llm.batches import (
    slice_binary,
    counts_to_offsets,
    flatten_bytes,
    run_lengths,
)

Records = Mapping[str, np.ndarray]

# Maximum number of packed rows per batch of records, which keeps rows from getting too small.
FAN_OUT = 2048


@dataclass(frozen=True)
class RecordPacker:
    """Packs records into rows of binary arrays for shuffling.

    Each record has a `bucket` less than `buckets` and the fields in `types`. With more than
    `FAN_OUT` buckets, a row initially covers a range of buckets. It is split further after a
    shuffle has colocated the rows for that range.
    """

    types: Mapping[str, type]
    buckets: int

    @property
    def schema(self) -> str:
        return ", ".join(["label bigint", *(f"{name} binary" for name in self._fields)])

    def pack(self, records: Records, level: int = 0) -> pa.RecordBatch:
        labels = (records["bucket"] // self._widths[level]).astype(
            self._fields["bucket"]
        )
        order = np.argsort(labels, kind="stable")
        offsets = counts_to_offsets(run_lengths(labels[order]))
        arrays = {
            name: slice_binary(records[name].astype(dtype)[order], offsets)
            for name, dtype in self._fields.items()
        }
        return pa.record_batch(
            {"label": labels[order[offsets[:-1]]].astype(np.int64), **arrays}
        )

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> Records:
        return {
            name: flatten_bytes(rows[name])[0].view(dtype)
            for name, dtype in self._fields.items()
        }

    def by_bucket(self, df: DataFrame) -> GroupedData:
        """Group packed rows by bucket."""
        for level in range(1, len(self._widths)):
            rebalanced = df.hint("rebalance", "label").sortWithinPartitions("label")
            df = rebalanced.mapInArrow(partial(self._divide, level=level), self.schema)
        return df.groupBy("label")

    def _divide(
        self, batches: Iterator[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        return (self.pack(self.unpack(batch), level) for batch in batches)

    @property
    def _fields(self) -> dict[str, type]:
        return {"bucket": np.min_scalar_type(self.buckets), **self.types}

    @property
    def _widths(self) -> list[int]:
        """Number of buckets covered by one row at each level."""
        widths = [1]
        while widths[0] * FAN_OUT < self.buckets:
            widths.insert(0, widths[0] * FAN_OUT)
        return widths
