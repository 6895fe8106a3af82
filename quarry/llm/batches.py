"""Helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarry.session import ship_package

# Text handled at once by a task; intermediate arrays are a small multiple of it.
BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text, or that many list
    elements, in ``column`` (one row at least)."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(rows: DataFrame, text_col: str, fields: str,
                compute: Callable[[pa.RecordBatch], Sequence[pa.Array]], drop: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the columns ``fields`` (a schema string) that ``compute`` makes of each block.

    Columns of these names are replaced, those in ``drop`` are read but not returned.
    """
    ship_package(rows.sparkSession)
    new = T._parse_datatype_string(fields).fields
    names = [c for c in rows.columns if c not in drop and c not in {f.name for f in new}]
    schema = T.StructType([*(rows.schema[c] for c in names), *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), *compute(block)], names=schema.names)

    return rows.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated integers ``start .. start + length - 1`` of every range."""
    total = int(lengths.sum())
    offsets = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - offsets, lengths)
