"""Convert between Arrow record batches and plain tuples for sequential row processing in bounded memory."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

from triplemill.llm.arrays import SLICE_BYTES

_MAX_BATCH_ROWS = 10_000


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batches(
    rows: Iterable[tuple], **column_types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of bounded size with the given column names and types."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, bytes | str | list)
        )
        if buffer_size >= SLICE_BYTES or len(buffer) == _MAX_BATCH_ROWS:
            yield rows_to_batch(buffer, **column_types)
            buffer, buffer_size = [], 0
    if buffer:
        yield rows_to_batch(buffer, **column_types)


def rows_to_batch(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.RecordBatch:
    """Convert rows to a single record batch."""
    return pa.record_batch(
        list(zip(*rows, strict=True)) or [[]] * len(column_types),
        schema=pa.schema(column_types),
    )
