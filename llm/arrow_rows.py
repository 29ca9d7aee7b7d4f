"""Working through Arrow batches row by row, for steps that stream over sorted partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 1 << 23
BATCH_ROWS = 10_000


def rows_of(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of all batches as one stream of tuples."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, sized: int) -> Iterator[pa.RecordBatch]:
    """Tuples packed into batches; a batch ends once column ``sized`` (bytes or null) holds a few megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized] or b"")
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
