"""Small helpers for functions that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def texts_of(column) -> list[bytes]:
    """The values of an Arrow string column as UTF-8; NULL counts as empty."""
    return [v if v is not None else b"" for v in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``size`` bytes, so that no task holds the results of a whole batch."""
    step = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)
