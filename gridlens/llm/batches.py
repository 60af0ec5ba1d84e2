"""Arrow batches of bounded size inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about `most` bytes each, but one row at least."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(most, batch.nbytes))
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)
