"""Rebatching of Arrow record batches within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `batch_size` rows without splitting a group across batches.

    This lets callers process many small groups in one vectorised step. The input must be sorted by
    the numeric `key` column, and group sizes must be bounded.
    """
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            keys = combined[key].to_numpy()
            if last_group_start := np.searchsorted(keys, keys[-1]):
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
    yield from pending
