"""Helpers for processing Arrow record batches in bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row at which ``column`` reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        # Add a fixed per-row overhead so that empty values can't grow the buffer without bound.
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 8, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        ends, consumed_bytes + target_bytes - buffered_bytes
                    )
                )
                + 1,
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            start = stop
            buffered_bytes = buffered_bytes + ends[stop - 1] - consumed_bytes
            consumed_bytes = ends[stop - 1]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))[: len(values)]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_rows`` per batch without splitting a key across batches.

    The input must be sorted by ``key_column``, which must be an integer column.
    """
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key_column].to_numpy()
        boundaries = find_run_starts(keys)[int(keys[0] == last_key) :]
        start, last_key = 0, keys[-1]
        while (
            boundary_idx := np.searchsorted(
                boundaries, start + target_rows - buffered_rows
            )
        ) < len(boundaries):
            yield pa.concat_batches(
                [*buffer, batch.slice(start, boundaries[boundary_idx] - start)]
            )
            buffer = []
            buffered_rows = 0
            start = boundaries[boundary_idx]
        buffer.append(batch.slice(start))
        buffered_rows += len(batch) - start
    if buffer:
        yield pa.concat_batches(buffer)
