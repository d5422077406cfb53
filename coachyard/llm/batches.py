"""NumPy and Arrow helpers for batch processing on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with up to ``chunk_bytes`` of ``text``, plus at most one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = sizes_to_offsets(sizes)[:-1] // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow would otherwise retain the largest chunk's memory.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def pack_runs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive segments as binary values, which Spark transfers much faster than lists."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def unpack_runs(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary values into a single flat array, skipping nulls."""
    return np.frombuffer(
        b"".join(packed.drop_null().to_numpy(zero_copy_only=False)), dtype
    )
