"""What the vector operators share: whole-number vectors in blocks of rows.

Components are scaled and floored to whole numbers, so distances and sums are exact and do not
depend on the order in which tasks add them up.  Blocks hold thousands of vectors in the narrowest
integer type that fits, which keeps shuffles small and lets numpy work on whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
LARGEST = 1 << 26  # larger components could overflow the 64-bit distance of a vector


def usable(vector: str, length: int) -> Column:
    """Whether the vector has ``length`` components, none of them null, NaN or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | x.isin(float("inf"), float("-inf")))
    return F.coalesce((F.size(vector) == length) & ~bad, F.lit(False))


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def packed(numbers: np.ndarray) -> bytes:
    """The numbers in the narrowest signed type that holds them all."""
    low, high = (int(numbers.min()), int(numbers.max())) if numbers.size else (0, 0)
    width = next(w for w in (1, 2, 4, 8) if -(1 << 8 * w - 1) <= low and high < 1 << 8 * w - 1)
    return numbers.astype(f"<i{width}").tobytes()


def unpacked(data: bytes, *shape: int) -> np.ndarray:
    """What :func:`packed` made of an array of this shape, as 64-bit numbers."""
    count = int(np.prod(shape))
    return np.frombuffer(data, f"<i{len(data) // count if count else 1}").astype(np.int64).reshape(shape)


def row_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in blocks of at most BLOCK_VECTORS, each with its vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            rows = batch.slice(start, BLOCK_VECTORS)
            matrix = rows[column].flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
            if np.abs(matrix).max() > LARGEST:
                raise ValueError(f"scaled vector components must not exceed {LARGEST}")
            yield rows, matrix


def first_vectors(vectors: DataFrame, count: int, key: Column) -> list[list[int]]:
    """The ``count`` vectors with the smallest keys, in order.  Null keys come last, and equal ones
    are ordered by their components."""
    return [r["vector"] for r in vectors.orderBy(key.asc_nulls_last(), "vector").limit(count).collect()]
