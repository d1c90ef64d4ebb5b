"""Arrow batches in pieces of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Used in Python workers, which need not have this package installed: shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of ``batch`` whose first column, texts or lists, holds up to ``most`` bytes or values; larger rows come alone."""
    length = pc.list_value_length if pa.types.is_list(batch.column(0).type) else pc.binary_length
    sizes = np.cumsum(pc.fill_null(length(batch.column(0)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, to - at)
        at = to
