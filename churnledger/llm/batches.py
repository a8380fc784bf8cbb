"""Size-bounded chunking of Arrow text batches, so that Python worker memory does not grow with the input."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from churnledger.llm.ragged import Ragged

_CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 512


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` each to keep intermediate arrays small. Texts are never split."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    chunks = Ragged.of_runs(row_bytes, np.cumsum(row_bytes) // chunk_bytes)
    return [slice(start, end) for start, end in pairwise(chunks.offsets.tolist())]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks that each hold about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to about one megabyte of text at a time."""

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in chunk_slices(texts)]
        )

    return arrow_udf(compute_in_chunks, return_type)
