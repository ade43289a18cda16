"""Arrow helpers that limit batch size to bound memory usage in Python tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 2**20


def slice_batches[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], max_bytes: int = _SLICE_BYTES
) -> Iterator[T]:
    """Split batches into consecutive slices of at most ``max_bytes``. An oversized row is yielded on its own."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from slice_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )
        elif len(batch):
            yield batch


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL string to an Arrow type. A column list becomes a struct."""
    return to_arrow_type(DataType.fromDDL(ddl))


def to_record_batch(rows: Iterable[tuple], row_type: pa.StructType) -> pa.RecordBatch:
    """Convert tuples to a record batch with the fields of ``row_type``."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))


def to_numpy_views(list_array: pa.ChunkedArray | pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    return [item.values.to_numpy() for item in list_array]


def make_arrow_udf(
    make_batch_fn: Callable[[], Callable[[list], list]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF. ``make_batch_fn`` runs once per non-empty task and returns a list-to-list function."""
    arrow_type = ddl_to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in slice_batches(batches):
            batch_fn = batch_fn or make_batch_fn()
            yield pa.array(batch_fn(batch.to_pylist()), arrow_type)

    return F.arrow_udf(apply, return_type)
