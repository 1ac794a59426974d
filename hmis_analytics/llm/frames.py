"""Arrow batches between Spark and numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: Rows of an id list that a join may send to every task; a longer one is shuffled.
SENT_ROWS = 1_000_000

#: Texts are worked on in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 1_000_000


def slices(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``SLICE_BYTES`` of text, and at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype="i8") // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def with_fields(
    frame: DataFrame,
    fields: dict[str, DataType],
    add: Callable[[pa.RecordBatch], list[pa.Array]],
    text_col: str | None = None,
) -> DataFrame:
    """Add columns computed per Arrow batch; input columns of the same names are replaced.

    ``add`` gives one array for each of ``fields``, in their order. With
    ``text_col`` the batches are first cut by the length of their texts.
    """
    taken = {name.lower() for name in fields}
    kept = [f for f in frame.schema.fields if f.name.lower() not in taken]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in fields.items())])
    names, added = [f.name for f in kept], list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col) if text_col else batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *add(batch)], [*names, *added])

    return frame.mapInArrow(run, schema)


def counted(ids: DataFrame) -> DataFrame:
    """A materialised list of ids, to be broadcast if its counted rows are few enough."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids
