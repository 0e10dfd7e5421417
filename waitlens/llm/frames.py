"""Small helpers shared by the text operators: free column names, Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def free_name(frame: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores appended until no column of the frame has that name."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_arrow_column(frame: DataFrame, name: str, kind: str,
                      compute: Callable[[pa.RecordBatch], pa.Array], most_bytes: int | None = None) -> DataFrame:
    """All columns of the frame and one more, which `compute` makes from each Arrow batch.

    `kind` is the new column's SQL type. With `most_bytes`, larger batches are computed in slices.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * min(1, (most_bytes or batch.nbytes) / max(1, batch.nbytes))))
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                yield pa.RecordBatch.from_arrays([*part.columns, compute(part)], [*part.schema.names, name])

    added = StructType.fromDDL(f"{name} {kind}").fields
    return frame.mapInArrow(run, StructType([*frame.schema.fields, *added]))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
