"""Row-wise helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ridgeline.session import ship_package

SMALL_ROWS = 100_000  # a table of narrow rows up to this count may be sent to every executor
SLICE_BYTES = 8_000_000  # rows worked on at once hold about this much; one row may hold more


def join_small(rows: DataFrame, other: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join with a table of narrow rows that is usually small. It is counted first: up to
    ``SMALL_ROWS`` rows go to every executor, and a larger table is joined by shuffling."""
    return rows.join(F.broadcast(other) if other.count() <= SMALL_ROWS else other, on, how)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of a bounded size, so long texts don't pile up."""
    rows = max(1, int(batch.num_rows * size / max(batch.nbytes, size)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def append_struct(df: DataFrame, name: str, fields: T.StructType, inputs: list[str],
                  make: Callable[[], Callable[..., dict]], size: int = SLICE_BYTES) -> DataFrame:
    """Add a struct column computed from Arrow batches; no rows move between tasks.

    ``make()`` runs once in each task and returns a function that takes the
    ``inputs`` as Arrow arrays and returns the values of each field. It gets about
    ``size`` bytes of rows at a time, so that what it builds stays small. All other
    columns pass through untouched. An existing column called ``name`` (in any case)
    is replaced, so that a table can be processed again.
    """
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c.lower() != name.lower()]
    places = [keep.index(c) for c in inputs]
    out = [df.schema.fields[df.columns.index(c)] for c in keep]
    schema = T.StructType([*out, T.StructField(name, fields)])
    kind = to_arrow_type(fields)
    names = [*keep, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, size) if batch.num_rows else ():
                got = work(*(part.column(i) for i in places))
                made = pa.StructArray.from_arrays([pa.array(got[f.name], type=f.type) for f in kind],
                                                  fields=list(kind))
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=names)

    return df.select(*[f"`{c}`" for c in keep]).mapInArrow(run, schema)
