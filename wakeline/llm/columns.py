"""Row-wise text operators as one Arrow pass over a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text that one call of a row-wise function sees, beyond a single longer row.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of strings or lists into consecutive runs of at most ``limit`` bytes or items, or one row."""
    nested = pa.types.is_list(texts.type)
    sizes = pc.fill_null(pc.list_value_length(texts) if nested else pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield texts.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(texts):
        yield texts.slice(start)


def append_columns(df: DataFrame, inputs: str | Sequence[str], fields: Sequence[T.StructField],
                   start: Callable[[], Callable[..., Sequence[pa.Array]]], drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with columns computed row by row from its ``inputs`` columns.

    ``start`` runs once per task and returns the function from the input arrays
    to one array per field; it sees rows in runs bounded by the size of the
    first input. Other columns pass through unchanged. A column of ``df`` that
    has the name of a new field is replaced; ``drop`` names columns to leave out.
    """
    inputs = [inputs] if isinstance(inputs, str) else [*inputs]
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    schema = T.StructType([*kept, *fields])
    read = [*inputs, *(f.name for f in kept if f.name not in inputs)]
    types = [to_arrow_type(f.dataType) for f in fields]
    passed = [read.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(0)):
                rows = batch.slice(done, len(part))
                done += len(part)
                made = compute(*rows.columns[:len(inputs)])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in passed),
                     *(a if isinstance(a, pa.Array) and a.type == t else pa.array(a, t) for a, t in zip(made, types, strict=True))],
                    names=schema.names)

    return df.select(*[f"`{c}`" for c in read]).mapInArrow(run, schema)
