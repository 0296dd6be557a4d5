"""Arrow-batched passes over whole texts, in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text held as Python objects at a time; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20

PerSlice = Callable[[list[bytes]], list[pa.Array]]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = (np.flatnonzero(np.diff(group)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                with_rows: bool = False) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text is empty.

    ``with_rows`` adds the whole row as the struct ``row``, so that no other name can clash.
    """
    rows = [F.struct(*(docs[c] for c in docs.columns)).alias("row")] if with_rows else []
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), *rows)


def map_texts(texts: DataFrame, fields: str, start_task: Callable[[], PerSlice],
              keep_text: bool = False) -> DataFrame:
    """Adds the columns ``fields``, made of the UTF-8 texts of a slice at a time.

    ``start_task`` is called once in each task and returns the function from texts to columns.
    ``text`` itself is dropped unless ``keep_text``.  Rows keep their order and partition.
    """
    kept = [f for f in texts.schema.fields if keep_text or f.name != "text"]
    schema = StructType(kept + StructType.fromDDL(fields).fields)
    passed, names = [f.name for f in kept], schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_slice = start_task()
        for batch in batches:
            for part in slices(batch, "text"):
                made = per_slice(part.column("text").cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([*map(part.column, passed), *made], names=names)

    return texts.mapInArrow(run, schema)


def ragged(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as one list per row."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values)
