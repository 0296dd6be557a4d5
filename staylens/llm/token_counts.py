"""Counts tokens per document in flat token files that have no index.

A flat file holds 16-bit little-endian token ids, one document after another, each closed by an end
id.  The files are one long stream: a document may begin in one file and end in a later one.

Spark's text reader hands out byte ranges of files, so a file may have any size.  It cuts them after
a byte with which no end id begins; no end id is ever cut in two.  Each range is searched for end ids
as vectors.  A range doesn't know whether it begins with a whole id or with the second half of one,
so it is searched both ways.  A prefix scan over one small row per range then tells which way is
right, how many ids and documents come before it, and where the document that is open there began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.session import written

RANGE = "path string, first bigint, size bigint, held bigint, ends array<array<bigint>>"


def _ends(end_id: int, cut: bytes):
    """Bytes held by each range, and where end ids end in it if ids begin at even or at odd places."""
    def row(key: tuple, held: int, ends: tuple[list, list]) -> pa.RecordBatch:
        both = [np.concatenate([np.zeros(0, np.int64), *found]) for found in ends]
        values = [[key[0]], [key[1]], [key[2]], [held], [both]]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)],
                                          names=["path", "first", "size", "held", "ends"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, ends = None, 0, ([], [])
        for batch in batches:
            runs = batch.column("first").to_numpy(), batch.column("path").dictionary_encode().indices.to_numpy()
            changes = np.flatnonzero((np.diff(runs[0]) != 0) | (np.diff(runs[1]) != 0)) + 1
            for a, b in zip([0, *changes], [*changes, batch.num_rows], strict=True):
                if a == b:
                    continue
                here = tuple(batch.column(c)[a].as_py() for c in ("path", "first", "size"))
                if here != key:
                    if key:
                        yield row(key, held, ends)
                    key, held, ends = here, 0, ([], [])
                content = cut.join([*batch.column("line").slice(a, b - a).to_pylist(), b""])
                for way in (0, 1):
                    skipped = (way - held) % 2
                    ids = np.frombuffer(content, "<u2", (len(content) - skipped) // 2, skipped)
                    ends[way].append(held + skipped + 2 * (np.flatnonzero(ids == end_id) + 1))
                held += len(content)
        if key:
            yield row(key, held, ends)

    return run


def document_token_counts(spark: SparkSession, folder: str, end_id: int = 0) -> DataFrame:
    """One row per document: ``document`` (its number, from 0), ``start``, ``n_tokens`` (with the end id).

    ``start`` counts the ids of all documents before it.  Files are taken in the order of their
    names.  Empty files and folders hold no documents; ids after the last end id are none either,
    nor is half an id at the end of a file.
    """
    cut = b"\n" if end_id % 256 != ord("\n") else b"\t"
    lines = spark.read.option("lineSep", cut.decode()).text(folder).select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("first"), F.col("_metadata.file_size").alias("size"))
    found = written(lines.mapInArrow(_ends(end_id, cut), RANGE))

    # The reader leaves out a byte order mark at the start of a file, and ends the last line in any case.
    in_file = Window.partitionBy("path")
    marked = F.when(F.sum("held").over(in_file) < F.col("size"), F.lit(3)).otherwise(F.lit(0))
    previous = in_file.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    ranges = found.withColumn("at", marked + F.coalesce(F.sum("held").over(previous), F.lit(0)))
    ends = F.transform(F.get("ends", F.pmod("at", F.lit(2)).cast("int")), lambda e: (e + F.col("at")).cast("bigint"))
    ranges = written(ranges.select("path", "first", "at", F.floor(F.col("size") / 2).alias("ids"),
                                   F.transform(ends, lambda e: F.shiftright(e, 1)).alias("ends")))

    earlier = Window.orderBy("path", "first").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    is_first = F.row_number().over(in_file.orderBy("first")) == 1
    sizes = (ranges.select("path", "first", F.when(is_first, F.col("ids")).otherwise(0).alias("ids"),
                           F.size("ends").alias("closed"), F.try_element_at("ends", F.lit(-1)).alias("last"))
             .withColumn("before", F.sum("ids").over(Window.orderBy("path", "first")) - F.max("ids").over(in_file)))
    blocks = sizes.select("path", "first", "before", F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias("documents"),
                          F.coalesce(F.max(F.col("before") + F.col("last")).over(earlier), F.lit(0)).alias("open"))
    begins = F.concat(F.array("open"), F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda e: e + F.col("before")))
    return (ranges.where(F.size("ends") > 0).join(blocks, ["path", "first"])
            .select("documents", "before", F.posexplode(F.arrays_zip(begins.alias("start"), F.col("ends").alias("end"))))
            .select((F.col("documents") + F.col("pos")).alias("document"), F.col("col")["start"].alias("start"),
                    (F.col("before") + F.col("col")["end"] - F.col("col")["start"]).alias("n_tokens")))
