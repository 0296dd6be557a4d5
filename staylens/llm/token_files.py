"""Token ids of a corpus as Parquet files, for selective reads of tokens or of metadata.

Rows are sorted by document id over all files.  ``doc_id``, ``start`` and ``n_tokens`` ascend
or are small, and are delta-encoded; the ids of a row group share one dictionary.  Row groups
and pages have set sizes, and the page indexes let a filter on ``doc_id`` skip pages of ids.
``start`` counts from the beginning of its file, so that files are written in one pass; the
reader adds what earlier files hold.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.batches import keyed_texts, map_texts, ragged
from staylens.llm.tokens import encoder, vocabulary_path
from staylens.session import checkpoint_root

WRITER_OPTIONS = {
    "parquet.writer.version": "v2",  # long and int columns without dictionary are delta-encoded
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encodes each whole text, ends it with the id 0, and writes the ids in ascending document id.

    Null texts are empty and hold the end id alone.  Null ids come first; rows that share an id
    are kept, in a fixed order.
    """
    vocabulary = vocabulary or vocabulary_path()
    texts = keyed_texts(docs, id_col, text_col).withColumn("tie", F.monotonically_increasing_id())

    def start_task():
        tokens, part, written = encoder(vocabulary), TaskContext.get().partitionId(), 0

        def encode(batch: list[bytes]) -> list[pa.Array]:
            nonlocal written
            ids, counts = tokens.encode(batch)
            starts = written + np.cumsum(counts) - counts
            written += len(ids)
            return [pa.array(np.full(len(batch), part, dtype=np.int32)), pa.array(starts),
                    pa.array(counts), ragged(ids, counts)]

        return encode

    (map_texts(texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"),
               "part int, start bigint, n_tokens bigint, ids array<int>", start_task)
     .drop("tie").write.options(**WRITER_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    rows = spark.read.parquet(path)
    # One row a file; ids are not read for it.
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = sizes.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"))


def checksums(rows: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replaces the ids by ``ids_crc32``: CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != ids_col]

    def run(batches):
        for batch in batches:
            lists = batch.column(ids_col)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(sums, pa.int64())],
                                             names=[*(f.name for f in kept), "ids_crc32"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "ids_crc32 bigint"])
    return rows.mapInArrow(run, schema)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each lies and what it holds."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return checksums(read_token_files(spark, path))
