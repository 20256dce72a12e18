"""Token ids of a corpus as ORC files, in document order.

Each row holds one document: its id, its place among the tokens of its file part, its
number of tokens and the token ids.  ORC stores the ids run-length encoded in stripes,
which separate tasks read, with minimum and maximum per row group and a Bloom filter on
the document id, so a lookup of a few documents skips the other stripes.  A small table
beside the data gives the first token of each part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallscope.llm.hashing import text_steps
from hallscope.llm.tokens import encoder, tokenizer_path
from hallscope.session import fresh_dir
from hallscope.sources.tables import read_table

END_ID = 0
STRIPE_BYTES = 32 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write it under ``path`` in ascending id order.

    A null or empty text has only the end id.  Null ids come first; rows that share an id
    stand next to each other.  An empty table gives empty files.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, data, offsets in text_steps(batch.column(1)):
                rows = len(offsets) - 1
                ids, ends = encoder(tokenizer_file).encode(data, offsets, end_id)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, rows), "part": pa.array(np.full(rows, part, np.int32)),
                    "start_in_part": pa.array(start + ends[:-1]), "n_tokens": pa.array(np.diff(ends)),
                    "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                          pa.array(ids.view(np.int32)))})
                start += int(ends[-1])

    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id", F.length("text")).sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, f"doc_id {id_type}, part int, start_in_part long, n_tokens long, token_ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", 1000)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(f"{path}/tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)   # one row per written part
    sums = docs.sparkSession.read.orc(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    (sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_token"))
     .write.orc(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the tokens of all documents before.  Filters on ``doc_id`` reach the files.
    """
    parts = F.broadcast(spark.read.orc(f"{path}/parts"))   # two numbers per written part
    return spark.read.orc(f"{path}/tokens").join(parts, "part").select(
        "doc_id", (F.col("first_token") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends, values = ids.offsets.to_numpy(), np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")
            sums = [zlib.crc32(values[i:j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(
        checksum, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of the documents, read them back and describe each document in them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return id_checksums(read_token_files(spark, path))
