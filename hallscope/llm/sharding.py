"""Assignment of records to weighted shards that moves few records when shards are added.

Every record draws a number for each shard from a hash of its key and the shard number, and goes
to the shard with the highest draw (rendezvous hashing).  A new shard only wins records for itself:
no record moves between the old shards.  A shard's share of the records follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallscope.sources.tables import read_table

SHARDS = 24
SLICES = 256   # parts of a shard that are numbered separately


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of each key; ``weights`` gives every shard's relative size."""
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) * F.lit(2.0 ** -53)
        draws.append(F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, new_weight: float = 1.0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every record a shard and a slot in it.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``, ``law``, ``shard``,
    ``slot`` (numbered from 0 without gaps in each shard) and ``grown_shard``, the shard that the record
    would have with one more shard.  A null text has no bytes; rows with equal ids share a shard.
    Records are numbered in slices of a shard, and each slice starts after those before it.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.col(id_col)
    rows = docs.select(
        key, (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, new_weight]).alias("grown_shard"))
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(SLICES)))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_slice").orderBy(id_col, "text_crc32")
    return (rows.withColumn("_place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "_slice"])   # at most SLICES rows a shard
            .select(id_col, "size", "text_crc32", "law", "shard",
                    (F.col("_before") + F.col("_place")).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = (1.0,) * SHARDS, id_col: str = "doc_id") -> None:
    """Write the records as Parquet with one folder for each shard."""
    docs.withColumn("shard", rendezvous_shard(F.col(id_col), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards and slots of all documents."""
    return assign_shards(read_table(spark, data_dir, "documents"))
