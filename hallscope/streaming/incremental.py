"""Incremental ingestion of daily result lines with Structured Streaming.

Files of raw daily lines land in a source folder as they are written.  Each
micro-batch stores the store-days it sees for the first time and never revises
a stored one:

* a file counts only if its name is a valid ``YYYY-MM-DD.csv`` date;
* a ``root`` file is used only if no ``public_data`` file of the same store
  arrived before it (arrival order = written_at, then folder, then file name);
* of the usable files of a new store-day, the first to arrive supplies its rows;
* the rows are cleaned and de-duplicated exactly as in batch ingestion.

Everything a batch writes is keyed by its batch id and written with dynamic
partition overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.  A store-day counts as done only through the ``done``
rows of committed batches, which are written after the batch's facts.

What a batch reads of the past does not grow with the history: the stored days of
the months that it touches, and the first public arrival of each store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.operators.aggregates import _trunc_mean
from hallscope.operators.joins import bounded_broadcast
from hallscope.session import path_exists
from hallscope.sources import daily_lines

LINE_SCHEMA = ("row_ord bigint, store string, folder string, file_name string, line_no int, model string, "
               "unit_raw string, net_raw string, games_raw string, bb_raw string, rb_raw string, "
               "combined_raw string, payout_raw string, written_at timestamp_ntz")


def read_parts(spark: SparkSession, table: str, parts: list[str], schema: str) -> DataFrame:
    """The given partition folders of a stored table, without listing any other; missing ones are empty."""
    found = [f"{table}/{part}" for part in parts if path_exists(spark, f"{table}/{part}")]
    reader = spark.read.schema(schema).option("basePath", table)
    return reader.parquet(*found) if found else spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch_id").parquet(path))


ARRIVAL = "struct<written_at:timestamp_ntz,folder:string,file_name:string>"
PUBLIC_STATE = f"store string, first_public {ARRIVAL}, batch_id bigint"
FACT_STATE = "store string, biz_date date, net bigint, games bigint, batch_id bigint"
DONE_STATE = "store string, biz_date date, month string, batch_id bigint"


def process_batch(lines: DataFrame, batch_id: int, target: str) -> None:
    """Store the new store-days of one micro-batch (see the module docstring)."""
    spark = lines.sparkSession
    files = lines.groupBy("store", "folder", "file_name").agg(F.max("written_at").alias("written_at"))
    files = daily_lines.with_file_date(files).where(F.col("biz_date").isNotNull())
    month = F.date_format("biz_date", "yyyy-MM")
    files = files.withColumn("month", month).cache()          # one row a file, unlike the lines
    months = sorted(r["month"] for r in files.select("month").distinct().collect())
    done = read_parts(spark, f"{target}/state/done", [f"month={m}" for m in months], DONE_STATE).where(F.col("batch_id") < batch_id)
    seen = read_parts(spark, f"{target}/state/public", [""], PUBLIC_STATE).where(F.col("batch_id") < batch_id)

    arrival = F.struct("written_at", "folder", "file_name")
    before = seen.groupBy("store").agg(F.min("first_public").alias("_before"))
    now = files.where(F.col("folder") == daily_lines.PUBLIC_FOLDER).groupBy("store").agg(F.min(arrival).alias("_now"))
    first_public = before.join(now, "store", "full").withColumn("_first_public", F.least("_before", "_now"))
    usable = (files.join(first_public, "store", "left")
              .where((F.col("folder") == daily_lines.PUBLIC_FOLDER) | F.col("_first_public").isNull()
                     | (F.col("_first_public") > arrival)))
    new = usable.join(done.select("store", "biz_date"), ["store", "biz_date"], "left_anti")
    first = new.groupBy("store", "biz_date").agg(F.min(arrival).alias("_a"))
    chosen = first.select("store", "biz_date", F.col("_a.folder").alias("folder"),
                          F.col("_a.file_name").alias("file_name")).cache()

    picked = lines.join(bounded_broadcast(chosen), ["store", "folder", "file_name"])      # one row a file, with its date
    _write_batch(daily_lines.clean_and_keep_last(picked), f"{target}/facts", batch_id)
    # Totals come from the facts just committed, not from a second pass over the lines.
    facts = read_parts(spark, f"{target}/facts", [f"batch_id={batch_id}"], FACT_STATE)
    totals = facts.groupBy("store", "biz_date").agg(
        F.count(F.lit(1)).alias("units"), F.sum("net").alias("total_net"), F.sum("games").alias("_g"))
    totals = totals.select("store", "biz_date", "units", "total_net",
                           _trunc_mean(F.col("total_net"), F.col("units")).alias("mean_net"),
                           _trunc_mean(F.col("_g"), F.col("units")).alias("mean_games"))
    _write_batch(totals, f"{target}/totals", batch_id)
    # Recorded last: a store-day is done only once its facts are committed.
    _write_batch(chosen.select("store", "biz_date", month.alias("month")), f"{target}/state/done", batch_id, "month")
    earlier = first_public.where(F.col("_before").isNull() | (F.col("_now") < F.col("_before")))
    _write_batch(earlier.select("store", F.col("_now").alias("first_public")), f"{target}/state/public", batch_id)
    for cached in (chosen, files):
        cached.unpersist()


def ingest_incremental(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int = 1000) -> None:
    """Process every file now in ``source`` (resuming from ``checkpoint``), then stop."""
    stream = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(source))
    query = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stored_facts(spark: SparkSession, target: str) -> DataFrame:
    """The fact table built so far."""
    return spark.read.parquet(f"{target}/facts").drop("batch_id").select(*daily_lines.FACT_COLUMNS)


def stored_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per store-day totals, each added once when its store-day was stored."""
    return spark.read.parquet(f"{target}/totals").drop("batch_id")
