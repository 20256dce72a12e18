"""Access to the input tables stored as one Parquet file (or folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread an input that has fewer splits than the cluster has cores.

    A small table stored as one file is read by one task, and the per-line
    parsing that follows would run on one core.  Large inputs have many splits
    already and are returned unchanged, so this never adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API (Spark Connect) keep the input as read
        return df
    return df if splits >= cores else df.repartition(cores, key)
