"""Draws the documents that look most like target texts, by importance resampling.

Words and word pairs are counted in hash buckets over the whole corpus and over the target texts.  A
bucket's gain is the logarithm of how much likelier it is in the target; a document's weight is the mean
gain of its features, and random noise turns the highest weights into a weighted draw without repeats.

Buckets are CRC-32 checksums.  The distinct features of a step of texts are grouped by their length in
bytes, each group is one matrix of bytes, and the checksums of a whole group advance column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.hashing import mix, text_steps, words
from hallscope.operators.ranking import ordinal_rank
from hallscope.session import materialize
from hallscope.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20        # shorter documents are never drawn
DRAWN_PERCENT = 25
SEED = 7
MATRIX_BYTES = 256    # longer features are too few for a matrix to pay

# A word holds digits, letters a-z (A-Z count as them) and all characters beyond ASCII.
_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[_SEPARATOR] = ord(" ")


def _crc_table() -> np.ndarray:
    """What each byte does to a checksum, for the reversed polynomial of CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice of ``data``, grouped by size."""
    out = np.empty(len(starts), dtype=np.uint32)
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
        group = order[lo:hi]
        size = int(sizes[group[0]])
        if size > MATRIX_BYTES:
            out[group] = [zlib.crc32(data[s:s + size]) for s in starts[group].tolist()]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, size)[starts[group]]
        crc = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        out[group] = ~crc
    return out


def bucketed_features(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of a step of texts: (bucket, text) of each, and the number of words of each text."""
    starts, ends, hashes, first = words(data, offsets, _SEPARATOR)
    n_words = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), n_words
    # One separator is kept behind each word, so that a pair of words is one slice.
    kept = ~_SEPARATOR[data]
    kept[ends[ends < len(data)]] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    plain = _LOWER[data[kept]]
    starts, ends = place[starts], place[ends]
    text = np.repeat(np.arange(len(n_words)), n_words)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    keys = np.concatenate([hashes, mix(hashes[pairs] * np.uint64(3) + hashes[pairs + 1])])
    slice_starts = np.concatenate([starts, starts[pairs]])
    sizes = np.concatenate([ends, ends[pairs + 1]]) - slice_starts
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    one = order[new]
    bucket = np.empty(len(keys), dtype=np.int64)
    bucket[order] = (crc32_of_slices(plain, slice_starts[one], sizes[one]) % np.uint32(buckets))[np.cumsum(new) - 1]
    return bucket, np.concatenate([text, text[pairs]]), n_words


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; every task sends one row of sums."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_steps(batch.column(0)):
                total += np.bincount(bucketed_features(data, offsets, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found.astype(np.int32)), "n": pa.array(total[found])})

    sums = texts.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)   # the sums are at most one row a bucket
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the source, rounded down."""
    n, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Weigh all documents and draw ``percent`` of those with at least ``min_words`` words.

    Returns ``id_col, n_features, weight, score, rank`` for every row; ``rank`` counts from 1 by falling score,
    then rising id, and is null for rows not drawn.  A null or empty text has no features and weight 0.
    Rows with equal ids have the same noise and are ranked in any order where they score alike.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_steps(batch.column(1)):
                bucket, text, n_words = bucketed_features(data, offsets, buckets)
                n = np.bincount(text, minlength=len(n_words))
                sums = np.bincount(text, gains[bucket], len(n_words)).astype(np.int64)   # whole numbers below 2 ** 53 are exact
                yield pa.record_batch([batch.column(0).slice(row, len(n_words)), pa.array(n_words), pa.array(n),
                                       pa.array(sums // np.maximum(n, 1))], names=["id", "n_words", "n_features", "weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(id_col, text_col).mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "importance")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    ranked = ordinal_rank(able, [], [F.desc("score"), F.asc("id")])
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", rank)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
