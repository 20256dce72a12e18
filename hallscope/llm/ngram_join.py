"""Near-duplicate texts by the Jaccard similarity of their word n-gram sets.

Texts are linked when the share of common shingles in their union reaches a threshold.
The join looks only at the rarest shingles of each text: two sets that are similar enough
must share one of their first ``n - ceil(t * n) + 1`` shingles in any common order, and in
an order that puts rare shingles first those are seldom shared by chance.

1. *Profiles.*  Texts with the same shingle set are one node.  A node carries its rare
   prefix and a histogram of its hashes.
2. *Hub pairs.*  Under every shared prefix shingle each node is paired with one hub, so a
   group of thousands of copies makes a number of pairs in proportion to its size.
3. *Remaining pairs.*  Nodes under a common shingle that are not yet connected are compared
   by length, position and histogram, in blocks of bounded size.
4. Every distinct pair that is left is verified once on the full sets.

Hub pairs save work but lose nothing: a pair is skipped only if its nodes are connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.components import connected_components
from hallscope.llm.hashing import mix, shingle_sets
from hallscope.operators.joins import bounded_broadcast
from hallscope.session import materialize
from hallscope.sources.tables import read_table

FREQUENCY_CELLS = 1 << 20   # cells of the table of shingle frequencies (4 MB, whatever the input)
FREQUENCY_PARTS = 64
HISTOGRAM_CELLS = 64
BLOCK_ROWS = 4096           # nodes under one shingle that a task compares with as many others


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many texts hold the shingles of each hash cell, over the whole table.

    The result has a fixed size.  It only orders shingles from rare to common, so
    cells that several shingles share cost time, never a link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(FREQUENCY_CELLS, dtype=np.int64), [], 0
        for batch in batches:
            for hashes in shingle_sets(batch.column(0), size):
                waiting.append(hashes)
                held += len(hashes)
                if held > FREQUENCY_CELLS:
                    total += np.bincount(np.concatenate(waiting) & np.uint64(FREQUENCY_CELLS - 1), minlength=FREQUENCY_CELLS)
                    waiting, held = [], 0
        if waiting:
            cells = (np.concatenate(waiting) & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)
            total += np.bincount(cells, minlength=FREQUENCY_CELLS)
        if total.any():
            parts = np.minimum(total, np.iinfo(np.uint32).max).astype("<u4").reshape(FREQUENCY_PARTS, -1)
            yield pa.record_batch({"part": pa.array(range(FREQUENCY_PARTS), pa.int32()),
                                   "counts": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(counts, dtype="<u4").astype(np.int64)
                sums[part] = sums[part] + counts if part in sums else counts
        if sums:
            yield pa.record_batch({"part": pa.array(list(sums), pa.int32()), "counts": pa.array(
                [np.minimum(c, np.iinfo(np.uint32).max).astype("<u4").tobytes() for c in sums.values()], pa.binary())})

    schema = "part int, counts binary"
    sums = texts.mapInArrow(count, schema).repartition(FREQUENCY_PARTS, "part").mapInArrow(add, schema)
    out = np.zeros((FREQUENCY_PARTS, FREQUENCY_CELLS // FREQUENCY_PARTS), dtype=np.uint32)
    for row in sums.collect():  # FREQUENCY_PARTS rows
        out[row["part"]] = np.frombuffer(row["counts"], dtype="<u4")
    return out.ravel()


def _set_id(hashes: np.ndarray) -> int:
    """One number for a whole set, the same for the same members."""
    both = np.array([hashes.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(~hashes))], dtype=np.uint64)
    return int(mix(mix(both[:1]) ^ both[1:]).view(np.int64)[0])


def shingle_profiles(docs: DataFrame, text_col: str, size: int, percent: int) -> DataFrame:
    """``docs(_key, id, text)`` as one row per text: set id, set size, rare prefix and histogram."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs.select(text_col), size))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, prefixes, histograms = [], [], [], []
            for hashes in shingle_sets(batch.column(2), size):
                n = len(hashes)
                sizes.append(n)
                if not n:
                    ids.append(None)
                    prefixes.append(np.zeros(0, np.int64))
                    histograms.append(None)
                    continue
                ids.append(_set_id(hashes))
                keep = n + -n * percent // 100 + 1
                rarity = counts.value[hashes & np.uint64(FREQUENCY_CELLS - 1)]
                if keep < n:
                    near = np.flatnonzero(rarity <= np.partition(rarity, keep - 1)[keep - 1])
                else:
                    near = np.arange(n)
                order = near[np.lexsort((hashes[near], rarity[near]))][:keep]
                prefixes.append(hashes[order].view(np.int64))
                cells = np.bincount((hashes >> np.uint64(58)).astype(np.int64), minlength=HISTOGRAM_CELLS)
                histograms.append(cells.astype("<u4").tobytes() if cells.max() > 255 else cells.astype("u1").tobytes())
            ends = np.cumsum([0, *map(len, prefixes)])
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.record_batch({
                "_key": batch.column(0), "id": batch.column(1), "set_id": pa.array(ids, pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64())),
                "histogram": pa.array(histograms, pa.binary())})

    id_type = docs.schema[1].dataType.simpleString()
    return docs.mapInArrow(profile, f"_key long, id {id_type}, set_id long, n_shingles long, "
                                    "prefix array<long>, histogram binary")


def _needed(sizes, percent: int):
    """The least overlap of two linked sets whose sizes add up to ``sizes``."""
    return -(-sizes * percent // (100 + percent))


def _verify(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int,
            checked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The pairs ``(a, b)`` of set ids whose full sets are similar enough, and all pairs looked at.

    Pairs that are in ``checked`` are left out.
    """
    pairs = pairs.distinct() if checked is None else pairs.distinct().join(checked, ["a", "b"], "left_anti")
    pairs = materialize(pairs, "ngram-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = materialize(sets.join(nodes, "set_id", "left_semi").select("_key"), "ngram-keys")
    texts = docs.join(bounded_broadcast(keys), "_key", "left_semi").select("text")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_id(s), s.tobytes()) for s in shingle_sets(batch.column(0), size) if len(s)]
            yield pa.record_batch({"set_id": pa.array([i for i, _ in found], pa.int64()),
                                   "members": pa.array([s for _, s in found], pa.binary())})

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    keep.append(i)
            yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))

    full = materialize(texts.mapInArrow(members, "set_id long, members binary").dropDuplicates(["set_id"]), "ngram-sets")
    both = (pairs.join(full.select(F.col("set_id").alias("a"), F.col("members").alias("x")), "a")
            .join(full.select(F.col("set_id").alias("b"), F.col("members").alias("y")), "b"))
    return materialize(both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"), "ngram-links"), pairs


def _open_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of not yet connected nodes under a common shingle that pass every filter.

    ``entries(gram, n_gram, set_id, size, pos, component, histogram)``.  A shingle with more
    than ``BLOCK_ROWS`` nodes is cut into blocks, and each pair of blocks is a group of its own.
    """
    blocks = F.ceil(F.col("n_gram") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    cut = (entries.withColumn("_block", block)
           .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("_low", F.least("_block", "_other")).withColumn("_high", F.greatest("_block", "_other")))

    def compare(node, size, pos, part, own, cells, low: int, high: int) -> tuple[list, list]:
        left, right = [], []
        for i in np.flatnonzero(own == low):
            among = own == high if low != high else np.arange(len(node)) > i
            rest = np.flatnonzero(among & (part != part[i]))
            need = _needed(size[i] + size[rest], percent)
            fits = np.minimum(size[i] - pos[i], size[rest] - pos[rest]) >= need
            rest, need = rest[fits], need[fits]
            if len(rest):
                apart = np.abs(cells[rest] - cells[i]).sum(axis=1)
                rest = rest[apart <= size[i] + size[rest] - 2 * need]
                left.append(np.full(len(rest), node[i]))
                right.append(node[rest])
        return left, right

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            parts = ([held] if held is not None else []) + ([pa.Table.from_batches([batch])] if batch is not None else [])
            if not parts:
                return
            table = pa.concat_tables(parts).combine_chunks()
            gram, low, high, node, size, pos, part, own = (table.column(c).to_numpy() for c in order)
            change = (gram[1:] != gram[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            edges = [0, *(np.flatnonzero(change) + 1).tolist()] + ([len(gram)] if batch is None else [])
            held = table.slice(edges[-1])
            cells = table.column("histogram").to_pylist()
            left, right = [], []
            for i, j in zip(edges[:-1], edges[1:]):
                if j - i > 1:
                    own_cells = np.stack([np.frombuffer(h, "u1" if len(h) == HISTOGRAM_CELLS else "<u4").astype(np.int32)
                                          for h in cells[i:j]])
                    x, y = compare(node[i:j], size[i:j], pos[i:j], part[i:j], own[i:j], own_cells, low[i], high[i])
                    left += x
                    right += y
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.record_batch({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})

    order = ["gram", "_low", "_high", "set_id", "size", "pos", "component", "_block"]
    return (cut.select(*order, "histogram").repartition("gram", "_low", "_high")
            .sortWithinPartitions("gram", "_low", "_high").mapInArrow(groups, "a long, b long"))


def ngram_jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose ``size``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``id_col``, ``n_shingles`` and ``component_id``, the smallest
    id that it can reach by links (itself included).  Texts with equal shingle sets are linked.
    A text with fewer than ``size`` words has all of them as its one shingle.  An empty or null
    text has no shingle and no link; its component is its own id.  A null id is kept and never
    chosen as a component while another id is there; repeated ids stay separate rows.
    """
    docs = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    profiles = materialize(shingle_profiles(docs, "text", size, percent), "ngram-profiles")
    sets = profiles.where("n_shingles > 0").dropDuplicates(["set_id"])

    entries = sets.select("set_id", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("pos", "gram"))
    grams = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n_gram"), F.min(
        F.struct("pos", F.xxhash64("set_id").alias("draw"), "set_id", "size")).alias("hub")).where("n_gram > 1")
    shared = materialize(entries.join(grams, "gram"), "ngram-shared")
    need = F.ceil((F.col("size") + F.col("hub.size")) * percent / (100 + percent) - 1e-6)
    hubs = shared.where((F.col("set_id") != F.col("hub.set_id"))
                        & (F.least(F.col("size") - F.col("pos"), F.col("hub.size") - F.col("hub.pos")) >= need))
    keys = sets.select("set_id", "_key")
    links, checked = _verify(hubs.select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")),
                    keys, docs, size, percent)

    parts = connected_components(links).withColumnsRenamed({"node": "set_id"})
    placed = shared.drop("hub").join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = materialize(placed, "ngram-placed")
    unsettled = placed.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_entries = placed.join(unsettled.select("gram"), "gram", "left_semi").join(sets.select("set_id", "histogram"), "set_id")
    more, _ = _verify(_open_pairs(open_entries, percent), keys, docs, size, percent, checked)

    parts = connected_components(links.unionByName(more)).withColumnsRenamed({"node": "set_id"})
    owners = (profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("least"))
              .join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    smallest = owners.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = owners.join(smallest, "component").select("set_id", "component_id")
    return (profiles.select("id", "set_id", "n_shingles").join(labels, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: four-word shingles, 85 % in common."""
    return ngram_jaccard_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)
