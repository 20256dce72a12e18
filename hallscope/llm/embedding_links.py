"""Near-duplicate embeddings, found by search in a robust-pruned neighbour graph.

1. *Shards.*  Vectors of one label are split around pivots until each shard has a bounded size.
   A vector also joins the shards of pivots that are almost as near, so shards overlap.  Such
   copies are not copied again, so each further split adds to their number instead of multiplying it.
2. *Graph.*  Inside a shard every vector keeps a few neighbours: a candidate goes when a nearer
   neighbour that is kept lies closer to it.  The lists of all shards are united.
3. *Search.*  Every vector of a shard is looked up there: greedily from the nearest medoids to the
   nearest vectors, then onward through neighbours as long as they lie within the range.  Each
   group of near vectors in the graph has a medoid, so no cluster is out of reach.
4. Every link is verified on the original components in double precision.

A shard of vectors that are all nearly the same cannot be split around pivots.  Its vectors are
compared with each other directly, in blocks of bounded size.

``link_recall`` audits the result against all comparisons for a sample of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.components import connected_components
from hallscope.llm.vectors import matrix, usable
from hallscope.session import materialize
from hallscope.sources.tables import read_table

SHARD_ROWS = 1024
PIVOTS = 8
MARGIN = 2.0         # a vector joins the shards of pivots farther than the nearest by this many typical offsets of a link
CANDIDATES = 48
DEGREE = 16
SPREAD = 1.2         # a candidate goes if a kept neighbour is this many times closer to it than the vector is
BEAM = 12
TOGETHER = 128       # vectors searched for at a time, which bounds a worker's memory
SLACK = 0.03         # the search passes through vectors this far below the threshold


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(largest > 0, largest, 1)
    return vectors / np.maximum(np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)), 1e-300)


def overlapping_shards(nodes: DataFrame, width: int, least: float, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, DataFrame]:
    """Split ``nodes(label, node, v)`` into shards: adds ``shard`` and ``home``, true in one shard of each node.

    Shards overlap by the offset that linked vectors, with a cosine of ``least``, typically have in one direction.

    The second result has, with their number ``n``, the shards that stay larger than ``shard_rows``
    because pivots cannot split vectors that are all nearly the same.
    """
    reach = np.sqrt(2 - 2 * least)
    margin = MARGIN * reach / np.sqrt(max(1, width))

    def spaced(pivots: np.ndarray) -> np.ndarray:
        """The pivots without those so near an earlier one that the border would cut through a group of links."""
        kept = pivots[:1]
        for pivot in pivots[1:]:
            if (2 - 2 * kept @ pivot).min() > (2 * reach) ** 2:
                kept = np.vstack([kept, pivot])
        return kept

    def assign(table: pa.Table) -> pa.Table:
        vectors = _unit(matrix(table.column("v"), width))
        apart = np.sqrt(np.maximum(0, 2 - 2 * vectors @ spaced(_unit(matrix(table.column("pivots")[0].values, width))).T))
        home = table.column("home").to_numpy()
        row, pivot = np.nonzero(apart <= (apart.min(axis=1) + np.where(home, margin, 0))[:, None])
        first = pivot == apart.argmin(axis=1)[row]
        out = table.select(["label", "node", "v", "shard", "home"]).take(pa.array(row))
        home = home[row] & first
        shard = pc.binary_join_element_wise(out.column("shard"), pa.array(pivot).cast(pa.string()), ".")
        return out.set_column(3, "shard", shard).set_column(4, "home", pa.array(home))

    def by_batch(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            names = table.column("shard").to_numpy(zero_copy_only=False)
            order = np.argsort(names.astype(str), kind="stable")
            edges = np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1]))
            for rows in np.split(order, edges[1:]) if len(order) else ():
                yield from assign(table.take(pa.array(rows))).combine_chunks().to_batches()

    open_nodes = nodes.withColumn("shard", F.col("label").cast("string")).withColumn("home", F.lit(True))
    done, before = None, None
    kinds = {c: nodes.schema[c].dataType.simpleString() for c in ("label", "v")}
    schema = f"label {kinds['label']}, node long, v {kinds['v']}, shard string, home boolean"
    whole = None
    while True:
        sizes = open_nodes.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
        large = materialize(sizes.where(F.col("n") > shard_rows), "large-shards")
        small = open_nodes.join(large.select("shard"), "shard", "left_anti").select("label", "node", "v", "shard", "home")
        done = small if done is None else done.unionByName(small)
        state = large.agg(F.count(F.lit(1)), F.max("n")).first()
        stuck = large.where(F.lit(before is not None) & (F.col("n") > 0.8 * (before or 0)))
        kept = open_nodes.join(stuck, "shard").select("label", "node", "v", "shard", "home", "n")
        whole = kept if whole is None else whole.unionByName(kept)
        large = large.join(stuck.select("shard"), "shard", "left_anti") if before is not None else large
        if not state[0] or large.isEmpty():
            return done, whole
        rest = open_nodes.join(large.select("shard"), "shard", "left_semi")
        draw = F.xxhash64("node", F.lit(state[1]))
        pivots = rest.where("home").withColumn("_draw", F.pmod(draw, F.lit(PIVOTS))).groupBy("shard", "_draw").agg(
            F.min_by("v", draw).alias("v")).groupBy("shard").agg(F.sort_array(F.collect_list("v")).alias("pivots"))
        open_nodes = materialize(rest.join(pivots, "shard").mapInArrow(by_batch, schema), "shards")
        before = state[1]


def prune(vectors: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` neighbours of every vector, as rows of positions; -1 fills up."""
    n = len(vectors)
    near = 2 - 2 * vectors @ vectors.T
    np.fill_diagonal(near, np.inf)
    k = min(CANDIDATES, n - 1)
    out = np.full((n, DEGREE), -1)
    if k < 1:
        return out
    pool = np.argpartition(near, k - 1, axis=1)[:, :k]
    apart = np.take_along_axis(near, pool, axis=1)
    order = np.argsort(apart, axis=1)
    pool, apart = np.take_along_axis(pool, order, axis=1), np.take_along_axis(apart, order, axis=1)
    alive, every = np.ones(pool.shape, dtype=bool), np.arange(n)
    for d in range(DEGREE):
        at = alive.argmax(axis=1)
        some = alive[every, at]
        chosen = pool[every, at]
        out[some, d] = chosen[some]
        alive &= SPREAD ** 2 * near[chosen[:, None], pool] > apart
        alive[every, at] = False
    return out


def medoids(vectors: np.ndarray, edges: np.ndarray, least: float) -> np.ndarray:
    """The most central vector of each part that the edges of cosine ``least`` or more connect.

    Every vector keeps its nearest neighbour in the graph, so one without such an edge has no link and
    needs no medoid; there is one at least.
    """
    a, d = np.nonzero(edges >= 0)
    b = edges[a, d]
    near = np.einsum("kd,kd->k", vectors[a], vectors[b]) >= least
    _, part, size = np.unique(_roots(len(vectors), a[near], b[near]), return_inverse=True, return_counts=True)
    centres = np.zeros((part.max(initial=-1) + 1, vectors.shape[1]))
    np.add.at(centres, part, vectors)
    order = np.lexsort((-np.einsum("nd,nd->n", vectors, centres[part]), part))
    first = order[np.flatnonzero(np.diff(part[order], prepend=-1))]
    return first[size > 1] if (size > 1).any() else first[:1]


def range_search(vectors: np.ndarray, edges: np.ndarray, asking: np.ndarray, least: float,
                 entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, found)`` for the vectors that the search from ``entries`` reaches with cosine ``least`` or more."""
    n, q = len(vectors), len(asking)
    seen, rows = np.zeros((q, n), dtype=bool), np.arange(q)[:, None]
    medoid = int(entries[0])          # stands for neighbours already seen
    score = vectors[asking] @ vectors[entries].T
    seen[:, entries] = True
    linked = np.hstack([edges, np.full((n, 1), -1)])
    hit = np.nonzero(score >= least)
    pairs = [(hit[0], entries[hit[1]])]
    keep = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
    beam, score, open_ = entries[keep], score[rows, keep], np.ones(keep.shape, dtype=bool)
    while open_.any():
        best = np.where(open_, score, -np.inf).argmax(axis=1)
        active = np.flatnonzero(open_.any(axis=1))
        open_[active, best[active]] = False
        ahead = linked[beam[active, best[active]]]
        fresh = (ahead >= 0) & ~seen[active[:, None], ahead]
        seen[active[:, None], np.where(fresh, ahead, medoid)] = True
        value = np.where(fresh, np.einsum("qd,qkd->qk", vectors[asking[active]], vectors[ahead]), -np.inf)
        hit = np.nonzero(value >= least)
        pairs.append((active[hit[0]], ahead[hit]))
        more = np.full((q, ahead.shape[1]), -np.inf)
        more[active] = value
        ids = np.zeros(more.shape, dtype=np.int64)
        ids[active] = ahead
        beam, score, open_ = np.hstack([beam, ids]), np.hstack([score, more]), np.hstack([open_, more > -np.inf])
        keep = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
        beam, score, open_ = beam[rows, keep], score[rows, keep], open_[rows, keep]
    query, found = (np.concatenate(x) for x in zip(*pairs))
    start = query, found
    while len(start[0]):   # onward from everything in range, until nothing new is
        ahead = linked[start[1]]
        key = np.unique((start[0][:, None] * n + ahead)[ahead >= 0])
        key = key[~seen.ravel()[key]]
        seen.ravel()[key] = True
        a, b = key // n, key % n
        hit = np.einsum("kd,kd->k", vectors[asking[a]], vectors[b]) >= least
        start = a[hit], b[hit]
        query, found = np.append(query, start[0]), np.append(found, start[1])
    return query, found


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` nodes reaches by the links between ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def link_embeddings(rows: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is ``least`` or more.

    Returns one row per row: ``id_col``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that it reaches, itself included) and ``kept`` (it is that one).  Null and zero vectors,
    those with null or non-finite components and rows with a null label link with nothing.  Equal
    vectors of one label are one node of the graph; repeated rows count each other as links.
    """
    usable_rows = usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(label_col).isNotNull()
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"),
                       F.coalesce(usable_rows, F.lit(False)).alias("_usable"))
    rows = materialize(rows.withColumn("node", F.when(F.col("_usable"), F.xxhash64("label", "v"))), "link-rows")
    nodes = rows.where("_usable").groupBy("label", "node").agg(F.first("v").alias("v"), F.count(F.lit(1)).alias("copies"))
    if nodes.schema["v"].dataType.simpleString() != "array<float>":
        nodes = nodes.withColumn("v", F.col("v").cast("array<double>"))
    nodes = materialize(nodes.select("label", "node", "v", "copies"), "link-nodes")
    width = nodes.agg(F.max(F.size("v"))).first()[0] or 0
    shards, dense = overlapping_shards(nodes.drop("copies"), width, least)
    shards, dense = materialize(shards, "link-shards"), materialize(dense, "dense-shards")

    def build(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        near = prune(_unit(matrix(table.column("v"), width)))
        a, d = np.nonzero(near >= 0)
        b = near[a, d]
        return pa.table({"node": np.append(node[a], node[b]), "next": np.append(node[b], node[a])})

    graph = shards.groupBy("shard").applyInArrow(build, "node long, next long").distinct()
    graph = graph.groupBy("node").agg(F.collect_list("next").alias("next"))
    placed = shards.join(graph, "node", "left").join(nodes.select("node", "copies"), "node")

    def search(table: pa.Table) -> pa.Table:
        node, copies, home = (table.column(c).to_numpy(zero_copy_only=False) for c in ("node", "copies", "home"))
        vectors, order = _unit(matrix(table.column("v"), width)), np.argsort(node)
        lists = table.column("next").combine_chunks()
        owner = np.repeat(np.arange(len(node)), np.nan_to_num(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(int))
        ahead = lists.flatten().to_numpy()
        at = order[np.minimum(np.searchsorted(node[order], ahead), len(node) - 1)]
        inside = node[at] == ahead       # neighbours from other shards that are here too
        owner, at = owner[inside], at[inside]
        degree = np.bincount(owner, minlength=len(node))
        edges = np.full((len(node), max(1, degree.max(initial=0))), -1)
        edges[owner, np.arange(len(owner)) - np.repeat(np.cumsum(degree) - degree, degree)] = at
        # Vectors that are at home elsewhere ask too: a link that one end misses is found from the other.
        asking = np.arange(len(node))
        single, found, entries = vectors.astype(np.float32), [(asking[:0], asking[:0])], medoids(vectors, edges, least - SLACK)
        for some in (asking[i:i + TOGETHER] for i in range(0, len(asking), TOGETHER)):
            a, b = range_search(single, edges, some, least - SLACK, entries)
            found.append((some[a], b))
        a, b = (np.concatenate(x) for x in zip(*found))
        real = (a != b) & (np.einsum("kd,kd->k", vectors[a], vectors[b]) >= least)
        a, b = np.divmod(np.unique(np.append(a[real] * len(node) + b[real], b[real] * len(node) + a[real])), len(node))
        links = np.bincount(a[home[a].astype(bool)], copies[b[home[a].astype(bool)]], len(node)).astype(np.int64)
        return pa.table({"node": node, "links": links, "root": node[_roots(len(node), a, b)]})

    def compare(table: pa.Table) -> pa.Table:
        node, copies, home, part, low, high = (table.column(c).to_numpy(zero_copy_only=False)
                                               for c in ("node", "copies", "home", "part", "low", "high"))
        vectors = _unit(matrix(table.column("v"), width))
        near = vectors @ vectors.T >= least
        np.fill_diagonal(near, False)
        if low[0] != high[0]:
            near &= part[:, None] != part
        near &= home[:, None]
        return pa.table({"node": node, "links": (near @ copies).astype(np.int64), "root": node[_roots(len(node), *np.nonzero(near))]})

    out = "node long, links long, root long"
    found = placed.select("shard", "node", "v", "home", "copies", "next").groupBy("shard").applyInArrow(search, out)
    parts = F.ceil(F.col("n") / SHARD_ROWS).cast("int")
    cells = (dense.join(nodes.select("node", "copies"), "node").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    found = materialize(found.unionByName(cells.groupBy("shard", "low", "high").applyInArrow(compare, out)), "links")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    owners = (rows.where("_usable").groupBy("node").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
              .join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = owners.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = (owners.join(smallest, "component").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(facts, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def link_recall(rows: DataFrame, links: DataFrame, least: float = 0.98, sample: int = 200) -> float:
    """The share of the links of ``sample`` vectors (``vec_id, embedding, label``) that ``links`` has, by comparing all."""
    good = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    asked = good.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()   # a bounded sample
    ids, labels, vectors = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy(), _unit(matrix(asked.column("embedding")))

    def count(batches):
        for batch in batches:
            near = vectors @ _unit(matrix(batch.column(1), vectors.shape[1])).T >= least
            near &= (labels[:, None] == batch.column(2).to_numpy()) & (ids[:, None] != batch.column(0).to_numpy())
            yield pa.record_batch({"vec_id": pa.array(ids), "due": pa.array(near.sum(axis=1))})

    due = good.select("vec_id", "embedding", "label").mapInArrow(count, "vec_id long, due long").groupBy("vec_id").agg(F.sum("due").alias("due"))
    total = due.join(links, "vec_id").agg(F.sum(F.least("n_links", "due")), F.sum("due")).first()
    return total[0] / total[1] if total[1] else 1.0


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of all embeddings."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))
