"""Payouts split into a hall's share and a machine's share, by least squares over all unit-days.

The facts are summed once per store and model.  What remains is a linear system with one unknown per
model, solved by conjugate gradients: each step sends the models' values to the stores, where every
store answers with its part of the product.  The stores stay distributed; only vectors with one number
per model, the titles ever built, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.session import materialize

MAX_MODELS = 1_000_000
TOLERANCE = 1e-7       # medals by which a model's balance may be off at most
MAX_STEPS = 10_000


def _store_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The models and the numbers of facts of each store in a batch."""
    ends, cells = column.offsets.to_numpy(), column.values
    at, n = cells.field("at").to_numpy(), cells.field("n").to_numpy().astype(np.float64)
    return ((at[i:j], n[i:j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist()))


def _answers(stores: DataFrame, values: np.ndarray, answer, combine) -> np.ndarray:
    """What the stores answer to the models' values, combined per model; ``nan`` where no store does."""
    sent = stores.sparkSession.sparkContext.broadcast(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(at, answer(sent.value[at], n)) for at, n in _store_rows(batch.column(0))]
            yield pa.record_batch({"at": pa.array(np.concatenate([a for a, _ in found] or [np.zeros(0, np.int32)]), pa.int32()),
                                   "x": pa.array(np.concatenate([x for _, x in found] or [np.zeros(0)]), pa.float64())})

    rows = stores.select("cells").mapInArrow(run, "at int, x double").groupBy("at").agg(combine("x").alias("x")).toArrow()
    sent.destroy()
    out = np.full(len(values), np.nan)     # at most one row a model
    out[rows.column("at").to_numpy()] = rows.column("x").to_numpy()
    return out


def adjusted_payouts(facts: DataFrame) -> DataFrame:
    """The effect of every store and model on net: ``kind, name, group_store, facts, mean_net, effect``.

    Net is taken as the sum of a store's and a model's effect; the effects leave the least squares.  Stores
    that share a model, also through others, form a group named after its first store; in it the models'
    effects average 0 over all facts.  Footers (unit 0 or below) and rows without a model are left out.
    """
    cells = facts.where((F.col("unit_no") > 0) & F.col("model").isNotNull()).groupBy("store", "model").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net").alias("net"))
    cells = materialize(cells, "store-models")
    models = cells.groupBy("model").agg(F.sum("n").alias("n"), F.sum("net").alias("net")).orderBy("model").limit(MAX_MODELS + 1).toArrow()
    if len(models) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} models")
    n, net = (models.column(c).to_numpy().astype(np.float64) for c in ("n", "net"))
    spark = facts.sparkSession
    places = spark.createDataFrame(models.select(["model"]).append_column("at", pa.array(np.arange(len(n), dtype=np.int32))))
    placed = cells.join(F.broadcast(places), "model")
    stores = materialize(placed.groupBy("store").agg(F.collect_list(F.struct("at", "n")).alias("cells"),
                                                     F.sum("n").alias("n"), F.sum("net").alias("net")), "store-cells")

    # Models of one group take over the smallest number among them.
    group = np.arange(len(n), dtype=np.float64)
    while len(n):
        least = _answers(stores, group, lambda own, _: np.full(len(own), own.min()), F.min)
        if (least == group).all():
            break
        group = least
    group = group.astype(np.int64)

    def product(x: np.ndarray) -> np.ndarray:
        return n * x - _answers(stores, x, lambda own, count: count * (count @ own) / count.sum(), F.sum)

    # Each model's net less what its stores' means explain.
    means = placed.join(stores.select("store", (F.col("net") / F.col("n")).alias("mean")), "store")
    explained = means.groupBy("at").agg(F.sum(F.col("n") * F.col("mean")).alias("x")).toArrow()
    rest = net.copy()
    rest[explained.column("at").to_numpy()] -= explained.column("x").to_numpy()

    effect = np.zeros(len(n))
    step = scaled = rest / n
    size = rest @ scaled
    for _ in range(MAX_STEPS):
        if not len(n) or np.abs(rest / n).max() < TOLERANCE:
            break
        moved = product(step)
        along = size / (step @ moved)
        effect, rest = effect + along * step, rest - along * moved
        scaled = rest / n
        size, before = rest @ scaled, size
        step = scaled + size / before * step
    if len(n):
        effect -= (np.bincount(group, n * effect, len(n)) / np.maximum(np.bincount(group, n, len(n)), 1))[group]

    solved = spark.createDataFrame(pa.table({"model": models.column("model"), "effect": effect, "group": group}))
    joined = materialize(cells.join(F.broadcast(solved), "model"), "solved-cells")
    by_store = joined.groupBy("store").agg(
        F.sum("n").alias("facts"), (F.sum("net") / F.sum("n")).alias("mean_net"),
        ((F.sum("net") - F.sum(F.col("n") * F.col("effect"))) / F.sum("n")).alias("effect"), F.min("group").alias("group"))
    by_model = joined.groupBy("model").agg(F.sum("n").alias("facts"), (F.sum("net") / F.sum("n")).alias("mean_net"),
                                           F.min("effect").alias("effect"), F.min("group").alias("group"))
    names = F.broadcast(by_store.groupBy("group").agg(F.min("store").alias("group_store")))     # no more than models
    both = by_store.withColumnRenamed("store", "name").withColumn("kind", F.lit("store")).unionByName(
        by_model.withColumnRenamed("model", "name").withColumn("kind", F.lit("model")))
    return both.join(names, "group").select("kind", "name", "group_store", "facts", "mean_net", "effect")
