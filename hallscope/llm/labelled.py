"""Bounded samples of labelled texts and calibrated scores, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hallscope.llm.hashing import text_steps
from hallscope.session import materialize

SAMPLE_PER_CLASS = 2000   # texts of each label that a classifier is fitted on


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, unseen: Column, id_col: str = "doc_id",
                    text_col: str = "text", per_class: int = SAMPLE_PER_CLASS) -> pa.Table:
    """At most ``per_class`` texts of label 0 and as many of label 1: ``text, label, weight``.

    Rows for which ``unseen`` holds are left out, and labels of documents that ``docs`` lacks.  The
    sample is drawn by a hash of the id, so it is the same in every run; the weights restore the
    shares of the labels among all labelled documents.  A document with several labels counts as 1
    if one of them is.
    """
    known = materialize(labels.where(F.col(label_col).isin(0, 1) & ~unseen).join(docs.select(id_col), id_col, "left_semi")
                        .groupBy(id_col).agg(F.max(label_col).cast("int").alias("label")), "labelled")
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(per_class) for label in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))   # at most 2 * per_class rows
    texts = docs.select(id_col, text_col).join(chosen, id_col).orderBy(id_col, text_col)
    found = texts.select(F.col(text_col).alias("text"), "label").toArrow()
    weight = [totals.get(y, 0) / min(per_class, max(1, totals.get(y, 0))) for y in (0, 1)]
    return found.append_column("weight", pa.array([weight[y] for y in found.column("label").to_pylist()], pa.float64()))


def calibrate(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve that turns ``x`` into the chance of label 1."""
    slope, offset = 1.0, 0.0
    weight = weight / weight.sum() * len(weight)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        error, spread = weight * (label - p), weight * p * (1 - p) + 1e-9
        gradient = np.array([(error * x).sum() - 0.1 * (slope - 1), error.sum() - 0.01 * offset])
        curve = np.array([[(spread * x * x).sum() + 0.1, (spread * x).sum()], [(spread * x).sum(), spread.sum() + 0.01]])
        move = np.linalg.solve(curve, gradient)
        slope, offset = slope + float(np.clip(move[0], -1, 1)), offset + float(np.clip(move[1], -2, 2))
        if np.abs(move).max() < 1e-6:
            break
    return max(slope, 1e-3), offset


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def add_text_score(docs: DataFrame, text_col: str, score: Callable[[np.ndarray, np.ndarray], np.ndarray | None]) -> DataFrame:
    """Add a ``score`` column, computed from the bytes and offsets of whole texts in steps.

    Where ``score`` returns None every text gets 0.5.
    """
    docs = docs.drop("score")
    names, at = [*docs.columns, "score"], docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_steps(batch.column(at)):
                part = batch.slice(row, len(offsets) - 1)
                found = score(data, offsets)
                found = np.full(len(part), 0.5) if found is None else found
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], names=names)

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
