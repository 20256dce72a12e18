"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe its bytes and words and those of the lines
before and after it; neighbouring lines also influence each other's label.  The document's score
is the mean chance of its lines to be good, weighted by their lengths and calibrated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.hashing import text_steps, words
from hallscope.llm.labelled import SAMPLE_PER_CLASS, add_text_score, calibrate, held_out, labelled_sample, sigmoid
from hallscope.sources.tables import read_table

EPOCHS = 60
SAMPLE_STEP_BYTES = 1 << 20   # so much of the sample's text is looked at together, which bounds the driver's memory
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,;:'\"?-()", "!", "|", "%&$#*@=+<>/\\^~_`[]{}")
_KIND = np.zeros(256, dtype=np.int64)   # other bytes, those of letters beyond ASCII among them, count as a-z
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes.encode())] = _i
FEATURES = len(_KINDS) + 6


@dataclass
class LineModel:
    """Weights of a fitted field; ``scale`` holds each feature's mean and deviation."""
    weights: np.ndarray
    transitions: np.ndarray
    scale: np.ndarray
    curve: tuple[float, float]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines of a step, and the first line of each text and the end.

    Lines without a byte are left out; a text without any line has one empty line.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(starts) else starts
    full = ends > starts
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(offsets, starts, "right") - 1
    blank = np.setdiff1d(np.arange(len(offsets) - 1), owner)
    where = np.searchsorted(owner, blank)
    starts, ends, owner = np.insert(starts, where, 0), np.insert(ends, where, 0), np.insert(owner, where, blank)
    n, size = len(starts), ends - starts

    line = np.repeat(np.arange(n), size)
    kinds = np.bincount(line * len(_KINDS) + _KIND[data[data != 10]], minlength=n * len(_KINDS)).reshape(n, -1)
    begins, stops, hashes, _ = words(data, offsets)
    lines = np.flatnonzero(size)
    of = lines[np.searchsorted(starts[lines], begins, "right") - 1] if len(lines) else begins
    count = np.bincount(of, minlength=n)
    length = np.maximum(size, 1)
    again = np.zeros(len(begins), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    whole = np.bincount(of, weights=(hashes >> np.uint64(24)).astype(np.float64), minlength=n)
    same = np.zeros(n, dtype=bool)
    same[1:] = (whole[1:] == whole[:-1]) & (owner[1:] == owner[:-1])
    many = np.maximum(count, 1)
    features = np.column_stack([
        kinds / length[:, None], np.log1p(size), count / length * 6, np.bincount(of, again, n) / many,
        np.minimum(np.bincount(of, again, n), 5), same, size == 0]).astype(np.float32)
    return features, size, np.searchsorted(owner, np.arange(len(offsets)))


def _with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after in its text, and a constant."""
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1), np.float32)])


def _marginals(bias: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the expected number of each transition of each text.

    ``bias`` is a line's log-odds for good before its neighbours count, ``moves`` the 2 x 2 transition scores.
    All texts advance together, line by line.
    """
    emit = np.column_stack([np.ones(len(bias)), np.exp(np.clip(bias, -30, 30))])
    emit /= emit.sum(axis=1, keepdims=True)
    move, length = np.exp(moves), np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[begin] = emit[begin]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right") if len(length) else []
    for t in range(1, len(active)):
        at = begin[:active[t]] + t
        step = forward[at - 1] @ move * emit[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        step = (backward[at] * emit[at]) @ move.T
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(bias), dtype=bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pair = forward[at - 1][:, :, None] * move * (emit[at] * backward[at])[:, None, :]
    return good, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _mean_odds(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each text's log-odds from the length-weighted mean of its lines' chances."""
    weight = np.maximum(size, 1)
    mean = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def fit_line_model(sample: pa.Table, epochs: int = EPOCHS) -> LineModel | None:
    """Fit the field on ``text, label, weight``; every line takes its text's label.  None without both labels."""
    label = sample.column("label").to_numpy()
    if len(set(label.tolist())) < 2:
        return None
    features, size, first = zip(*[line_features(d, o) for _, d, o in text_steps(sample.column("text"), SAMPLE_STEP_BYTES)])
    features, size = np.concatenate(features), np.concatenate(size)
    first = np.cumsum(np.concatenate([[0], *map(np.diff, first)]))
    scale = np.stack([features.mean(axis=0), features.std(axis=0) + 1e-3])
    inputs = _with_neighbours((features - scale[0]) / scale[1], first).astype(np.float64)
    truth = np.repeat(label, np.diff(first)).astype(np.float64)
    share = np.repeat(1 / np.diff(first), np.diff(first))
    share /= share.sum()
    inner = np.ones(len(truth), dtype=bool)
    inner[first[:-1]] = False
    weights, moves = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    stay = np.array([[(inner & (truth == 0)).sum(), 0], [0, (inner & (truth == 1)).sum()]], dtype=np.float64)
    mean, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for epoch in range(1, epochs + 1):
        good, seen = _marginals(inputs @ weights, moves, first)
        slope = np.concatenate([((truth - good) * share) @ inputs - 1e-4 * weights,
                                ((stay - seen) / len(truth) - 1e-2 * moves).ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(square / (1 - 0.99 ** epoch)) + 1e-8)
        weights, moves = weights + move[:-4], moves + move[-4:].reshape(2, 2)
    good, _ = _marginals(inputs @ weights, moves, first)
    curve = calibrate(_mean_odds(good, size, first), label, sample.column("weight").to_numpy())
    return LineModel(weights, moves, scale, curve)


def score_lines(model: LineModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The quality of every text of a step, from 0 to 1."""
    features, size, first = line_features(data, offsets)
    inputs = _with_neighbours((features - model.scale[0]) / model.scale[1], first)
    good, _ = _marginals(inputs @ model.weights, model.transitions, first)
    return sigmoid(model.curve[0] * _mean_odds(good, size, first) + model.curve[1])


def score_quality(docs: DataFrame, labels: DataFrame, unseen: Column, id_col: str = "doc_id", text_col: str = "text",
                  per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Add ``score``, the chance that ``labels.quality`` is 1, to every row of ``docs``.

    Learns from at most ``per_class`` texts of each label, none of them ``unseen``; scores whole texts.
    An empty or null text is scored as one empty line.  A ``score`` column in ``docs`` is replaced.  Without labels of both kinds every score is 0.5.
    """
    model = fit_line_model(labelled_sample(docs, labels, "quality", unseen, id_col, text_col, per_class))
    return add_text_score(docs, text_col, lambda data, offsets: score_lines(model, data, offsets) if model else None)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned without one of three parts of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    unseen = held_out("doc_id", 3, 1)
    scored = score_quality(docs, read_table(spark, data_dir, "labels"), unseen)
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
