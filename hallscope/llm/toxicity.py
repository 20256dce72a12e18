"""Toxicity of documents from a small bidirectional recurrent network, trained with numpy.

A text is read as words of letters in overlapping windows.  A word's input is the sum of its own
vector, for words that the training texts repeat, and the mean vector of its bytes.  Two gated
recurrent layers read the window forwards and backwards; attention weighs their states, and a
logistic unit scores the result.  A document is as toxic as its most toxic window.  Training
knows only whole documents, so it keeps choosing each document's highest window as its example.
A fifth of the training texts only decides which round's network is kept, and calibrates it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.hashing import text_steps, words
from hallscope.llm.labelled import SAMPLE_PER_CLASS, add_text_score, calibrate, held_out, labelled_sample, sigmoid
from hallscope.sources.tables import read_table

WINDOW = 32
STRIDE = 16
STATES = 8
INPUTS = 16
ROUNDS = 10             # times that training chooses windows anew and passes over them
SEEN_TEXTS = 10          # a word gets a vector of its own if so many training texts hold it

_NO_LETTER = np.ones(256, dtype=bool)
_NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 32


def _distinct_words(data: np.ndarray, offsets: np.ndarray):
    """The distinct words of a step with the bytes of each, and which one stands where."""
    starts, ends, hashes, first = words(data, offsets, _NO_LETTER)
    known, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    size = ends[at] - starts[at]
    begin = np.cumsum(size) - size
    letters = _FOLD[data[np.repeat(starts[at] - begin, size) + np.arange(size.sum())]]
    return known, letters, begin, size, which.astype(np.int32), first


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, length and text of every window; a text without words has one empty window."""
    count = np.diff(first)
    n = 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(count)), n)
    begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    return begin, np.minimum(WINDOW, first[text + 1] - begin), text


class Network:
    """The parameters and both passes of the network.

    ``vocabulary`` holds the sorted hashes of the words with own vectors.
    """

    def __init__(self, vocabulary: np.ndarray, seed: int = 11):
        draw = np.random.default_rng(seed)
        new = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        self.vocabulary, self.curve = vocabulary, (1.0, 0.0)
        self.p = {"word": new(len(vocabulary) + 1, INPUTS), "byte": new(256, INPUTS), "look": new(2 * STATES),
                  "out": new(2 * STATES), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": new(INPUTS, 3 * STATES), f"add_{side}": np.zeros(3 * STATES, np.float32),
                       f"gate_{side}": new(STATES, 2 * STATES), f"state_{side}": new(STATES, STATES)}
        self.p["word"] *= 0.1
        self.p["word"][-1] = 0

    def entries(self, known: np.ndarray) -> np.ndarray:
        """The row of each word's own vector, the last one for words without."""
        at = np.minimum(np.searchsorted(self.vocabulary, known), max(0, len(self.vocabulary) - 1))
        found = self.vocabulary[at] == known if len(self.vocabulary) else np.zeros(len(known), bool)
        return np.where(found, at, len(self.vocabulary))

    def inputs(self, entry, letters, begin, size) -> np.ndarray:
        if not len(entry):
            return np.zeros((1, INPUTS), np.float32)
        return self.p["word"][entry] + np.add.reduceat(self.p["byte"][letters], begin, axis=0) / size[:, None].astype(np.float32)

    def _read(self, side: str, gates: np.ndarray, which: np.ndarray, inside: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction for all windows at once: (time, window, state)."""
        p, n, s = self.p, which.shape[1], STATES
        state, out = np.zeros((n, s), np.float32), np.empty((WINDOW, n, s), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            now = gates[which[t]]
            both = now[:, :2 * s] + state @ p[f"gate_{side}"]
            both = 1 / (1 + np.exp(-both))
            update, reset = both[:, :s], both[:, s:]
            fresh = np.tanh(now[:, 2 * s:] + (reset * state) @ p[f"state_{side}"])
            if keep is not None:
                keep.append((t, state, update, reset, fresh))
            state = state + (update * inside[t][:, None]) * (fresh - state)
            out[t] = state
        return out

    def _pool(self, states: np.ndarray, inside: np.ndarray):
        look = states @ self.p["look"] + np.where(inside > 0, 0, -1e4).astype(np.float32)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        return weight, np.einsum("tn,tns->ns", weight, states)

    def logits(self, x: np.ndarray, which: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The score of every window before the logistic curve."""
        gates = {side: x @ self.p[f"in_{side}"] + self.p[f"add_{side}"] for side in "fb"}
        out = np.empty(len(begin), np.float32)
        for i in range(0, len(begin), 4096):
            at, inside = _places(which, begin[i:i + 4096], length[i:i + 4096])
            states = np.concatenate([self._read(side, gates[side], at, inside, None) for side in "fb"], axis=2)
            out[i:i + 4096] = self._pool(states, inside)[1] @ self.p["out"] + self.p["bias"]
        return out

    def slopes(self, entry, letters, begin, size, which, inside, label, weight) -> dict[str, np.ndarray]:
        """Gradient of the weighted log-likelihood of one batch of windows; ``which`` is (time, window)."""
        p, s = self.p, STATES
        x = self.inputs(entry, letters, begin, size)
        kept = {"f": [], "b": []}
        states = np.concatenate([self._read(side, x @ p[f"in_{side}"] + p[f"add_{side}"], which, inside, kept[side])
                                 for side in "fb"], axis=2)
        attention, pooled = self._pool(states, inside)
        error = ((label - sigmoid(pooled @ p["out"] + p["bias"])) * weight).astype(np.float32)
        g = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("ns,tns->tn", d_pooled, states)
        d_look = attention * (d_weight - (attention * d_weight).sum(axis=0))
        g["look"] = np.einsum("tn,tns->s", d_look, states)
        d_states = attention[:, :, None] * d_pooled + d_look[:, :, None] * p["look"]
        d_x = np.zeros_like(x)
        for k, side in enumerate("fb"):
            d_gates, d_state = np.zeros((len(x), 3 * s), np.float32), 0
            g[f"gate_{side}"], g[f"state_{side}"] = np.zeros_like(p[f"gate_{side}"]), np.zeros_like(p[f"state_{side}"])
            for t, state, update, reset, fresh in reversed(kept[side]):
                d_state = d_state + d_states[t][:, k * s:(k + 1) * s]
                on = update * inside[t][:, None]
                d_fresh = d_state * on * (1 - fresh ** 2)
                d_held = d_fresh @ p[f"state_{side}"].T
                d_both = np.hstack([d_state * inside[t][:, None] * (fresh - state) * update * (1 - update),
                                    d_held * state * reset * (1 - reset)])
                g[f"state_{side}"] += (reset * state).T @ d_fresh
                g[f"gate_{side}"] += state.T @ d_both
                np.add.at(d_gates, which[t], np.hstack([d_both, d_fresh]))
                d_state = d_state * (1 - on) + d_held * reset + d_both @ p[f"gate_{side}"].T
            g[f"in_{side}"], g[f"add_{side}"] = x.T @ d_gates, d_gates.sum(axis=0)
            d_x += d_gates @ p[f"in_{side}"].T
        g["word"], g["byte"] = np.zeros_like(p["word"]), np.zeros_like(p["byte"])
        np.add.at(g["word"], entry, d_x)
        g["word"][-1] = 0
        np.add.at(g["byte"], letters, np.repeat(d_x / size[:, None], size, axis=0))
        return g


def _places(which: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word at each (time, window), and 1 where the window has one there."""
    time = np.arange(WINDOW)[:, None]
    at = np.minimum(begin + time, max(0, len(which) - 1))
    return (which[at] if len(which) else np.zeros_like(at)), (time < length).astype(np.float32)


def fit_network(sample: pa.Table, rounds: int = ROUNDS) -> Network | None:
    """Train on ``text, label, weight``; None without texts of both labels or without any letter in them."""
    label = sample.column("label").to_numpy().astype(np.float32)
    if len(set(label.tolist())) < 2:
        return None
    _, data, offsets = next(text_steps(sample.column("text"), 1 << 62))
    known, letters, begin, size, which, first = _distinct_words(data, offsets)
    if not len(known):
        return None
    text = np.repeat(np.arange(len(label)), np.diff(first))
    texts = np.bincount(np.unique(which.astype(np.int64) * len(label) + text) // len(label), minlength=len(known))
    net = Network(known[texts >= SEEN_TEXTS])
    entry = net.entries(known)
    start, length, owner = _windows(first)
    draw = np.random.default_rng(3)
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    balance = np.where(label == 1, (label == 0).sum() / (label == 1).sum(), 1).astype(np.float32)
    judge = draw.permutation(len(label)) % 5 == 0
    if len(set(label[judge].tolist())) < 2:   # too few texts to spare some
        judge[:] = True
    weight, learn = sample.column("weight").to_numpy(), np.flatnonzero(~judge if not judge.all() else judge)
    step, best, chosen = 0, np.inf, None
    for turn in range(rounds + 1):
        score = net.logits(net.inputs(entry, letters, begin, size), which, start, length) if turn else draw.random(len(start))
        order = np.lexsort((score, owner))
        top = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]   # each text's highest window
        if turn:
            x = score[top][judge].astype(np.float64)
            slope, offset = calibrate(x, label[judge], weight[judge])
            chance = np.clip(sigmoid(slope * x + offset), 1e-6, 1 - 1e-6)
            loss = -(weight[judge] * np.where(label[judge] == 1, np.log(chance), np.log(1 - chance))).sum()
            if loss < best:
                best, chosen = loss, ({k: v.copy() for k, v in net.p.items()}, (slope, offset))
        if turn == rounds:
            net.p, net.curve = chosen
            return net
        for batch in np.array_split(draw.permutation(learn), max(1, len(learn) // 64)):
            at, inside = _places(which, start[top[batch]], length[top[batch]])
            used, at = np.unique(at, return_inverse=True)
            span = size[used]
            part = np.cumsum(span) - span
            bytes_used = letters[np.repeat(begin[used] - part, span) + np.arange(span.sum())]
            slopes = net.slopes(entry[used], bytes_used, part, span, at.reshape(inside.shape), inside,
                                label[batch], balance[batch] / len(batch))
            step += 1
            for k, g in slopes.items():
                g = g - 1e-4 * net.p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                net.p[k] += 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-3)
    return net


def score_texts(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The toxicity of every text of a step: that of its highest window, from 0 to 1."""
    known, letters, begin, size, which, first = _distinct_words(data, offsets)
    start, length, owner = _windows(first)
    score = net.logits(net.inputs(net.entries(known), letters, begin, size), which, start, length)
    top = np.maximum.reduceat(score, np.searchsorted(owner, np.arange(len(offsets) - 1))).astype(np.float64)
    return sigmoid(net.curve[0] * top + net.curve[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, unseen: Column, id_col: str = "doc_id", text_col: str = "text",
                   per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Add ``score``, the chance that ``labels.toxic`` is 1, to every row of ``docs``.

    Learns from at most ``per_class`` texts of each label, none of them ``unseen``; every window of
    every text is scored.  An empty or null text is scored as one empty window.  A ``score`` column in
    ``docs`` is replaced.  Without labels of both kinds, or letters in
    the texts that have them, every score is 0.5.
    """
    net = fit_network(labelled_sample(docs, labels, "toxic", unseen, id_col, text_col, per_class))
    return add_text_score(docs, text_col, lambda data, offsets: score_texts(net, data, offsets) if net else None)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without one of five parts of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    unseen = held_out("doc_id", 5, 0)
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), unseen)
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
