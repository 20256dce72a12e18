"""Importance resampling against a plain computation with regular expressions and zlib."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from hallscope.llm import importance_sampling as sampling

# Made-up texts with odd characters, long words and repeated features.
TEXTS = ["The cat sat on the mat.", "", None, "É ß日本 x_y z-9 `a{b}", "a" * 700 + " b", "THE CAT " * 40, "\x00one\x7ftwo  three\n", "the cat sat",
         *[" ".join(f"w{(i * k) % 13}" for k in range(25 + i)) for i in range(40)]]
TARGET = ["the cat sat on w1 w2", "w3 w6 w9", None]


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(found), [zlib.crc32(f.encode()) % 10000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def plainly(rows, target):
    s, t = Counter(b for _, text in rows for b in features(text)[1]), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + 10000) / ((s[b] + 1.0) * (t.total() + 10000))))
    out = {}
    for doc_id, text in rows:
        n_words, own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words]
    able = sorted((-o[2], doc_id) for doc_id, o in out.items() if o[3] >= 20)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[:25 * len(able) // 100])}
    return {doc_id: (*o[:3], ranks.get(doc_id)) for doc_id, o in out.items()}


def test_documents_are_weighed_and_drawn(spark):
    rows = [(i * 3, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, rank string, bucket int").repartition(3)
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    found = {r.doc_id: tuple(r)[1:] for r in sampling.resample(docs, target).collect()}
    assert found == plainly(rows, TARGET)
    assert sum(r[3] is not None for r in found.values()) == 10


def test_checksums_of_slices():
    data = np.frombuffer(bytes(range(256)) * 5, dtype=np.uint8)
    starts, sizes = np.array([0, 3, 9, 100, 4, 700]), np.array([1, 5, 5, 300, 256, 0])
    assert sampling.crc32_of_slices(data, starts, sizes).tolist() == [zlib.crc32(data[s:s + n]) for s, n in zip(starts, sizes)]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "w " * 30), (1, "w " * 30), (None, None)], "doc_id long, text string")
    found = sampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank or 0) for r in found) == [(0, 0, 0), (1, 59, 1), (1, 59, 2)]
    assert sampling.resample(docs.limit(0), docs).count() == 0
