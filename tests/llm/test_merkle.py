"""The manifest against a tree built plainly, with groups on both sides of a stored level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hallscope.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over ``nodes``, and for each of them the siblings on the way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(nodes[i ^ 1] if i ^ 1 < len(nodes) else "")
        nodes, at = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def plainly(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf(row), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([n[1] for n in sorted(groups[g], key=lambda n: n[:2])]) for g in order}
    root, tops = climb([trees[g][0] for g in order])
    return sorted((str(n[2][0]), n[1], trees[g][0], root, sha("".join(path + tops[k]))) for k, g in enumerate(order)
                  for n, path in zip(sorted(groups[g], key=lambda n: n[:2]), trees[g][1]))


def made_rows(sizes):
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 1
            rows.append((i * 7919 % 100_003, "s" if i % 3 else None, lang, i, f"tëxt {i}" if i % 5 else None))
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 600, None: 3, "de": 256, "": 257, "é": 1, "z": 2}, {"en": 5, "fr": 1}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = made_rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs = docs.withColumn("seen", merkle.leaf_digest([F.col(c) for c in merkle.ROW_FIELDS[:3]] + [
        F.when(F.col("n_chars") == 1, 0).otherwise(F.col("n_chars")), F.col("text")]))
    found = merkle.checked_rows(docs, "seen").collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:5]) for r in found) == plainly(rows)
    assert [r.doc_id for r in found if not r.verified] == [7919]
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (None, "a", "en", 1, "x"), (None,) * 5]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("seen", merkle.leaf_digest([F.col(c) for c in merkle.ROW_FIELDS]))
    found = merkle.checked_rows(docs, "seen").collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:5]) for r in found) == plainly(rows) and all(r.verified for r in found)
    assert merkle.checked_rows(docs.limit(0), "seen").count() == 0
