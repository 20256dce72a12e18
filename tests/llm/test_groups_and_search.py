"""Near duplicates, embedding links and top-k search against comparing everything."""

import re

import numpy as np

from hallscope.llm.components import connected_components
from hallscope.llm.embedding_links import link_embeddings, link_recall
from hallscope.llm.ngram_join import ngram_jaccard_groups


def reachable(n, links):
    """The smallest position that each of ``n`` reaches."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def made_up_texts():
    """Invented texts: copies with changed words, short and empty ones, and a passage that many share."""
    draw = np.random.default_rng(4)
    word = lambda: "".join(draw.choice(list("abcdef"), 4))
    passage, texts = [word() for _ in range(30)], [None, "", "  ", "one", "ONE", "one two", "a b c d e", "A b\tc d\ne", "a b c d f"]
    for _ in range(12):
        base = [word() for _ in range(80)]
        for changes in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for at in draw.integers(0, 80, changes):
                copy[at] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:40] + passage))
    return texts


def test_groups_equal_comparing_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    for size, percent in ((4, 85), (5, 80)):
        sets = []
        for text in texts:
            words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
        links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
        rows = {r.doc_id: r for r in ngram_jaccard_groups(docs, size=size, percent=percent).collect()}
        assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert [rows[i].component_id for i in range(len(texts))] == reachable(len(texts), links)


def test_groups_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (3, "c"), (5, None)], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in ngram_jaccard_groups(docs).collect())
    assert rows == [("3", 1, "3"), ("3", 1, "3"), ("3", 1, "3"), ("5", 0, "5"), ("None", 1, "3")]
    assert ngram_jaccard_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").unionByName(spark.createDataFrame([(300, 301), (5, 5)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(found[i] == 0 for i in range(1, 200)) and found[301] == 300


def vectors():
    draw = np.random.default_rng(9)
    centres = draw.standard_normal((60, 16))
    rows = [centres[i % 60] + draw.standard_normal(16) * 0.05 for i in range(400)]
    rows = [(i, [float(x) for x in v], i % 60 % 3) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], rows[0][1], [2 * x for x in rows[1][1]], rows[2][1][:5]]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]


def good(v):
    return bool(v) and None not in v and bool(np.isfinite(v).all())


def padded(v):
    return np.array([*v, *[0.0] * (16 - len(v))])


def test_links_equal_comparing_all_vectors(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: padded(v) / np.linalg.norm(v) for i, v, label in rows if good(v) and any(v) and label is not None}
    label = {i: x for i, _, x in rows}
    near = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98] for i in unit}
    found = link_embeddings(table)
    result = {r.vec_id: r for r in found.collect()}
    assert len(result) == len(rows)
    assert sum(result[i].n_links for i in near) >= 0.98 * sum(map(len, near.values()))
    assert all(result[i].n_links <= len(near.get(i, [])) for i in result)
    assert all(result[i].component_id == i and result[i].kept for i in (1000, 1001, 1002, 1003, 1004, 2000))
    assert result[1005].component_id == result[0].component_id
    assert link_recall(table, found) >= 0.9


def test_links_within_large_clusters_are_found(spark):
    # Clusters with more vectors than the graph keeps as candidates, so that it hardly joins them.
    draw = np.random.default_rng(3)
    made = np.repeat(draw.standard_normal((12, 32)), 90, axis=0) + draw.standard_normal((1080, 32)) * 0.12
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    due = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")
    found = np.array([r.n_links for r in link_embeddings(table).orderBy("vec_id").collect()])
    assert (found <= due).all() and found.sum() >= 0.99 * due.sum() > 0
