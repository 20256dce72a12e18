"""Classifiers by their accuracy on unseen texts, byte pairs by round trips, and the stages together."""

import struct

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hallscope.llm.byte_pairs import BytePairs, encode_texts
from hallscope.llm.labelled import held_out
from hallscope.llm.line_quality import score_quality
from hallscope.llm.tokens import tokenizer_path
from hallscope.llm.toxicity import score_toxicity


def labelled_texts(n=700):
    """Invented texts: bad ones repeat words and marks, toxic ones hold one of two invented insults."""
    draw = np.random.default_rng(2)
    words = ["".join(draw.choice(list("aeioulmnrst"), 5)) for _ in range(150)]
    rows = []
    for i in range(n):
        lines = [" ".join(draw.choice(words, 9)) + "." for _ in range(5)]
        bad, toxic = i % 4 == 0, i % 3 == 0
        if bad:
            lines[1:] = ["%%% " + " ".join([str(draw.choice(words))] * 9) + " |||" for _ in range(4)]
        if toxic:
            lines[int(draw.integers(5))] += " grumpfzok blurgwix"
        rows.append((i, "\n".join(lines), int(not bad), int(toxic)))
    return rows


def check_scores(spark, score, label):
    rows = labelled_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t, _, _ in rows] + [(None, None, ""), (9000, "", ""), (9001, "\n\n", ""), (9002, "x" * 300000, "")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows] + [(1, None, None), (0, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    unseen = held_out("doc_id", 3, 1)
    found = score(docs, labels, unseen)
    assert found.columns == ["doc_id", "text", "score"] and found.count() == len(rows) + 4
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    tested = found.where(unseen).join(labels.groupBy("doc_id").agg(F.max(label).alias("due")), "doc_id")
    right = tested.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("due")).cast("int"))).first()[0]
    assert right >= 0.95
    assert {r.score for r in score(docs, labels.limit(0), unseen).select("score").distinct().collect()} == {0.5}
    assert score(docs.limit(0), labels, unseen).count() == 0


def test_line_quality_on_unseen_texts(spark):
    check_scores(spark, score_quality, "quality")


def test_toxicity_on_unseen_texts(spark):
    check_scores(spark, score_toxicity, "toxic")


def test_byte_pairs_equal_the_library_and_decode(spark):
    texts = [None, "", " ", "it's we'll\n\n  a  b", "é日本 ²³ ½ 12,5 %%% x", "<|endoftext|>", "aaaaaaaaaaaaaaaa" * 4, "the cat", "the cat", "\x1c\x85 z",
             "a" * 777, "\x00!\x00", "~" * 33 + " " * 1001]
    draw = np.random.default_rng(4)
    texts += ["".join(draw.choice(list("aeiou thsnrd!é日=-'0"), n)) for n in draw.integers(1, 60, 300)]
    texts.append("".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 3000)))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for common in (3, 100):
        rows = {r.doc_id: r for r in encode_texts(docs, tokenizer_path("byte_bpe_50k.tiktoken"), common_words=common).collect()}
        for i, text in enumerate(texts):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert bytes(rows[i].ids) == struct.pack(f"<{len(ids)}I", *ids), text
            assert bytes(rows[i].decoded).decode() == (text or "")


def test_byte_pairs_fold_each_distinct_word_once(monkeypatch):
    """Made-up rare words that return, and one word of 100,000 letters."""
    pairs, draw, folded = BytePairs(tokenizer_path("byte_bpe_50k.tiktoken")), np.random.default_rng(6), []
    fold = pairs._new_ids
    monkeypatch.setattr(pairs, "_new_ids", lambda data, starts, ends: folded.append(len(starts)) or fold(data, starts, ends))
    rare = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), n)) for n in (9, 12, 15, 100_000)]
    words = [rare[i] for i in (0, 1, 0, 2, 3, 1, 0, 3)]
    data, sizes = np.frombuffer("".join(words).encode(), np.uint8), np.array([len(word) for word in words])
    ends = np.cumsum(sizes)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for _ in range(2):
        ids, places = pairs.encode_parts(data, ends - sizes, ends)
        for i, word in enumerate(words):
            assert ids[places[i]:places[i + 1]].tolist() == tokenizer.encode(word, add_special_tokens=False).ids
    assert folded == [4]
    assert pairs.decode(ids)[0].tobytes() == data.tobytes()
