"""Hall files of every layout, chosen days, public copies and looking back, on small invented inputs."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from hallscope import jobs
from hallscope.plans import extensions
from hallscope.sources.catalog import parse_hall_catalog

RULES = "priority int, maker string, keyword string"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture
def halls(tmp_path):
    """Invented hall folders: other column orders, a payout column, unknown columns, a public copy."""
    files = {"a b/2025-01-04.csv": "﻿機種,台番,差枚,G数,BB,RB,合成,出率,天気\nX,1,\"+1,500\",\"8,000\",30,30,1/133,106.3%,晴れ\nY,2,-200,100,-,-,-,33.3%,\n",
             "a b/2025-01-06.csv": "台番,機種,G数,差枚,メモ欄\r\n1,X,3000,-50,\"q, r\"\r\n",
             "c/2025-01-05.csv": "機種,台番,差枚,G数\nroot,1,1,1\n",
             "c/public_data/2025-01-05.csv": "機種,台番,差枚,G数\npublic,1,2,2\n",
             "c/notes.csv": "機種,台番\nx,1\n", "c/other/2025-01-05.csv": "機種,台番\nx,1\n"}
    for name, text in files.items():
        path = tmp_path / "halls" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")
    return tmp_path / "halls"


FOUND = {("a b", "root", "2025-01-04.csv", "X", "+1,500"), ("a b", "root", "2025-01-04.csv", "Y", "-200"), ("a b", "root", "2025-01-06.csv", "X", "-50"),
         ("c", "root", "2025-01-05.csv", "root", "1"), ("c", "public_data", "2025-01-05.csv", "public", "2"), ("c", "root", "notes.csv", "x", None)}


def _rows(lines):
    return {(r.store, r.folder, r.file_name, r.model, r.net_raw) for r in lines.collect()}


def test_the_backtest_does_not_look_ahead(spark, data_root):
    facts = jobs.facts(spark, os.path.join(data_root, "sf0.001"))
    cut = "2024-12-01"
    # Rows dated later change the outcome of the last trials only; months that ended before them stay.
    changed = facts.withColumn("net", F.when(F.col("biz_date") >= cut, -F.col("net")).otherwise(F.col("net")))
    known = [extensions.score_backtest(f).where("month < '2024-11-01'").orderBy("store", "month").collect() for f in (facts, changed)]
    picks = [[(r.store, r.month, r.trials, r.picked) for r in rows] for rows in known]
    assert picks[0] and picks[0] == picks[1]


def test_titles_inside_titles_are_named(spark):
    day = dt.date(2025, 1, 1)
    rows = [("s", day, m, n, 8000) for m, n in [("AB", 100), ("AB", -50), ("B", 10), ("ＡＢ", 5), ("", 7), (None, 9), ("C", 1)]]
    facts = spark.createDataFrame(rows, "store string, biz_date date, model string, net long, games long")
    memos = spark.createDataFrame([("s", day, "try AB, AB!"), ("t", day, "AB")], "store string, biz_date date, memo string")
    found = {r.model: r for r in extensions.memo_tip_results(facts, memos).collect()}
    assert set(found) == {"AB", "B"}
    assert tuple(found["AB"])[3:8] == (2, 1, 25.0, 6.4, 18.6) and found["B"].rest_mean_net == 12.0
    alone = extensions.memo_tip_results(facts.where("model = 'AB'"), memos).first()
    assert alone.rest_mean_net is None and alone.lift is None
