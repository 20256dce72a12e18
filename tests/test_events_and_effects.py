"""Event rules, payout effects and the nightly update against plain computations; the halls are invented."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from hallscope.operators.effects import adjusted_payouts
from hallscope.operators.event_rules import announced_event_results, event_rules
from hallscope.plans import nightly


@pytest.mark.parametrize("text, rules", [
    ("イベント: 1,11, 21日", {"1日", "11日", "21日"}), ("毎月４日、２３の日（告知なし）", {"4日", "23日"}), ("旧イベ: 7のつく日", {"7のつく日"}),
    ("3、08のつく日 / ゾロ目の日", {"3のつく日", "8のつく日", "ゾロ目"}), ("第2土曜日と日曜日", {"第2土曜日", "日曜日"}), ("12月05日", {"12月5日"}),
    ("7日 07日 7の日", {"7日"}), ("", set()), (None, set()), ("第3日曜日 10日間 土曜", {"第3日曜日", "10日"}),
])
def test_event_texts(spark, text, rules):
    catalog = spark.createDataFrame([("s", text)], "store string, event_text string")
    assert {r.rule for r in event_rules(catalog).collect()} == rules


def test_event_days_against_others(spark):
    text = "7のつく日、1月3日、第1土曜日、ゾロ目、31日、水曜日、30日"
    first = dt.date(2025, 1, 1)
    days = [first + dt.timedelta(i) for i in range(40) if i != 29]
    rows = [("s", d, unit, (i * 37 + unit * 11) % 101 - 50) for i, d in enumerate(days) for unit in range(i % 3 + 1)] + [("t", first, 1, 5)]
    facts = spark.createDataFrame(rows, "store string, biz_date date, unit_no long, net long")
    catalog = spark.createDataFrame([("s", text), ("t", "1日"), ("u", "1日")], "store string, event_text string")
    holds = {"7のつく日": lambda d: d.day % 10 == 7, "1月3日": lambda d: (d.month, d.day) == (1, 3), "31日": lambda d: d.day == 31,
             "第1土曜日": lambda d: d.weekday() == 5 and d.day <= 7, "ゾロ目": lambda d: d.month == d.day, "水曜日": lambda d: d.weekday() == 2}
    net = lambda chosen: [n for s, d, unit, n in rows if s == "s" and unit > 0 and d in chosen]
    with_units = {d for s, d, unit, _ in rows if s == "s" and unit > 0}
    other = np.mean(net({d for d in with_units if not any(f(d) for f in holds.values())}))
    found = {r.rule: r for r in announced_event_results(facts, catalog).where("store = 's'").collect()}
    assert set(found) == {rule for rule, f in holds.items() if any(map(f, with_units))}
    for rule, r in found.items():
        own = {d for d in with_units if holds[rule](d)}
        assert (r.days, r.mean_net, r.other_mean_net) == (len(own), pytest.approx(np.mean(net(own))), pytest.approx(other))
    alone = announced_event_results(facts, catalog).where("store = 't'").first()
    assert (alone.mean_net, alone.other_mean_net, alone.lift) == (5.0, None, None)


def test_effects_are_the_least_squares(spark):
    draw = np.random.default_rng(5)
    # Two groups that share no model; within the first, most stores are linked only through others.
    rows = [(f"s{s:02d}", f"m{m}", int(draw.integers(1, 4)), int(draw.integers(-900, 900)) + 50 * s - 30 * m)
            for s in range(24) for m in ({s % 12, (s + 1) % 12} if s < 20 else {20 + s % 3, 20}) for _ in range(5)]
    facts = spark.createDataFrame(rows + [("s00", None, 1, 9), ("s00", "m0", 0, 99999)], "store string, model string, unit_no long, net long")
    found = {(r.kind, r.name): r for r in adjusted_payouts(facts.repartition(5)).collect()}
    names = sorted({("store", r[0]) for r in rows} | {("model", r[1]) for r in rows})
    assert set(found) == set(names)
    matrix, net = np.zeros((len(rows), len(names))), np.array([r[3] for r in rows], float)
    for i, (store, model, _, _) in enumerate(rows):
        matrix[i, names.index(("store", store))] = matrix[i, names.index(("model", model))] = 1
    best = matrix @ np.linalg.lstsq(matrix, net, rcond=None)[0]
    effect = np.array([found[name].effect for name in names])
    assert np.abs(matrix @ effect - best).max() < 1e-4
    assert {r.group_store for r in found.values()} == {"s00", "s20"}
    for group in ("s00", "s20"):
        assert abs(sum(r.facts * r.effect for r in found.values() if r.kind == "model" and r.group_store == group)) < 1e-3
    more = facts.withColumn("net", F.when(F.col("store") == "s03", F.col("net") + 100).otherwise(F.col("net")))
    for r in adjusted_payouts(more).collect():
        assert r.effect == pytest.approx(found[r.kind, r.name].effect + 100 * (r.name == "s03"), abs=1e-4)
    assert adjusted_payouts(facts.limit(0)).count() == 0
