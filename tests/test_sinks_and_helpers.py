"""Sinks round-trip and never overwrite; helpers agree with their simple definitions."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hallscope import jobs
from hallscope.operators.keywords import any_match_join, first_match_join
from hallscope.operators.ranking import ordinal_rank


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_ordinal_rank_equals_row_number_under_skew(spark):
    random.seed(7)
    # One hot group holds most rows; keys are unique within a group.
    rows = [("hot", i, random.randint(-500, 500)) for i in range(3000)]
    rows += [(f"g{k}", i, random.randint(-500, 500)) for k in range(20) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, id int, v int").repartition(7)
    order = [F.desc("v"), F.asc("id")]
    got = ordinal_rank(df, ["g"], order).select("g", "id", "rank")
    want = df.select("g", "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_keyword_join_equals_inline_rules(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    models = jobs.facts(spark, data_dir).select("model").distinct()
    rules = jobs.read_table(spark, data_dir, "maker_rules")
    joined = {r.model: r.maker for r in first_match_join(models, "model", rules, "keyword",
                                                         ["priority", "maker"], ["maker"]).collect()}
    ordered = sorted(rules.collect(), key=lambda r: (r.priority, r.maker, r.keyword))
    for row in models.where("model IS NOT NULL").collect():
        want = next((r.maker for r in ordered if r.keyword in row.model), None)
        assert joined.get(row.model) == want
    targets = jobs.read_table(spark, data_dir, "detail_targets")
    keys = [r.keyword for r in targets.collect()]
    got = {r.model for r in any_match_join(models, "model", targets, "keyword").collect()}
    assert got == {r.model for r in models.where("model IS NOT NULL").collect() if any(k in r.model for k in keys)}


def test_adding_a_store_changes_no_other_store(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = jobs.read_table(spark, data_dir, "unit_rows")
    extra = lines.withColumn("store", F.concat(F.col("store"), F.lit("-copy"))) \
        .withColumn("row_ord", F.col("row_ord") + 10_000_000)
    rules = jobs.read_table(spark, data_dir, "maker_rules")
    from hallscope.operators import aggregates as agg
    from hallscope.plans import prepare
    alone = agg.daily_totals(prepare.prepare_facts(lines, rules, False))
    both = agg.daily_totals(prepare.prepare_facts(lines.unionByName(extra), rules, False)) \
        .where(~F.col("store").endswith("-copy"))
    assert alone.exceptAll(both).count() == 0 and both.exceptAll(alone).count() == 0


def test_scores_use_nothing_after_as_of(spark, data_root):
    from hallscope.plans.extensions import next_day_scores
    facts = jobs.prepared(spark, os.path.join(data_root, "sf0.001"))
    as_of = dt.date(2025, 1, 31)
    full = next_day_scores(facts, as_of)
    cut = next_day_scores(facts.where(F.col("biz_date") <= F.lit(as_of)), as_of)
    assert full.exceptAll(cut).count() == 0 and cut.exceptAll(full).count() == 0


def test_ordinal_rank_keeps_rows_with_other_columns(spark):
    rows = spark.range(60_000).select(F.lit("hot").alias("g"), F.col("id"), (F.col("id") % 997).alias("v"),
                                      *[F.sha2(F.concat("id", F.lit(str(k))), 256).alias(f"note_{k}") for k in range(6)])
    ranked = ordinal_rank(rows.repartition(9), ["g"], [F.desc("v"), F.asc("id")])
    assert ranked.agg(F.count(F.lit(1)), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first() == (60_000, 60_000, 1, 60_000)
