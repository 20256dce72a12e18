"""Data-quality and scoring jobs over the prepared facts.

* ``coverage_gate`` rejects store-days on which a hall published only part of
  its units (a ranking instead of the full floor).
* ``next_day_scores`` scores each unit for the next day from the store's past
  next-row hit rates for the same mix of rebound, hold and rotation signs, and
  ``score_backtest`` replays that scoring over the past.
* ``memo_tip_results`` checks how the models that memos announced did.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallscope.operators import aggregates
from hallscope.operators.joins import bounded_broadcast
from hallscope.plans.prepare import PREPARED_CTE
from hallscope.session import materialize
from hallscope.sources.daily_lines import FACTS_CTE, INGEST_DAILY_CSV_SQL
from hallscope.sources.memos import EDITED_MEMOS_CTE

# Coverage gate defaults: a day passes when it shows at least this share of the
# distinct units seen in the preceding look-back window.
MIN_COVERAGE = 0.8
LOOKBACK_DAYS = 30


def coverage_gate(facts: DataFrame, min_ratio: float = MIN_COVERAGE, lookback: int = LOOKBACK_DAYS,
                  days: DataFrame | None = None) -> DataFrame:
    """Per store-day: units, distinct units of the prior ``lookback`` days, ratio and verdict.

    Days without units are left out, except those that ``days(store, biz_date)`` names.

    A sighting of a unit on day x makes it "recently seen" on days x+1 .. x+lookback.
    Where a unit's sightings lie further apart, it leaves the recently seen ones and enters
    them anew.  A running sum of these changes over one row per store and day gives the number
    of distinct units seen in every window, in one pass over the facts and without a range self-join.
    """
    w = Window.partitionBy("store", "unit_no").orderBy("biz_date")
    seen = facts.where(F.col("unit_no") > 0).select(
        "store", "biz_date", F.datediff("biz_date", F.lag("biz_date").over(w)).alias("since"),
        F.datediff(F.lead("biz_date").over(w), "biz_date").alias("until"))

    def event(after: int, units: int | None, change: int):
        return F.struct(F.date_add("biz_date", after).alias("biz_date"), F.lit(units).cast("int").alias("units"), F.lit(change).alias("change"))

    def gap(column: str, longer_than: int):
        return F.col(column).isNull() | (F.col(column) > longer_than)

    events = seen.select("store", F.inline(F.array_compact(F.array(
        F.when(gap("since", 0), event(0, 1, 0)),            # a repeated line of a unit counts once
        F.when(gap("since", lookback), event(1, None, 1)),
        F.when(gap("until", lookback), event(lookback + 1, None, -1))))))
    if days is not None:
        events = events.unionByName(days.select("store", "biz_date", F.lit(0).alias("units"), F.lit(0).alias("change")))
    per_day = events.groupBy("store", "biz_date").agg(F.sum("units").alias("units"), F.sum("change").alias("change"))
    running = per_day.withColumn("prior_units", F.sum("change").over(
        Window.partitionBy("store").orderBy("biz_date").rowsBetween(Window.unboundedPreceding, 0)))
    out = running.where(F.col("units").isNotNull())         # the other days have changes only

    ratio = F.when(F.col("prior_units") > 0, F.col("units") / F.col("prior_units"))
    out = out.select("store", "biz_date", "units", "prior_units", ratio.alias("ratio"))
    return out.withColumn("passed", F.col("ratio").isNull() | (F.col("ratio") >= min_ratio))


def split_by_coverage(facts: DataFrame, gate: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted facts, quarantined facts) by the gate's verdict on each store-day.

    Quarantined facts carry the ``ratio`` that condemned their day.  Days without a verdict are accepted.
    """
    verdict = gate.select("store", "biz_date", "passed", "ratio")
    marked = facts.join(verdict, ["store", "biz_date"], "left").withColumn(
        "passed", F.coalesce("passed", F.lit(True)))
    return marked.where(F.col("passed")).drop("passed", "ratio"), marked.where(~F.col("passed")).drop("passed")


# A hit as in the default search.
HIT_MIN_GAMES = 3000
HIT_MIN_NET = 1000
ROTATION_ROWS = 7


MIX = ["hold", "rebound", "rotation"]


def next_row_signs(facts: DataFrame) -> DataFrame:
    """Each row's signs, with the date of the unit's next row and whether that is a hit (null without one).

    The signs are hold (a hit), rebound (a loss, net < 0) and rotation (no hit in the unit's last seven
    rows up to this one).
    """
    hit = (F.col("games") >= HIT_MIN_GAMES) & (F.col("net") >= HIT_MIN_NET)
    w = Window.partitionBy("store", "unit_no").orderBy("biz_date")
    return facts.select(
        "store", "unit_no", "biz_date", hit.alias("hold"), (F.col("net") < 0).alias("rebound"),
        (F.max(hit.cast("int")).over(w.rowsBetween(-(ROTATION_ROWS - 1), 0)) == 0).alias("rotation"),
        F.lead(hit).over(w).alias("next_hit"), F.lead("biz_date").over(w).alias("next_date"))


def next_day_scores(facts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Score each unit's next day from the store's history of the same sign mix, using nothing after ``as_of``.

    Rows whose next row exists up to ``as_of`` are training rows labelled by that next row being a hit.
    """
    past = facts.where(F.col("biz_date") <= F.lit(as_of).cast("date"))
    flagged = materialize(next_row_signs(past), "next-day-flags")   # read for the rates and for the latest rows
    rates = (flagged.where(F.col("next_hit").isNotNull()).groupBy("store", *MIX)
             .agg(F.avg(F.col("next_hit").cast("double")).alias("score"), F.count(F.lit(1)).alias("samples")))
    latest = flagged.where(F.col("next_hit").isNull()).select(
        "store", "unit_no", F.col("biz_date").alias("last_date"), *MIX)
    out = latest.join(rates, ["store", *MIX], "left")
    return out.select("store", "unit_no", "last_date", *MIX, "score",
                      F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"))


def score_backtest(facts: DataFrame) -> DataFrame:
    """Replay the next-day scoring: how often did the units with each day's best score hit next time?

    Every row with a next row is a trial.  Its score is the share of hits among the store's trials with
    the same signs whose outcome was known by the trial's date.  A trial enters one timeline per store and
    mix of signs twice, when it is made and when its outcome is known, so running sums over a few rows a
    day give the rates as they stood, and no trial is joined to earlier ones.
    """
    hit = F.col("next_hit").cast("long")
    trials = next_row_signs(facts).where(F.col("next_hit").isNotNull())
    zero = F.lit(0).cast("long")
    entries = trials.select("store", *MIX, F.inline(F.array(
        F.struct(F.col("biz_date").alias("day"), F.lit(1).cast("long").alias("made"), hit.alias("made_hits"),
                 zero.alias("known"), zero.alias("known_hits")),
        F.struct(F.col("next_date").alias("day"), zero.alias("made"), zero.alias("made_hits"),
                 F.lit(1).cast("long").alias("known"), hit.alias("known_hits")))))
    timeline = entries.groupBy("store", *MIX, "day").agg(*[F.sum(c).alias(c) for c in ("made", "made_hits", "known", "known_hits")])
    so_far = Window.partitionBy("store", *MIX).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rated = (timeline.withColumn("score", F.try_divide(F.sum("known_hits").over(so_far), F.sum("known").over(so_far)))
             .where((F.col("made") > 0) & F.col("score").isNotNull())
             .withColumn("_best", F.col("score") == F.max("score").over(Window.partitionBy("store", "day"))))
    out = rated.groupBy("store", F.trunc("day", "month").alias("month")).agg(
        F.sum("made").alias("trials"), F.sum("made_hits").alias("_hits"),
        F.sum(F.when(F.col("_best"), F.col("made"))).alias("picked"),
        F.sum(F.when(F.col("_best"), F.col("made_hits"))).alias("_picked_hits"))
    out = out.withColumns({"hit_rate": F.col("_hits") / F.col("trials"), "picked_hit_rate": F.col("_picked_hits") / F.col("picked")})
    return out.select("store", "month", "trials", "hit_rate", "picked", "picked_hit_rate",
                      (F.col("picked_hit_rate") - F.col("hit_rate")).alias("lift"))


def memo_tip_results(facts: DataFrame, memos: DataFrame) -> DataFrame:
    """How the models that a store-day's memo names did that day, against the rest of the hall.

    Only titles that the hall had that day can count, so each memo meets the few dozen titles of its own
    store-day and none else; a title inside another is named with it.  Null and empty titles are never named.
    """
    noted = memos.where(F.col("memo") != "").select("store", "biz_date", "memo")
    days = facts.join(bounded_broadcast(noted.select("store", "biz_date").distinct()), ["store", "biz_date"], "left_semi")
    win = F.col("net") > 0
    models = materialize(days.groupBy("store", "biz_date", "model").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(win).alias("winners"), F.sum("net").alias("sum_net"),
        F.sum("games").alias("sum_games"), F.sum(F.when(win, F.col("games"))).alias("win_sum_games")), "noted-models")
    totals = models.groupBy("store", "biz_date").agg(F.sum("units").alias("_units"), F.sum("sum_net").alias("_net"))
    badges = aggregates.model_badges(aggregates.model_view(models)).select("store", "biz_date", "model", "badge")
    named = (models.join(noted, ["store", "biz_date"]).where((F.col("model") != "") & F.col("memo").contains(F.col("model")))
             .join(totals, ["store", "biz_date"]).join(badges, ["store", "biz_date", "model"], "left"))
    rest = F.try_divide((F.col("_net") - F.col("sum_net")).cast("double"), F.col("_units") - F.col("units"))
    out = named.select("store", "biz_date", "model", "units", "winners", (F.col("sum_net") / F.col("units")).alias("mean_net"),
                       rest.alias("rest_mean_net"), "badge")
    return out.select("store", "biz_date", "model", "units", "winners", "mean_net", "rest_mean_net",
                      (F.col("mean_net") - F.col("rest_mean_net")).alias("lift"), "badge")


# ---------------------------------------------------------------- the same rules in SQL (DuckDB), for tests
# The coverage gate by brute force: a range self-join of each store-day to the
# distinct units of its preceding 30 days.
COVERAGE_GATE_SQL = "WITH " + FACTS_CTE + """
, u AS (SELECT DISTINCT store, biz_date, unit_no FROM facts WHERE unit_no > 0),
  d AS (SELECT store, biz_date, count(*) AS units FROM u GROUP BY store, biz_date),
  p AS (SELECT d.store, d.biz_date, count(DISTINCT u.unit_no) AS prior_units
        FROM d JOIN u ON u.store = d.store AND u.biz_date BETWEEN d.biz_date - INTERVAL 30 DAY
                                                      AND d.biz_date - INTERVAL 1 DAY
        GROUP BY d.store, d.biz_date)
SELECT d.store, d.biz_date, d.units, coalesce(p.prior_units, 0) AS prior_units,
       CASE WHEN p.prior_units > 0 THEN CAST(d.units AS DOUBLE) / p.prior_units END AS ratio,
       (p.prior_units IS NULL OR p.prior_units = 0 OR CAST(d.units AS DOUBLE) / p.prior_units >= 0.8) AS passed
FROM d LEFT JOIN p USING (store, biz_date)"""

COVERAGE_QUARANTINE_SQL = f"""
SELECT f.*, g.ratio FROM ({INGEST_DAILY_CSV_SQL}) f JOIN ({COVERAGE_GATE_SQL}) g USING (store, biz_date)
WHERE NOT g.passed"""

NEXT_DAY_SCORES_SQL = "WITH " + PREPARED_CTE + """
, past AS (SELECT * FROM prepared WHERE biz_date <= DATE '2025-01-31'),
  f AS (SELECT store, unit_no, biz_date, (games >= 3000 AND net >= 1000) AS hold, net < 0 AS rebound,
               max(CASE WHEN games >= 3000 AND net >= 1000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY store, unit_no ORDER BY biz_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 0
                 AS rotation,
               lead(games >= 3000 AND net >= 1000) OVER (PARTITION BY store, unit_no ORDER BY biz_date) AS next_hit,
               row_number() OVER (PARTITION BY store, unit_no ORDER BY biz_date DESC) AS from_end
        FROM past),
  rates AS (SELECT store, hold, rebound, rotation, avg(CASE WHEN next_hit THEN 1.0 ELSE 0.0 END) AS score,
                   count(*) AS samples
            FROM f WHERE next_hit IS NOT NULL GROUP BY store, hold, rebound, rotation)
SELECT f.store, f.unit_no, f.biz_date AS last_date, f.hold, f.rebound, f.rotation, r.score,
       coalesce(r.samples, 0) AS samples
FROM f LEFT JOIN rates r USING (store, hold, rebound, rotation) WHERE f.from_end = 1"""

# The backtest by brute force: every day's mix of signs is joined to all trials known by then.
SCORE_BACKTEST_SQL = "WITH " + FACTS_CTE + """
, f AS (SELECT *, (games >= 3000 AND net >= 1000) AS hold, net < 0 AS rebound FROM facts),
  s AS (SELECT store, biz_date, hold, rebound, NOT bool_or(hold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rotation,
               lead(hold) OVER w AS next_hit, lead(biz_date) OVER w AS next_date
        FROM f WINDOW w AS (PARTITION BY store, unit_no ORDER BY biz_date)),
  t AS (SELECT * FROM s WHERE next_date IS NOT NULL),
  d AS (SELECT DISTINCT store, biz_date, hold, rebound, rotation FROM t),
  r AS (SELECT d.store, d.biz_date, d.hold, d.rebound, d.rotation, avg(CASE WHEN t.next_hit THEN 1.0 ELSE 0.0 END) AS score
        FROM d JOIN t ON t.store = d.store AND t.hold = d.hold AND t.rebound = d.rebound AND t.rotation = d.rotation
                     AND t.next_date <= d.biz_date
        GROUP BY ALL),
  b AS (SELECT t.*, r.score = max(r.score) OVER (PARTITION BY t.store, t.biz_date) AS picked
        FROM t JOIN r USING (store, biz_date, hold, rebound, rotation))
SELECT store, CAST(date_trunc('month', biz_date) AS DATE) AS month, count(*) AS trials,
       avg(CAST(next_hit AS INTEGER)) AS hit_rate, count(*) FILTER (WHERE picked) AS picked,
       avg(CAST(next_hit AS INTEGER)) FILTER (WHERE picked) AS picked_hit_rate,
       avg(CAST(next_hit AS INTEGER)) FILTER (WHERE picked) - avg(CAST(next_hit AS INTEGER)) AS lift
FROM b GROUP BY 1, 2"""

MEMO_TIP_RESULTS_SQL = "WITH " + aggregates.BADGES_CTE + ", " + EDITED_MEMOS_CTE + """
, n AS (SELECT DISTINCT e.store, e.biz_date, p.model FROM edited_memos e JOIN prepared p USING (store, biz_date)
        WHERE p.model <> '' AND contains(e.memo, p.model))
SELECT n.store, n.biz_date, n.model, count(*) FILTER (WHERE p.model = n.model) AS units,
       count(*) FILTER (WHERE p.model = n.model AND p.net > 0) AS winners,
       avg(p.net) FILTER (WHERE p.model = n.model) AS mean_net,
       avg(p.net) FILTER (WHERE p.model IS DISTINCT FROM n.model) AS rest_mean_net,
       avg(p.net) FILTER (WHERE p.model = n.model) - avg(p.net) FILTER (WHERE p.model IS DISTINCT FROM n.model) AS lift,
       any_value(b.badge) AS badge
FROM n JOIN prepared p USING (store, biz_date)
LEFT JOIN badges b ON b.store = n.store AND b.biz_date = n.biz_date AND b.model = n.model
GROUP BY n.store, n.biz_date, n.model"""
