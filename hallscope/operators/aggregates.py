"""Per-day, per-tail, per-model and per-store aggregates over prepared facts.

Every aggregate here is built from sums and counts, which Spark merges map-side
before the shuffle, so the exchanged data is one partial row per group and task
however skewed a store or model is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallscope.functions.calendar import weekday_label, week_of_month
from hallscope.plans.prepare import GRADED_CTE, PREPARED_CTE
from hallscope.sources.catalog import CATALOG_CTE



def _win() -> Column:
    """A unit-day wins when net > 0 (zero is a loss)."""
    return F.col("net") > 0


def _one() -> Column:
    return F.lit(1)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den)


def _trunc_mean(total: Column, n: Column) -> Column:
    """Mean truncated toward zero (-3 / 2 gives -1)."""
    return F.try_divide(total.cast("double"), n).cast("bigint")


# ---------------------------------------------------------------- day totals

def daily_totals(facts: DataFrame) -> DataFrame:
    """Per store and date: weekday, units, total net, truncated mean net and mean games."""
    day = facts.groupBy("store", "biz_date").agg(
        F.count(_one()).alias("units"), F.sum("net").alias("total_net"), F.sum("games").alias("_games"))
    return day.select(
        "store", "biz_date", weekday_label("biz_date").alias("weekday"), "units", "total_net",
        _trunc_mean(F.col("total_net"), F.col("units")).alias("mean_net"),
        _trunc_mean(F.col("_games"), F.col("units")).alias("mean_games"))


# ---------------------------------------------------------------- tails

def _group_stats(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Sums behind every mean and rate of a group, including those of its winners."""
    return facts.groupBy(*keys).agg(
        F.count(_one()).alias("units"),
        F.sum("net").alias("sum_net"),
        F.sum("games").alias("sum_games"),
        F.count_if(_win()).alias("winners"),
        F.sum(F.when(_win(), F.col("games"))).alias("win_sum_games"),
        F.sum(F.when(_win(), F.col("net"))).alias("win_sum_net"),
    )


def _rollup_stats(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate ``_group_stats`` rows to coarser keys (sums of sums)."""
    return cells.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in
                                      ["units", "sum_net", "sum_games", "winners", "win_sum_games", "win_sum_net"]])


def _tail_view(stats: DataFrame, with_winners: bool) -> DataFrame:
    cols = [
        "store", "biz_date", "tail",
        _ratio(F.col("sum_net"), F.col("units")).alias("mean_net"),
        _ratio(F.col("winners"), F.col("units")).alias("win_rate"),
        F.col("units").cast("bigint").alias("units"), F.col("winners").cast("bigint").alias("winners"),
    ]
    if with_winners:
        cols += [
            F.coalesce(_ratio(F.col("win_sum_games"), F.col("winners")), F.lit(0.0)).alias("win_mean_games"),
            F.coalesce(_ratio(F.col("win_sum_net"), F.col("winners")), F.lit(0.0)).alias("win_mean_net"),
        ]
    return stats.select(*cols)


def tail_stats(facts: DataFrame) -> DataFrame:
    """Per store, date and last digit: mean net, win rate (0-1), units, winners."""
    return _tail_view(_group_stats(facts, ["store", "biz_date", "tail"]), with_winners=False)


def tail_stats_with_winners(facts: DataFrame) -> DataFrame:
    """Tail statistics plus mean games and mean net of each tail's winners (0.0 without winners)."""
    return _tail_view(_group_stats(facts, ["store", "biz_date", "tail"]), with_winners=True)


# Thresholds of a strong tail: exact means, no minimum unit count.
STRONG_TAIL_MIN_WIN_RATE = 0.5
STRONG_TAIL_MIN_WIN_GAMES = 4000


def strongest_tail(tails: DataFrame) -> DataFrame:
    """Per store-day, the qualifying tail with the greatest mean net (ties to the smallest tail)."""
    ok = tails.where((F.col("win_rate") >= STRONG_TAIL_MIN_WIN_RATE)
                     & (F.col("win_mean_games") >= STRONG_TAIL_MIN_WIN_GAMES)
                     & (F.col("mean_net") > 0))
    best = ok.groupBy("store", "biz_date").agg(F.min(F.struct(
        (-F.col("mean_net")).alias("k"), "tail", "winners", "units", "mean_net", "win_mean_net")).alias("b"))
    return best.select(
        "store", "biz_date", "b.tail", "b.winners", "b.units", "b.mean_net", "b.win_mean_net",
        F.format_string("🔢%s (%d/%d)", F.col("b.tail"), F.col("b.winners"), F.col("b.units")).alias("label"))


# ---------------------------------------------------------------- models

def model_view(stats: DataFrame) -> DataFrame:
    return stats.select(
        "store", "biz_date", "model",
        _ratio(F.col("sum_net"), F.col("units")).alias("mean_net"),
        _ratio(F.col("winners"), F.col("units")).alias("win_rate"),
        F.col("winners").cast("bigint").alias("winners"),
        _ratio(F.col("sum_games"), F.col("units")).alias("mean_games"),
        F.col("units").cast("bigint").alias("units"),
        F.coalesce(_ratio(F.col("win_sum_games"), F.col("winners")), F.lit(0.0)).alias("win_mean_games"))


def model_day_stats(facts: DataFrame) -> DataFrame:
    """Per store, date and model (a null model is a group)."""
    return model_view(_group_stats(facts, ["store", "biz_date", "model"]))


# Badge rules, first match (exact means):
#   ★ every unit won and mean games >= 7000
#   ◎ win rate >= 0.66, mean net >= 1500 and mean games >= 7000
#   🌀 mean games >= 7000
#   ○ win rate >= 0.5 and winners' mean games >= 7000
BADGE_MIN_UNITS = 3
BADGE_GAMES = 7000


def badge_expr() -> Column:
    rate, net, games, wgames = (F.col("win_rate"), F.col("mean_net"), F.col("mean_games"),
                                F.col("win_mean_games"))
    return (F.when((rate == 1) & (games >= BADGE_GAMES), F.lit("★"))
            .when((rate >= 0.66) & (net >= 1500) & (games >= BADGE_GAMES), F.lit("◎"))
            .when(games >= BADGE_GAMES, F.lit("🌀"))
            .when((rate >= 0.5) & (wgames >= BADGE_GAMES), F.lit("○")))


def model_badges(model_stats: DataFrame, min_units: int = BADGE_MIN_UNITS) -> DataFrame:
    """Badged models of each store-day, ranked by mean net (then model)."""
    badged = (model_stats.where(F.col("units") >= min_units)
              .withColumn("badge", badge_expr()).where(F.col("badge").isNotNull()))
    w = Window.partitionBy("store", "biz_date").orderBy(F.desc("mean_net"), F.asc_nulls_first("model"))
    return badged.select("store", "biz_date", "model", "badge", F.row_number().over(w).alias("rank"),
                         "winners", "units", "mean_net")


def model_performance(facts: DataFrame, min_samples: int = 5, only_positive: bool = False) -> DataFrame:
    """Per store and model over the period: mean net, win percent (0-100), mean games, samples, total."""
    out = facts.groupBy("store", "model").agg(
        F.count(_one()).alias("samples"), F.sum("net").alias("total_net"),
        F.sum("games").alias("_g"), F.count_if(_win()).alias("_w"))
    out = out.where(F.col("samples") >= min_samples).select(
        "store", "model",
        _ratio(F.col("total_net"), F.col("samples")).alias("mean_net"),
        (_ratio(F.col("_w"), F.col("samples")) * 100).alias("win_pct"),
        _ratio(F.col("_g"), F.col("samples")).alias("mean_games"),
        "samples", "total_net")
    return out.where(F.col("mean_net") > 0) if only_positive else out


# ---------------------------------------------------------------- bounds, pickers, paging

def date_bounds(facts: DataFrame) -> DataFrame:
    """Per (store, model): the store's first and last date and the model's last date.

    One scan: aggregate to (store, model), then a window over that small table.
    """
    per_model = facts.groupBy("store", "model").agg(
        F.min("biz_date").alias("_first"), F.max("biz_date").alias("model_last"))
    w = Window.partitionBy("store")
    return per_model.select("store", "model", F.min("_first").over(w).alias("store_first"),
                            F.max("model_last").over(w).alias("store_last"), "model_last")


def dimension_values(facts: DataFrame, kinds=("date", "model", "unit")) -> DataFrame:
    """Distinct dates (newest first), models and units (ascending) per store, numbered.

    Each fact gives one entry per kind in a single pass; repeats collapse before the shuffle.
    """
    def entry(kind, value, number, text):
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"),
                        F.struct(number.cast("long").alias("i"), text.alias("s")).alias("k"))

    entries = {"date": entry("date", F.col("biz_date"), -F.datediff("biz_date", F.lit("1970-01-01")), F.lit("")),
               "model": entry("model", F.col("model"), F.lit(0), F.col("model")),
               "unit": entry("unit", F.col("unit_no"), F.col("unit_no"), F.lit(""))}
    values = (facts.select("store", F.inline(F.array(*[e for kind, e in entries.items() if kind in kinds])))
              .where((F.col("kind") != "model") | F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("store", "kind").orderBy("k")
    return values.select("store", "kind", "value", F.row_number().over(w).alias("ord"))


PAGE_SIZE = 90


def page_dates(facts: DataFrame, size: int = PAGE_SIZE, page: int | None = None) -> DataFrame:
    """Distinct dates per store, newest first, with their 1-based page of ``size`` dates
    (only those of ``page`` when given)."""
    dates = facts.select("store", "biz_date").distinct()
    pos = F.row_number().over(Window.partitionBy("store").orderBy(F.desc("biz_date")))
    n = F.count(_one()).over(Window.partitionBy("store"))
    out = dates.select("store", "biz_date", pos.alias("position"), n.alias("_n"))
    out = out.select("store", "biz_date", "position",
                     (F.floor((F.col("position") - 1) / size) + 1).cast("int").alias("page"),
                     F.greatest(F.lit(1), F.ceil(F.col("_n") / size)).cast("int").alias("pages"))
    return out if page is None else out.where(F.col("page") == page)


def selection_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store", "biz_date").agg(F.count(_one()).alias("rows"), F.sum("net").alias("total_net"))


# ---------------------------------------------------------------- store-level profiles

def _day_sums(facts: DataFrame) -> DataFrame:
    return facts.groupBy("store", "biz_date").agg(
        F.count(_one()).alias("n"), F.sum("net").alias("s_net"), F.sum("games").alias("s_games"),
        F.count_if(_win()).alias("w"))


def store_ranking(facts: DataFrame) -> DataFrame:
    """All stores ranked by mean net per unit-day.

    The rank is a window over one row per store, which is small whatever the
    fact volume.
    """
    per = _day_sums(facts).groupBy("store").agg(
        F.count(_one()).alias("days"), F.sum("n").alias("unit_days"), F.sum("s_net").alias("total_net"),
        F.sum("s_games").alias("_g"), F.sum("w").alias("_w"))
    per = per.select("store", "days", "unit_days", "total_net",
                     _ratio(F.col("total_net"), F.col("unit_days")).alias("mean_net"),
                     _ratio(F.col("_w"), F.col("unit_days")).alias("win_rate"),
                     _ratio(F.col("_g"), F.col("unit_days")).alias("mean_games"))
    rank = F.row_number().over(Window.orderBy(F.desc("mean_net"), F.asc("store")))
    return per.select("store", rank.alias("rank"), "days", "unit_days", "total_net", "mean_net",
                      "win_rate", "mean_games")


def weekday_profile(facts: DataFrame) -> DataFrame:
    """Per store, weekday and week of month: days, unit-days, mean net and win rate."""
    days = _day_sums(facts).select("*", weekday_label("biz_date").alias("weekday"),
                                   week_of_month("biz_date").alias("week_of_month"))
    out = days.groupBy("store", "weekday", "week_of_month").agg(
        F.count(_one()).alias("days"), F.sum("n").alias("unit_days"), F.sum("s_net").alias("_s"),
        F.sum("w").alias("_w"))
    return out.select("store", "weekday", "week_of_month", "days", "unit_days",
                      _ratio(F.col("_s"), F.col("unit_days")).alias("mean_net"),
                      _ratio(F.col("_w"), F.col("unit_days")).alias("win_rate"))


def event_day_lift(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean net per unit-day on a store's event days against its other days."""
    days = flag_event_days(_day_sums(facts), catalog)
    ev = F.col("is_event")
    out = days.groupBy("store").agg(
        F.count_if(ev).alias("event_days"), F.count_if(~ev).alias("other_days"),
        F.sum(F.when(ev, F.col("s_net"))).alias("_es"), F.sum(F.when(ev, F.col("n"))).alias("_en"),
        F.sum(F.when(~ev, F.col("s_net"))).alias("_os"), F.sum(F.when(~ev, F.col("n"))).alias("_on"))
    out = out.select("store", "event_days", "other_days",
                     _ratio(F.col("_es"), F.col("_en")).alias("event_mean_net"),
                     _ratio(F.col("_os"), F.col("_on")).alias("other_mean_net"))
    return out.withColumn("lift", F.col("event_mean_net") - F.col("other_mean_net"))


def flag_event_days(days: DataFrame, catalog: DataFrame) -> DataFrame:
    """``is_event``: the unpadded day number occurs in the store's event text (text is not interpreted)."""
    events = catalog.select("store", "event_text")
    day_text = F.dayofmonth("biz_date").cast("string")
    flagged = days.join(events, "store", "left").withColumn(
        "is_event", F.coalesce(F.col("event_text").contains(day_text), F.lit(False)))
    return flagged.drop("event_text")


def setting_tier_counts(graded: DataFrame) -> DataFrame:
    """Shown setting guesses and their tiers per store, date and model."""
    shown = graded.where(F.col("shown"))
    return shown.groupBy("store", "biz_date", "model").agg(
        F.count(_one()).alias("shown"),
        F.count_if(F.col("tier") == "6?").alias("tier6"),
        F.count_if(F.col("tier") == "45?").alias("tier45"),
        F.count_if(F.col("tier") == "34?").alias("tier34"))


def net_quantiles_by_model(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th net percentiles per model (mergeable sketch, rank error ~1/accuracy)."""
    out = facts.where(F.col("model").isNotNull()).groupBy("model").agg(
        F.count(_one()).alias("n"),
        F.percentile_approx("net", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return out.select("model", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def distinct_units_by_store_month(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct units per store and month."""
    return facts.groupBy("store", F.trunc("biz_date", "month").alias("month")).agg(
        F.approx_count_distinct("unit_no", rsd).cast("double").alias("units_est"))


# ---------------------------------------------------------------- the same rules in SQL (DuckDB), for tests

_DAY_SQL = """
SELECT store, biz_date, any_value(weekday) AS weekday, count(*) AS units, CAST(sum(net) AS BIGINT) AS total_net,
       CAST(trunc(sum(net) / count(*)) AS BIGINT) AS mean_net,
       CAST(trunc(sum(games) / count(*)) AS BIGINT) AS mean_games
FROM prepared GROUP BY store, biz_date"""

DAILY_TOTALS_SQL = "WITH " + PREPARED_CTE + _DAY_SQL

_TAILS_SQL = """
SELECT store, biz_date, tail, avg(net) AS mean_net,
       CAST(count(*) FILTER (WHERE net > 0) AS DOUBLE) / count(*) AS win_rate,
       count(*) AS units, count(*) FILTER (WHERE net > 0) AS winners,
       coalesce(avg(games) FILTER (WHERE net > 0), 0.0) AS win_mean_games,
       coalesce(avg(net) FILTER (WHERE net > 0), 0.0) AS win_mean_net
FROM prepared GROUP BY store, biz_date, tail"""

TAIL_STATS_SQL = ("WITH " + PREPARED_CTE + ", tw AS (" + _TAILS_SQL + ")"
                  " SELECT store, biz_date, tail, mean_net, win_rate, units, winners FROM tw")

TAIL_STATS_WITH_WINNERS_SQL = "WITH " + PREPARED_CTE + _TAILS_SQL

STRONG_TAIL_CTE = PREPARED_CTE + ", tw AS (" + _TAILS_SQL + """
), strong AS (
  SELECT store, biz_date, tail, winners, units, mean_net, win_mean_net,
         '🔢' || tail || ' (' || winners || '/' || units || ')' AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY store, biz_date ORDER BY mean_net DESC, tail) AS rn
        FROM tw WHERE win_rate >= 0.5 AND win_mean_games >= 4000 AND mean_net > 0)
  WHERE rn = 1
)"""

STRONGEST_TAIL_SQL = "WITH " + STRONG_TAIL_CTE + " SELECT * FROM strong"

_MODELS_SQL = """
SELECT store, biz_date, model, avg(net) AS mean_net,
       CAST(count(*) FILTER (WHERE net > 0) AS DOUBLE) / count(*) AS win_rate,
       count(*) FILTER (WHERE net > 0) AS winners, avg(games) AS mean_games, count(*) AS units,
       coalesce(avg(games) FILTER (WHERE net > 0), 0.0) AS win_mean_games
FROM prepared GROUP BY store, biz_date, model"""

MODEL_DAY_STATS_SQL = "WITH " + PREPARED_CTE + _MODELS_SQL

BADGES_CTE = PREPARED_CTE + ", mds AS (" + _MODELS_SQL + """
), badged AS (
  SELECT *, CASE WHEN win_rate = 1 AND mean_games >= 7000 THEN '★'
                 WHEN win_rate >= 0.66 AND mean_net >= 1500 AND mean_games >= 7000 THEN '◎'
                 WHEN mean_games >= 7000 THEN '🌀'
                 WHEN win_rate >= 0.5 AND win_mean_games >= 7000 THEN '○' END AS badge
  FROM mds WHERE units >= 3
), badges AS (
  SELECT store, biz_date, model, badge,
         CAST(row_number() OVER (PARTITION BY store, biz_date ORDER BY mean_net DESC, model NULLS FIRST) AS INTEGER)
           AS rank,
         winners, units, mean_net
  FROM badged WHERE badge IS NOT NULL
)"""

MODEL_BADGES_SQL = "WITH " + BADGES_CTE + " SELECT * FROM badges"

MODEL_PERFORMANCE_SQL = "WITH " + PREPARED_CTE + """
SELECT store, model, avg(net) AS mean_net,
       100.0 * count(*) FILTER (WHERE net > 0) / count(*) AS win_pct,
       avg(games) AS mean_games, count(*) AS samples, CAST(sum(net) AS BIGINT) AS total_net
FROM prepared GROUP BY store, model HAVING count(*) >= 5"""

DATE_BOUNDS_SQL = "WITH " + PREPARED_CTE + """
, s AS (SELECT store, min(biz_date) AS store_first, max(biz_date) AS store_last FROM prepared GROUP BY store)
SELECT p.store, p.model, s.store_first, s.store_last, max(p.biz_date) AS model_last
FROM prepared p JOIN s USING (store) GROUP BY p.store, p.model, s.store_first, s.store_last"""

DIMENSION_VALUES_SQL = "WITH " + PREPARED_CTE + """
, d AS (SELECT DISTINCT store, biz_date FROM prepared),
  m AS (SELECT DISTINCT store, model FROM prepared WHERE model IS NOT NULL),
  u AS (SELECT DISTINCT store, unit_no FROM prepared)
SELECT store, 'date' AS kind, strftime(biz_date, '%Y-%m-%d') AS value,
       CAST(row_number() OVER (PARTITION BY store ORDER BY biz_date DESC) AS INTEGER) AS ord FROM d
UNION ALL
SELECT store, 'model', model, CAST(row_number() OVER (PARTITION BY store ORDER BY model COLLATE "binary") AS INTEGER)
FROM m
UNION ALL
SELECT store, 'unit', CAST(unit_no AS VARCHAR),
       CAST(row_number() OVER (PARTITION BY store ORDER BY unit_no) AS INTEGER) FROM u"""

PAGE_DATES_SQL = "WITH " + PREPARED_CTE + """
, d AS (SELECT DISTINCT store, biz_date FROM prepared),
  r AS (SELECT store, biz_date, row_number() OVER (PARTITION BY store ORDER BY biz_date DESC) AS position,
               count(*) OVER (PARTITION BY store) AS n FROM d)
SELECT store, biz_date, CAST(position AS INTEGER) AS position, CAST((position - 1) // 90 + 1 AS INTEGER) AS page,
       CAST(greatest(1, ceil(n / 90.0)) AS INTEGER) AS pages
FROM r"""

SELECTION_SQL_TAIL = """
SELECT store, biz_date, count(*) AS rows, CAST(sum(net) AS BIGINT) AS total_net
FROM prepared WHERE contains(model, 'ジャグラー') GROUP BY store, biz_date"""

SELECTION_TOTALS_SQL = "WITH " + PREPARED_CTE + SELECTION_SQL_TAIL

STORE_RANKING_SQL = "WITH " + PREPARED_CTE + """
, s AS (SELECT store, count(DISTINCT biz_date) AS days, count(*) AS unit_days, CAST(sum(net) AS BIGINT) AS total_net,
               avg(net) AS mean_net, CAST(count(*) FILTER (WHERE net > 0) AS DOUBLE) / count(*) AS win_rate,
               avg(games) AS mean_games
        FROM prepared GROUP BY store)
SELECT store, CAST(row_number() OVER (ORDER BY mean_net DESC, store) AS INTEGER) AS rank, days, unit_days,
       total_net, mean_net, win_rate, mean_games
FROM s"""

WEEKDAY_PROFILE_SQL = "WITH " + PREPARED_CTE + """
SELECT store, weekday, week_of_month, count(DISTINCT biz_date) AS days, count(*) AS unit_days, avg(net) AS mean_net,
       CAST(count(*) FILTER (WHERE net > 0) AS DOUBLE) / count(*) AS win_rate
FROM prepared GROUP BY store, weekday, week_of_month"""

EVENT_FLAG_CTE = PREPARED_CTE + ", " + CATALOG_CTE + """
, flagged AS (
  SELECT p.*, coalesce(contains(c.event_text, CAST(day(p.biz_date) AS VARCHAR)), false) AS is_event
  FROM prepared p LEFT JOIN catalog c USING (store)
)"""

EVENT_DAY_LIFT_SQL = "WITH " + EVENT_FLAG_CTE + """
SELECT store, count(DISTINCT biz_date) FILTER (WHERE is_event) AS event_days,
       count(DISTINCT biz_date) FILTER (WHERE NOT is_event) AS other_days,
       avg(net) FILTER (WHERE is_event) AS event_mean_net, avg(net) FILTER (WHERE NOT is_event) AS other_mean_net,
       avg(net) FILTER (WHERE is_event) - avg(net) FILTER (WHERE NOT is_event) AS lift
FROM flagged GROUP BY store"""

FLAG_EVENT_DAYS_SQL = "WITH " + EVENT_FLAG_CTE + " SELECT DISTINCT store, biz_date, is_event FROM flagged"

SETTING_TIER_COUNTS_SQL = "WITH " + GRADED_CTE + """
SELECT store, biz_date, model, count(*) AS shown, count(*) FILTER (WHERE tier = '6?') AS tier6,
       count(*) FILTER (WHERE tier = '45?') AS tier45, count(*) FILTER (WHERE tier = '34?') AS tier34
FROM tiered WHERE shown GROUP BY store, biz_date, model"""
