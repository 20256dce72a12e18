"""The prepared fact table every report reads.

``prepare_facts`` adds calendar, exact REG odds, manufacturer group, tail digit
and the previous observation of each unit to the clean facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallscope.functions.calendar import with_calendar, with_tail
from hallscope.functions.grape import SETTING_GUESS_KEYWORD, SPEC_FIELDS, grape_odds, setting_shown, setting_tier
from hallscope.functions.odds import exact_odds
from hallscope.operators.keywords import (any_match_expr, bounded_rows, first_match_expr,
                                          first_match_join)
from hallscope.session import materialize
from hallscope.sources.daily_lines import FACTS_CTE, ingest_daily_csv

# Group given to a model that no rule matches.
DEFAULT_MAKER = "その他"
PREPARED_COLUMNS = ["store", "biz_date", "model", "unit_no", "net", "games", "bb", "rb", "weekday",
                    "week_of_month", "reg_odds", "maker", "tail", "prev_net", "prev_games", "delta_net"]
MAKER_ORDER = ["priority", "maker", "keyword"]
SPEC_ORDER = ["priority", "keyword"]


def classify_maker(models: DataFrame, maker_rules: DataFrame, model_col: str = "model") -> DataFrame:
    """One row per distinct non-null model with its manufacturer group (rule order decides)."""
    distinct = materialize(models.select(model_col).where(F.col(model_col).isNotNull()).distinct(), "titles")
    matched = first_match_join(distinct, model_col, maker_rules, "keyword", ["priority", "maker"], ["maker"])
    return (distinct.join(matched, model_col, "left")
            .select(model_col, F.coalesce("maker", F.lit(DEFAULT_MAKER)).alias("maker")))


def with_maker(facts: DataFrame, maker_rules: DataFrame) -> DataFrame:
    """Add ``maker``: inline rule chain for a bounded rule table, else an equi-join on substrings."""
    rows = bounded_rows(maker_rules, MAKER_ORDER)
    if rows is not None:
        return facts.withColumn("maker", first_match_expr(
            F.col("model"), rows, "keyword", lambda r: F.lit(r["maker"]), F.lit(DEFAULT_MAKER)))
    return (facts.join(classify_maker(facts, maker_rules), "model", "left")
            .withColumn("maker", F.coalesce("maker", F.lit(DEFAULT_MAKER))))


def attach_specs(models: DataFrame, specs: DataFrame, model_col: str = "model") -> DataFrame:
    """Per distinct model with a matching spec keyword: the spec of smallest priority."""
    distinct = materialize(models.select(model_col).where(F.col(model_col).isNotNull()).distinct(), "titles")
    return (first_match_join(distinct, model_col, specs, "keyword", ["priority"], ["priority", *SPEC_FIELDS])
            .withColumnRenamed("priority", "spec_priority"))


def with_spec(facts: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``spec`` (struct of payout constants, null without a match) and ``guess_eligible``."""
    rows = bounded_rows(specs, SPEC_ORDER)
    if rows is not None:
        null_spec = F.lit(None).cast(
            "struct<bb_pay:int,rb_pay:int,grape_pay:int,cherry_pay:int,replay_odds:double,cherry_odds:double>")

        def spec_value(r):
            return F.struct(*[F.lit(r[f]).cast(t).alias(f) for f, t in zip(
                SPEC_FIELDS, ["int", "int", "int", "int", "double", "double"])])

        model = F.col("model")
        return facts.withColumns({
            "spec": first_match_expr(model, rows, "keyword", spec_value, null_spec),
            "guess_eligible": any_match_expr(model, [SETTING_GUESS_KEYWORD] + [r["keyword"] for r in rows]),
        })
    matched = attach_specs(facts, specs).select("model", F.struct(*SPEC_FIELDS).alias("spec"))
    return (facts.join(matched, "model", "left")
            .withColumn("guess_eligible", F.col("spec").isNotNull()
                        | F.coalesce(F.col("model").contains(SETTING_GUESS_KEYWORD), F.lit(False))))


def with_grape(facts: DataFrame, specs: DataFrame) -> DataFrame:
    """Add grape_odds, shown and tier (needs ``reg_odds``)."""
    out = with_spec(facts, specs)
    g = grape_odds(F.col("spec"), F.col("games"), F.col("net"), F.col("bb"), F.col("rb"))
    out = out.withColumn("grape_odds", g)
    out = out.withColumn("shown", setting_shown(F.col("guess_eligible"), F.col("games"), F.col("grape_odds")))
    return out.withColumn("tier", setting_tier(F.col("shown"), F.col("reg_odds"), F.col("grape_odds")))


def with_previous(facts: DataFrame) -> DataFrame:
    """Previous observed net and games of the same unit (across date gaps and model changes)."""
    w = Window.partitionBy("store", "unit_no").orderBy("biz_date")
    return facts.withColumns({
        "prev_net": F.lag("net").over(w),
        "prev_games": F.lag("games").over(w),
    }).withColumn("delta_net", F.col("net") - F.col("prev_net"))


def enrich(facts: DataFrame, maker_rules: DataFrame, previous: bool = True) -> DataFrame:
    out = with_calendar(facts)
    out = out.withColumn("reg_odds", exact_odds("games", "rb"))
    out = with_tail(with_maker(out, maker_rules))
    return with_previous(out) if previous else out


def prepare_facts(lines: DataFrame, maker_rules: DataFrame, previous: bool = True,
                  start=None, end=None, keep=()) -> DataFrame:
    """Raw lines -> prepared facts.  With ``previous`` the de-duplication and the
    per-unit window share one shuffle on (store, unit_no).  A date range prunes
    the scan; it is refused together with ``previous``, whose values depend on
    rows before the range.  ``keep`` names further columns of the lines to carry along."""
    if previous and (start is not None or end is not None):
        raise ValueError("previous observations need the full history; filter after preparing")
    facts = ingest_daily_csv(lines, cluster_by_unit=previous, start=start, end=end, keep=keep)
    return enrich(facts, maker_rules, previous)


# ---------------------------------------------------------------- the same rules in SQL (DuckDB), for tests
PREPARED_CTE = FACTS_CTE + """
, maker_map AS (
  SELECT m.model, arg_min(r.maker, r.priority) AS maker
  FROM (SELECT DISTINCT model FROM facts WHERE model IS NOT NULL) m
  JOIN maker_rules r ON contains(m.model, r.keyword)
  GROUP BY m.model
), prepared AS (
  SELECT f.*,
         ['月','火','水','木','金','土','日'][isodow(f.biz_date)] AS weekday,
         CAST((day(f.biz_date) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
         CASE WHEN f.rb > 0 THEN CAST(f.games AS DOUBLE) / f.rb ELSE 9999.0 END AS reg_odds,
         coalesce(mm.maker, 'その他') AS maker,
         right(CAST(f.unit_no AS VARCHAR), 1) AS tail,
         lag(f.net) OVER w AS prev_net, lag(f.games) OVER w AS prev_games,
         f.net - lag(f.net) OVER w AS delta_net
  FROM facts f LEFT JOIN maker_map mm ON f.model = mm.model
  WINDOW w AS (PARTITION BY f.store, f.unit_no ORDER BY f.biz_date)
)"""

GRADED_CTE = PREPARED_CTE + """
, spec_rank AS (
  SELECT m.model, s.*, row_number() OVER (PARTITION BY m.model ORDER BY s.priority) AS rn
  FROM (SELECT DISTINCT model FROM facts WHERE model IS NOT NULL) m
  JOIN payout_specs s ON contains(m.model, s.keyword)
), spec_map AS (SELECT * FROM spec_rank WHERE rn = 1
), medals AS (
  SELECT p.*, s.model IS NOT NULL AS has_spec, s.grape_pay,
         (p.net - (p.bb * s.bb_pay + p.rb * s.rb_pay))
           - (CAST(p.games AS DOUBLE) / s.cherry_odds) * s.cherry_pay
           + (p.games * 3 - (CAST(p.games AS DOUBLE) / s.replay_odds) * 3) AS grape_medals,
         (contains(p.model, 'ジャグラー')
          OR EXISTS (SELECT 1 FROM payout_specs k WHERE contains(p.model, k.keyword))) AS guess_eligible
  FROM prepared p LEFT JOIN spec_map s ON p.model = s.model
), graded0 AS (
  SELECT *, CASE WHEN has_spec AND games >= 500 AND grape_medals > 0
                 THEN CAST(games AS DOUBLE) / (grape_medals / grape_pay) ELSE 0.0 END AS grape_odds
  FROM medals
), graded AS (
  SELECT *, coalesce(guess_eligible, false) AND games > 500 AND grape_odds BETWEEN 3.5 AND 9.0 AS shown
  FROM graded0
), tiered AS (
  SELECT *, CASE WHEN NOT shown THEN NULL
                 WHEN reg_odds <= 255 AND grape_odds <= 5.8 THEN '6?'
                 WHEN reg_odds <= 280 AND grape_odds <= 6.0 THEN '45?'
                 WHEN reg_odds <= 320 AND grape_odds <= 6.2 THEN '34?' END AS tier
  FROM graded
)"""

PREPARE_FACTS_SQL = "WITH " + PREPARED_CTE + """
SELECT store, biz_date, model, unit_no, net, games, bb, rb, weekday, week_of_month, reg_odds, maker, tail,
       prev_net, prev_games, delta_net
FROM prepared"""

CLASSIFY_MAKER_SQL = "WITH " + PREPARED_CTE + """
SELECT m.model, coalesce(mm.maker, 'その他') AS maker
FROM (SELECT DISTINCT model FROM facts WHERE model IS NOT NULL) m LEFT JOIN maker_map mm USING (model)"""

ATTACH_SPECS_SQL = "WITH " + GRADED_CTE + """
SELECT model, priority AS spec_priority, bb_pay, rb_pay, grape_pay, cherry_pay, replay_odds, cherry_odds
FROM spec_map"""

WITH_GRAPE_ODDS_SQL = "WITH " + GRADED_CTE + " SELECT store, biz_date, unit_no, grape_odds FROM tiered"

WITH_SETTING_TIER_SQL = "WITH " + GRADED_CTE + """
SELECT store, biz_date, unit_no, grape_odds, shown, tier FROM tiered"""

WITH_PREVIOUS_SQL = "WITH " + PREPARED_CTE + """
SELECT store, biz_date, unit_no, prev_net, prev_games, delta_net FROM prepared"""

WITH_CALENDAR_SQL = "WITH " + PREPARED_CTE + " SELECT store, biz_date, unit_no, weekday, week_of_month FROM prepared"

WITH_TAIL_SQL = "WITH " + PREPARED_CTE + " SELECT store, biz_date, unit_no, tail FROM prepared"

WITH_ODDS_SQL = "WITH " + PREPARED_CTE + """
SELECT store, biz_date, unit_no,
  CASE WHEN bb > 0 THEN CAST(games AS DOUBLE) / bb ELSE 9999.0 END AS big_odds,
  CASE WHEN rb > 0 THEN CAST(games AS DOUBLE) / rb ELSE 9999.0 END AS reg_odds,
  CASE WHEN bb + rb > 0 THEN CAST(games AS DOUBLE) / (bb + rb) ELSE 9999.0 END AS total_odds,
  CASE WHEN bb > 0 THEN CAST(printf('%.1f', CAST(games AS DOUBLE) / bb) AS DOUBLE) ELSE 9999.0 END AS big_odds_1d,
  CASE WHEN rb > 0 THEN CAST(printf('%.1f', CAST(games AS DOUBLE) / rb) AS DOUBLE) ELSE 9999.0 END AS reg_odds_1d,
  CASE WHEN bb + rb > 0 THEN CAST(printf('%.1f', CAST(games AS DOUBLE) / (bb + rb)) AS DOUBLE) ELSE 9999.0 END
    AS total_odds_1d,
  CASE WHEN bb > 0 THEN CAST(floor(games / bb) AS BIGINT) END AS big_floor,
  CASE WHEN rb > 0 THEN CAST(floor(games / rb) AS BIGINT) END AS reg_floor,
  CASE WHEN bb + rb > 0 THEN CAST(floor(games / (bb + rb)) AS BIGINT) END AS total_floor
FROM prepared"""
