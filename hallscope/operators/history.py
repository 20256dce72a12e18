"""Seven-day unit histories ending at each model's latest date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallscope.operators.joins import bounded_broadcast, join_null_safe
from hallscope.plans.prepare import GRADED_CTE, PREPARED_CTE
from hallscope.session import materialize

HISTORY_DAYS = 7
RECENT_DAYS = 3
# Text of a grid cell for which the unit has no row.
ABSENT_CELL = "-"


def _one_model(facts: DataFrame, model: str | None) -> DataFrame:
    return facts if model is None else facts.where(F.col("model") == model)


def model_window(facts: DataFrame) -> DataFrame:
    """Facts of each (store, model) within [anchor - 6, anchor], anchor = the model's latest date there.

    The facts are written once, as the anchors and the rows both come from them.  The anchors are
    one row per store and model, broadcast after a size check, so the facts are not shuffled for them.
    """
    facts = materialize(facts, "history-facts")
    anchors = facts.groupBy("store", "model").agg(F.max("biz_date").alias("anchor"))
    joined = join_null_safe(facts, bounded_broadcast(anchors), ["store", "model"])
    days_ago = F.datediff("anchor", "biz_date")
    return (joined.withColumn("days_ago", days_ago.cast("int"))
            .where(F.col("days_ago").between(0, HISTORY_DAYS - 1)))


def trailing_totals(facts: DataFrame, model: str | None = None) -> DataFrame:
    """Per store, model and unit: net over the last 3 and 7 calendar days ending at the anchor
    (one ``model`` when given)."""
    recent = model_window(_one_model(facts, model))
    return recent.groupBy("store", "model", "unit_no").agg(
        F.coalesce(F.sum(F.when(F.col("days_ago") < RECENT_DAYS, F.col("net"))), F.lit(0)).cast("bigint")
        .alias("sum3"),
        F.sum("net").cast("bigint").alias("sum7"))


def history_matrix(facts: DataFrame, model: str | None = None) -> DataFrame:
    """Unit x date grid of each model's last seven days; absent cells are '-'.

    The seven-day rows are written once and read three times (units, dates,
    cells).  Each unit meets at most seven dates of its model, so the grid is an
    equi-join with bounded fan-out.
    """
    recent = materialize(model_window(_one_model(facts, model)).select("store", "model", "unit_no", "biz_date", "net", "games"),
                         "history-window")
    units = recent.select("store", "model", "unit_no").distinct()
    dates = recent.select("store", "model", "biz_date").distinct()
    grid = join_null_safe(units, dates, ["store", "model"])
    cells = recent.select("store", "model", "unit_no", "biz_date",
                          F.format_string("%+d %dG", F.col("net"), F.col("games")).alias("cell"))
    joined = join_null_safe(grid, cells, ["store", "model", "unit_no", "biz_date"], "left")
    return joined.select("store", "model", "unit_no", "biz_date",
                         F.coalesce("cell", F.lit(ABSENT_CELL)).alias("cell"))


def _floor_total_odds():
    """games floor-divided by bb + rb; null only when the sum is zero."""
    total = F.col("bb") + F.col("rb")
    return F.when(total != 0, F.floor(F.try_divide(F.col("games").cast("double"), total)).cast("bigint"))


def unit_history(graded: DataFrame, model: str | None = None) -> DataFrame:
    """Rows of each model's last seven days with odds, grape estimate, tier and the unit's sums.

    The sums are windows over one unit's rows of one model (at most seven), so
    they need no join and no large partition.
    """
    recent = model_window(_one_model(graded, model))
    unit = Window.partitionBy("store", "model", "unit_no")
    recent_net = F.when(F.col("days_ago") < RECENT_DAYS, F.col("net"))
    return recent.select(
        "store", "model", "unit_no", "biz_date", "days_ago",
        (F.col("days_ago") < RECENT_DAYS).alias("in_last_3d"),
        "net", "games", "bb", "rb", _floor_total_odds().alias("total_odds_floor"),
        "grape_odds", "shown", "tier",
        F.coalesce(F.sum(recent_net).over(unit), F.lit(0)).cast("bigint").alias("sum3"),
        F.sum("net").over(unit).cast("bigint").alias("sum7"))


# ---------------------------------------------------------------- the same rules in SQL (DuckDB), for tests
_WINDOW_CTE = """
, anchors AS (SELECT store, model, max(biz_date) AS anchor FROM prepared GROUP BY store, model),
  recent AS (SELECT p.*, CAST(a.anchor - p.biz_date AS INTEGER) AS days_ago
             FROM prepared p JOIN anchors a ON p.store = a.store AND p.model IS NOT DISTINCT FROM a.model
             WHERE p.biz_date BETWEEN a.anchor - INTERVAL 6 DAY AND a.anchor),
  sums AS (SELECT store, model, unit_no, CAST(coalesce(sum(net) FILTER (WHERE days_ago <= 2), 0) AS BIGINT) AS sum3,
                  CAST(sum(net) AS BIGINT) AS sum7
           FROM recent GROUP BY store, model, unit_no)"""

TRAILING_TOTALS_SQL = "WITH " + PREPARED_CTE + _WINDOW_CTE + " SELECT * FROM sums"

HISTORY_MATRIX_SQL = "WITH " + PREPARED_CTE + _WINDOW_CTE + """
, units AS (SELECT DISTINCT store, model, unit_no FROM recent),
  dates AS (SELECT DISTINCT store, model, biz_date FROM recent)
SELECT u.store, u.model, u.unit_no, d.biz_date, coalesce(printf('%+d %dG', r.net, r.games), '-') AS cell
FROM units u JOIN dates d ON u.store = d.store AND u.model IS NOT DISTINCT FROM d.model
LEFT JOIN recent r ON r.store = u.store AND r.model IS NOT DISTINCT FROM u.model AND r.unit_no = u.unit_no
                  AND r.biz_date = d.biz_date"""

UNIT_HISTORY_SQL = "WITH " + GRADED_CTE.replace("prepared p LEFT JOIN spec_map", "prepared p LEFT JOIN spec_map") + """
, anchors AS (SELECT store, model, max(biz_date) AS anchor FROM tiered GROUP BY store, model),
  recent AS (SELECT p.*, CAST(a.anchor - p.biz_date AS INTEGER) AS days_ago
             FROM tiered p JOIN anchors a ON p.store = a.store AND p.model IS NOT DISTINCT FROM a.model
             WHERE p.biz_date BETWEEN a.anchor - INTERVAL 6 DAY AND a.anchor),
  sums AS (SELECT store, model, unit_no, CAST(coalesce(sum(net) FILTER (WHERE days_ago <= 2), 0) AS BIGINT) AS sum3,
                  CAST(sum(net) AS BIGINT) AS sum7
           FROM recent GROUP BY store, model, unit_no)
SELECT r.store, r.model, r.unit_no, r.biz_date, r.days_ago, r.days_ago <= 2 AS in_last_3d, r.net, r.games, r.bb, r.rb,
       CASE WHEN r.bb + r.rb <> 0 THEN CAST(floor(r.games / (r.bb + r.rb)) AS BIGINT) END AS total_odds_floor,
       r.grape_odds, r.shown, r.tier, s.sum3, s.sum7
FROM recent r JOIN sums s ON r.store = s.store AND r.model IS NOT DISTINCT FROM s.model AND r.unit_no = s.unit_no"""
