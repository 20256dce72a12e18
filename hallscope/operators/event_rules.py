"""Event days that halls announce: their event text read as calendar rules, and how those days paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallscope.functions.calendar import weekday_label, week_of_month
from hallscope.functions.numbers import ASCII_DIGITS, FULL_WIDTH_DIGITS
from hallscope.operators.joins import bounded_broadcast
from hallscope.session import materialize

# What a rule looks like, longer forms first: a date, days by number or last digits (one or a list),
# a weekday of all weeks or of one, and days on which month equals day.
_LIST = r"[0-9]+(?:\s*[,、]\s*[0-9]+)*"
_RULE = rf"(?U)[0-9]+月[0-9]+日|{_LIST}(?:のつく日|の日|日)|(?:第[0-9]+)?[月火水木金土日]曜日|ゾロ目"
DOUBLET = "ゾロ目"


def event_rules(catalog: DataFrame) -> DataFrame:
    """The distinct rules in each store's event text: ``store, rule``, each written in its shortest form.

    A list of days gives a rule for each.  Full-width digits count as plain ones; other text means nothing.
    """
    text = F.translate("event_text", FULL_WIDTH_DIGITS, ASCII_DIGITS)
    found = catalog.select("store", F.explode(F.regexp_extract_all(text, F.lit(_RULE), F.lit(0))).alias("found"))
    ending = F.when(F.col("found").endswith("のつく日"), "のつく日").otherwise("日")
    listed = F.transform(F.regexp_extract_all("found", F.lit("[0-9]+"), F.lit(0)), lambda n: F.concat(n, ending))
    is_list = F.col("found").rlike(rf"^(?U){_LIST}(のつく日|の日|日)$")
    rules = found.select("store", F.explode(F.when(is_list, listed).otherwise(F.array("found"))).alias("rule"))
    return rules.select("store", F.regexp_replace("rule", r"(?<![0-9])0+(?=[0-9])", "").alias("rule")).distinct()


def rule_holds(rule: Column, day: Column) -> Column:
    """Whether a rule names a date."""
    number = F.dayofmonth(day).cast("string")
    date = F.concat(F.month(day).cast("string"), F.lit("月"), number, F.lit("日"))
    weekday = F.concat(weekday_label(day), F.lit("曜日"))
    return (rule.isin(DOUBLET) & (F.month(day) == F.dayofmonth(day)) | (rule == date) | (rule == F.concat(number, F.lit("日")))
            | (rule.endswith("のつく日") & number.endswith(F.regexp_extract(rule, "^[0-9]+", 0)))
            | (rule == weekday) | (rule == F.concat(F.lit("第"), week_of_month(day).cast("string"), weekday)))


def announced_event_results(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per store and announced rule: its days, their mean net, and that of the days that no rule names.

    Rules meet the day totals of their own store only, never the facts.  Footers (unit 0 or below) are left out.
    """
    rules = event_rules(catalog)
    days = (facts.where(F.col("unit_no") > 0).join(bounded_broadcast(rules.select("store").distinct()), "store", "left_semi")
            .groupBy("store", "biz_date").agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("net")))
    days = materialize(days, "event-days")
    named = materialize(days.join(rules, "store").where(rule_holds(F.col("rule"), F.col("biz_date"))), "named-days")
    others = (days.join(named.select("store", "biz_date").distinct(), ["store", "biz_date"], "left_anti")
              .groupBy("store").agg((F.sum("net") / F.sum("n")).alias("other_mean_net")))
    out = named.groupBy("store", "rule").agg(F.count(F.lit(1)).alias("days"), (F.sum("net") / F.sum("n")).alias("mean_net"))
    return out.join(others, "store", "left").select(
        "store", "rule", "days", "mean_net", "other_mean_net", (F.col("mean_net") - F.col("other_mean_net")).alias("lift"))
