"""The nightly update: newly crawled days become facts, unless the hall showed only part of its units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.plans.daily_report import daily_report
from hallscope.plans.extensions import LOOKBACK_DAYS, MIN_COVERAGE, coverage_gate
from hallscope.plans.prepare import enrich
from hallscope.session import materialize
from hallscope.sources.daily_lines import PUBLIC_FOLDER, ROOT_FOLDER, clean_and_keep_last
from hallscope.sources.sinks import write_daily_lines

REPORT_COLUMNS = ["weekday", "is_event", "total_net", "mean_net", "mean_games", "strong_tail", "memo", "badges"]
DAY = ["store", "biz_date"]


def nightly_update(rows: DataFrame, stored: DataFrame, public_stores: DataFrame, maker_rules: DataFrame, catalog: DataFrame,
                   memos: DataFrame, target: str) -> DataFrame:
    """Take extracted page rows of new store-days in, and report on each day.

    A day is refused if it shows less than 80 % of the units seen in the 30 days before, new days included.
    Accepted days are written as daily files under ``target/root``, those of ``public_stores`` under
    ``target/public_data``, as a hall with a public copy is read from there; a day already written stays.
    The facts of refused days go to ``target/refused`` with their ratio.  Returns ``store, biz_date, units,
    prior_units, ratio, accepted`` and the columns of the daily report, null for refused days.
    """
    rows = rows.withColumn("model", F.when(F.col("model") != "", F.col("model")))
    new = materialize(clean_and_keep_last(rows.withColumn("row_ord", F.col("row_pos").cast("long"))), "new-facts")
    days = new.select(*DAY).distinct()
    both = stored.select(*DAY, "unit_no").unionByName(new.select(*DAY, "unit_no"))
    gate = coverage_gate(both, MIN_COVERAGE, LOOKBACK_DAYS, days).join(days, DAY, "left_semi")
    gate = materialize(gate.withColumnRenamed("passed", "accepted"), "new-days")

    accepted, refused = gate.where("accepted").select(*DAY), gate.where("not accepted").select(*DAY, "ratio")
    lines = rows.join(accepted, DAY, "left_semi")
    write_daily_lines(lines.join(public_stores, "store", "left_anti"), f"{target}/{ROOT_FOLDER}")
    write_daily_lines(lines.join(public_stores, "store", "left_semi"), f"{target}/{PUBLIC_FOLDER}")
    new.join(refused, DAY).write.parquet(f"{target}/refused")

    report = daily_report(enrich(new.join(accepted, DAY, "left_semi"), maker_rules, previous=False), catalog, memos)
    return gate.join(report, DAY, "left").select(*DAY, "units", "prior_units", "ratio", "accepted", *REPORT_COLUMNS)
