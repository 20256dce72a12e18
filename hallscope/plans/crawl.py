"""The crawl job re-aimed at stored pages: result-site pages -> daily unit rows with bonus counts.

For each catalog store: follow the index chain, date its report links, pick the
links of the requested range, drop store-days already stored, and extract each
report page's unit table.  Detail pages of target models supply bonus counts,
matched to the unit rows by printed unit text, then by its digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.functions.numbers import clean_number
from hallscope.operators import pages as pg
from hallscope.operators.joins import bounded_broadcast
from hallscope.operators.keywords import any_match_expr, any_match_join, bounded_rows
from hallscope.session import materialize

MISSING = "-"


def detail_target_links(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Model links whose name contains any target keyword (each link once)."""
    rows = bounded_rows(targets, ["keyword"])
    if rows is not None:
        return links.where(any_match_expr(F.col("name"), [r["keyword"] for r in rows]))
    names = any_match_join(links.select("name"), "name", targets, "keyword")
    return links.join(names, "name", "left_semi")


def merge_bonus(targets: DataFrame, bonus: DataFrame) -> DataFrame:
    """One bonus record per (report url, unit text) over its target detail pages; the greatest
    detail URL wins when several pages list the same unit text."""
    joined = targets.select("url", "detail_url").join(
        bonus.withColumnRenamed("url", "detail_url"), "detail_url")
    best = joined.groupBy("url", "unit_raw").agg(
        F.max(F.struct("detail_url", "bb", "rb", "combined_raw")).alias("b"))
    return best.select("url", "unit_raw", "b.bb", "b.rb", "b.combined_raw")


def unit_index() -> F.Column:
    """0-based position of the unit column: the first header containing 台番, else the second column."""
    pos = F.array_position(F.transform("headers", pg._contains(pg.UNIT_HEADER)), True)
    return F.when(pos > 0, pos - 1).otherwise(F.lit(1)).cast("int")


def attach_bonus(unit_rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Left join of unit rows to the merged bonus records of the same page: first on the printed
    unit text, then on its digits only; no match gives '-' three times."""
    rows = unit_rows.select("url", "row_pos", "headers", "cells",
                            F.try_element_at("cells", unit_index() + 1).alias("unit_cell"))
    rows = rows.withColumn("_digits", F.regexp_replace("unit_cell", r"(?U)\D", ""))
    exact = merged.select("url", F.col("unit_raw").alias("unit_cell"),
                          F.struct("bb", "rb", "combined_raw").alias("_exact"))
    digits = merged.select("url", F.col("unit_raw").alias("_digits"),
                           F.struct("bb", "rb", "combined_raw").alias("_by_digits"))
    out = rows.join(exact, ["url", "unit_cell"], "left").join(digits, ["url", "_digits"], "left")
    hit = F.coalesce("_exact", "_by_digits")
    dash = F.lit(MISSING)
    return out.select("url", "row_pos", "headers", "cells", "unit_cell",
                      F.coalesce(hit["bb"], dash).alias("bb"), F.coalesce(hit["rb"], dash).alias("rb"),
                      F.coalesce(hit["combined_raw"], dash).alias("combined_raw"))


def pending_days(selected: DataFrame, facts: DataFrame) -> DataFrame:
    """Selected links whose store-day is not stored yet."""
    stored = facts.select("store", F.col("biz_date").alias("link_date")).distinct()
    return selected.join(stored, ["store", "link_date"], "left_anti")


def _header_cell(word: str, exact: bool = False) -> F.Column:
    def test(h):
        return (h == word) if exact else h.contains(word)
    pos = F.array_position(F.transform("headers", test), True)
    return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))


def report_links(usable: DataFrame, elements: DataFrame, catalog: DataFrame, start, end,
                 as_of_year: int) -> DataFrame:
    """Report links selected for [start, end]: chain, dated links, years, selection."""
    chain = pg.page_chain(catalog, usable, elements)
    dated = pg.infer_link_years(chain, pg.dated_links(elements), as_of_year)
    return pg.select_report_links(dated, start, end)


def ingest_pages(usable: DataFrame, elements: DataFrame, catalog: DataFrame, targets: DataFrame,
                 facts: DataFrame, start, end, as_of_year: int) -> tuple[DataFrame, DataFrame]:
    """(selected links, unit rows with bonus counts for each pending store-day that has a report page).

    ``elements`` are the parsed usable pages; parse them once and pass the same
    (materialized) table to every step.
    """
    selected = report_links(usable, elements, catalog, start, end, as_of_year)
    todo = pg.with_report_url(pending_days(selected, facts))
    rows = pg.unit_table_rows(elements)
    merged = merge_bonus(detail_target_links(pg.model_links(rows), targets), pg.bonus_table(elements))
    bonus_rows = attach_bonus(rows, merged)
    days = todo.select("store", F.col("link_date").alias("biz_date"), F.col("report_url").alias("url"))
    out = days.join(bonus_rows, "url")
    produced = out.select(
        "store", "biz_date", "row_pos",
        _header_cell("機種").alias("model"),
        F.try_element_at("cells", unit_index() + 1).alias("unit_raw"),
        _header_cell("差枚").alias("net_raw"),
        _header_cell("G数").alias("games_raw"),
        F.col("bb").alias("bb_raw"), F.col("rb").alias("rb_raw"), "combined_raw")
    return selected, produced


def ingest_summary(selected: DataFrame, produced: DataFrame, facts: DataFrame) -> DataFrame:
    """Per store with tasks: tasks, completed (rows produced or day already stored), failed, failed %."""
    done_new = produced.select("store", F.col("biz_date").alias("link_date")).distinct() \
        .withColumn("_new", F.lit(True))
    stored = facts.select("store", F.col("biz_date").alias("link_date")).distinct().withColumn("_old", F.lit(True))
    tasks = selected.select("store", "link_date").join(done_new, ["store", "link_date"], "left") \
        .join(stored, ["store", "link_date"], "left")
    done = F.coalesce(F.col("_new"), F.lit(False)) | F.coalesce(F.col("_old"), F.lit(False))
    out = tasks.groupBy("store").agg(F.count(F.lit(1)).alias("tasks"), F.count_if(done).alias("completed"))
    out = out.withColumn("failed", F.col("tasks") - F.col("completed"))
    return out.withColumn("failed_pct", F.col("failed") * 100.0 / F.col("tasks"))


UNIT_DAY = ["store", "biz_date", "unit_no"]


def stored_links(links: DataFrame, facts: DataFrame) -> DataFrame:
    """The report links whose store-day is stored: ``store, biz_date, url`` of the report page."""
    days = facts.select("store", F.col("biz_date").alias("link_date")).distinct()
    return links.join(days, ["store", "link_date"], "left_semi").select(
        "store", F.col("link_date").alias("biz_date"), F.col("report_url").alias("url"))


def _last_row_per_unit(rows: DataFrame, unit: F.Column, values: list) -> DataFrame:
    """Per store-day and cleaned unit number above 0, the values of the page's last row with that number."""
    cleaned = rows.withColumn("unit_no", clean_number(unit)).where(F.col("unit_no") > 0)
    return cleaned.groupBy(*UNIT_DAY).agg(F.max(F.struct("row_pos", *values)).alias("_last")).select(*UNIT_DAY, "_last.*").drop("row_pos")


def page_file_check(links: DataFrame, unit_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Units on which a stored day and its report page disagree: missing on one side, or other net or games.

    ``links(store, biz_date, url)`` names the page of each stored day; days whose page has no unit table are
    left out.  Numbers are compared, not their print.  Units numbered 0 or below are footers.
    """
    on_page = links.join(unit_rows, "url")
    page = _last_row_per_unit(on_page, _header_cell(pg.UNIT_HEADER), [
        clean_number(_header_cell("差枚")).alias("page_net"), clean_number(_header_cell("G数")).alias("page_games")])
    days = bounded_broadcast(on_page.select("store", "biz_date").distinct())
    stored = facts.where(F.col("unit_no") > 0).join(days, ["store", "biz_date"], "left_semi").select(
        *UNIT_DAY, F.col("net").alias("file_net"), F.col("games").alias("file_games"))
    both = page.join(stored, UNIT_DAY, "full")
    issue = (F.when(F.col("file_net").isNull(), "only_page").when(F.col("page_net").isNull(), "only_file")
             .when((F.col("page_net") != F.col("file_net")) | (F.col("page_games") != F.col("file_games")), "changed"))
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        *UNIT_DAY, "issue", "page_net", "file_net", "page_games", "file_games")


def crawl_gaps(todo: DataFrame, elements: DataFrame, targets: DataFrame, usable: DataFrame, fetches: DataFrame,
               bodies: DataFrame) -> DataFrame:
    """The pages that pending store-days still need and that have no usable copy, with the reason.

    A pending day needs its report page and, once that has a unit table, the detail pages of the target
    models on it.  ``bodies`` lists the fetches that brought a page, blocked or not.
    """
    days = materialize(todo.select("store", F.col("link_date").alias("biz_date"), F.col("report_url").alias("url")), "pending-reports")
    details = detail_target_links(pg.model_links(pg.unit_table_rows(elements)), targets).where(F.col("detail_url").isNotNull())
    needed = days.withColumn("kind", F.lit("report")).unionByName(
        days.join(details, "url").select("store", "biz_date", F.col("detail_url").alias("url"), F.lit("detail").alias("kind")).distinct())
    missing = materialize(needed.join(usable.select("url"), "url", "left_anti"), "missing-pages")
    tried = (fetches.select("page_id", "url", "fetched_at", "status")
             .join(bounded_broadcast(missing.select("url").distinct()), "url", "left_semi")
             .join(bodies.select("page_id", F.lit(True).alias("has_body")), "page_id", "left"))
    last = tried.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"), F.max(F.struct("fetched_at", "page_id", "status", "has_body")).alias("last"))
    reason = (F.when(F.col("last").isNull(), "never fetched").when(F.col("last.has_body"), "blocked").otherwise("error"))
    return missing.join(last, "url", "left").select(
        "store", "biz_date", "kind", "url", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        F.col("last.status").alias("last_status"), reason.alias("reason"))


def missing_bonus(facts: DataFrame, links: DataFrame, bonus_rows: DataFrame) -> DataFrame:
    """Bonus counts on report pages for stored units without any: ``store, biz_date, unit_no, bb, rb, combined_raw`` as printed.

    Both counts must hold a digit on the last row of the unit's number.
    """
    lacking = facts.where(~F.col("has_bonus_data") & (F.col("unit_no") > 0)).select(*UNIT_DAY)
    found = _last_row_per_unit(links.join(bonus_rows, "url"), F.col("unit_cell"), ["bb", "rb", "combined_raw"])
    return found.where(F.col("bb").rlike(r"(?U)\d") & F.col("rb").rlike(r"(?U)\d")).join(lacking, UNIT_DAY, "left_semi")


def with_found_bonus(facts: DataFrame, found: DataFrame) -> DataFrame:
    """The facts with the found bonus counts filled in; rows that have counts stay as they are."""
    new = found.select(*UNIT_DAY, F.struct(
        clean_number("bb").alias("bb"), clean_number("rb").alias("rb"), clean_number("combined_raw").alias("combined"),
        "combined_raw", F.lit(True).alias("has_bonus_data")).alias("_new"))
    replaced = ["bb", "rb", "combined", "combined_raw", "has_bonus_data"]
    return facts.join(new, UNIT_DAY, "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c) for c in facts.columns])
