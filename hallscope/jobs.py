"""Jobs: one function per report or pipeline step, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Every job reads the
tables it needs, builds one lazy plan and returns a DataFrame with the job's
documented columns.  Jobs with side effects (sinks, snapshots, streams) write
under fresh folders of the shared checkpoint root and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.functions.calendar import with_calendar
from hallscope.functions.odds import exact_odds, with_odds as add_odds
from hallscope.operators import aggregates as agg
from hallscope.operators import effects, event_rules, filters, history, search, windows
from hallscope.operators import pages as pg
from hallscope.plans import daily_report as report
from hallscope.plans import crawl, dashboard, extensions, nightly, prepare
from hallscope.session import fresh_dir, materialize
from hallscope.sources import catalog as catalog_src
from hallscope.sources import daily_lines, memos as memo_src
from hallscope.sources.tables import read_table, spread

# Default parameters of the stock reports (the dashboard's defaults).
RANGE_START = dt.date(2024, 12, 1)
RANGE_END = dt.date(2025, 1, 31)
RECENT_DAYS = 14
EVENT_MONTH_DAYS = [7, 17, 27]
WEEKEND = ["土", "日"]
FIRST_WEEK = [1]
SATURDAY = ["土"]
DETAIL_MODEL_KEYWORD = "ジャグラー"
ACE_TOP_K = 20
SCORE_AS_OF = dt.date(2025, 1, 31)

FILTER_COLUMNS = ["store", "biz_date", "unit_no", "model", "net", "games"]


# ------------------------------------------------------------------ inputs

def unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "unit_rows"), "row_ord")


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_lines.ingest_daily_csv(unit_rows(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str, previous: bool = False, start=None, end=None) -> DataFrame:
    """Prepared facts; ``previous`` adds the per-unit previous observation (one more window);
    ``start``/``end`` prune the scan to a date range."""
    return prepare.prepare_facts(unit_rows(spark, data_dir), read_table(spark, data_dir, "maker_rules"),
                                 previous=previous, start=start, end=end)


def graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared facts with grape odds, shown flag and setting tier."""
    return prepare.with_grape(prepared(spark, data_dir), read_table(spark, data_dir, "payout_specs"))


def hall_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_src.parse_hall_catalog(read_table(spark, data_dir, "hall_catalog"))


def memos(spark: SparkSession, data_dir: str) -> DataFrame:
    return memo_src.read_memos(read_table(spark, data_dir, "memos"))


# ------------------------------------------------------------------ ingestion

def ingest_daily_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean unit-day facts, written as a month-partitioned table (and read back);
    rejected files are written beside it."""
    lines = unit_rows(spark, data_dir)
    out = fresh_dir(spark, "facts")
    daily_lines.write_by_month(daily_lines.ingest_daily_csv(lines), f"{out}/facts")
    daily_lines.rejected_files(lines).write.parquet(f"{out}/rejected_files")
    return spark.read.parquet(f"{out}/facts").select(*daily_lines.FACT_COLUMNS)


def rejected_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in the hall folders that are not daily data (misnamed or impossible dates), with line counts."""
    return daily_lines.rejected_files(unit_rows(spark, data_dir))


def clean_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_lines.clean_numbers(unit_rows(spark, data_dir))


def dedup_unit_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_lines.dedup_unit_days(unit_rows(spark, data_dir))


def prepare_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared fact table, written partitioned by month and sorted by store and date."""
    path = f"{fresh_dir(spark, 'prepared')}/facts"
    daily_lines.write_by_month(prepared(spark, data_dir, previous=True), path)
    return spark.read.parquet(path).select(*prepare.PREPARED_COLUMNS)


def parse_hall_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hall_catalog(spark, data_dir)


def read_memos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return memos(spark, data_dir)


def upsert_memos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply memo edits, persist a new snapshot and a JSON export, return the snapshot."""
    merged = memo_src.upsert_memos(memos(spark, data_dir), read_table(spark, data_dir, "memo_edits"))
    out = fresh_dir(spark, "memos")
    memo_src.write_snapshot(merged, f"{out}/snapshot")
    snapshot = spark.read.parquet(f"{out}/snapshot")
    memo_src.export_json(snapshot, f"{out}/json")
    return snapshot


# ------------------------------------------------------------------ enrichment columns

def with_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(facts(spark, data_dir)).select("store", "biz_date", "unit_no", "weekday", "week_of_month")


def with_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).select("store", "biz_date", "unit_no", "tail")


def with_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_odds(facts(spark, data_dir)).select(
        "store", "biz_date", "unit_no", "big_odds", "reg_odds", "total_odds", "big_odds_1d", "reg_odds_1d",
        "total_odds_1d", "big_floor", "reg_floor", "total_floor")


def with_previous_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir, previous=True).select(
        "store", "biz_date", "unit_no", "prev_net", "prev_games", "delta_net")


def classify_maker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.classify_maker(facts(spark, data_dir), read_table(spark, data_dir, "maker_rules"))


def attach_specs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.attach_specs(facts(spark, data_dir), read_table(spark, data_dir, "payout_specs"))


def with_grape_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded(spark, data_dir).select("store", "biz_date", "unit_no", "grape_odds")


def with_setting_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded(spark, data_dir).select("store", "biz_date", "unit_no", "grape_odds", "shown", "tier")


def setting_tier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.setting_tier_counts(graded(spark, data_dir))


# ------------------------------------------------------------------ filters

def filter_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of all stores in the range; the range is pushed into the scan of the daily lines."""
    facts_in_range = prepared(spark, data_dir, start=RANGE_START, end=RANGE_END)
    return filters.filter_range(facts_in_range, None, RANGE_START, RANGE_END).select(*FILTER_COLUMNS)


def filter_recent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = daily_lines.latest_days(unit_rows(spark, data_dir))
    return filters.filter_recent(prepared(spark, data_dir), RECENT_DAYS, latest).select(*FILTER_COLUMNS)


def filter_month_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_month_days(prepared(spark, data_dir), EVENT_MONTH_DAYS).select(*FILTER_COLUMNS)


def filter_weekdays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_weekdays(prepared(spark, data_dir), WEEKEND).select(*FILTER_COLUMNS)


def filter_month_weeks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = filters.filter_calendar(prepared(spark, data_dir), weekdays=SATURDAY, weeks=FIRST_WEEK)
    return out.select(*FILTER_COLUMNS)


def filter_doublet_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_doublet_dates(prepared(spark, data_dir)).select(*FILTER_COLUMNS)


# ------------------------------------------------------------------ day, tail and model reports

def daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.daily_totals(prepared(spark, data_dir))


def tail_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.tail_stats(prepared(spark, data_dir))


def tail_stats_with_winners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.tail_stats_with_winners(prepared(spark, data_dir))


def strongest_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.strongest_tail(agg.tail_stats_with_winners(prepared(spark, data_dir)))


def model_day_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.model_day_stats(prepared(spark, data_dir))


def model_badges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.model_badges(agg.model_day_stats(prepared(spark, data_dir)))


def model_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.model_performance(prepared(spark, data_dir))


def flag_event_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    days = prepared(spark, data_dir).select("store", "biz_date").distinct()
    return agg.flag_event_days(days, hall_catalog(spark, data_dir)).select("store", "biz_date", "is_event")


def attach_memos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    days = prepared(spark, data_dir).select("store", "biz_date").distinct()
    return report.attach_memos(days, memos(spark, data_dir)).select("store", "biz_date", "memo")


def with_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from hallscope.functions.labels import with_labels
    totals = agg.daily_totals(prepared(spark, data_dir))
    flagged = agg.flag_event_days(totals, hall_catalog(spark, data_dir))
    return with_labels(flagged).select("store", "biz_date", "date_label", "total_label", "mean_label", "positive")


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_report(prepared(spark, data_dir), hall_catalog(spark, data_dir), memos(spark, data_dir))


def date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.date_bounds(prepared(spark, data_dir))


def dimension_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.dimension_values(prepared(spark, data_dir))


def page_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.page_dates(prepared(spark, data_dir))


def day_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = search.day_detail(prepared(spark, data_dir), DETAIL_MODEL_KEYWORD)
    return out.select("store", "biz_date", "rank", "model", "unit_no", "tail", "net", "games", "bb", "rb",
                      "combined", "big_odds", "reg_odds", "total_odds")


def selection_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.selection_totals(search.day_detail(prepared(spark, data_dir), DETAIL_MODEL_KEYWORD))


def store_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.store_ranking(prepared(spark, data_dir))


def weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.weekday_profile(prepared(spark, data_dir))


def event_day_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.event_day_lift(prepared(spark, data_dir), hall_catalog(spark, data_dir))


def announced_event_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the event days that halls announce pay better than their other days."""
    return event_rules.announced_event_results(facts(spark, data_dir), hall_catalog(spark, data_dir))


def adjusted_payouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How generous each hall is whatever machines it has, and each machine wherever it stands."""
    return effects.adjusted_payouts(facts(spark, data_dir))


def net_quantiles_by_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.net_quantiles_by_model(prepared(spark, data_dir))


def distinct_units_by_store_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distinct_units_by_store_month(facts(spark, data_dir))


# ------------------------------------------------------------------ search and histories

def search_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = search.search_units(prepared(spark, data_dir), max_big=search.SUGGESTED_MAX_BIG,
                              max_reg=search.SUGGESTED_MAX_REG, max_total=search.SUGGESTED_MAX_TOTAL)
    return out.select("store", "biz_date", "unit_no", "model", "net", "games", "big_odds", "reg_odds",
                      "total_odds")


def ace_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.ace_stats(search.hits(prepared(spark, data_dir)))


def ace_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.top_aces(search.ace_stats(search.hits(prepared(spark, data_dir))), ACE_TOP_K)


def model_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.model_share(search.hits(prepared(spark, data_dir)))


def search_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_listing(search.hits(graded(spark, data_dir)))


def unlucky_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.unlucky_units(prepared(spark, data_dir)).select(
        "store", "biz_date", "model", "unit_no", "net", "games", "rb", "reg_odds")


def neighbor_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.neighbor_means(prepared(spark, data_dir)).select(
        "store", "biz_date", "unit_no", "ma3_games", "ma3_net")


def hot_run_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hot_run_members(prepared(spark, data_dir))


def island_day_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.island_day_stats(prepared(spark, data_dir))


def unit_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.unit_master(prepared(spark, data_dir))


def unit_setting_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that a hall keeps on a high setting, as runs of days."""
    return windows.unit_setting_streaks(graded(spark, data_dir))


def new_machine_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new machines pay better in their first week than later."""
    return windows.new_machine_effect(facts(spark, data_dir))


def trailing_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.trailing_totals(prepared(spark, data_dir))


def history_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_matrix(prepared(spark, data_dir))


def unit_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.unit_history(graded(spark, data_dir))


# ------------------------------------------------------------------ data quality and scoring

def _gated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(verdicts, quarantined facts), written together with the accepted facts."""
    base = materialize(facts(spark, data_dir), "coverage-facts")
    gate = extensions.coverage_gate(base)
    out = fresh_dir(spark, "coverage")
    gate.write.parquet(f"{out}/gate")
    verdicts = spark.read.parquet(f"{out}/gate")
    accepted, quarantined = extensions.split_by_coverage(base, verdicts)
    daily_lines.write_by_month(accepted, f"{out}/accepted")
    daily_lines.write_by_month(quarantined, f"{out}/quarantined")
    # With no day to quarantine there is no file to take the schema from.
    return verdicts, spark.read.schema(quarantined.schema).parquet(f"{out}/quarantined")


def coverage_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate every store-day, and write accepted and quarantined facts apart."""
    return _gated(spark, data_dir)[0]


def coverage_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts of rejected store-days, written apart from the accepted ones, with their day's ratio."""
    return _gated(spark, data_dir)[1].select(*daily_lines.FACT_COLUMNS, "ratio")


def next_day_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extensions.next_day_scores(prepared(spark, data_dir), SCORE_AS_OF)


def score_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the units that the next-day scoring favoured each day did hit more often."""
    return extensions.score_backtest(facts(spark, data_dir))


def memo_tip_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the models named in each store-day's memo did, the latest memo edits applied."""
    edited = memo_src.upsert_memos(memos(spark, data_dir), read_table(spark, data_dir, "memo_edits"))
    return extensions.memo_tip_results(prepared(spark, data_dir), edited)


def late_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_lines.late_file_audit(unit_rows(spark, data_dir))


def export_labeled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export prepared facts with a Win/Lose outcome as CSV with BOM; return the labels."""
    from hallscope.sources.sinks import export_labeled, with_outcome
    labeled = with_outcome(prepared(spark, data_dir, previous=True))
    out = fresh_dir(spark, "export")
    export_labeled(labeled, out)
    exported = spark.read.schema(labeled.schema).option("header", True).csv(out)
    return exported.select("store", "biz_date", "unit_no", "net", "outcome")


def write_daily_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store-day as one headed CSV with BOM into a new target; report what was written."""
    from hallscope.sources.sinks import write_daily_files
    return write_daily_files(facts(spark, data_dir), fresh_dir(spark, "daily"))


def sync_public_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The halls' public copies with the days they lacked, written to a new target, and their differences from root."""
    from hallscope.sources.sinks import sync_public_copy
    return sync_public_copy(unit_rows(spark, data_dir), fresh_dir(spark, "public")).drop("written")


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_lines.quality_report(unit_rows(spark, data_dir))


def dashboard_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's five reports on the lucky days of the last three months."""
    return dashboard.dashboard_reports(graded(spark, data_dir), hall_catalog(spark, data_dir), memos(spark, data_dir),
                                       dashboard.LUCKY_DAYS, fresh_dir(spark, "dashboard"))


# ------------------------------------------------------------------ result-site pages

CRAWL_START = dt.date(2025, 1, 1)
CRAWL_END = dt.date(2025, 2, 27)
CRAWL_YEAR = 2025


def crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "crawl_pages"), "page_id")


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(usable pages, parsed elements) from one pass over the page bodies."""
    return pg.parsed_crawl(crawl_pages(spark, data_dir))[:2]


def usable_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.usable_pages(crawl_pages(spark, data_dir))


def filter_time_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_time_of_day(crawl_pages(spark, data_dir)).select("page_id", "url", "fetched_at")


def dated_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.dated_links(_parsed(spark, data_dir)[1])


def page_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    usable, elements = _parsed(spark, data_dir)
    return pg.page_chain(hall_catalog(spark, data_dir), usable, elements)


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    usable, elements = _parsed(spark, data_dir)
    chain = pg.page_chain(hall_catalog(spark, data_dir), usable, elements)
    return pg.infer_link_years(chain, pg.dated_links(elements), CRAWL_YEAR)


def infer_link_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dated(spark, data_dir)


def select_report_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.select_report_links(_dated(spark, data_dir), CRAWL_START, CRAWL_END)


def with_report_url_job(spark: SparkSession, data_dir: str) -> DataFrame:
    selected = pg.select_report_links(_dated(spark, data_dir), CRAWL_START, CRAWL_END)
    return pg.with_report_url(selected).select("store", "link_date", "report_url")


def pending_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    selected = pg.select_report_links(_dated(spark, data_dir), CRAWL_START, CRAWL_END)
    return crawl.pending_days(selected, facts(spark, data_dir))


def unit_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.unit_table_rows(_parsed(spark, data_dir)[1]).select("url", "row_pos", "headers", "cells")


def model_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.model_links(pg.unit_table_rows(_parsed(spark, data_dir)[1]))


def bonus_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.bonus_table(_parsed(spark, data_dir)[1])


def detail_target_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    links = pg.model_links(pg.unit_table_rows(_parsed(spark, data_dir)[1]))
    return crawl.detail_target_links(links, read_table(spark, data_dir, "detail_targets"))


def _merged_bonus(spark: SparkSession, data_dir: str, elements: DataFrame) -> DataFrame:
    links = pg.model_links(pg.unit_table_rows(elements))
    targets = crawl.detail_target_links(links, read_table(spark, data_dir, "detail_targets"))
    return crawl.merge_bonus(targets, pg.bonus_table(elements))


def merge_bonus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = _parsed(spark, data_dir)[1]
    return _merged_bonus(spark, data_dir, elements)


def attach_bonus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = _parsed(spark, data_dir)[1]
    out = crawl.attach_bonus(pg.unit_table_rows(elements), _merged_bonus(spark, data_dir, elements))
    return out.select("url", "row_pos", "unit_cell", "bb", "rb", "combined_raw")


def _ingest_pages(spark: SparkSession, data_dir: str):
    """(selected links, produced rows), both materialized, from one parse of the pages."""
    usable, elements = _parsed(spark, data_dir)
    selected, rows = crawl.ingest_pages(usable, elements, hall_catalog(spark, data_dir),
                                        read_table(spark, data_dir, "detail_targets"), facts(spark, data_dir),
                                        CRAWL_START, CRAWL_END, CRAWL_YEAR)
    return materialize(selected, "selected-links"), materialize(rows, "ingested-rows")


def ingest_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for pending store-days, written as new daily files (never overwriting) with the run's tally."""
    from hallscope.sources.sinks import write_daily_lines
    out = fresh_dir(spark, "ingest-pages")
    selected, rows = _ingest_pages(spark, data_dir)
    write_daily_lines(rows, f"{out}/daily")
    crawl.ingest_summary(selected, rows, facts(spark, data_dir)).write.parquet(f"{out}/summary")
    return rows


def nightly_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly crawled days taken in or refused, with the daily report on those taken in."""
    lines = unit_rows(spark, data_dir)
    public = daily_lines.with_file_date(lines).where((F.col("folder") == daily_lines.PUBLIC_FOLDER) & F.col("biz_date").isNotNull())
    return nightly.nightly_update(_ingest_pages(spark, data_dir)[1], facts(spark, data_dir), public.select("store").distinct(),
                                  read_table(spark, data_dir, "maker_rules"), hall_catalog(spark, data_dir), memos(spark, data_dir),
                                  fresh_dir(spark, "nightly"))


def ingest_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    selected, rows = _ingest_pages(spark, data_dir)
    return crawl.ingest_summary(selected, rows, facts(spark, data_dir))


def _stored_reports(spark: SparkSession, data_dir: str):
    """(links of stored days with their report pages, all facts, elements), facts and links written once."""
    usable, elements = _parsed(spark, data_dir)
    stored = materialize(facts(spark, data_dir), "stored-facts")
    links = pg.with_report_url(crawl.report_links(usable, elements, hall_catalog(spark, data_dir), CRAWL_START, CRAWL_END, CRAWL_YEAR))
    return materialize(crawl.stored_links(links, stored), "stored-links"), stored, elements


def page_file_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that the stored daily files and the site's own report pages do not agree on."""
    links, stored, elements = _stored_reports(spark, data_dir)
    return crawl.page_file_check(links, pg.unit_table_rows(elements), stored)


def crawl_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages still to fetch for the store-days that are not stored yet."""
    fetched = crawl_pages(spark, data_dir)
    usable, elements, bodies = pg.parsed_crawl(fetched)
    links = crawl.report_links(usable, elements, hall_catalog(spark, data_dir), CRAWL_START, CRAWL_END, CRAWL_YEAR)
    todo = pg.with_report_url(crawl.pending_days(links, facts(spark, data_dir)))
    return crawl.crawl_gaps(todo, elements, read_table(spark, data_dir, "detail_targets"), usable, fetched, bodies)


def bonus_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonus counts found for stored units that lack them; the repaired facts are written as a new table."""
    links, stored, elements = _stored_reports(spark, data_dir)
    rows = crawl.attach_bonus(pg.unit_table_rows(elements), _merged_bonus(spark, data_dir, elements))
    found = materialize(crawl.missing_bonus(stored, links, rows), "found-bonus")
    daily_lines.write_by_month(crawl.with_found_bonus(stored, found), f"{fresh_dir(spark, 'repaired')}/facts")
    repaired = crawl.with_found_bonus(stored.join(found.select(*crawl.UNIT_DAY), crawl.UNIT_DAY, "left_semi"), found)
    graded_rows = prepare.with_grape(repaired.withColumn("reg_odds", exact_odds("games", "rb")), read_table(spark, data_dir, "payout_specs"))
    return graded_rows.select(*crawl.UNIT_DAY, "model", "net", "games", "bb", "rb", "combined_raw", "reg_odds", "grape_odds", "shown", "tier")
