"""Boundary cases of each rule, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hallscope.functions.calendar import with_calendar
from hallscope.functions.numbers import clean_number
from hallscope.functions.odds import with_odds
from hallscope.operators import aggregates as agg
from hallscope.operators import history, pages
from hallscope.plans import crawl, prepare
from hallscope.plans.extensions import coverage_gate
from hallscope.sources.catalog import parse_hall_catalog
from hallscope.sources.daily_lines import ingest_daily_csv

D = dt.date
FACT = "store string, biz_date date, model string, unit_no bigint, net bigint, games bigint, bb bigint, rb bigint"


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT)


@pytest.mark.parametrize("text,value", [
    ("+1,234", 1234), ("▲1,200", -1200), ("▼5", -5), ("－7", -7), ("−8", -8), ("‐9", -9), ("△500", 500),
    ("12-3", -123), ("-12.9", -12), ("１２３", 123), ("101番", 101), ("1/150", 1150), ("1.2.3", 0),
    ("-", 0), ("nan", 0), ("", 0), (None, 0), ("12.", 12), (".5", 0), ("　+8,000\t", 8000),
])
def test_clean_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_number("t").alias("v")).first().v == value


def test_one_decimal_odds_round_on_the_binary_value(spark):
    df = facts(spark, [("s", D(2025, 1, 1), "m", i, 0, g, c, c) for i, (g, c) in
                       enumerate([(5001, 20), (1001, 4), (5007, 20), (100, 0)])])
    got = sorted((r.unit_no, r.big_odds_1d, r.big_floor) for r in with_odds(df).collect())
    assert got == [(0, 250.1, 250), (1, 250.2, 250), (2, 250.3, 250), (3, 9999.0, None)]


def test_calendar(spark):
    df = facts(spark, [("s", D(2025, 12, 7), "m", 1, 0, 0, 0, 0), ("s", D(2025, 12, 8), "m", 2, 0, 0, 0, 0),
                       ("s", D(2025, 12, 29), "m", 3, 0, 0, 0, 0)])
    got = sorted((r.unit_no, r.weekday, r.week_of_month) for r in with_calendar(df).collect())
    assert got == [(1, "日", 1), (2, "月", 2), (3, "月", 5)]


# Three rows of a payout spec table.
SPECS = [(1, "マイジャグ", 240, 96, 8, 2, 7.298, 36.0), (3, "アイム", 252, 96, 8, 4, 7.3, 33.0),
         (5, "ゴージャグ", 240, 96, 8, 2, 7.3, 33.0)]
SPEC_SCHEMA = ("priority int, keyword string, bb_pay int, rb_pay int, grape_pay int, cherry_pay int, "
               "replay_odds double, cherry_odds double")


@pytest.mark.parametrize("inline", [True, False])
def test_grape_odds_and_tiers(spark, monkeypatch, inline):
    if not inline:
        monkeypatch.setattr("hallscope.plans.prepare.bounded_rows", lambda *a, **k: None)
    cases = [("マイジャグラーV", 8000, 2500, 35, 32, 5.6662, "6?", True),
             ("マイジャグラーV", 8000, 2000, 35, 32, 5.9287, "45?", True),
             ("マイジャグラーV", 8000, 1700, 35, 32, 6.0982, "34?", True),
             ("マイジャグラーV", 8000, 0, 35, 32, 7.2769, None, True),
             ("マイジャグラーV", 8000, -3000, 35, 32, 11.0440, None, False),
             ("マイジャグラーV", 8000, -9000, 35, 32, 0.0, None, False),
             ("マイジャグラーV", 500, 100, 2, 2, 5.7580, None, False),
             ("マイジャグラーV", 499, 100, 2, 2, 0.0, None, False),
             ("アイムジャグラーEX", 8000, 2000, 35, 32, 6.4970, None, True),
             ("ゴーゴージャグラー3", 8000, 2000, 35, 32, 5.9505, "45?", True),
             ("スマスロ北斗の拳", 8000, 2000, 35, 32, 0.0, None, False)]
    df = facts(spark, [("s", D(2025, 1, 1), m, i, n, g, b, r) for i, (m, g, n, b, r, *_) in enumerate(cases)])
    df = df.withColumn("reg_odds", F.when(F.col("rb") > 0, F.col("games") / F.col("rb")).otherwise(9999.0))
    out = {r.unit_no: r for r in prepare.with_grape(df, spark.createDataFrame(SPECS, SPEC_SCHEMA)).collect()}
    for i, (*_, grape, tier, shown) in enumerate(cases):
        assert out[i].grape_odds == pytest.approx(grape, abs=5e-5), i
        assert (out[i].tier, out[i].shown) == (tier, shown), i


@pytest.mark.parametrize("nets,games,badge", [
    ([1, 1, 1], [7000, 7000, 7000], "★"), ([3000, 1500, 0], [7000] * 3, "◎"), ([3000, 1499, 0], [7000] * 3, "🌀"),
    ([100, 100, -5000], [7000, 7000, 100], "○"), ([1, 1, 1], [6999, 7000, 7000], None),
    ([5000, 5000], [9000, 9000], None)])
def test_badges(spark, nets, games, badge):
    df = facts(spark, [("s", D(2025, 1, 1), "X", i, n, g, 0, 0) for i, (n, g) in enumerate(zip(nets, games))])
    got = [r.badge for r in agg.model_badges(agg.model_day_stats(df)).collect()]
    assert got == ([badge] if badge else [])


@pytest.mark.parametrize("rows,strong", [
    ([(1, 300, 4000), (11, -100, 10)], "1"), ([(1, 300, 3999), (11, -100, 10)], None),
    ([(1, 300, 4000), (11, -300, 10)], None)])
def test_strongest_tail(spark, rows, strong):
    df = facts(spark, [("s", D(2025, 1, 1), "m", u, n, g, 0, 0) for u, n, g in rows])
    df = df.withColumn("tail", F.substring(F.col("unit_no").cast("string"), -1, 1))
    got = agg.strongest_tail(agg.tail_stats_with_winners(df)).collect()
    assert [r.tail for r in got] == ([strong] if strong else [])
    if strong:
        assert got[0].label == "🔢1 (1/2)"


def test_truncated_means(spark):
    df = facts(spark, [("s", D(2025, 1, 1), "m", 1, -1, 3, 0, 0), ("s", D(2025, 1, 1), "m", 2, -2, 4, 0, 0)])
    r = agg.daily_totals(df).first()
    assert (r.total_net, r.mean_net, r.mean_games) == (-3, -1, 3)


def test_previous_observation_across_gaps(spark):
    df = facts(spark, [("s", D(2025, 12, 1), "a", 1, 100, 5, 0, 0), ("s", D(2025, 12, 5), "b", 1, -50, 6, 0, 0)])
    r = prepare.with_previous(df).where("biz_date = '2025-12-05'").first()
    assert (r.prev_net, r.prev_games, r.delta_net) == (100, 5, -150)


def test_trailing_totals(spark):
    df = facts(spark, [("s", D(2025, 12, 14), "m", 1, 10, 0, 0, 0), ("s", D(2025, 12, 15), "m", 1, 20, 0, 0, 0),
                       ("s", D(2025, 12, 18), "m", 1, 40, 0, 0, 0), ("s", D(2025, 12, 21), "m", 2, 5, 0, 0, 0)])
    got = {r.unit_no: (r.sum3, r.sum7) for r in history.trailing_totals(df).collect()}
    assert got == {1: (0, 60), 2: (5, 5)}


def test_event_days_are_substrings(spark):
    days = spark.createDataFrame([("s", D(2025, 1, d)) for d in (1, 2, 7, 12, 17, 21, 27)] + [("x", D(2025, 1, 1))],
                                 "store string, biz_date date")
    cat = spark.createDataFrame([("s", "u", "7のつく日, 21日")], "store string, url string, event_text string")
    got = sorted((r.store, r.biz_date.day) for r in agg.flag_event_days(days, cat).where("is_event").collect())
    assert got == [("s", 1), ("s", 2), ("s", 7), ("s", 21)]


def test_catalog_lines(spark):
    # Catalog lines invented for the test: comment, blank, one field, two fields, four fields, a repeat.
    lines = ["# halls", "", "　lonely", "A | http://a/ ", "B\t|http://b/| 7日 |extra", "A|http://a2/|1日"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = sorted(tuple(r) for r in parse_hall_catalog(df).collect())
    assert got == [("A", "http://a2/", "1日"), ("B", "http://b/", "7日")]


LINE = ("row_ord long, store string, folder string, file_name string, model string, unit_raw string, "
        "net_raw string, games_raw string, bb_raw string, rb_raw string, combined_raw string")


def test_ingest_files_shadowing_and_last_line(spark):
    # Daily lines invented for the test.
    rows = [(1, "p", "root", "2025-01-01.csv", "m", "101", "1", "1", "-", "-", "-"),
            (2, "p", "public_data", "2025-01-01.csv", "m", "101", "5", "1", "1", "2", "1/3"),
            (3, "p", "public_data", "2025-01-01.csv", "m", "101番", "7", "1", "1", "2", "1/3"),
            (4, "p", "public_data", "2024-11-31.csv", "m", "101", "9", "1", "1", "2", "-"),
            (5, "r", "root", "2025-01-02.csv", None, "１０２", "▲5", "8,000", "-", "3", "-"),
            (6, "r", "root", "notes.csv", "m", "1", "1", "1", "1", "1", "-")]
    got = sorted((r.store, r.unit_no, r.net, r.model, r.has_bonus_data, r.row_ord)
                 for r in ingest_daily_csv(spark.createDataFrame(rows, LINE)).collect())
    assert got == [("p", 101, 7, "m", True, 3), ("r", 102, -5, None, False, 5)]


def test_coverage_gate_counts_distinct_prior_units(spark):
    rows = [("s", D(2025, 1, d), "m", u, 0, 0, 0, 0) for d in (1, 2) for u in (1, 2, 3, 4, 5)]
    rows += [("s", D(2025, 1, 3), "m", u, 0, 0, 0, 0) for u in (1, 2, 3)]
    rows += [("s", D(2025, 2, 5), "m", 9, 0, 0, 0, 0)]
    got = {r.biz_date.day: (r.units, r.prior_units, r.passed) for r in coverage_gate(facts(spark, rows)).collect()}
    assert got == {1: (5, 0, True), 2: (5, 5, True), 3: (3, 5, False), 5: (1, 0, True)}


REPORT = """<table><tr><th>お知らせ</th></tr><tr><td>decoy</td></tr></table>
<table>
  <tr><th>機種</th><th>台番</th><th>差枚</th><th>G数</th></tr>
  <tr><td><a href="?kishu=a">マイジャグラーV</a></td><td>101</td><td>+2,500</td><td>8,000</td></tr>
  <tr><th>機種</th><th>台番</th><th>差枚</th><th>G数</th></tr>
  <tr><td><a href="?kishu=a">マイジャグラーV</a></td><td>102番</td><td>▲600</td><td>5,200</td></tr>
  <tr><td><a href="?kishu=b">Unlisted</a></td><td>103</td><td>0</td><td>0</td></tr>
</table>"""
DETAIL = """<table>
  <tr><th>台番</th><th>BB</th><th>RB</th><th>合成</th></tr>
  <tr><td>101</td><td>35</td><td>32</td><td>1/119</td></tr>
  <tr><td>102</td><td>15</td><td>20</td><td>1/149</td></tr>
  <tr><td>平均</td><td>25</td><td>26</td><td>1/129</td></tr>
</table>"""


def test_report_and_detail_pages(spark):
    base = "https://site.example/1/"
    # Pages invented for the test.
    html = spark.createDataFrame([(1, base + "?kishu=all", REPORT), (2, base + "?kishu=a", DETAIL)],
                                 "page_id long, url string, html string")
    elements = pages.page_elements(html)
    rows = pages.unit_table_rows(elements)
    assert sorted(r.cells[1] for r in rows.collect()) == ["101", "102番", "103"]
    links = pages.model_links(rows)
    assert sorted((r.name, r.detail_url) for r in links.collect()) == [
        ("Unlisted", base + "?kishu=b"), ("マイジャグラーV", base + "?kishu=a")]
    targets = spark.createDataFrame([("マイジャグ",)], "keyword string")
    chosen = crawl.detail_target_links(links, targets)
    assert [r.name for r in chosen.collect()] == ["マイジャグラーV"]
    bonus = pages.bonus_table(elements)
    assert sorted((r.unit_raw, r.bb, r.rb, r.combined_raw) for r in bonus.collect()) == [
        ("101", "35", "32", "1/119"), ("102", "15", "20", "1/149")]
    attached = crawl.attach_bonus(rows, crawl.merge_bonus(chosen, bonus))
    assert sorted((r.unit_cell, r.bb, r.rb, r.combined_raw) for r in attached.collect()) == [
        ("101", "35", "32", "1/119"), ("102番", "15", "20", "1/149"), ("103", "-", "-", "-")]


def _links(spark, rows):
    return spark.createDataFrame(rows, "store string, page_no int, link_pos int, href string, month int, day int")


def test_link_years(spark):
    chain = spark.createDataFrame([("s", 1, "p1"), ("s", 2, "p2")], "store string, page_no int, url string")
    links = spark.createDataFrame([("p1", 1, "/1", 1, 2), ("p2", 1, "/2", 12, 31)],
                                  "url string, link_pos int, href string, month int, day int")
    got = sorted(r.link_date for r in pages.infer_link_years(chain, links, 2026).collect())
    assert got == [D(2025, 12, 31), D(2026, 1, 2)]
    links = spark.createDataFrame([("p1", 1, "/1", 1, 2), ("p1", 2, "/2", 12, 31)],
                                  "url string, link_pos int, href string, month int, day int")
    got = sorted(r.link_date for r in pages.infer_link_years(chain, links, 2026).collect())
    assert got == [D(2026, 1, 2), D(2026, 12, 31)]


def test_select_report_links_stops_at_stale_link(spark):
    days = [21, 15, 15, 3, 12, 2, 11]
    dated = spark.createDataFrame([("s", 1, i, f"/{i}", D(2025, 12, d)) for i, d in enumerate(days)],
                                  "store string, page_no int, link_pos int, href string, link_date date")
    got = sorted((r.link_date.day, r.href) for r in
                 pages.select_report_links(dated, D(2025, 12, 10), D(2025, 12, 20)).collect())
    assert got == [(12, "/4"), (15, "/1")]


def test_range_is_pruned_without_changing_shadowing(spark):
    # Lines invented for the test: the public copy exists only before the range.
    rows = [(1, "p", "public_data", "2025-01-01.csv", "m", "1", "1", "1", "-", "-", "-"),
            (2, "p", "root", "2025-01-05.csv", "m", "1", "2", "1", "-", "-", "-")]
    lines = spark.createDataFrame(rows, LINE)
    assert ingest_daily_csv(lines, start=D(2025, 1, 5), end=D(2025, 1, 31)).count() == 0
    assert ingest_daily_csv(lines, start=D(2025, 1, 1), end=D(2025, 1, 1)).count() == 1


def _printed_value(text):
    """The exact whole part of a printed number, by decimal arithmetic."""
    digits = re.sub(r"[^\d.]", "", text or "")
    if not re.fullmatch(r"\d+\.?\d*|\.\d+", digits):
        return 0
    return int(Decimal(digits)) * (-1 if set(text) & set("▲▼－−‐-") else 1)


def test_clean_number_on_random_text(spark):
    import random
    rng = random.Random(11)
    alphabet = list("0123456789０１２３４５６７８９.,+-▲▼－−‐△ 番/%ab") + ["　", "\t"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    texts += [None, "9007199254740993", "▲9,007,199,254,740,993.9"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", clean_number("t").alias("v")).collect()}
    assert all(got[i] == _printed_value(t) for i, t in enumerate(texts))


def test_clean_number_matches_no_text_twice(spark):
    expression = str(clean_number("t")).lower()
    assert [expression.count(f) for f in ("regexp_replace(", "regexp_extract(", "rlike(")] == [1, 1, 1]


def test_command_line_lists_every_job():
    from hallscope.__main__ import job_names
    names = job_names()
    assert "daily_report" in names and "ingest_pages" in names and len(names) == len(set(names))


def test_first_page_rollover_option(spark):
    chain = spark.createDataFrame([("s", 1, "p1")], "store string, page_no int, url string")
    links = spark.createDataFrame([("p1", 1, "/1", 1, 2), ("p1", 2, "/2", 12, 31)],
                                  "url string, link_pos int, href string, month int, day int")
    got = sorted(r.link_date for r in pages.infer_link_years(chain, links, 2026, first_page_rollover=True).collect())
    assert got == [D(2025, 12, 31), D(2026, 1, 2)]


def test_display_labels(spark):
    from hallscope.functions.labels import signed_grouped, unit_model_label, wins_label
    df = spark.createDataFrame([(1234567, 3, 5, 512, "m")], "n long, w long, u long, unit long, model string")
    r = df.select(signed_grouped(F.col("n")).alias("a"), signed_grouped(-F.col("n")).alias("b"),
                  signed_grouped(F.col("n") * 0).alias("c"), wins_label(F.col("w"), F.col("u")).alias("d"),
                  unit_model_label(F.col("unit"), F.col("model")).alias("e")).first()
    assert tuple(r) == ("+1,234,567", "-1,234,567", "+0", "(3/5)", "512 (m)")


def test_estimates_stay_near_the_exact_values(spark):
    rows = [("s", D(2025, 1 + i % 2, 1 + i % 28), "m", i % 3000, i, 0, 0, 0) for i in range(12000)]
    df = facts(spark, rows + [("s", D(2025, 1, 1), None, 1, 9, 0, 0, 0)])
    estimates = {r.month: r.units_est for r in agg.distinct_units_by_store_month(df).collect()}
    exact = {D(2025, m, 1): len({r[3] for r in rows if r[1].month == m}) for m in (1, 2)}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    (row,) = agg.net_quantiles_by_model(df).collect()
    assert (row.model, row.n) == ("m", 12000)
    assert all(abs(got - due) <= 12 for got, due in [(row.p10, 1200), (row.p50, 6000), (row.p90, 10800)])


def test_report_urls_and_pending_days(spark):
    links = spark.createDataFrame([("s", D(2025, 1, 1), "/a/1"), ("s", D(2025, 1, 2), "https://hall.example/2"),
                                   ("t", D(2025, 1, 1), "/b/1")], "store string, link_date date, href string")
    urls = {r.href: r.report_url for r in pages.with_report_url(links, "https://site.example").collect()}
    assert urls == {href: start + href + pages.FULL_REPORT_SUFFIX for href, start in [
        ("/a/1", "https://site.example"), ("https://hall.example/2", ""), ("/b/1", "https://site.example")]}
    stored = facts(spark, [("s", D(2025, 1, 1), "m", 1, 0, 0, 0, 0), ("s", D(2025, 1, 1), "m", 2, 0, 0, 0, 0)])
    left = crawl.pending_days(links, stored).select("store", "link_date").collect()
    assert sorted(map(tuple, left)) == [("s", D(2025, 1, 2)), ("t", D(2025, 1, 1))]
