"""Page extraction against a brute-force DOM implementation of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from hallscope.operators import pages

START, END, YEAR = dt.date(2025, 1, 1), dt.date(2025, 2, 27), 2025


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# Made-up pages with nested tables, tags left open and markup that cannot be parsed.
NESTED = ("<table><tr><td>layout<table><tr><th>機種</th><th>台番</th><th>差枚</th></tr><tr><td>A</td><td>1</td><td><a href='?k=1'>5</tr></table>"
          "</td></tr></table><p>after")


def test_nested_tables_and_open_tags_follow_the_document(spark):
    found = pages.parse_page("http://h/x", NESTED)
    inner = [e[3] for e in found if e[0] == "tr" and e[1] == 2]
    assert inner == [["機種", "台番", "差枚"], ["A", "1", "5"]]
    assert [e[2] for e in found if e[0] == "tr" and e[1] == 1] == [1, 2, 3]
    assert not any("after" in text for e in found for text in e[3])


def test_malformed_pages_are_reported_and_others_go_on(spark):
    # Made-up pages: an impossible address, an unknown declaration, and a good one.
    table = "<table><tr><td><a href='{}'>x</a></td></tr></table>"
    crawl = spark.createDataFrame([(1, "u1", table.format("http://[x")), (2, "u2", "<![foo bar]>"), (3, "u3", table.format("/ok"))],
                                  "page_id long, url string, html string")
    elements = pages.page_elements(crawl)
    assert {r.url for r in pages.rejected_pages(elements).collect()} == {"u1", "u2"}
    assert [r.link for r in elements.where("kind = 'tr' and url = 'u3'").collect()] == ["/ok"]


def test_parsed_rows_leave_in_small_batches():
    # Made-up pages: one with a long table, then many short ones in the same batch.
    row = "<tr><td>1</td></tr>"
    html = [f"<table>{row * 12_000}</table>", None, *[f"<table>{row}</table>"] * 3_000]
    batch = pa.record_batch({"page_id": list(range(len(html))), "url": ["u"] * len(html), "html": pa.array(html, pa.string())})
    sizes, kinds = [], []
    for out in pages._parse_batches(iter([batch])):
        sizes.append(out.num_rows)
        kinds += out.column("kind").to_pylist()
    assert max(sizes) <= pages.OUTPUT_ROWS
    assert [kinds.count(k) for k in ("page", "blocked", "table", "tr")] == [3_001, 1, 3_001, 15_000]
