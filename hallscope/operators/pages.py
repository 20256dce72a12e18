"""Extraction from stored result-site pages.

Tokenizing HTML is the one step Spark has no built-in for.  A single
``mapInArrow`` pass (the standard library's ``html.parser``) turns each page
into flat element rows:

* ``a``     - one per anchor in document order: text, href and class tokens
* ``table`` - one per table in document order: the texts of all its ``th`` cells
* ``error`` - instead of these, for a page that cannot be parsed
* ``page``  - one per page, or ``blocked`` alone for a page without a body to parse
* ``tr``    - one per (table, row): the row's cell texts and the link of the
              first anchor inside its first cell, resolved against the page URL

Text is the element's text fragments, each stripped, joined with nothing;
searches include descendants, as a DOM ``find_all`` does.  Every selection rule
(which table, which row, which link) is a Spark expression over these rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hallscope.operators.joins import bounded_broadcast
from hallscope.session import materialize

# The parser runs in Python workers.  Shipping this module's code by value means
# executors need only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT_SCHEMA = ("page_id long, url string, kind string, pos int, row_pos int, texts array<string>, "
                  "href string, classes array<string>, has_anchor boolean, link string")

# A page blocked by the site's bot protection answers 200 with one of these texts.
BLOCK_MARKERS = ["Just a moment", "Cloudflare"]


class _Elements(HTMLParser):
    """Collects anchors, tables and rows of one page.

    Elements are numbered when they open.  An element that the page leaves open ends
    where the element around it ends.
    """

    def __init__(self, base_url: str):
        super().__init__(convert_charrefs=True)
        self.base = base_url
        self.open: list[dict] = []
        self.anchors: list[dict] = []
        self.tables: list[dict] = []
        self.rows: list[dict] = []

    def _around(self, kind: str) -> list[dict]:
        return [e for e in self.open if e["kind"] == kind]

    def handle_starttag(self, tag, attrs):
        kind = "cell" if tag in ("td", "th") else tag
        if kind not in ("a", "table", "tr", "cell"):
            return
        element = {"kind": kind, "text": [], "cells": [], "anchor": None}
        if kind == "a":
            attributes = dict(attrs)
            element |= {"href": attributes.get("href"), "classes": (attributes.get("class") or "").split()}
            self.anchors.append(element)
            for cell in self._around("cell"):
                cell["anchor"] = cell["anchor"] or element
        elif kind == "table":
            element["rows"] = 0
            self.tables.append(element)
            element["pos"] = len(self.tables)
        elif kind == "tr":
            element["places"] = []
            for table in self._around("table"):
                table["rows"] += 1
                element["places"].append((table["pos"], table["rows"]))
            self.rows.append(element)
        else:
            for outer in self._around("tr") + (self._around("table") if tag == "th" else []):
                outer["cells"].append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        kind = "cell" if tag in ("td", "th") else tag
        last = max((i for i, e in enumerate(self.open) if e["kind"] == kind), default=None)
        if last is not None:
            del self.open[last:]

    def handle_data(self, data):
        piece = data.strip()
        if piece:
            for element in self.open:
                element["text"].append(piece)

    def elements(self) -> list[tuple]:
        text = lambda element: "".join(element["text"])
        out = [("a", i, None, [text(a)], a["href"], a["classes"], None, None) for i, a in enumerate(self.anchors, 1)]
        out += [("table", t["pos"], None, [text(c) for c in t["cells"]], None, None, None, None) for t in self.tables]
        for row in self.rows:
            first = row["cells"][0]["anchor"] if row["cells"] else None
            link = urljoin(self.base, first["href"] or "") if first else None
            out += [("tr", table, pos, [text(c) for c in row["cells"]], None, None, first is not None, link)
                    for table, pos in row["places"]]
        return out


def parse_page(url: str, html: str) -> list[tuple]:
    """Element rows of one page (see the module docstring).

    A page that the parser cannot read gives a single row of kind ``error`` with the reason.
    """
    parser = _Elements(url)
    try:
        parser.feed(html or "")
        parser.close()
        return parser.elements()
    except (ValueError, AssertionError) as error:   # malformed links and markup declarations
        return [("error", 0, None, [f"{type(error).__name__}: {error}"], None, None, None, None)]


# Element rows handed back at once, so that a worker's memory depends on neither batches nor tables.
OUTPUT_ROWS = 5000


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, texts = pa.string(), pa.list_(pa.string())
    schema = pa.schema({"page_id": pa.int64(), "url": text, "kind": text, "pos": pa.int32(), "row_pos": pa.int32(), "texts": texts,
                        "href": text, "classes": texts, "has_anchor": pa.bool_(), "link": text})
    out = lambda rows: pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    rows: list[tuple] = []
    for batch in batches:
        for cells in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
            page_id, url, html = (cell.as_py() for cell in cells)
            rows.append((page_id, url, "page" if html is not None else "blocked", 0, None, [], None, None, None, None))
            rows.extend((page_id, url, *e) for e in parse_page(url, html))
            while len(rows) >= OUTPUT_ROWS:
                yield out(rows[:OUTPUT_ROWS])
                del rows[:OUTPUT_ROWS]
    if rows:
        yield out(rows)


def rejected_pages(elements: DataFrame) -> DataFrame:
    """Pages that could not be parsed, with the reason; they give no links and no tables."""
    return elements.where(F.col("kind") == "error").select("url", F.col("texts")[0].alias("reason"))


def page_elements(pages: DataFrame) -> DataFrame:
    """Parse ``(page_id, url, html)`` rows into element rows; the html column is dropped right here."""
    return pages.select("page_id", "url", "html").mapInArrow(_parse_batches, ELEMENT_SCHEMA)


# ---------------------------------------------------------------- fetched pages

def _has_body() -> F.Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def _is_blocked() -> F.Column:
    return F.greatest(*[F.col("html").contains(marker) for marker in BLOCK_MARKERS])


def _latest_fetch(pages: DataFrame) -> DataFrame:
    """The latest fetch of each URL (ties: greatest id), from fixed-width columns and the hall's name."""
    best = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "store")).alias("p"))
    return best.select("url", "p.page_id", "p.store", "p.fetched_at")


def usable_pages(crawl: DataFrame) -> DataFrame:
    """One usable fetch per URL: status 200, no block marker; the latest fetch wins (ties: greatest id)."""
    return _latest_fetch(crawl.where(_has_body() & ~_is_blocked()))


def parsed_crawl(crawl: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(usable pages, their elements, fetches with a body), from a single pass over the page bodies.

    Every unblocked body is parsed where it is read, also one fetched again later; the elements are written
    once.  Which fetch of a URL counts is decided afterwards, so bodies are neither shuffled nor read again.
    """
    blank = F.when(~_is_blocked(), F.col("html")).alias("html")
    parsed = materialize(page_elements(crawl.where(_has_body()).select("page_id", "url", blank)), "page-elements")
    fetches = parsed.where(F.col("kind").isin("page", "blocked")).select("page_id", (F.col("kind") == "blocked").alias("blocked"))
    real = bounded_broadcast(fetches.where(~F.col("blocked")).select("page_id"))
    usable = materialize(_latest_fetch(crawl.select("page_id", "url", "store", "fetched_at").join(real, "page_id", "left_semi")),
                         "usable-pages")
    return usable, parsed.join(bounded_broadcast(usable.select("page_id")), "page_id", "left_semi"), fetches


# ---------------------------------------------------------------- anchors and index pages

_DATE_IN_TEXT = r"([0-9]{1,2})/([0-9]{1,2})"


def dated_links(elements: DataFrame) -> DataFrame:
    """Anchors with a digit in a non-empty href and an M/D in their text (first match; month 1-12)."""
    anchors = elements.where(F.col("kind") == "a").select(
        "url", F.col("pos").alias("link_pos"), "href", F.col("texts")[0].alias("text"))
    found = anchors.where(F.col("href").isNotNull() & (F.col("href") != "") & F.col("href").rlike("[0-9]")
                          & F.col("text").rlike(_DATE_IN_TEXT))
    out = found.select("url", "link_pos", "href",
                       F.regexp_extract("text", _DATE_IN_TEXT, 1).cast("int").alias("month"),
                       F.regexp_extract("text", _DATE_IN_TEXT, 2).cast("int").alias("day"))
    return out.where(F.col("month").between(1, 12))


def next_links(elements: DataFrame) -> DataFrame:
    """Per page, the href of its next-page anchor: the first with class 'next', else the first whose
    text contains 次 or 'next' in any case."""
    anchors = elements.where(F.col("kind") == "a")
    by_class = F.array_contains(F.col("classes"), "next")
    by_text = F.coalesce(F.lower(F.col("texts")[0]).rlike("次|next"), F.lit(False))
    ranked = anchors.where(by_class | by_text).select(
        "url", F.struct(F.when(by_class, 0).otherwise(1).alias("k"), F.col("pos"), F.col("href")).alias("c"))
    best = ranked.groupBy("url").agg(F.min("c").alias("c"))
    return best.select("url", F.col("c.href").alias("next_href"))


MAX_INDEX_PAGES = 25


def page_chain(catalog: DataFrame, usable: DataFrame, elements: DataFrame,
               max_pages: int = MAX_INDEX_PAGES) -> DataFrame:
    """Each store's index pages from its catalog URL through next links, numbered from 1.

    A bounded recursive query: each step joins the frontier (one row per store)
    to the next-link edges, so the work is stores x pages, never pages x pages.
    The chain stops at a page that was not usably fetched, a missing link or href,
    or after ``max_pages``.  The edge table (one row per usable page with a next
    link) is written once before the recursion, so iterations never re-parse pages.
    """
    spark = catalog.sparkSession
    edges = (next_links(elements).where(F.col("next_href").isNotNull())
             .join(usable.select(F.col("url").alias("next_href")), "next_href", "left_semi"))
    edges = materialize(edges, "next-links")
    starts = materialize(catalog.select("store", "url").join(usable.select("url"), "url", "left_semi"),
                         "chain-starts")
    return spark.sql(
        """
        WITH RECURSIVE chain(store, page_no, url) AS (
          SELECT store, 1, url FROM {starts}
          UNION ALL
          SELECT ch.store, ch.page_no + 1, e.next_href
          FROM chain ch JOIN {edges} e ON e.url = ch.url
          WHERE ch.page_no < {max_pages}
        )
        SELECT store, CAST(page_no AS INT) AS page_no, url FROM chain LIMIT ALL
        """,
        starts=starts, edges=edges, max_pages=max_pages)


def infer_link_years(chain: DataFrame, links: DataFrame, as_of_year: int,
                     first_page_rollover: bool = False) -> DataFrame:
    """Date M/D links walking each store's chain in (page_no, link_pos) order.

    From page 2 on, a month greater than the previous walked link's month means
    the walk crossed into the previous year (``first_page_rollover`` applies the
    rule on page 1 too, so a January-to-December step there is not dated in the
    future).  Impossible dates are dropped after they have counted for the month rule.
    """
    walked = chain.join(links, "url").select("store", "page_no", "link_pos", "href", "month", "day")
    w = Window.partitionBy("store").orderBy("page_no", "link_pos")
    from_page = 1 if first_page_rollover else 2
    back = ((F.col("page_no") >= from_page) & (F.col("month") > F.lag("month").over(w))).cast("int")
    years = walked.withColumn("_back", F.coalesce(back, F.lit(0)))
    years = years.withColumn("year", F.lit(as_of_year) - F.sum("_back").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    text = F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day"))
    dated = years.withColumn("link_date", F.try_to_date(text, "yyyy-MM-dd"))
    return dated.where(F.col("link_date").isNotNull()).select("store", "page_no", "link_pos", "href", "link_date")


# Links more than this many days before the range start end the walk.
STALE_LINK_DAYS = 7


def select_report_links(dated: DataFrame, start, end) -> DataFrame:
    """Links to fetch for [start, end]: the walk stops for good at the first link more than 7 days
    before start; of the links before it, those in range, the first per date."""
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    w = Window.partitionBy("store").orderBy("page_no", "link_pos")
    stale = (F.col("link_date") < F.date_sub(start_d, STALE_LINK_DAYS)).cast("int")
    walked = dated.withColumn("_stopped", F.max(stale).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    kept = walked.where((F.col("_stopped") == 0) & F.col("link_date").between(start_d, end_d))
    first = kept.groupBy("store", "link_date").agg(F.min(F.struct("page_no", "link_pos", "href")).alias("f"))
    return first.select("store", "link_date", F.col("f.href").alias("href"))


# Origin of the result site, prefixed to relative report links.
SITE_ORIGIN = "https://hallfeed.example"
FULL_REPORT_SUFFIX = "?kishu=all"


def with_report_url(links: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    href = F.col("href")
    base = F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(origin), href))
    return links.withColumn("report_url", F.concat(base, F.lit(FULL_REPORT_SUFFIX)))


# ---------------------------------------------------------------- report and detail tables

# Header words that identify the unit table of a daily report: model, unit number, net medals.
UNIT_TABLE_HEADERS = ["機種", "台番", "差枚"]
UNIT_HEADER = "台番"


def _contains(word: str):
    def test(h):
        return h.contains(word)
    return test


def unit_table_rows(elements: DataFrame, url_suffix: str = FULL_REPORT_SUFFIX) -> DataFrame:
    """Rows of the unit table of each full report page: (url, row_pos, headers, cells, has_anchor, link).

    The unit table is the first table (document order) whose first row mentions
    all header words and that keeps at least one row once cell-less rows and
    repeats of the header are dropped.
    """
    rows = elements.where((F.col("kind") == "tr") & F.col("url").endswith(url_suffix)).select(
        "url", F.col("pos").alias("table_pos"), F.col("row_pos").alias("tr_pos"),
        F.col("texts").alias("cells"), "has_anchor", "link")
    header = rows.where(F.col("tr_pos") == 1).select("url", "table_pos", F.col("cells").alias("headers"))
    qualifies = None
    for word in UNIT_TABLE_HEADERS:
        test = F.exists("headers", _contains(word))
        qualifies = test if qualifies is None else qualifies & test
    header = header.where(qualifies)
    kept = (rows.join(header, ["url", "table_pos"])
            .where((F.size("cells") > 0) & ~(F.col("cells") == F.col("headers"))))
    chosen = kept.groupBy("url").agg(F.min("table_pos").alias("table_pos"))
    table = kept.join(chosen, ["url", "table_pos"])
    w = Window.partitionBy("url").orderBy("tr_pos")
    return table.select("url", F.row_number().over(w).cast("int").alias("row_pos"), "headers", "cells",
                        "has_anchor", "link")


def model_links(unit_rows: DataFrame) -> DataFrame:
    """Model name (first cell) -> detail page URL; the last row of a repeated name wins."""
    named = unit_rows.where(F.col("has_anchor") & (F.col("cells")[0] != "")).select(
        "url", F.col("cells")[0].alias("name"), "row_pos", "link")
    best = named.groupBy("url", "name").agg(F.max(F.struct("row_pos", "link")).alias("b"))
    return best.select("url", "name", F.col("b.link").alias("detail_url"))


def bonus_table(elements: DataFrame) -> DataFrame:
    """Per page, bonus counts per printed unit text from the first table whose th texts include
    exactly 'BB' and 'RB' and one containing 台番; the last row of a repeated unit text wins."""
    tables = elements.where(F.col("kind") == "table").select("url", F.col("pos").alias("table_pos"),
                                                             F.col("texts").alias("th"))
    idx = tables.select(
        "url", "table_pos",
        (F.array_position("th", "BB") - 1).cast("int").alias("i_bb"),
        (F.array_position("th", "RB") - 1).cast("int").alias("i_rb"),
        (F.coalesce(F.array_position(F.transform("th", _contains(UNIT_HEADER)), True),
                    F.lit(0)) - 1).cast("int").alias("i_unit"),
        (F.coalesce(F.array_position(F.transform("th", _contains("合")), True), F.lit(0)) - 1)
        .cast("int").alias("i_comb"))
    ok = idx.where((F.col("i_bb") >= 0) & (F.col("i_rb") >= 0) & (F.col("i_unit") >= 0))
    first = ok.groupBy("url").agg(F.min(F.struct("table_pos", "i_unit", "i_bb", "i_rb", "i_comb")).alias("t"))
    rows = elements.where(F.col("kind") == "tr").select(
        "url", F.col("pos").alias("table_pos"), F.col("row_pos").alias("tr_pos"), F.col("texts").alias("cells"))
    joined = rows.join(first.select("url", "t.*"), ["url", "table_pos"])
    need = F.greatest("i_unit", "i_bb", "i_rb")

    def cell(index_col: str):
        return F.try_element_at("cells", F.col(index_col) + 1)

    unit = cell("i_unit")
    good = joined.where((F.size("cells") > need) & unit.rlike(r"(?U)\d"))
    comb = F.when(F.col("i_comb") >= 0, F.coalesce(cell("i_comb"), F.lit("-"))).otherwise(F.lit("-"))
    recs = good.select("url", "tr_pos", unit.alias("unit_raw"), cell("i_bb").alias("bb"),
                       cell("i_rb").alias("rb"), comb.alias("combined_raw"))
    last = recs.groupBy("url", "unit_raw").agg(F.max(F.struct("tr_pos", "bb", "rb", "combined_raw")).alias("r"))
    return last.select("url", "unit_raw", "r.bb", "r.rb", "r.combined_raw")
