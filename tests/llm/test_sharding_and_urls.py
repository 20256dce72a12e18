"""Shards and URL rules against direct computation."""

import zlib

import duckdb
from pyspark.sql import functions as F

from hallscope.llm import sharding, url_rules

DOCS = [(i, f"text {i % 50}") for i in range(3000)] + [(7, "again"), (7, "again"), (None, None), (None, ""), (9000, "é" * 40000)]


def test_shards_are_gapless_and_move_only_into_a_new_one(spark):
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs).collect()
    assert len(rows) == len(DOCS)
    for shard in range(24):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and 70 < len(own) < 190
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 190
    sizes = sorted((r.size, r.text_crc32) for r in rows)
    assert sizes == sorted((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in DOCS)
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1


def test_shards_follow_weights(spark):
    rows = spark.range(20000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s"))
    share = rows.groupBy("s").count().collect()
    assert abs({r["s"]: r["count"] for r in share}[1] / 20000 - 0.75) < 0.02


def test_no_rows_no_shards(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


URLS = ["https://a.EXAMPLE.net/en/1", "https://a.example.net/de/1", "https://example.net/en", "http://x.example.com/de/?q=/fr/",
        "http://notexample.com/de/1", "http://x.org/fr/2#top", "http://x.org", None, "", "no scheme/de/", "http://net/", "https://net?x",
        "ftp://b.a.example.com/de/x://y", "https://EXAMPLE.com:80/de/", "https://example.com./de/",
        "http://example,foo.com/de/x", "http://net,a/x", "http://a,b.example.com/de/"]


def rule_of(url, rules):
    """The longest fitting rule, by trying all."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_rules_equal_trying_all(spark):
    rules = url_rules.RULES + [("allow", "b.a.example.com", "/de/x"), ("block", "a.example.com", "/"), ("block", "example.net", "/en/1")]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(URLS * 3)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    rows = url_rules.judge_urls(pages, table).collect()
    assert len(rows) == len(URLS) * 3
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == rule_of(r.url, rules), r.url


def test_without_rules_or_urls(spark):
    none = spark.createDataFrame([], "verdict string, host string, path string")
    one = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judge_urls(one, none, default="block").collect()] == [(1, "http://a.b/", "a.b", "/", None, "block")]
    assert url_rules.judge_urls(one.limit(0), none).count() == 0


def test_pages_equal_sql(spark, data_root):
    rows = {(r.page_id, r.rule, r.verdict) for r in url_rules.judged_pages(spark, f"{data_root}/sf0.01").collect()}
    expected = duckdb.execute(url_rules.JUDGED_PAGES_SQL.replace("FROM pages", f"FROM '{data_root}/sf0.01/pages.parquet'")).fetchall()
    assert rows == {(p, r, v) for p, _, _, r, v in expected}
