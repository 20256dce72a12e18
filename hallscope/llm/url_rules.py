"""Allow and block rules for URLs, matched by one sorted sweep.

A host is written with its labels reversed (``com/example/blog/``; no host holds a slash), so a domain and all its
subdomains are one interval of the sorted hosts, and intervals are nested or apart.  Rules and
URLs are sorted together; while the sweep passes, the last rule host seen at each number of
labels forms a stack, and an entry is active as long as its key starts the current host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallscope.sources.tables import read_table

# verdict, host, start of the path
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
SWEEP_ROWS = 100_000   # about as many URLs share a sweep; the rules are in every sweep


def _reversed_host(host):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def split_url(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (lower-case A-Z) and ``path``, both empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return (urls.withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            .withColumn("path", F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every URL.

    ``rules(verdict, host, path)``: a rule fits its host and all subdomains when the URL's path starts
    with its own.  The longest fitting rule (host and path together, then host) decides; without one
    the rule is null and the verdict ``default``.  Every row is kept, repeated rows too.  URLs are
    dealt evenly over sweeps whatever their host, so a host with most URLs is no hot spot.
    """
    names = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    urls = split_url(urls, url_col).select(F.struct(*names, "host", "path").alias("row"))
    sweeps = max(1, -(-urls.count() // SWEEP_ROWS), min(200, urls.sparkSession.sparkContext.defaultParallelism))
    hosts = (rules.groupBy("host").agg(F.collect_list(F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), "path",
        F.concat("host", "path").alias("rule"), "verdict")).alias("rules"))
        .withColumn("key", _reversed_host(F.col("host"))).withColumn("labels", F.size(F.split("host", r"\."))))
    depth = hosts.agg(F.max("labels")).first()[0] or 0
    events = urls.select(F.pmod(F.xxhash64("row"), F.lit(sweeps)).alias("sweep"),
                         _reversed_host(F.col("row.host")).alias("key"), F.lit(1).alias("is_url"), "row")
    events = events.unionByName(hosts.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"), "key", F.lit(0).alias("is_url"),
        "labels", F.struct("key", "rules").alias("entry")), allowMissingColumns=True)
    passed = Window.partitionBy("sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    stack = [F.last(F.when(F.col("labels") == n, F.col("entry")), ignorenulls=True).over(passed) for n in range(1, depth + 1)]
    empty = F.array().cast("array<struct<key:string,rules:array<struct<size:int,host_size:int,path:string,rule:string,verdict:string>>>>")
    swept = events.withColumn("stack", F.array(*stack) if stack else empty).where("is_url = 1")
    active = F.flatten(F.transform(F.filter("stack", lambda e: F.col("key").startswith(e["key"])), lambda e: e["rules"]))
    best = F.array_max(F.filter(active, lambda r: F.col("row.path").startswith(r["path"])))
    return swept.withColumn("best", best).select(
        *[F.col("row")[c].alias(c) for c in names], F.col("row.host").alias("host"), F.col("row.path").alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standard rules on every crawled page."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in RULES])))
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


JUDGED_PAGES_SQL = r"""
WITH parts AS (
  SELECT page_id, lower(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1), '')) AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
ruled AS (
  SELECT *, CASE
    WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
  FROM parts)
SELECT page_id, host, path, rule, CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled"""
