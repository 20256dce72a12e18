"""The hall catalog: pipe-delimited lines ``name | index url | event text``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Java regex with Unicode classes: \s also covers U+3000 and other Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines ``(line_no, line)`` of a catalog file; a missing file has none."""
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], "line_no long, line string")
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", "^\ufeff", ""), "\r?\n")).alias("line_no", "line"))
    return lines.select((F.col("line_no") + 1).cast("long").alias("line_no"), "line")


def parse_hall_catalog(lines: DataFrame) -> DataFrame:
    """One row per hall name; the line with the greatest ``line_no`` wins.

    Blank and ``#`` lines are skipped, fields are stripped, a line needs two
    fields, the event text defaults to ``''`` and further fields are ignored.
    """
    text = strip_unicode(F.col("line"))
    kept = lines.select("line_no", text.alias("t")).where((F.col("t") != "") & ~F.col("t").startswith("#"))
    parts = kept.select("line_no", F.split("t", r"\|", -1).alias("p")).where(F.size("p") >= 2)
    fields = parts.select(
        "line_no",
        strip_unicode(F.col("p")[0]).alias("store"),
        strip_unicode(F.col("p")[1]).alias("url"),
        F.coalesce(strip_unicode(F.try_element_at("p", F.lit(3))), F.lit("")).alias("event_text"))
    latest = fields.groupBy("store").agg(F.max(F.struct("line_no", "url", "event_text")).alias("k"))
    return latest.select("store", "k.url", "k.event_text")


# ---------------------------------------------------------------- the same rules in SQL (DuckDB), for tests
# RE2's \s is ASCII only, so the Unicode white space is listed explicitly.
_SPACE_SQL = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g')"


CATALOG_CTE = f"""
cat_lines AS (SELECT line_no, {strip_sql('line')} AS t FROM hall_catalog
), cat_parts AS (SELECT line_no, string_split(t, '|') AS p FROM cat_lines WHERE t <> '' AND NOT starts_with(t, '#')
), cat_fields AS (
  SELECT line_no, {strip_sql('p[1]')} AS store, {strip_sql('p[2]')} AS url,
         CASE WHEN len(p) >= 3 THEN {strip_sql('p[3]')} ELSE '' END AS event_text
  FROM cat_parts WHERE len(p) >= 2
), catalog AS (
  SELECT store, arg_max(url, line_no) AS url, arg_max(event_text, line_no) AS event_text
  FROM cat_fields GROUP BY store
)"""

PARSE_HALL_CATALOG_SQL = "WITH " + CATALOG_CTE + " SELECT store, url, event_text FROM catalog"
