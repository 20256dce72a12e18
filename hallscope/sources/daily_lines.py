"""Raw daily result lines -> clean unit-day facts.

Input is one row per line of a daily CSV file (``unit_rows``): the store folder,
the sub-folder (``root`` or the hall's corrected ``public_data`` copy), the file
name, and every printed cell as text.  Output is one row per store, business
date and unit number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.functions.numbers import clean_number
from hallscope.operators.joins import bounded_broadcast

PUBLIC_FOLDER = "public_data"
ROOT_FOLDER = "root"
# A daily file is named after its business date.
VALID_FILE_NAME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$"
# Printed placeholder for a value the site did not publish.
MISSING = "-"

FACT_COLUMNS = ["store", "biz_date", "model", "unit_no", "net", "games", "bb", "rb",
                "combined", "combined_raw", "has_bonus_data", "row_ord"]
NUMBER_COLUMNS = {"unit_no": "unit_raw", "net": "net_raw", "games": "games_raw",
                  "bb": "bb_raw", "rb": "rb_raw", "combined": "combined_raw"}
# Those that are parsed on the last line of a unit alone.
LAST_LINE_NUMBERS = {name: source for name, source in NUMBER_COLUMNS.items() if name != "unit_no"}


def file_date(file_name: str = "file_name"):
    """Business date from a file name ``YYYY-MM-DD.csv``; null for any other name or an impossible date.

    Kept short: it runs on every line, and the JVM compiles only functions of limited size.
    """
    name = F.col(file_name)
    return F.when(name.rlike(VALID_FILE_NAME), F.substring(name, 1, 10).try_cast("date"))


def with_file_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("biz_date", file_date())


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files that are not daily data (misnamed, or an impossible date), with their line counts."""
    return (with_file_date(lines).where(F.col("biz_date").isNull())
            .groupBy("store", "folder", "file_name").agg(F.count(F.lit(1)).alias("lines")))


def name_range(start=None, end=None):
    """Predicate on ``file_name`` selecting daily files dated in [start, end].

    ``YYYY-MM-DD.csv`` names are fixed-width, so they sort like their dates and
    a plain string range reaches the Parquet scan as pushed filters (row groups
    outside the range are skipped by their min/max statistics).
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("file_name") >= F.lit(str(start)))
    if end is not None:
        cond = cond & (F.col("file_name") <= F.lit(f"{end}.csv"))
    return cond


def chosen_lines(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Lines of valid daily files, with a store's public_data copy shadowing its root folder.

    The per-store decision is a tiny aggregate (one row per hall) broadcast back
    to the lines after a size check, so the lines are never shuffled for it.  It
    is taken over every file, while a date range (``start``/``end``) prunes only
    the wide scan of the lines themselves.
    """
    every = with_file_date(lines.select("store", "folder", "file_name")).where(F.col("biz_date").isNotNull())
    dated = with_file_date(lines.where(name_range(start, end))).where(F.col("biz_date").isNotNull())
    if start is not None:
        dated = dated.where(F.col("biz_date") >= F.lit(start).cast("date"))
    if end is not None:
        dated = dated.where(F.col("biz_date") <= F.lit(end).cast("date"))
    per_store = every.groupBy("store").agg(
        F.max((F.col("folder") == PUBLIC_FOLDER).cast("int")).alias("_has_public"))
    use = F.when(F.col("_has_public") == 1, F.lit(PUBLIC_FOLDER)).otherwise(F.lit(ROOT_FOLDER))
    return dated.join(bounded_broadcast(per_store), "store").where(F.col("folder") == use).drop("_has_public")


def clean_numbers(lines: DataFrame) -> DataFrame:
    """Parse the six printed number columns of every line."""
    return lines.select("row_ord", *[clean_number(src).alias(dst) for dst, src in NUMBER_COLUMNS.items()])


def has_bonus_data():
    bb, rb = F.col("bb_raw"), F.col("rb_raw")
    return bb.isNotNull() & rb.isNotNull() & (bb != MISSING) & (rb != MISSING)


def dedup_unit_days(lines: DataFrame) -> DataFrame:
    """Keep the last line per store, date and printed unit text (exact text; nulls form one group).

    A ``max`` over a struct led by ``row_ord`` is a mergeable aggregate, so
    duplicates collapse map-side before the shuffle.
    """
    kept = (chosen_lines(lines).groupBy("store", "biz_date", "unit_raw")
            .agg(F.max("row_ord").alias("row_ord")))
    return kept.select("row_ord", "store", "biz_date", "unit_raw")


def latest_days(lines: DataFrame) -> DataFrame:
    """Each store's latest business date (``store, latest``), from the names of its files alone."""
    return chosen_lines(lines.select("store", "folder", "file_name")).groupBy("store").agg(F.max("biz_date").alias("latest"))


def ingest_daily_csv(lines: DataFrame, cluster_by_unit: bool = False, start=None, end=None, keep=()) -> DataFrame:
    """Clean unit-day facts: valid files, folder shadowing, parsed numbers, last line per unit number.

    ``cluster_by_unit`` hash-partitions on ``(store, unit_no)`` before the
    de-duplication so that a following per-unit window reuses the same
    partitioning instead of shuffling the facts a second time.  ``start`` and
    ``end`` keep only business dates in that range, pruning the scan.  ``keep`` names
    further columns of the lines that the facts shall have.
    """
    return clean_and_keep_last(chosen_lines(lines, start, end), cluster_by_unit, keep)


def clean_and_keep_last(chosen: DataFrame, cluster_by_unit: bool = False, keep=()) -> DataFrame:
    """Keep the last line per unit number of already chosen, dated lines and parse its numbers.

    Only the unit number is parsed before the shuffle.  With all six numbers there, the code that Spark
    generates for the scan is too long for the JVM to compile, and each line takes several times as long.
    """
    lines = chosen.select("store", "biz_date", clean_number("unit_raw").alias("unit_no"), "row_ord", "model",
                          *LAST_LINE_NUMBERS.values(), *keep)
    if cluster_by_unit:
        lines = lines.repartition("store", "unit_no")
    more = [F.max_by(c, "row_ord").alias(c) for c in keep]   # maps have no order, so they cannot join the payload
    last = (lines.groupBy("store", "biz_date", "unit_no")
            .agg(F.max(F.struct("row_ord", "model", *LAST_LINE_NUMBERS.values())).alias("_k"), *more))
    kept = last.select("store", "biz_date", "unit_no", "_k.*", *keep)
    return kept.select("store", "biz_date", "model", "unit_no",
                       *[clean_number(src).alias(dst) for dst, src in LAST_LINE_NUMBERS.items()],
                       "combined_raw", has_bonus_data().alias("has_bonus_data"), "row_ord", *keep)


def with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("month", F.trunc("biz_date", "month"))


def write_by_month(facts: DataFrame, path: str, sort_cols=("store", "biz_date", "unit_no")) -> None:
    """Write a fact table partitioned by month, each file a sorted, contiguous key range.

    Range partitioning on (month, store, date) spreads even a dominant store over
    many tasks, keeps one file per task and month, and leaves files sorted by
    store and date so readers skip row groups by min/max statistics.
    """
    keyed = with_month(facts)
    (keyed.repartitionByRange("month", *sort_cols[:2])
     .sortWithinPartitions("month", *sort_cols)
     .write.mode("errorifexists").partitionBy("month").parquet(path))


# A file written this many days or more after its business date is late.
LATE_AFTER_DAYS = 2


def late_file_audit(lines: DataFrame) -> DataFrame:
    """Per store: valid daily files (both folders), late files, and the greatest delay in days."""
    files = (with_file_date(lines).where(F.col("biz_date").isNotNull())
             .groupBy("store", "folder", "file_name", "biz_date").agg(F.max("written_at").alias("written_at")))
    late = F.col("written_at") >= F.date_add("biz_date", LATE_AFTER_DAYS).cast("timestamp_ntz")
    delay = F.datediff(F.to_date("written_at"), F.col("biz_date"))
    return files.groupBy("store").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(late).alias("late_files"),
        F.max(delay).cast("int").alias("max_delay_days"))


# A payout percent is off if it differs by more than this from the one that net and games give.
PAYOUT_TOLERANCE = "0.1"
MEDALS_PER_GAME = 3


def _lacks_digit(column: str):
    return F.coalesce(~F.col(column).rlike("[0-9０-９]"), F.lit(True))


def quality_report(lines: DataFrame) -> DataFrame:
    """Per store and kind of defect: affected lines and days of the files in use, and the share of lines.

    Footers and repeated units count too, and a line can have several defects.  The payout percent is
    checked in decimals: with p percent of ``m`` medals put in, it is off if ``|p m - 100 (m + net)| > 0.1 m``.
    """
    put_in = (F.col("games") * MEDALS_PER_GAME).cast("decimal(12,0)")
    percent = F.when(F.col("payout_raw").rlike(r"^-?[0-9]+(\.[0-9]+)?%$"), F.expr("substring(payout_raw, 1, length(payout_raw) - 1)"))
    gap = F.abs(percent.try_cast("decimal(24,8)") * put_in - (put_in + F.col("net").cast("decimal(18,0)")) * 100)
    defects = {
        "no_model": F.coalesce(F.regexp_replace("model", r"(?U)\s", "") == "", F.lit(True)),
        "no_unit": F.col("unit_no") <= 0,
        "no_net": _lacks_digit("net_raw"),
        "no_games": _lacks_digit("games_raw"),
        "no_bonus": ~has_bonus_data(),
        "payout_off": (F.col("games") > 0) & F.coalesce(gap > F.lit(PAYOUT_TOLERANCE).cast("decimal(2,1)") * put_in, F.lit(False)),
    }
    cleaned = chosen_lines(lines).withColumns({name: clean_number(f"{name}_raw".replace("unit_no", "unit")) for name in ("unit_no", "net", "games")})
    units = cleaned.groupBy("store", "biz_date", "unit_no").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(test).alias(name) for name, test in defects.items()])
    names = [*defects, "repeated_unit"]       # all lines of a unit but the last are repeated
    days = units.withColumn("repeated_unit", F.col("lines") - 1).groupBy("store", "biz_date").agg(*[F.sum(c).alias(c) for c in ["lines", *names]])
    stores = days.groupBy("store").agg(F.sum("lines").alias("_all"), *[
        F.struct(F.lit(c).alias("defect"), F.sum(c).alias("lines"), F.count_if(F.col(c) > 0).alias("days")).alias(c) for c in names])
    return stores.select("store", "_all", F.inline(F.array(*names))).select(
        "store", "defect", "lines", "days", (F.col("lines") / F.col("_all")).alias("share"))


# ---------------------------------------------------------------- the same rules in SQL (DuckDB), for tests
# The same rules in SQL over the raw tables, used by the tests as an independent
# statement of what the Spark plans compute.

def _clean(col: str) -> str:
    from hallscope.functions.numbers import clean_number_sql
    return clean_number_sql(col)


# The cleaned numbers of a line.
NUMBERS_SQL = ", ".join(f"{_clean(source)} AS {name}" for name, source in NUMBER_COLUMNS.items())

FACTS_CTE = f"""
dated AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.csv')
                 THEN CAST(try_strptime(left(file_name, 10), '%Y-%m-%d') AS DATE) END AS biz_date
  FROM unit_rows
), valid AS (
  SELECT * FROM dated WHERE biz_date IS NOT NULL
), shadow AS (
  SELECT store, bool_or(folder = 'public_data') AS has_public FROM valid GROUP BY store
), chosen AS (
  SELECT v.* FROM valid v JOIN shadow s USING (store)
  WHERE v.folder = CASE WHEN s.has_public THEN 'public_data' ELSE 'root' END
), cleaned AS (
  SELECT store, biz_date, model,
         {_clean('unit_raw')} AS unit_no, {_clean('net_raw')} AS net, {_clean('games_raw')} AS games,
         {_clean('bb_raw')} AS bb, {_clean('rb_raw')} AS rb, {_clean('combined_raw')} AS combined,
         combined_raw,
         (bb_raw IS NOT NULL AND rb_raw IS NOT NULL AND bb_raw <> '-' AND rb_raw <> '-') AS has_bonus_data,
         row_ord
  FROM chosen
), facts AS (
  SELECT store, biz_date, model, unit_no, net, games, bb, rb, combined, combined_raw, has_bonus_data, row_ord
  FROM (SELECT *, row_number() OVER (PARTITION BY store, biz_date, unit_no ORDER BY row_ord DESC) AS rn
        FROM cleaned)
  WHERE rn = 1
)"""

INGEST_DAILY_CSV_SQL = "WITH " + FACTS_CTE + """
SELECT store, biz_date, model, unit_no, net, games, bb, rb, combined, combined_raw, has_bonus_data, row_ord
FROM facts"""

CLEAN_NUMBERS_SQL = f"""
SELECT row_ord, {_clean('unit_raw')} AS unit_no, {_clean('net_raw')} AS net, {_clean('games_raw')} AS games,
       {_clean('bb_raw')} AS bb, {_clean('rb_raw')} AS rb, {_clean('combined_raw')} AS combined
FROM unit_rows"""

DEDUP_UNIT_DAYS_SQL = "WITH " + FACTS_CTE + """
SELECT max(row_ord) AS row_ord, store, biz_date, unit_raw FROM chosen GROUP BY store, biz_date, unit_raw"""

REJECTED_FILES_SQL = "WITH " + FACTS_CTE + """
SELECT store, folder, file_name, count(*) AS lines FROM dated WHERE biz_date IS NULL GROUP BY store, folder, file_name"""

LATE_FILE_AUDIT_SQL = "WITH " + FACTS_CTE + """
, files AS (SELECT store, folder, file_name, biz_date, max(written_at) AS written_at
            FROM valid GROUP BY store, folder, file_name, biz_date)
SELECT store, count(*) AS files,
       count(*) FILTER (WHERE written_at >= CAST(biz_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_files,
       CAST(max(CAST(written_at AS DATE) - biz_date) AS INTEGER) AS max_delay_days
FROM files GROUP BY store"""


_DEFECTS_SQL = {
    "no_model": "model IS NULL OR regexp_full_match(model, '[\\s\\x{3000}\\x{a0}]*')",
    "no_unit": "unit_no <= 0",
    "no_net": "net_raw IS NULL OR NOT regexp_matches(net_raw, '[0-9０-９]')",
    "no_games": "games_raw IS NULL OR NOT regexp_matches(games_raw, '[0-9０-９]')",
    "no_bonus": "bb_raw IS NULL OR rb_raw IS NULL OR bb_raw = '-' OR rb_raw = '-'",
    "repeated_unit": "row_ord < max(row_ord) OVER (PARTITION BY store, biz_date, unit_no)",
    "payout_off": """games > 0 AND regexp_full_match(payout_raw, '-?[0-9]+(\\.[0-9]+)?%')
      AND abs(TRY_CAST(rtrim(payout_raw, '%') AS DECIMAL(18,6)) * 3 * games - 100 * (3 * games + net)) * 10 > 3 * games""",
}
QUALITY_REPORT_SQL = "WITH " + FACTS_CTE + f"""
, numbered AS (SELECT *, {NUMBERS_SQL} FROM chosen),
  marked AS (SELECT store, biz_date, {', '.join(f'coalesce({test}, false) AS {name}' for name, test in _DEFECTS_SQL.items())} FROM numbered)
""" + " UNION ALL ".join(f"""
SELECT store, '{name}' AS defect, count(*) FILTER (WHERE {name}) AS lines, count(DISTINCT biz_date) FILTER (WHERE {name}) AS days,
       CAST(count(*) FILTER (WHERE {name}) AS DOUBLE) / count(*) AS share FROM marked GROUP BY store""" for name in _DEFECTS_SQL)
