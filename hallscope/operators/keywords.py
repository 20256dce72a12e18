"""First-matching keyword rules: "the first rule whose keyword occurs in the text".

Two exact strategies:

* A bounded rule table (the shipped maker, payout and detail-target tables hold
  a few dozen rows) becomes one ``CASE WHEN contains(...)`` chain evaluated inside
  whole-stage codegen: no join, no shuffle.
* A rule table beyond the bound is matched with an equi-join: every substring of
  each distinct text, up to the longest keyword, is joined to the keywords.  The
  work grows with distinct texts x keyword length, never texts x rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Rule tables up to this many rows are inlined as an expression.
MAX_INLINE_RULES = 1000


def bounded_rows(rules: DataFrame, order_cols: Sequence[str], limit: int = MAX_INLINE_RULES) -> list[Row] | None:
    """The rule rows in order, or None when the table exceeds ``limit`` rows."""
    rows = rules.orderBy(*order_cols).limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def first_match_expr(text: Column, rows: Sequence[Row], keyword_field: str,
                     value_of, default: Column) -> Column:
    """CASE chain: the value of the first row (in the given order) whose keyword occurs in ``text``.

    ``value_of(row)`` builds the literal result for a row.  Null text matches nothing.
    """
    expr = default
    for row in reversed(list(rows)):
        expr = F.when(text.contains(F.lit(row[keyword_field])), value_of(row)).otherwise(expr)
    return expr


def any_match_expr(text: Column, keywords: Sequence[str]) -> Column:
    """True when any keyword occurs in ``text`` (false for null text)."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.coalesce(text.contains(F.lit(kw)), F.lit(False))
    return cond


def _substrings(texts: DataFrame, text_col: str, max_len: int) -> DataFrame:
    """(text, sub) for every substring of each distinct non-null text of length 0..max_len."""
    t = F.col(text_col)
    distinct = texts.select(t).where(t.isNotNull()).distinct()
    starts = distinct.withColumn("_start", F.explode(
        F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))))
    lens = starts.withColumn("_len", F.explode(
        F.sequence(F.lit(1), F.least(F.lit(max_len), F.length(t) - F.col("_start") + 1))))
    subs = lens.select(t, F.expr("substring({0}, _start, _len)".format(f"`{text_col}`")).alias("_sub"))
    # The empty string occurs in every text, so an empty keyword matches everything.
    return subs.unionByName(distinct.select(t, F.lit("").alias("_sub"))).distinct()


def first_match_join(texts: DataFrame, text_col: str, rules: DataFrame, keyword_col: str,
                     order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """(text, *value_cols) of the first matching rule per distinct text; unmatched texts are absent."""
    max_len = rules.agg(F.max(F.length(keyword_col))).first()[0] or 0
    subs = _substrings(texts, text_col, max(int(max_len), 1))
    fields = list(order_cols) + [c for c in value_cols if c not in order_cols]
    kw = rules.select(F.col(keyword_col).alias("_sub"), *fields)
    matched = subs.join(kw, "_sub")
    best = matched.groupBy(text_col).agg(F.min(F.struct(*fields)).alias("_m"))
    return best.select(text_col, *[F.col(f"_m.{c}").alias(c) for c in value_cols])


def any_match_join(texts: DataFrame, text_col: str, keywords: DataFrame, keyword_col: str) -> DataFrame:
    """Distinct texts that contain at least one keyword (equi-join on substrings)."""
    marked = keywords.select(F.col(keyword_col), F.lit(0).alias("_p"))
    return first_match_join(texts, text_col, marked, keyword_col, ["_p"], ["_p"]).select(text_col)
