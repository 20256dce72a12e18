"""Calendar columns: weekday label and week of month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Japanese weekday labels, Monday first.
WEEKDAY_LABELS = ["月", "火", "水", "木", "金", "土", "日"]


def weekday_label(date_col: Column | str) -> Column:
    """Weekday label of a date; ``weekday`` counts Monday as 0."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.weekday(d) + 1)


def week_of_month(date_col: Column | str) -> Column:
    """Week of month in blocks of seven days: days 1-7 are week 1, 29-31 week 5."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int")


def with_calendar(facts: DataFrame, date_col: str = "biz_date") -> DataFrame:
    return facts.withColumns({
        "weekday": weekday_label(date_col),
        "week_of_month": week_of_month(date_col),
    })


def with_tail(facts: DataFrame) -> DataFrame:
    """Last character of the unit number written in decimal."""
    return facts.withColumn("tail", F.substring(F.col("unit_no").cast("string"), -1, 1))
