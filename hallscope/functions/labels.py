"""Display texts of the daily report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mark put before the date of an event day.
EVENT_MARK = "🔥 "


def signed_grouped(col: Column) -> Column:
    """'+1,234', '-500', '+0'."""
    return F.format_string("%+,d", col)


def wins_label(winners: Column, units: Column) -> Column:
    """'(3/5)': winners over units of a group."""
    return F.format_string("(%d/%d)", winners, units)


def unit_model_label(unit_no: Column, model: Column) -> Column:
    """'512 (model)': how a unit is named in charts and lists."""
    return F.concat(unit_no.cast("string"), F.lit(" ("), model, F.lit(")"))


def with_labels(days: DataFrame) -> DataFrame:
    """Needs store-day totals with ``weekday`` and ``is_event``."""
    date_text = F.format_string("%s(%s)", F.date_format("biz_date", "MM/dd"), F.col("weekday"))
    return days.withColumns({
        "date_label": F.when(F.col("is_event"), F.concat(F.lit(EVENT_MARK), date_text)).otherwise(date_text),
        "total_label": signed_grouped(F.col("total_net")),
        "mean_label": signed_grouped(F.col("mean_net")),
        "positive": F.col("total_net") > 0,
    })


# ---------------------------------------------------------------- the same rules in SQL (DuckDB), for tests
def _signed_grouped_sql(x: str) -> str:
    return f"(CASE WHEN {x} < 0 THEN '-' ELSE '+' END || format('{{:,}}', abs({x})))"


def with_labels_sql(event_flag_cte: str) -> str:
    return "WITH " + event_flag_cte + f"""
, d AS (SELECT store, biz_date, any_value(weekday) AS weekday, bool_or(is_event) AS is_event,
               CAST(sum(net) AS BIGINT) AS total_net, CAST(trunc(sum(net) / count(*)) AS BIGINT) AS mean_net
        FROM flagged GROUP BY store, biz_date)
SELECT store, biz_date,
       (CASE WHEN is_event THEN '{EVENT_MARK}' ELSE '' END) || strftime(biz_date, '%m/%d') || '(' || weekday || ')'
         AS date_label,
       {_signed_grouped_sql('total_net')} AS total_label, {_signed_grouped_sql('mean_net')} AS mean_label,
       total_net > 0 AS positive
FROM d"""
