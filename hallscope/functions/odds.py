"""Bonus odds ("1 in N"; lower is better) in the three display modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Odds shown when a bonus never came: no finite "1 in N".
UNDEFINED_ODDS = 9999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_odds(games: Column | str, count: Column | str) -> Column:
    """games / count as double; 9999.0 when count <= 0."""
    g, c = _col(games), _col(count)
    return F.when(c > 0, F.try_divide(g.cast("double"), c)).otherwise(F.lit(UNDEFINED_ODDS))


def round1(x: Column) -> Column:
    """Round to one decimal, halves decided by the exact binary value of the double.

    ``format_number`` with a pattern formats the exact binary expansion with
    half-even rounding, which is what Python's ``round(x, 1)`` does; Spark's
    ``round``/``bround`` work on a decimal conversion and differ on some values.
    """
    return F.call_function("format_number", x, F.lit("0.0")).cast("double")


def one_decimal_odds(games: Column | str, count: Column | str) -> Column:
    g, c = _col(games), _col(count)
    return F.when(c > 0, round1(F.try_divide(g.cast("double"), c))).otherwise(F.lit(UNDEFINED_ODDS))


def floor_odds(games: Column | str, count: Column | str) -> Column:
    """games div count; null when count <= 0."""
    g, c = _col(games), _col(count)
    return F.when(c > 0, F.floor(F.try_divide(g.cast("double"), c)).cast("bigint"))


def with_odds(facts: DataFrame) -> DataFrame:
    """Big, regular and total odds, exact, one-decimal and floored."""
    total = F.col("bb") + F.col("rb")
    return facts.withColumns({
        "big_odds": exact_odds("games", "bb"),
        "reg_odds": exact_odds("games", "rb"),
        "total_odds": exact_odds("games", total),
        "big_odds_1d": one_decimal_odds("games", "bb"),
        "reg_odds_1d": one_decimal_odds("games", "rb"),
        "total_odds_1d": one_decimal_odds("games", total),
        "big_floor": floor_odds("games", "bb"),
        "reg_floor": floor_odds("games", "rb"),
        "total_floor": floor_odds("games", total),
    })
