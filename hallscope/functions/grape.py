"""Back-calculated small-win ("grape") odds and the payout-setting guess.

A game costs 3 medals and a replay is free.  From a unit-day's net medals, games
and bonus counts, the medals paid by grapes are what is left after bonuses,
cherries and the medals put in; dividing by the grape payout gives the number of
grapes, and games per grape are the odds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEC_FIELDS = ["bb_pay", "rb_pay", "grape_pay", "cherry_pay", "replay_odds", "cherry_odds"]
# Fewer games than this give no estimate.
MIN_GAMES_FOR_ESTIMATE = 500
# Titles that get a setting guess besides those with a payout spec.
SETTING_GUESS_KEYWORD = "ジャグラー"
# Estimates outside this band are not shown.
SHOWN_GRAPE_BAND = (3.5, 9.0)
# Setting tiers, first match on unrounded values: (label, reg_odds at most, grape_odds at most).
SETTING_TIERS = [("6?", 255, 5.8), ("45?", 280, 6.0), ("34?", 320, 6.2)]


def grape_medals(spec: Column, games: Column, net: Column, bb: Column, rb: Column) -> Column:
    """net - bonus medals - cherry medals + medals paid in, in double arithmetic."""
    g = games.cast("double")
    paid_in = games * 3 - F.try_divide(g, spec["replay_odds"]) * 3
    bonus = bb * spec["bb_pay"] + rb * spec["rb_pay"]
    cherry = F.try_divide(g, spec["cherry_odds"]) * spec["cherry_pay"]
    return (net - bonus) - cherry + paid_in


def grape_odds(spec: Column, games: Column, net: Column, bb: Column, rb: Column) -> Column:
    """Games per grape; 0.0 without a spec, under 500 games, or with no grape medals left."""
    medals = grape_medals(spec, games, net, bb, rb)
    count = F.try_divide(medals, spec["grape_pay"].cast("double"))
    ok = spec.isNotNull() & (games >= MIN_GAMES_FOR_ESTIMATE) & (medals > 0) & (count > 0)
    return F.when(ok, F.try_divide(games.cast("double"), count)).otherwise(F.lit(0.0))


def setting_shown(eligible_model: Column, games: Column, grape: Column) -> Column:
    lo, hi = SHOWN_GRAPE_BAND
    return eligible_model & (games > MIN_GAMES_FOR_ESTIMATE) & grape.between(lo, hi)


def setting_tier(shown: Column, reg_odds: Column, grape: Column) -> Column:
    expr = F.lit(None).cast("string")
    for label, reg_max, grape_max in reversed(SETTING_TIERS):
        expr = F.when((reg_odds <= reg_max) & (grape <= grape_max), F.lit(label)).otherwise(expr)
    return F.when(shown, expr)


def grape_label(grape: Column) -> Column:
    """'1/5.9' style text of the estimate, '-' when there is none."""
    return F.when(grape > 0, F.concat(F.lit("1/"), F.call_function("format_number", grape, F.lit("0.0")))) \
        .otherwise(F.lit("-"))
