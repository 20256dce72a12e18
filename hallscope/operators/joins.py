"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null model is a group of its own).

    The right side's key columns are renamed, compared with ``<=>`` and dropped,
    so the result carries each key once, as ``join(on=[...])`` does.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


# A side with at most this many rows is broadcast; per-store and per-model
# tables (one row per hall, or per hall and title) stay far below it.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side whose row count is checked first; beyond the bound
    the side is returned as is and the join shuffles both sides (skew-split by AQE).

    The check matters for plans where both sides look small to the optimizer: the
    hint pins the build side, so the large side keeps its partitioning and parallelism.
    """
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small
