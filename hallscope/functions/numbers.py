"""Parsing of printed numbers such as ``+1,234``, ``▲1,200`` or ``１２３``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks that make a printed number negative wherever they occur in the text:
# black up/down triangles, full-width hyphen-minus, minus sign, hyphen, ASCII hyphen-minus.
NEGATIVE_MARKS = "▲▼－−‐-"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"
# Characters printed around the digits of most numbers: ``1,234``, ``1/150``, ``101番``.
USUAL_PRINT = ",/番"

_NEGATIVE_CLASS = "[▲▼－−‐\\-]"


def clean_number(col: Column | str) -> Column:
    """Printed number -> bigint with the hall sites' sign and sentinel rules.

    Null gives 0.  Full-width digits become ASCII digits; the value is negative if
    any negative mark occurs anywhere; only ASCII digits and dots are kept; an
    empty or malformed rest (``1.2.3``, ``-``, ``nan``) gives 0; otherwise the
    value is truncated toward zero and comes from the digits before the dot, so it is exact.

    Numbers printed in the usual ways are cast after one translation of their characters;
    regular expressions read only the others.
    """
    raw = F.col(col) if isinstance(col, str) else col
    zero = F.lit(0).cast("bigint")
    plain = F.translate(raw, FULL_WIDTH_DIGITS + NEGATIVE_MARKS + USUAL_PRINT, ASCII_DIGITS + "-" * len(NEGATIVE_MARKS))
    # As int, so that longer numbers are left to the exact rule below.
    usual = F.coalesce(F.when(raw == "-", zero), plain.try_cast("int").cast("bigint"))

    kept = F.regexp_replace(F.translate(raw, FULL_WIDTH_DIGITS, ASCII_DIGITS), r"[^0-9.]", "")
    magnitude = F.regexp_extract(kept, r"^([0-9]*)\.?[0-9]*$", 1).try_cast("bigint")
    return F.coalesce(usual, magnitude * F.when(raw.rlike(_NEGATIVE_CLASS), -1).otherwise(1), zero)


def clean_number_sql(col: str) -> str:
    """The same rule as a DuckDB expression, for the SQL statements the tests compare with."""
    text = f"translate(coalesce({col}, ''), '{FULL_WIDTH_DIGITS}', '{ASCII_DIGITS}')"
    kept = f"regexp_replace({text}, '[^0-9.]', '', 'g')"
    negative = f"regexp_matches({text}, '[▲▼－−‐-]')"
    return (f"(CASE WHEN regexp_full_match({kept}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') "
            f"THEN coalesce(TRY_CAST(split_part({kept}, '.', 1) AS BIGINT), 0) * (CASE WHEN {negative} THEN -1 ELSE 1 END) "
            f"ELSE 0 END)")
