"""Column expressions for raw export text.

All helpers return built-in Spark ``Column`` expressions, so they stay inside whole-stage
codegen. "Blank" means NULL or nothing left after removing leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnLike) -> Column:
    """Text without leading and trailing spaces; NULL when nothing is left."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def single_spaced(c: ColumnLike) -> Column:
    """Trimmed text with each run of spaces cut to one; NULL when nothing is left."""
    return trimmed(F.regexp_replace(col(c), " +", " "))


def is_blank(c: ColumnLike) -> Column:
    """True for NULL or spaces-only text; never NULL."""
    return trimmed(c).isNull()


def upper_trimmed(c: ColumnLike) -> Column:
    return F.nullif(F.upper(F.trim(col(c))), F.lit(""))


def title_case(c: ColumnLike) -> Column:
    """Trimmed text, lower-cased, with the first letter after each space upper-cased."""
    return F.nullif(F.initcap(F.trim(col(c))), F.lit(""))


def full_match(c: ColumnLike, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (``\\z`` anchors the true end of text)."""
    return col(c).rlike(f"^(?:{pattern})\\z")


def digits_only(c: ColumnLike) -> Column:
    return full_match(c, "[0-9]+")


def without_commas(c: ColumnLike) -> Column:
    """Text with every comma removed, then trimmed (empty stays empty)."""
    return F.trim(F.regexp_replace(col(c), ",", ""))


def signed_integer(c: ColumnLike) -> Column:
    """Optionally minus-signed digit run as a long; NULL when not such a run or too large."""
    text = col(c)
    return F.when(full_match(text, "-?[0-9]+"), text.try_cast("long"))


def when_chain(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Ordered CASE expression: the first true condition names the value."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if otherwise is not None:
        expr = expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))
    return expr


def true_or_false(c: Column) -> Column:
    """A predicate whose NULL outcome counts as false."""
    return F.coalesce(c, F.lit(False))
