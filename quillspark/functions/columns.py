"""Small column expressions shared by the jobs; all stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(col: str | Column) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def month_index(col: str | Column) -> Column:
    """Months since year 0, so differences count calendar months."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def safe_div(num: Column, den: Column) -> Column:
    """Quotient that is NULL instead of an error when the denominator is 0."""
    return F.try_divide(num, den)


def unit_hash(seed: int | str, key: str | Column) -> Column:
    """Repeatable uniform draw in [0, 1) from ``md5("seed:key")``.

    Depends only on the seed and the key, never on partitioning or row order,
    so a split or a bootstrap replicate is the same on every run and cluster.
    """
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def rounded_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, computed in decimal arithmetic.

    Money sums carry binary noise that depends on the order partial sums were
    added in (24.9 may arrive as 24.900000000000002). Dividing doubles and then
    rounding lets that noise, or the binary form of an exact half such as
    2.075, decide the last digit. The numerator is taken to 6 decimals first,
    so the rounding follows the decimal value whatever the partitioning.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.round(n.cast("decimal(30,6)") / d.cast("decimal(20,0)"), digits).cast("double")
