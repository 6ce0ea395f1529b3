"""Column expressions used across the operators.

Rounding here is half to even on exact values. Spark's ``round`` rounds half
up and ``bround`` on a double rounds its shortest decimal text, so quantities
that must round exactly are computed as integers and divided with
:func:`half_even_div`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text of the reorder action, with the quantity and the deadline date.
ACTION_TEMPLATE = "Reorder ~%d units before %s to cover lead time + safety stock."


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even_div(num: str | Column, den: str | Column) -> Column:
    """Exact ``num / den`` for long integers, rounded half to even; ``den > 0``."""
    n, d = col(num).cast("long"), col(den).cast("long")
    r = F.pmod(n, d)
    q = ((n - r).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    r2 = r * 2
    return (
        F.when(r2 > d, q + 1)
        .when((r2 == d) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )


def round_half_even(x: str | Column, places: int) -> Column:
    """``bround``: half-to-even rounding of a decimal or double to ``places``."""
    return F.bround(col(x), places)


def floor_at(x: str | Column, floor: float) -> Column:
    """``max(x, floor)`` that keeps NULL as NULL (``greatest`` would not)."""
    c = col(x)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(c, F.lit(floor)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(d: str | Column) -> Column:
    """Monday on or before a date, as a date."""
    return F.trunc(col(d), "week")


def day_of_week(d: str | Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(col(d))


def is_weekend(d: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.weekday(col(d)).isin(5, 6).cast("int")


def calendar_features(d: str | Column) -> list[Column]:
    """``dow``, ``month`` and ``is_weekend`` of a date column."""
    return [
        day_of_week(d).alias("dow"),
        F.month(col(d)).alias("month"),
        is_weekend(d).alias("is_weekend"),
    ]


def iso_date(d: str | Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(col(d), "yyyy-MM-dd")


def parse_iso_date(s: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date."""
    return F.to_date(col(s), "yyyy-MM-dd")


def action_text(qty: str | Column, deadline: str | Column) -> Column:
    """Reorder instruction shown with each recommendation."""
    return F.format_string(ACTION_TEMPLATE, col(qty), iso_date(deadline))


def thousands(x: str | Column) -> Column:
    """An integral number with a comma every three digits."""
    return F.format_number(col(x), 0)
