"""Column functions for the sale-day text and the month index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale days arrive as day.month.year text: one or two digits for day and month,
# four for the year and nothing else (no padding, no other separators).
SALE_DAY_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
SALE_DAY_FORMAT = "d.M.yyyy"

# Month index 0 is January 2013.
FIRST_YEAR = 2013


def parse_sale_day(text: Column | str) -> Column:
    """Parse day.month.year text to a date; other shapes and impossible days give null.

    The shape test rejects text the lenient digit-width parser would accept
    (such as a three-digit day), and ``try_to_date`` rejects impossible days
    such as 31.02.2014 without failing the query.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(SALE_DAY_SHAPE), F.try_to_date(text, SALE_DAY_FORMAT))


def parse_day(text: Column | str, fmt: str | None = None) -> Column:
    """Parse day text with ``fmt`` (a Spark datetime pattern), or as a sale day when omitted.

    Text that does not match the pattern, or names an impossible day, gives null.
    """
    if fmt is None:
        return parse_sale_day(text)
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(text, fmt)


def month_index(day: Column | str) -> Column:
    """Months since January 2013 of a date column."""
    day = F.col(day) if isinstance(day, str) else day
    return ((F.year(day) - FIRST_YEAR) * 12 + F.month(day) - 1).cast("int")


def period_key(day: Column | str) -> Column:
    """Integer yyyyMM of a date column, null for a null date."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 100 + F.month(day)).cast("int")
