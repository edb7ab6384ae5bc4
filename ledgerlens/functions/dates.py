"""Date parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MONTH_ALT = "|".join(MONTHS)


def _month_number(name: Column) -> Column:
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return lookup[name]

_MDY = rf"^({_MONTH_ALT}) (\d{{1,2}}), (\d{{4}})$"
_DMY = rf"^(\d{{1,2}}) ({_MONTH_ALT}) (\d{{4}})$"


def _midnight(year: Column, month_name: Column, day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year.cast("int"), _month_number(month_name),
                                    day.cast("int"), zero, zero, zero)


def parse_post_date(c: Column | str) -> Column:
    """Parse a printed post date to a TIMESTAMP_NTZ at midnight.

    Whitespace runs collapse to one space and the ends are trimmed; then
    ``Mon d, yyyy`` and else ``d Mon yyyy`` are tried, with a capitalised
    English month abbreviation. Impossible dates and other text give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    norm = F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", "")
    mdy = _midnight(F.regexp_extract(norm, _MDY, 3), F.regexp_extract(norm, _MDY, 1),
                    F.regexp_extract(norm, _MDY, 2))
    dmy = _midnight(F.regexp_extract(norm, _DMY, 3), F.regexp_extract(norm, _DMY, 2),
                    F.regexp_extract(norm, _DMY, 1))
    return (F.when(norm.rlike(_MDY), mdy)
            .when(norm.rlike(_DMY), dmy)
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def month_start(c: Column | str) -> Column:
    """First day of the value's calendar month, at midnight, without zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("month", c).cast("timestamp_ntz")


def long_date(c: Column | str) -> Column:
    """'March 7, 2025' style text, '' for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.date_format(c, "MMMM d, yyyy"), F.lit(""))
