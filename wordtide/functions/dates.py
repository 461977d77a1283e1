"""Column functions that read the dirty date texts of posts and baskets.

Nothing here throws on bad input: every parse goes through ``try_cast`` or a ``try_`` maker,
so ANSI mode turns impossible values into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole text ('$' would also accept a trailing line break); (?s) lets
# '.' run over line breaks in the time that may follow a 'T'.
_DIGITS = r"\A[0-9]+\z"
_DAY_WITH_TIME = r"(?s)\A[0-9]+(T.*)?\z"
# year-month-day, optionally followed by a space or 'T', hour:minute and an optional :second.
_POST_TIME = r"\A([0-9]+)-([0-9]+)-([0-9]+)(?:[ T]([0-9]+):([0-9]+)(?::([0-9]+))?)?\z"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_head(date: Column | str) -> Column:
    """The part of a date text before its first space."""
    return F.substring_index(_col(date), " ", 1)


def date_parts(date: Column | str) -> Column:
    """The head of a date text split at '-', keeping empty parts."""
    return F.split(date_head(date), "-", -1)


def has_three_parts(date: Column | str) -> Column:
    """True when the head splits into exactly three '-' parts, valid or not."""
    return F.size(date_parts(date)) == 3


def _make_day(y: Column, m: Column, d: Column) -> Column:
    """A DATE from three digit strings, NULL when they name no real calendar day."""
    as_int = [x.try_cast("int") for x in (y, m, d)]
    text = F.format_string("%04d-%02d-%02d", *as_int)
    return F.when(as_int[0].isNotNull() & as_int[1].isNotNull() & as_int[2].isNotNull(),
                  text.try_cast("date"))


def parse_post_day(date: Column | str) -> Column:
    """Day of a raw post: the head's three parts as year, month and day.

    Numbers may be unpadded and the day part may carry 'T' and a time. NULL when the head does
    not have three parts, a part is not a decimal number, or the day is impossible.
    """
    parts = date_parts(date)
    y, m, d3 = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    ok = (F.size(parts) == 3) & y.rlike(_DIGITS) & m.rlike(_DIGITS) & d3.rlike(_DAY_WITH_TIME)
    return F.when(ok, _make_day(y, m, F.substring_index(d3, "T", 1)))


def parse_basket_day(date: Column | str) -> Column:
    """Day of a stored basket: exactly three decimal parts, possibly unpadded, else NULL."""
    parts = F.split(_col(date), "-", -1)
    y, m, d = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    ok = (F.size(parts) == 3) & y.rlike(_DIGITS) & m.rlike(_DIGITS) & d.rlike(_DIGITS)
    return F.when(ok, _make_day(y, m, d))


def in_period(day: Column | str, year: int = 2020, months: tuple[int, int] = (7, 8)) -> Column:
    """True when ``day`` falls in ``year`` and the inclusive month range."""
    c = _col(day)
    return (F.year(c) == year) & F.month(c).between(months[0], months[1])


def parse_post_time(date: Column | str) -> Column:
    """Post time as a UTC instant from 'y-m-d[( |T)h:mi[:s]]', NULL for any other text."""
    c = _col(date)
    ok = c.rlike(_POST_TIME)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _POST_TIME, i)

    def num(i: int, default: int) -> Column:
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p.try_cast("int"))

    day = _make_day(part(1), part(2), part(3))
    hour, minute, second = num(4, 0), num(5, 0), num(6, 0)
    seconds = (hour * 3600 + minute * 60 + second).cast("long")
    # The day is used once: each use would read its parts out of the text again.
    ts = F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY) + seconds * F.lit(1_000_000))
    valid_time = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(ok & valid_time, ts)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column | str, plus_days: int = 0) -> Column:
    """Midnight UTC starting ``day + plus_days``, as an instant."""
    micros = (F.unix_date(_col(day)).cast("long") + F.lit(plus_days)) * F.lit(_MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour) * hour)
