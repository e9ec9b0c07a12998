"""Release dates and the calendar attributes derived from them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    try_to_date,
    unix_seconds,
    when,
)

# Seasons in reporting order, three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A release year lies from 1678 to 2261, which also bounds every table keyed by year, month or day.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_MONTH = "[A-Za-z]{3,9}"

# The accepted forms, commonest first: the shape of the text, and the pattern that reads it.
DATE_FORMATS = (
    (rf"[A-Za-z]{{3}} \d\d?, {_YEAR}", "MMM d, yyyy"),
    (rf"{_YEAR}(?:-\d\d?-\d\d?|/\d\d?/\d\d?)?", "yyyy[-M-d][/M/d]"),
    (rf"{_MONTH} (?:\d\d?, )?{_YEAR}", "[MMMM d, ][MMM ][MMMM ]yyyy"),
    (rf"\d\d? {_MONTH},? {_YEAR}", "d [MMM[,] ][MMMM[,] ]yyyy"),
    (rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}", "M/d/yyyy"),
    (rf"\d\d/\d\d?/{_YEAR}", "d/M/yyyy"),
    (rf"{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d", "yyyy-MM-dd'T'HH:mm:ss"),
)


def parse_date(text: Column, forms: Iterable[tuple[str, str]] = DATE_FORMATS) -> Column:
    """The day that normalised text spells in one of the accepted ``forms``, else null.

    A missing day or month is 1. The shape is tested first so that each value is parsed once:
    trying one pattern after another costs a JVM exception for every miss.
    """
    day = when(text.isNull(), lit(None).cast("date"))
    for shape, pattern in forms:
        day = day.when(text.rlike(rf"\A{shape}\z"), try_to_date(text, pattern))
    return day


def _get_label_at(labels: tuple[str, ...], index: Column) -> Column:
    """The label at a zero-based index, or null outside the list."""
    return get(expr(f"array{labels}"), index)


def season_of(month: Column) -> Column:
    """The season of a month from 1 to 12; null without a month."""
    return _get_label_at(SEASONS, (month % 12 / 3).cast("int"))


def season_rank(season: Column) -> Column:
    """A sort key that runs from Winter to Fall and puts any other label last."""
    position = array_position(expr(f"array{SEASONS}"), season)
    return when(position > 0, position).otherwise(len(SEASONS) + 1)


def month_name(month: Column) -> Column:
    """``Jan`` to ``Dec``; any other number is spelled in digits."""
    return coalesce(_get_label_at(MONTH_NAMES, month - 1), month.cast("string"))


def months_since_epoch(year: Column, month: Column) -> Column:
    """Months since January 1970, so that calendar months can be counted through."""
    return (year - 1970) * 12 + month - 1


def month_start(number: Column) -> Column:
    """The first day of the month that :func:`month_number` numbered."""
    return add_months(expr("DATE '1970-01-01'"), number)


def utc_day(instant: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
