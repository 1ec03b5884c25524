"""Calendar keys, time zone conversion and lenient timestamp parsing.

Sale times are wall-clock times in the shop's time zone (``timestamp_ntz``); load, message and
commit times are instants (``timestamp``). Nothing here depends on the session time zone.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    unix_micros,
    when,
)

SHOP_TIME_ZONE = "America/Sao_Paulo"

# JSON options that preserve microseconds; the default formats truncate to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_TIME_PATTERN = (
    r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})"
    rf"(?:[ T]({_HOUR_MINUTE_PATTERN}:[0-5][0-9])(?:\.[0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a numeric yyyyMMdd key."""
    return month_key(date_col).cast("long") * 100 + dayofmonth(date_col)


def month_key(date_col: Column | str) -> Column:
    """Return the month as a numeric yyyyMM key."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_keys(years: Collection[int]) -> list[int]:
    """Return the yyyyMM keys for all months in the given years."""
    return [year * 100 + month for year in years for month in range(1, 13)]


def year_of(month_col: str) -> Column:
    """Extract the year from a yyyyMM column."""
    return floor(col(month_col) / 100).cast("int")


def month_index(month_col: str) -> Column:
    """Convert a yyyyMM column to a sequential index in which consecutive months differ by 1."""
    return year_of(month_col) * 12 + col(month_col) % 100 - 1


def semester(date_col: Column | str) -> Column:
    """Return the half of the year (1 or 2)."""
    return when(F.month(date_col) <= 6, 1).when(F.month(date_col) > 6, 2)


def sunday_week(date_col: Column | str) -> Column:
    """Return the week of the year (0-53). Unlike ISO weeks, week 1 starts on the first Sunday."""
    return floor((dayofyear(date_col) + 7 - dayofweek(date_col)) / 7)


def year_start(year: int) -> Column:
    """Return the start of the year as a ``timestamp_ntz``."""
    return make_date(lit(year), lit(1), lit(1)).cast("timestamp_ntz")


def in_years(wall_clock: Column, years: Collection[int]) -> Column:
    """Check whether a timestamp is in the given years, with a range for predicate pushdown."""
    in_range = (wall_clock >= year_start(min(years))) & (
        wall_clock < year_start(max(years) + 1)
    )
    return in_range & F.year(wall_clock).isin(*years)


def whole_seconds(wall_clock: Column) -> Column:
    """Truncate to whole seconds. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = wall_clock.cast("date").cast("timestamp_ntz")
    return midnight + (wall_clock - midnight).cast("long").cast("interval second")


def to_shop_time(instant: Column) -> Column:
    """Convert an instant to wall-clock time in the shop's time zone."""
    utc = timestamp_add("MICROSECOND", unix_micros(instant), year_start(1970))
    return convert_timezone(lit("UTC"), lit(SHOP_TIME_ZONE), utc)


def epoch_seconds(wall_clock: Column, time_zone: str = SHOP_TIME_ZONE) -> Column:
    """Convert a wall-clock time in the given time zone to epoch seconds."""
    utc = convert_timezone(lit(time_zone), lit("UTC"), wall_clock)
    return (utc - year_start(1970)).cast("long")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a producer's timestamp to epoch seconds, or null if the format is unsupported.

    Accepts ten-digit epoch seconds, or a date as yyyy-MM-dd or dd/MM/yyyy. A date may be followed
    by a space or T and HH:mm:ss, with optional fractional seconds (dropped) and an optional Z or
    signed HH:mm offset. Values without an offset are interpreted in the shop's time zone.
    """
    iso_text = regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1")
    datetime_text = when(
        iso_text.rlike(_DATE_TIME_PATTERN),
        regexp_replace(iso_text, _DATE_TIME_PATTERN, "$1 $2"),
    )
    wall_clock = datetime_text.try_cast("timestamp_ntz")
    offset = regexp_extract(iso_text, _DATE_TIME_PATTERN, 3)
    offset_minutes = coalesce(
        offset.try_cast("interval hour to minute").cast("long"), lit(0)
    )
    return (
        when(text.rlike(r"\A[0-9]{10}\z"), text.try_cast("long"))
        .when(offset == "", epoch_seconds(wall_clock))
        .otherwise(epoch_seconds(wall_clock, "UTC") - 60 * offset_minutes)
    )
