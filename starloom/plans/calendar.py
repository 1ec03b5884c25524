"""Calendar dimension with thirteen attributes per date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    dayofweek,
    element_at,
    lit,
    month,
    quarter,
    substring,
    year,
)

from starloom.functions.dates import date_key, semester, sunday_week

FIRST_DAY = date(2020, 1, 1)
HORIZON_YEARS = 2

# Display labels used in the warehouse, starting from January and Sunday.
MONTH_NAMES = (
    "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro"
).split()
WEEKDAY_NAMES = (
    "Domingo Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado"
).split()


def add_calendar_attributes(
    days: DataFrame, *, literal_weekdays: bool = False
) -> DataFrame:
    """Prepend calendar attributes derived from the date column ``data``.

    Weekdays are numbered from Sunday = 1. ``literal_weekdays`` uses Monday = 1 but keeps the same
    labels and weekend numbers, so Monday is labelled Domingo. Use it only for compatibility with
    calendars that were stored with that offset.
    """
    day = col("data")
    weekday = F.weekday(day) + 1 if literal_weekdays else dayofweek(day)
    month_name = element_at(lit(MONTH_NAMES), month(day))
    return days.select(
        date_key(day).alias("tempo_id"),
        day,
        year(day).alias("ano"),
        semester(day).cast("short").alias("semestre"),
        quarter(day).cast("short").alias("trimestre"),
        month(day).cast("short").alias("mes"),
        month_name.alias("mes_nome"),
        substring(month_name, 1, 3).alias("mes_abrev"),
        dayofmonth(day).cast("short").alias("dia"),
        weekday.cast("short").alias("dia_semana"),
        element_at(lit(WEEKDAY_NAMES), weekday).alias("dia_semana_nome"),
        sunday_week(day).cast("short").alias("semana_ano"),
        weekday.isin(1, 7).cast("short").alias("eh_final_semana"),
        *(name for name in days.columns if name != "data"),
    )


def get_calendar_end_date(as_of: date) -> date:
    """Return the last date the calendar must cover."""
    is_leap_day = (as_of.month, as_of.day) == (2, 29)
    return date(as_of.year + HORIZON_YEARS, as_of.month, as_of.day - is_leap_day)


def calendar(
    spark: SparkSession,
    as_of: date,
    *,
    start: date = FIRST_DAY,
    days: int | None = None,
    literal_weekdays: bool = False,
) -> DataFrame:
    """Build the calendar dimension from ``start`` to two years after ``as_of``.

    Raises ``ValueError`` if the range is empty or longer than ``days``.
    """
    required_days = (get_calendar_end_date(as_of) - start).days + 1
    if required_days < 1 or (days is not None and days < required_days):
        raise ValueError(
            f"a calendar from {start} needs {required_days} days to end on {get_calendar_end_date(as_of)}"
        )
    day = date_add(lit(start), col("id").cast("int"))
    dates = spark.range(required_days).select(day.alias("data"))
    return add_calendar_attributes(dates, literal_weekdays=literal_weekdays)
