"""Parse dates of mixed precision: ``1986``, ``1986-03``, ``-0480-09-22`` or ``1986-03-15T08:00``.

Casting to a date would fill in a missing month or day, so the components are extracted as separate integers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, substring, when

from triplemill.functions.reuse import column_function

_MONTH = r"(?:0[1-9]|1[0-2])"
_NON_LEAP_MONTH_DAY = rf"{_MONTH}-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_FULL_DATE = rf"\d{{4}}-(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29"
_VALID_DATE = rf"^-?(?:\d{{4}}(?:-{_MONTH})?\z|(?:{_FULL_DATE})(?:T|\z))"


@column_function
def is_valid_date(date: Column) -> Column:
    """Return whether a string is a valid year, month or day in the proleptic Gregorian calendar (with year 0)."""
    return date.rlike(_VALID_DATE)


@column_function
def valid_year(date: Column) -> Column:
    """Return the signed year of a date string, or null if the date is invalid."""
    return when(is_valid_date(date), year_of(date))


@column_function
def year_of(valid_date: Column) -> Column:
    """Return the signed year of an already validated date."""
    return substring(valid_date, 1, _sign_width(valid_date) + 4).try_cast("int")


@column_function
def month_of(valid_date: Column) -> Column:
    """Return the month of a valid date, or null if it has only year precision."""
    return _parse_two_digits(valid_date, 6)


@column_function
def day_of(valid_date: Column) -> Column:
    """Return the day of a valid date, or null if it has only year or month precision."""
    return _parse_two_digits(valid_date, 9)


@column_function
def decade_of(year: Column) -> Column:
    """Round a year down to a multiple of ten, so -5 becomes -10."""
    return year - pmod(year, 10)


def _sign_width(date: Column) -> Column:
    return date.startswith("-").cast("int")


def _parse_two_digits(date: Column, position: int) -> Column:
    digits = substring(date, _sign_width(date) + position, 2)
    return when(digits != "", digits.try_cast("int"))
