"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy_date(text: Column) -> Column:
    """A month/day/year date with one or two digit month and day and a four digit year; null when
    the text is not a real calendar date in that form."""
    return F.when(text.rlike(_MDY), F.try_to_date(text, "M/d/yyyy"))


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later``; null when either is null."""
    return F.datediff(later, earlier)


def start_dow(date: Column) -> Column:
    """Full English weekday name, such as 'Monday'. Spark's datetime patterns use the English
    locale regardless of the JVM's, so the result never depends on the machine."""
    return F.date_format(date, "EEEE")


def start_month(date: Column) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(date, "MMMM")
