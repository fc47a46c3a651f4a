"""Birth years from month/day/year text, with calendar validation.

The text, trimmed, must be ``M/D/Y`` with a one- or two-digit month and day and
a four-digit year, or a two-digit year read with a pivot (00-68 in the 2000s,
69-99 in the 1900s). The month must be 1-12 and the day must exist in that
month of that year (leap years included). Anything else gives NULL.

Validation is plain integer arithmetic, so no date constructor can throw on
bad text and the expression stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.columns import trim_space

DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
# Two-digit years up to this value are in the 2000s, later ones in the 1900s.
TWO_DIGIT_PIVOT = 68


def _part(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, DATE_TEXT, idx)


def year_from_text_date(date_text: Column | str, pivot: int = TWO_DIGIT_PIVOT) -> Column:
    """Year of a month/day/year text, or NULL when no valid date is written."""
    text = trim_space(date_text)
    ok = text.rlike(DATE_TEXT)
    month = _part(text, 1).try_cast("int")
    day = _part(text, 2).try_cast("int")
    ytext = _part(text, 3)
    yraw = ytext.try_cast("int")
    year = (F.when(F.length(ytext) == 4, yraw)
            .when(yraw <= pivot, yraw + 2000)
            .otherwise(yraw + 1900))
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (F.when(month.isin(1, 3, 5, 7, 8, 10, 12), 31)
                     .when(month.isin(4, 6, 9, 11), 30)
                     .when(month == 2, F.when(leap, 29).otherwise(28)))
    valid = ok & month.between(1, 12) & (day >= 1) & (day <= days_in_month)
    return F.when(valid, year).cast("int")


def birth_year(dob: Column | str, pivot: int = TWO_DIGIT_PIVOT) -> Column:
    """Birth year from the birth-date text (see :func:`year_from_text_date`)."""
    return year_from_text_date(dob, pivot)
