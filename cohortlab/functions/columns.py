"""Scalar column functions of the study, as native Spark expressions.

All of them stay inside whole-stage code generation: no Python UDFs. Missing
values follow the study's rules, spelled out per function.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_space(col: Column | str) -> Column:
    """Remove white space of any kind around a text."""
    return F.btrim(_c(col), F.lit(" \t\n\x0b\x0c\r"))


def normalize_code(col: Column | str) -> Column:
    """Trim, upper-case, and turn empty text into NULL."""
    text = F.upper(trim_space(col))
    return F.when(text != F.lit(""), text)


def pad_single_digit(col: Column | str) -> Column:
    """Give a one-digit code a leading zero ("9" becomes "09")."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]$"), F.concat(F.lit("0"), c)).otherwise(c)


def to_number(col: Column | str) -> Column:
    """Parse text as a double; blanks around it are ignored.

    Only a plain decimal number parses; "N/A", empty text, NULL and anything
    else (exponents, "NaN", words) give NULL instead of failing the job.
    """
    text = trim_space(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def recode_binary(condition: Column, when_true=1, when_false=0) -> Column:
    """Two-way recode that keeps NULL: a NULL condition gives NULL."""
    return F.when(condition, F.lit(when_true)).when(~condition, F.lit(when_false))


def map_codes(col: Column | str, mapping: Sequence[tuple[object, object]]) -> Column:
    """Map codes to labels in the given order; an unmatched code gives NULL."""
    c = _c(col)
    out = None
    for code, label in mapping:
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return out


def order_categories(col: Column | str, levels: Sequence[str]) -> Column:
    """Position (from 1) of a label in ``levels``; unlisted labels give NULL."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _c(col))
    return F.when(pos > 0, pos.cast("int"))


def changed_flag(a: Column | str, b: Column | str) -> Column:
    """1 when the two values differ, 0 when equal, NULL if either is NULL."""
    return (_c(a) != _c(b)).cast("int")


def positive_flag(col: Column | str) -> Column:
    """1 when the value is above 0, 0 otherwise, NULL if NULL."""
    return (_c(col) > 0).cast("int")


def positive_flags(sources: Mapping[str, Column | str]) -> list[Column]:
    """One :func:`positive_flag` column per ``name -> source`` entry, named ``name``."""
    return [positive_flag(src).alias(name) for name, src in sources.items()]


def binarize_numeric(condition: Column) -> Column:
    """1 where a numeric test holds, 0 where it fails, NULL where it cannot be told."""
    return F.when(condition, 1).when(~condition, 0).cast("int")


def capped(col: Column | str, cap: float = 1.0) -> Column:
    """The value, or ``cap`` where it exceeds it; NULL stays NULL."""
    c = _c(col)
    return F.when(c > cap, F.lit(float(cap))).otherwise(c)


def days_missed(absent: Column | str, suspended_days: Column | str) -> Column:
    """Days absent plus days suspended; NULL if either part is NULL."""
    return _c(absent) + _c(suspended_days)


def capped_rate(numerator: Column | str, denominator: Column | str | float,
                digits: int = 2, cap: float = 1.0) -> Column:
    """A ratio rounded half-even to ``digits`` places and held at ``cap``; NULL stays NULL."""
    den = F.lit(float(denominator)) if isinstance(denominator, (int, float)) else _c(denominator)
    return capped(F.bround(_c(numerator) / den, digits), cap)


def share_of_year(missed: Column | str, school_days: int) -> Column:
    """Days missed over the school year, rounded half-even to 2 places, at most 1."""
    return capped_rate(missed, float(school_days), 2, 1.0)


def to_hundredths(col: Column | str) -> Column:
    """A share with at most two decimals as an exact integer number of hundredths."""
    return F.round(_c(col) * 100).cast("long")


def div_round_half_even(numerator: Column, denominator: Column) -> Column:
    """Exact integer division rounded half to even, for non-negative integers.

    Used to average exact hundredths: doubles would turn a true tie such as
    (2 + 7) / 2 hundredths into 4.4999... and round it the wrong way.
    """
    n, d = numerator.cast("long"), denominator.cast("long")
    rem = F.pmod(n, d)
    q = ((n - rem) / d).cast("long")
    r2 = rem * 2
    return (F.when(r2 > d, q + 1)
            .when(r2 < d, q)
            .otherwise(q + F.pmod(q, F.lit(2))))


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` places, halves to the even neighbour."""
    return F.bround(_c(col), digits)


def fill_empty_mean(col: Column | str, default: float = 0.0) -> Column:
    """The mean of no values (NULL or NaN) becomes ``default``."""
    c = _c(col)
    return F.coalesce(F.nanvl(c, F.lit(default)), F.lit(default))
