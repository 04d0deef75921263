"""Text cleaning and strict text-to-value parsing as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, ASCII digits, optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number, possibly written with a zero fraction such as '7.0'.
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
# Day-first date-time text, 'dd.MM.yyyy HH:mm:ss'.
DOTTED_DATETIME = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null."""
    return F.nullif(_col(c), F.lit(""))


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_whole_number_text(c: Column | str) -> Column:
    return _col(c).rlike(WHOLE_TEXT)


def whole_text_to_long(c: Column | str) -> Column:
    """'7', ' 7 ', '+7' and '7.00' give 7; anything else, or an overflow, gives null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(WHOLE_TEXT), F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def decimal_text_to_double(c: Column | str) -> Column:
    """Plain decimal text to double; 'NaN', 'Infinity', '1d', '12,5' and the like give null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def dotted_datetime_to_ntz(c: Column | str) -> Column:
    """'dd.MM.yyyy HH:mm:ss' naming a real wall-clock instant to timestamp_ntz, else null."""
    s = F.trim(_col(c))

    def part(i: int) -> Column:
        return F.regexp_extract(s, DOTTED_DATETIME, i).try_cast("int")

    ok = s.rlike(DOTTED_DATETIME) & (part(6) < 60)  # second 60 would roll over into the next minute
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            years=part(3), months=part(2), days=part(1), hours=part(4), mins=part(5), secs=part(6)
        ),
    )
