"""Scalar column expressions: property picks, null tokens, casts and times.

Every function returns a ``Column`` built from Spark's own functions, so the
work stays in whole-stage code generation and behaves the same with ANSI mode
on or off (only ``try_`` casts are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lampyris.config import NULL_TOKENS

_MICROS_PER_DAY = 86_400_000_000

# ISO date-time: date, 'T' or space, time, optional fraction, optional offset.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\z"

# Plain decimal text: optional sign, digits with an optional '.' part.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_property(props, name: str) -> Column:
    """The ``val`` of the first element of a property array named ``name`` whose val is not null."""
    matches = F.filter(_col(props), lambda p: (p["name"] == F.lit(name)) & p["val"].isNotNull())
    return F.get(matches, 0)["val"]


def null_token(text) -> Column:
    """Text with the exact tokens ``""`` and ``"null"`` turned into NULL."""
    c = _col(text)
    return F.when(~c.isin(*NULL_TOKENS), c)


def measure_value(text) -> Column:
    """A measure's text as double: plain decimals parse, ``NaN`` gives NaN, anything else null."""
    c = _col(text)
    return (F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))
            .when(c == F.lit("NaN"), F.lit(float("nan"))))


def is_decimal_text(text) -> Column:
    return _col(text).rlike(_DECIMAL_TEXT)


def digit_code(text) -> Column:
    """The integer value of a non-empty all-digit string (leading zeros dropped), else null."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def parse_timestamp(text, default_offset: str = "+00:00") -> Column:
    """Parse ISO date-time text into a timestamp, independent of the session time zone.

    Accepts a 'T' or a space between date and time, an optional fraction and an
    optional offset (``Z``, ``+HH``, ``+HHMM`` or ``+HH:MM``).  Text without an
    offset is read at ``default_offset``.  Anything else, including impossible
    dates, gives null.
    """
    c = _col(text)
    offset = F.substring(c, 20, 100)  # with the fraction, if there is one
    has_offset = offset.contains("+") | offset.contains("-")
    whole = F.when(has_offset, c).otherwise(F.concat(F.rtrim(c, F.lit("Z")), F.lit(default_offset)))
    return F.when(c.rlike(_TIMESTAMP_TEXT), whole.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))
