"""Scalar column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite double; NaN and the infinities fall outside [-MAX, MAX].
_MAX = sys.float_info.max


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-inf too)."""
    return F.when(c.between(-_MAX, _MAX), c)


def clean_result(c: Column) -> Column:
    """Normalise a computed double: non-finite becomes NULL and -0 becomes 0."""
    return F.when(c.between(-_MAX, _MAX), c + F.lit(0.0))


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-free timestamp, with no time-zone shift."""
    return F.to_date(ts)


def midnight(day: Column) -> Column:
    """Midnight at the start of a date, as a zone-free timestamp."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0)
    )


def split_items(text: Column) -> Column:
    """Split a comma-separated list, keeping empty items (trailing ones too)."""
    return F.split(text, ",", -1)


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(c)


def render_number(v: Column) -> Column:
    """Render a double with six significant digits, as `%g` would.

    Trailing fractional zeros and a bare point are removed; exponent form
    (`1.23457e+06`) is used below 1e-4 and from 1e6 on.  NULL stays NULL.
    """
    text = F.format_string("%.6g", v + F.lit(0.0))
    text = F.regexp_replace(text, r"(\.\d*?)0+(e|$)", "$1$2")
    text = F.regexp_replace(text, r"\.(e|$)", "$1")
    return F.when(v.isNotNull(), text)
