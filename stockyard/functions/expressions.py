"""Scalar column expressions.

Each returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.schema import MISSING

# Characters stripped from both ends of a raw text line: space, tab, CR, LF.
LINE_PADDING = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(first, last) -> Column:
    """``(last - first) / first * 100``; NULL when ``first`` is 0 or either is NULL."""
    first, last = _col(first), _col(last)
    return F.try_divide(last - first, first) * F.lit(100.0)


def daily_gain(open_="open", close="close") -> Column:
    """One bar's open-to-close gain in percent; NULL when open is 0 or NULL."""
    return pct_change(open_, close)


def fill_missing_text(c) -> Column:
    """NULL or empty text becomes ``'N/A'``; other text is kept exactly."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING)).otherwise(c)


def normalize_category(c) -> Column:
    """Fold NULL, ``''`` and ``'N/A'`` into ``'N/A'``; keep any other text (idempotent)."""
    return fill_missing_text(c)


def clean_name(c) -> Column:
    """Replace each comma with one space; the length is unchanged."""
    return F.translate(_col(c), ",", " ")


def strip_line(c) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (``trim`` removes spaces only)."""
    return F.btrim(_col(c), F.lit(LINE_PADDING))


def year_of(c="date") -> Column:
    """Calendar year of a date, as INT."""
    return F.year(_col(c)).cast("int")


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals, ties to even (banker's rounding)."""
    return F.bround(_col(c), places)


def split_field(c, sep: str, index: int) -> Column:
    """The zero-based field ``index`` of ``c`` split on the literal ``sep`` (NULL past the end)."""
    return F.split_part(_col(c), F.lit(sep), F.lit(index + 1))


def parse_date(c) -> Column:
    """A ``yyyy-MM-dd`` string as a DATE; NULL when it is not a real calendar date."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def cast_columns(df, types: dict[str, str], lenient: bool = False):
    """Cast the named columns; with ``lenient`` a bad value becomes NULL instead of failing."""
    cast = {name: (F.col(name).try_cast(t) if lenient else F.col(name).cast(t)) for name, t in types.items()}
    return df.withColumns(cast)
