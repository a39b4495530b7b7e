"""Record keys built from columns.

Sources name their key as a small expression over columns: text joined
together, the first non-empty of several columns, a date in ``yyyy-MM-dd``,
lower or upper case.  Each building block is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_key(*parts: Column | str) -> Column:
    """Parts joined without separator; a NULL part reads as empty text (literal separators are parts too)."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def first_non_empty(*cols: Column | str) -> Column:
    """The first value that is neither NULL nor empty text."""
    return F.coalesce(*[F.when(_col(c).cast("string") != "", _col(c).cast("string")) for c in cols])


def date_key(c: Column | str) -> Column:
    """A date or timestamp (or date-like text) as ``yyyy-MM-dd``; text that is no date passes through as is."""
    c = _col(c)
    as_date = F.to_date(F.try_to_timestamp(c.cast("string")))
    return F.coalesce(F.date_format(as_date, "yyyy-MM-dd"), c.cast("string"))
