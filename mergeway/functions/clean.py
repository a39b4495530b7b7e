"""Cleaning rules as native column expressions.

Each rule is a Spark expression, so it stays inside whole-stage code
generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters outside the Basic Multilingual Plane, which some destinations cannot store.
_ABOVE_BMP = r"[\x{10000}-\x{10FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_email(c: Column | str, strict: bool = False) -> Column:
    """``%@%.%`` (staff addresses: ``%@%._%``) and no ``/``."""
    c = _col(c)
    pattern = "%@%._%" if strict else "%@%.%"
    return c.like(pattern) & ~c.contains("/")


def strip_above_bmp(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), _ABOVE_BMP, "")


def fit_text(c: Column | str, length: int) -> Column:
    """Characters above U+FFFF removed, then cut to ``length`` characters."""
    return F.substring(strip_above_bmp(c), 1, length)


def floor_date(c: Column | str, floor: str = "1753-01-01", *, null_below: bool = False) -> Column:
    """Dates before ``floor`` are raised to it (or nulled), for destinations with a minimum date."""
    c = _col(c)
    lower = F.lit(floor).cast("timestamp")
    return F.when(c < lower, F.lit(None) if null_below else lower).otherwise(c)


def null_if_blank(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def null_if_zero(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != 0, c)


def clean_orgnr(c: Column | str) -> Column:
    """Company number with every space, ``-`` and the text ``MVA`` removed; NULL when nothing is left."""
    cleaned = F.regexp_replace(_col(c), r" |-|MVA", "")
    return F.when(cleaned != "", cleaned)


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def vendor_number(c: Column | str) -> Column:
    """The digits of a coded id such as ``[I:500052]``; NULL when nothing or only ``0`` is left."""
    d = digits_only(c)
    return F.when((d != "") & (d != "0"), d)


def class_code(c: Column | str) -> Column:
    """The digits of ``[I:digits]`` when they are not 0; other forms give NULL."""
    d = F.regexp_extract(_col(c), r"^\[I:([0-9]+)\]$", 1)
    return F.when((d != "") & (d.try_cast("decimal(38,0)") != 0), d)


def unwrap_localized(c: Column | str) -> Column:
    """``NO:"x";US:"y";`` -> ``x`` (the first language); plain text passes through; empty gives NULL."""
    c = _col(c)
    tagged = c.rlike(r'^\p{L}{2}:"')
    inner = F.regexp_extract(c, r'^\p{L}{2}:"([^"]*)', 1)
    out = F.when(tagged, inner).otherwise(c)
    return F.when(out != "", out)


def coded_datetime(c: Column | str) -> Column:
    """``[D:MM/DD/YYYY HH:MM:SS.fraction]`` -> TIMESTAMP_NTZ to the second; year 1 and other forms give NULL."""
    m = F.regexp_extract(_col(c), r"^\[D:(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2})\.\d+\]$", 1)
    iso = F.regexp_replace(m, r"^(\d+)/(\d+)/(\d+) ", "$3-$1-$2 ")  # never read in the session's zone
    ts = F.when(m != "", iso).try_cast("timestamp_ntz")
    return F.when(F.year(ts) != 1, ts)


def decimal_text(c: Column | str, type_: str = "decimal(38,10)") -> Column:
    """Digits with one optional ``,`` or ``.`` separator, surrounding spaces allowed, as a decimal."""
    t = F.trim(_col(c))
    ok = t.rlike(r"^[0-9]+([.,][0-9]*)?$") | t.rlike(r"^[.,][0-9]+$")
    return F.when(ok, F.replace(t, F.lit(","), F.lit(".")).try_cast(type_))


def instant_text(c: Column | str) -> Column:
    """Text dates with an optional ``~t`` tag to TIMESTAMP; bad text and year 1 give NULL."""
    c = _col(c)
    untagged = F.when(c.startswith("~t"), F.substring(c, 3, 1 << 30)).otherwise(c)
    ts = F.try_to_timestamp(F.when(untagged != "", untagged))
    return F.when(F.year(ts) != 1, ts)


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ), whatever the session zone."""
    c = _col(ts)
    return F.convert_timezone(None, F.lit("UTC"), c)


def instant_from_utc(ntz: Column | str) -> Column:
    """A UTC wall-clock time (TIMESTAMP_NTZ) as the instant it names, whatever the session zone."""
    c = _col(ntz)
    secs = F.second(c).cast("decimal(16,6)") + (F.date_format(c, "SSSSSS").cast("decimal(16,6)") / 1000000)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), secs, F.lit("UTC"))


def drop_tombstones(df, flag: str = "_deleted"):
    """Rows whose tombstone flag is not true (NULL counts as live)."""
    return df.filter(~F.coalesce(F.col(flag), F.lit(False)))


def veto_flag(*objections: Column) -> Column:
    """True unless some source objects; an unknown (NULL) objection counts as none."""
    out = F.lit(False)
    for o in objections:
        out = out | F.coalesce(o, F.lit(False))
    return ~out


def coerce(df, schema: str):
    """Fit text-typed columns to a declared schema, NULL where a value does not fit.

    Timestamps: a ``~t`` tag is dropped, text is read as an instant and year 1
    means unset.  Integers accept numbers with a fraction, which is cut off.
    Booleans accept true/false, ja/nei and 1/0 in any case.  Declared columns
    missing from ``df`` come out NULL; other columns are dropped.
    """
    from pyspark.sql.types import BooleanType, IntegralType, TimestampType

    declared = df.sparkSession.createDataFrame([], schema).schema
    present = {c.lower(): c for c in df.columns}
    out = []
    for field in declared:
        name = present.get(field.name.lower())
        if name is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(name).cast("string")
        if isinstance(field.dataType, TimestampType):
            v = instant_text(c)
        elif isinstance(field.dataType, IntegralType):
            v = F.when(F.trim(c).try_cast("double") >= 0,
                       F.floor(F.trim(c).try_cast("decimal(38,6)"))).otherwise(
                F.ceil(F.trim(c).try_cast("decimal(38,6)"))).try_cast(field.dataType)
        elif isinstance(field.dataType, BooleanType):
            t = F.lower(F.trim(c))
            v = F.when(t.isin("true", "ja", "1"), F.lit(True)).when(t.isin("false", "nei", "0"), F.lit(False))
        else:
            v = c.try_cast(field.dataType)
        out.append(v.alias(field.name))
    return df.select(*out)
