"""Typed access to JSON payloads held as Spark VARIANT values.

A payload is parsed once (``parse_object``) and every field is read from the
variant with a JSON path.  The readers are strict about JSON types: a field
only yields a boolean when it holds ``true``/``false``, an integer only when it
holds an integral number, and so on.  A missing key, a JSON ``null`` or a value
of another type gives SQL NULL, which is what the typed views want.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names of JSON numbers without a fraction.
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text: Column | str) -> Column:
    """Parse ``text`` into a VARIANT object.

    Accepts one JSON object, or a JSON string whose content is one JSON
    object (a body encoded twice).  Anything else - SQL NULL, cut-off text,
    text after the object, a repeated key in any object, an array, a scalar -
    gives NULL.  Spark's parser rejects repeated keys by itself.
    """
    t = _col(text)
    raw = _only_value(t)
    inner_text = F.when(t.rlike(r"^\s*\""), F.try_variant_get(raw, "$", "string"))
    return (
        F.when(t.rlike(r"^\s*\{"), raw)
        .when(inner_text.rlike(r"^\s*\{"), _only_value(inner_text))
    )


def _only_value(t: Column) -> Column:
    """The JSON value that makes up the whole text, else NULL.

    The parser stops after the first value and ignores what follows.  The text
    is therefore parsed as the first element of an array whose second is its
    own digest: only if nothing else stands in the text is the digest second.
    """
    mark = F.sha2(t.cast("binary"), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def node(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as VARIANT (NULL when missing)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """Spark's name for the JSON type at ``path``: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (JSON null); NULL when the path is missing."""
    return F.schema_of_variant(node(v, path))


def is_null_or_missing(v: Column, path: str) -> Column:
    n = node(v, path)
    return n.isNull() | F.is_variant_null(n)


def text(v: Column, path: str) -> Column:
    """A scalar as text, as sent: strings unchanged, numbers and booleans in JSON notation."""
    n = node(v, path)
    t = F.schema_of_variant(n)
    return F.when(~t.startswith("OBJECT") & ~t.startswith("ARRAY") & (t != "VOID"),
                  F.try_variant_get(n, "$", "string"))


def string(v: Column, path: str) -> Column:
    """A JSON string value; other types give NULL."""
    n = node(v, path)
    return F.when(F.schema_of_variant(n) == "STRING", F.try_variant_get(n, "$", "string"))


def boolean(v: Column, path: str) -> Column:
    """A JSON ``true``/``false``; other types give NULL."""
    n = node(v, path)
    return F.when(F.schema_of_variant(n) == "BOOLEAN", F.try_variant_get(n, "$", "boolean"))


def integer(v: Column, path: str) -> Column:
    """An integral JSON number as BIGINT; fractions, strings and others give NULL."""
    n = node(v, path)
    t = F.schema_of_variant(n)
    as_long = F.try_variant_get(n, "$", "bigint")
    as_double = F.try_variant_get(n, "$", "double")
    return (
        F.when(t.isin(*_INTEGRAL_TYPES), as_long)
        .when((t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) & (as_double == as_long.cast("double")),
              as_long)
    )


def number(v: Column, path: str) -> Column:
    """Any JSON number as DOUBLE; other types give NULL."""
    n = node(v, path)
    t = F.schema_of_variant(n)
    return F.when(t.isin(*_INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                  F.try_variant_get(n, "$", "double"))


def instant(v: Column, path: str) -> Column:
    """An ISO-8601 text read as a TIMESTAMP (an instant); unparseable text gives NULL."""
    return parse_instant(string(v, path))


def parse_instant(s: Column) -> Column:
    """ISO-8601 text to TIMESTAMP; offsets and ``Z`` are honoured, bad text gives NULL."""
    return F.try_to_timestamp(s)


def array(v: Column, path: str) -> Column:
    """The array at ``path`` as ARRAY<VARIANT>; NULL when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def array_size(v: Column, path: str) -> Column:
    """Number of elements of the array at ``path``; 0 when missing, null or not an array."""
    arr = array(v, path)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def pascal_or_camel(v: Column, path: str, reader) -> Column:
    """Read ``path`` in PascalCase, else the same path with each key's first letter lower-cased."""
    return F.coalesce(reader(v, path), reader(v, camel_path(path)))


def camel_path(path: str) -> str:
    """``$.Person.PersonId`` -> ``$.person.personId``."""
    parts = path.split(".")
    return ".".join([parts[0]] + [p[:1].lower() + p[1:] for p in parts[1:]])
