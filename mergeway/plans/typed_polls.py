"""Polled columns that arrive as text, loaded with their declared type.

A value that doesn't fit is set aside with its row's id and loads as NULL, so
one bad value never keeps a row out of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.sources.polls import loadable, trimmed_key
from mergeway.streaming.log import complete_versions, write_version

#: Columns per polled table that hold whole numbers of 32 bits.
WHOLE_NUMBERS = {
    "erp_customers": ("region_id",),
    "facility_buildings": ("byggeaar",),
    "lease_areas": ("etasje",),
    "contract_lines": ("frist_oppsigelse_leietaker", "frist_oppsigelse_utleier"),
    "invoices": ("purring_kode", "status"),
}


def whole_number(text: Column | str) -> Column:
    """ASCII digits after an optional sign, surrounding white space aside, as a 32-bit number; else NULL."""
    trimmed = trimmed_key(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def typed_rows(polled: DataFrame, columns: tuple[str, ...], key: str = "_id") -> DataFrame:
    """The rows with a key, with ``columns`` as numbers."""
    return polled.filter(trimmed_key(key).isNotNull()).withColumns({c: whole_number(c) for c in columns})


def rejected_values(polled: DataFrame, columns: tuple[str, ...], key: str = "_id") -> DataFrame:
    """``row_id, column_name, text`` of every value that is neither blank nor a whole number."""
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns))
    return (loadable(polled, key).select(F.col(key).alias("row_id"), F.inline(values))
            .filter(trimmed_key("text").isNotNull() & whole_number("text").isNull()))


def type_counts(polled: DataFrame, columns: tuple[str, ...], key: str = "_id") -> DataFrame:
    """Per column how many rows loaded a number, had none, had another text, or lacked a key."""
    usable = trimmed_key(key).isNotNull()

    def counts(column: str) -> Column:
        given, fits = trimmed_key(column).isNotNull(), whole_number(column).isNotNull()
        return F.struct(F.lit(column).alias("column_name"), F.count_if(usable & fits).alias("loaded"),
                        F.count_if(usable & ~given).alias("missing"), F.count_if(usable & given & ~fits).alias("rejected"),
                        F.count_if(~usable).alias("skipped"))
    return polled.agg(F.array(*map(counts, columns)).alias("counts")).select(F.inline("counts"))


def write_typed(polled: DataFrame, columns: tuple[str, ...], table: str, folder: str) -> None:
    """Write the typed ``table`` and its rejected values (with ``table_name``) as new versions of ``<folder>/<table>`` and ``<folder>/rejected/<table>``."""
    rejected = rejected_values(polled, columns).select(F.lit(table).alias("table_name"), "*")
    for target, rows in ((f"{folder}/{table}", typed_rows(polled, columns)), (f"{folder}/rejected/{table}", rejected)):
        write_version(rows, target, max(complete_versions(polled.sparkSession, target), default=-1) + 1)
