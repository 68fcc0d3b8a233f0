"""JSON records: one JSON object per row, null members kept.

Spark's ``to_json`` drops null fields by default; records here keep them so
a reader sees every column.  Timestamps become ISO-8601 text with fractional
seconds only when they are not zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_timestamp(c: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS[.ffffff]' with trailing fractional zeros dropped."""
    return F.regexp_replace(c.cast("string"), " ", "T")


def record_column(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A JSON object of the given columns (all by default), in column order."""
    names = list(columns) if columns is not None else df.columns
    fields = []
    for name in names:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            c = iso_timestamp(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def json_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``record`` string per row."""
    return df.select(record_column(df, columns).alias("record"))
