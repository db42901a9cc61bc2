"""Generic cleaning operators: column conforming, trimming every text cell, placeholder filtering,
equality and text filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from dirharvest.functions.text import trim_ws


def conform_columns(df: DataFrame, mapping, constants: dict | None = None) -> DataFrame:
    """Select ``(source, target)`` columns in order, renamed, skipping sources the input lacks, then add
    ``constants`` as literal columns."""
    present = set(df.columns)
    cols = [F.col(source).alias(target) for source, target in mapping if source in present]
    cols += [F.lit(value).alias(name) for name, value in (constants or {}).items()]
    return df.select(*cols)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim Unicode white space at both ends of every string column; other columns untouched."""
    return df.select(*[trim_ws(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def all_equal(values: dict[str, str]) -> Column:
    """True when every column equals its value (NULL never equals)."""
    out = F.lit(True)
    for name, value in values.items():
        out = out & F.col(name).eqNullSafe(F.lit(value))
    return out


def drop_placeholder_rows(df: DataFrame, sentinels: dict[str, str]) -> DataFrame:
    """Drop a row only when every listed column equals its sentinel."""
    return df.where(~all_equal(sentinels))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` by value and type: any two numbers compare, other types only with their own
    kind. NULL is not equal."""
    own, given = df.schema[column].dataType, df.select(F.lit(value).alias("v")).schema["v"].dataType
    if own != given and not (isinstance(own, NumericType) and isinstance(given, NumericType)):
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def filter_text(df: DataFrame, column: str, prefix: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (code points, case-sensitive) and contains a match of
    the regular expression ``pattern``; NULL values drop out."""
    c = F.col(column)
    return df.where(c.startswith(prefix) & c.rlike(pattern))
