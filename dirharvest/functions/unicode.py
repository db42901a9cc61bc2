"""Unicode normalisation, the one text rule Spark has no built-in for.

Each function is an Arrow-batched UDF: Spark hands over a whole column batch, Python normalises it with
``unicodedata`` (the same tables Python's ``str`` uses) and returns an Arrow array. Everything around the
normalisation (ASCII filtering, combining-mark removal, sorting) stays in native expressions.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalise(form: str, values: pa.Array) -> pa.Array:
    norm = unicodedata.normalize
    return pa.array([None if v is None else norm(form, v) for v in values.to_pylist()], type=pa.string())


@F.arrow_udf(StringType())
def nfkd(values: pa.Array) -> pa.Array:
    """NFKD (compatibility decomposition) of each value."""
    return _normalise("NFKD", values)


@F.arrow_udf(StringType())
def nfd(values: pa.Array) -> pa.Array:
    """NFD (canonical decomposition) of each value."""
    return _normalise("NFD", values)


@F.arrow_udf(StringType())
def _nfd_without_marks(values: pa.Array) -> pa.Array:
    norm, category = unicodedata.normalize, unicodedata.category
    out = []
    for v in values.to_pylist():
        out.append(None if v is None else "".join(ch for ch in norm("NFD", v) if category(ch) != "Mn"))
    return pa.array(out, type=pa.string())


def ascii_fold(c) -> Column:
    """NFKD, then drop every character above U+007F ('1ª São D’Oeste' -> '1a Sao DOeste')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(nfkd(c), r"[^\x{00}-\x{7f}]", "")


def strip_accents(c) -> Column:
    """NFD, then drop the combining marks (category Mn); other non-ASCII characters stay."""
    c = F.col(c) if isinstance(c, str) else c
    return _nfd_without_marks(c)
