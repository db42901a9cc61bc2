"""Held-out split and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of the ids that no model may learn from: CRC-32 of the id's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def sample_per_label(ids: DataFrame, label: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each label, or all if it has fewer, chosen by a hash of the id.

    Only ids and labels are read to count; one row per label reaches the driver.
    """
    counts = {r[label]: r["count"] for r in ids.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, most / count))).otherwise(share)
    return ids.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20))
