"""Written intermediate tables in the cluster's shared folder.

A table that several later steps read is written once: its lineage ends there, so a lost executor costs a
re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dirharvest.session import output_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to a new shared folder and read back."""
    folder = output_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
