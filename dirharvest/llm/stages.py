"""Corpus stages: each takes documents and returns those that stay, with the same columns.

A null id is an id like any other. Columns other than the id and the text pass through untouched, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.llm import language, quality, simhash
from dirharvest.llm.staging import staged


def _keep(docs: DataFrame, judged: Column, kept: Column) -> DataFrame:
    """Rows of ``docs`` for which ``kept`` holds, an expression over the column ``judged``."""
    return docs.select(F.struct("*").alias("row"), judged.alias("judged")).where(kept).select("row.*")


def keep_identified(docs: DataFrame, trees: language.ContextTrees, text_column: str = "text") -> DataFrame:
    """Documents in a language that ``trees`` knows; null texts and texts without a letter go."""
    return _keep(docs, language.predict(F.col(text_column), trees),
                 F.col("judged.lang_pred") != language.UNDETERMINED)


def keep_good(docs: DataFrame, model: quality.AdditiveModel, least: float = 0.7, text_column: str = "text") -> DataFrame:
    """Documents whose quality score is ``least`` or more."""
    return _keep(docs, quality.score(F.col(text_column), model), F.col("judged") >= least)


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id; null ids come last.

    Groups are made of rows, not of ids: rows that share an id, or have none, stay as long as their texts differ.
    """
    rows = staged(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-rows")
    row_id, text = F.col("row")[id_column], F.col("row")[text_column]
    place = F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), "key")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), text.alias("text")), shingle_words, max_bits, "place", "text")
    first = groups.where(F.col("place.key") == F.col("component_id.key")).select("place.key")
    return rows.select("row", "key").join(first, "key", "left_semi").select("row.*")
