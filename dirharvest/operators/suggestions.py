"""Spelling suggestions: the known names nearest to each unknown one.

Two keys within d edits share a piece: cut one into d + 1 pieces, and some piece stands unchanged in the other, at most
d characters from its place. Joining on pieces finds every pair within the distance without comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.operators.corrections import whole_value_rules
from dirharvest.operators.reconcile import with_match_key


def _piece(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a text with ``length`` characters cut into ``pieces``."""
    start = F.floor(length * number / pieces).cast("int")
    return start, F.floor(length * (number + 1) / pieces).cast("int") - start


def _own_pieces(known: DataFrame, pieces: int) -> DataFrame:
    """Every piece of each known key, with the key's length and the piece's number."""
    start, size = _piece(F.length("_known"), F.col("_no"), pieces)
    return (known.select("_known", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("_no"))
            .select("_known", F.length("_known").alias("_length"), "_no", F.substring("_known", start + 1, size).alias("_piece")))


def _possible_pieces(keys: DataFrame, distance: int) -> DataFrame:
    """Every text that could be a piece of a known key within ``distance`` of each key."""
    n = F.length("_key")
    start, size = _piece(F.col("_length"), F.col("_no"), distance + 1)
    lengths = F.sequence(F.greatest(n - distance, F.lit(0)), n + distance)
    places = keys.select("_key", F.explode(lengths).alias("_length"))
    places = places.select("*", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("_no"))
    places = places.select("*", start.alias("_start"), size.alias("_size"),
                           F.explode(F.sequence(F.lit(-distance), F.lit(distance))).alias("_shift"))
    at = F.col("_start") + F.col("_shift")
    return (places.where((at >= 0) & (at + F.col("_size") <= n))
            .select("_key", "_length", "_no", F.substring("_key", at + 1, F.col("_size")).alias("_piece")).distinct())


def near_keys(keys: DataFrame, known: DataFrame, distance: int) -> DataFrame:
    """All pairs of a ``_key`` and a ``_known`` key at most ``distance`` edits apart, with their ``distance``."""
    pairs = (_possible_pieces(keys, distance).join(_own_pieces(known, distance + 1), ["_length", "_no", "_piece"])
             .select("_key", "_known").distinct())
    return pairs.withColumn("distance", F.levenshtein("_key", "_known")).where(F.col("distance") <= distance)


def suggest_corrections(names: DataFrame, registry: DataFrame, corrections: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each ``name`` that ``registry`` lacks: the registry names nearest to it, one row each, their distance and the
    hand-kept fix.

    Distances are edits between match keys (case, accents and apostrophes do not count). A name with nothing within
    ``max_distance`` keeps one row without a suggestion; NULL and empty names are left out.
    """
    registry = registry.where(F.col("name").isNotNull()).distinct()
    unknown = names.where(F.col("name") != "").distinct().join(registry, "name", "left_anti")
    unknown = with_match_key(unknown, "name", corrections, "_key")
    known = with_match_key(registry.withColumnRenamed("name", "suggestion"), "suggestion", corrections, "_known")

    nearest = Window.partitionBy("_key").orderBy("distance")
    near = near_keys(unknown.select("_key").distinct(), known.select("_known").distinct(), max_distance)
    near = near.withColumn("_rank", F.rank().over(nearest)).where(F.col("_rank") == 1).drop("_rank")
    fixes = whole_value_rules(corrections, config.SET_MUNICIPALITY).select(
        F.col("wrong").alias("name"), F.col("fixed").alias("known_fix"))
    return (unknown.join(near.join(known, "_known"), "_key", "left").join(fixes, "name", "left")
            .select("name", "suggestion", "distance", "known_fix"))
