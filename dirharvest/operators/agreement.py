"""Facts about districts that several pages state: where they disagree, and what most of them say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.text import digits_to_id


def _stated(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.col(name).isin("", config.NOT_INFORMED)


def district_claims(district_circuits: DataFrame, circuits: DataFrame, buildings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Which circuit and region each source places a district in: level, comarca_tjsp, id and source.

    The hierarchy page lists districts by circuit and circuits by region; building pages name the circuit, municipality pages
    the region. A text without digits names none, apart from 'Capital', which is circuit 0.
    """
    def claim(rows: DataFrame, level: str, source: str, number) -> DataFrame:
        return rows.select(F.lit(level).alias("level"), "comarca_tjsp", number.alias("id"), F.lit(source).alias("source"))

    above = circuits.select("id_cj", "id_raj").distinct()
    circuit = F.when(F.col("cj") == config.CAPITAL, F.lit(0).cast("long")).otherwise(digits_to_id("cj", none_value=None))
    claims = [claim(district_circuits, "circuit", "hierarchy", F.col("id_cj")),
              claim(buildings, "circuit", "building", circuit),
              claim(district_circuits.join(above, "id_cj"), "region", "hierarchy", F.col("id_raj")),
              claim(municipalities, "region", "municipality", digits_to_id("raj", none_value=None))]
    return reduce(DataFrame.unionByName, claims).where(_stated("comarca_tjsp") & F.col("id").isNotNull())


def hierarchy_conflicts(claims: DataFrame) -> DataFrame:
    """Every id claimed for a district that has several on one level, with the sources that claim it."""
    ids = claims.groupBy("level", "comarca_tjsp", "id").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    disputed = ids.groupBy("level", "comarca_tjsp").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return ids.join(disputed, ["level", "comarca_tjsp"], "left_semi")


def district_levels(districts: DataFrame, buildings: DataFrame) -> DataFrame:
    """The judicial level that most buildings of each district show, with how many show any and how many show that one.

    Ties go to the first level by code points. Districts without such a building keep their row.
    """
    shown = (buildings.where(_stated("entrancia")).groupBy("comarca_tjsp", "entrancia")
             .agg(F.count_distinct("id_imovel").alias("same")))
    best = F.min(F.struct((-F.col("same")).alias("order"), "entrancia"))
    distinct = buildings.where(_stated("entrancia")).groupBy("comarca_tjsp").agg(F.count_distinct("id_imovel").alias("imoveis"))
    levels = shown.groupBy("comarca_tjsp").agg(best.alias("best")).join(distinct, "comarca_tjsp")
    return districts.select("comarca_tjsp").distinct().join(levels, "comarca_tjsp", "left").select(
        "comarca_tjsp", "best.entrancia", F.coalesce("imoveis", F.lit(0)).alias("imoveis"),
        F.coalesce(-F.col("best.order"), F.lit(0)).alias("imoveis_iguais"))
