"""Which building a court sector sits in, from sources that may disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.text import split_sector_label, trim_ws
from dirharvest.operators import extract as X
from dirharvest.operators.buildings import newest_pages


def listed_sectors(responses: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id_setor, id_imovel) from each building's newest list of sectors in either table, and the lists and elements that
    can't be read."""
    columns = ("fetch_id", "endpoint", "key", "status", "body", "fetched_at")
    rows = responses.select(*columns).unionByName(answers.select(*columns))
    lists = newest_pages(rows, config.SECTORS_OF_BUILDING)
    hits, bad = X.parse_hits(lists, keep=("endpoint", "key", "id_imovel"))
    return hits.select(F.col("id").alias("id_setor"), "id_imovel"), bad


def searched_sectors(sectors: DataFrame, buildings: DataFrame) -> DataFrame:
    """(id_setor, id_imovel) from the labels of the sector search, which name the building: every building of exactly that
    name counts."""
    _, named = split_sector_label("setor_tjsp")
    return sectors.select("id_setor", trim_ws(named).alias("imovel_tjsp")).join(buildings, "imovel_tjsp").select("id_setor", "id_imovel")


def place_sectors(on_page: DataFrame, in_list: DataFrame, in_search: DataFrame) -> DataFrame:
    """Every sector with each building that a source places it in, and which one is ``chosen``.

    Each input has ``id_setor`` and ``id_imovel``. The building that most sources name wins; in a tie the sector's own page
    counts more than the building's list, that more than the search, and then the smaller id wins. ``conflict`` marks
    sectors with several buildings.
    """
    sources = {"on_page": on_page, "in_list": in_list, "in_search": in_search}
    claims = None
    for name, pairs in sources.items():
        claim = pairs.select("id_setor", "id_imovel", *[F.lit(name == other).alias(other) for other in sources])
        claims = claim if claims is None else claims.unionByName(claim)
    pairs = claims.where("id_setor IS NOT NULL AND id_imovel IS NOT NULL").groupBy("id_setor", "id_imovel").agg(
        *[F.max(name).alias(name) for name in sources])
    support = sum(F.col(name).cast("int") for name in sources)
    sector = Window.partitionBy("id_setor")
    rank = F.row_number().over(sector.orderBy(support.desc(), F.desc("on_page"), F.desc("in_list"), "id_imovel"))
    return pairs.select("*", (rank == 1).alias("chosen"), (F.count("*").over(sector) > 1).alias("conflict"))
