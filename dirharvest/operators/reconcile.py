"""Reconciliation of names that the registry, the site's search and the site's pages spell differently,
and the left equi-joins that link the hierarchy.

Every join here is a single-key (or single-name) left outer equi-join; NULL keys never match. The planner
picks broadcast or sort-merge from measured sizes, and AQE splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.text import trim_ws
from dirharvest.functions.unicode import strip_accents
from dirharvest.operators.corrections import replace_values, whole_value_rules


def scraped_municipalities(hits: DataFrame, corrections: DataFrame) -> DataFrame:
    """Distinct (id_municipio_tjsp, municipio_tjsp) of the municipality search, trimmed, with
    ``municipio_tjsp_corrigido`` = the name after the 'municipality' whole-value set."""
    pairs = (hits.where(F.col("endpoint") == config.MUNICIPALITY_SEARCH)
             .select(F.col("id").alias("id_municipio_tjsp"), F.col("name").alias("municipio_tjsp"))
             .distinct())
    return replace_values(pairs, "municipio_tjsp", corrections, config.SET_MUNICIPALITY,
                          output="municipio_tjsp_corrigido")


def reconcile_registry(registry: DataFrame, scraped: DataFrame) -> DataFrame:
    """Every registry row (left) with the scraped pairs whose corrected name equals its name exactly."""
    joined = registry.join(scraped, registry["municipio_nome"] == scraped["municipio_tjsp_corrigido"], "left")
    return joined.select(F.col("id_municipio").alias("id_municipio_ibge"), "municipio_nome",
                         "id_municipio_tjsp", "municipio_tjsp", "municipio_tjsp_corrigido")


def municipality_catalog(reconciled: DataFrame) -> DataFrame:
    """The crosswalk: registry id, site id and site spelling, and the registry name as corrected name."""
    return reconciled.select("id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp",
                             F.col("municipio_nome").alias("municipio_tjsp_corrigido"))


def unmatched_scraped(registry: DataFrame, scraped: DataFrame) -> DataFrame:
    """Scraped pairs whose corrected name equals no registry name."""
    names = registry.select(F.col("municipio_nome").alias("_name")).distinct()
    return scraped.join(names, scraped["municipio_tjsp_corrigido"] == names["_name"], "left_anti")


def join_by_id(details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Municipality detail rows with the registry id and corrected name, by site id."""
    right = catalog.select("id_municipio_tjsp", "id_municipio_ibge", "municipio_tjsp_corrigido")
    return details.join(right, "id_municipio_tjsp", "left")


def join_by_name(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Left join on exact, case- and accent-sensitive text equality."""
    return left.join(right, left[left_col] == right[right_col], "left")


def resolve_seat(details: DataFrame) -> DataFrame:
    """Each (municipality, district) with the site id of its district's seat (NULL without one; a
    district with two seat ids gives two rows). The distinct members are checkpointed first, so the
    seat lookup and the join both read one written copy; the seats are a grouped set joined back."""
    members = details.select("id_municipio_tjsp", "comarca_tjsp", "comarca_sede").distinct().checkpoint()
    seats = members.groupBy("comarca_tjsp").agg(
        F.collect_set(F.when(F.col("comarca_sede") == 1, F.col("id_municipio_tjsp"))).alias("_seats"))
    joined = members.join(seats, "comarca_tjsp", "left")
    return (joined.select("id_municipio_tjsp", "comarca_tjsp", F.explode_outer("_seats").alias("id_seat_tjsp"))
            .distinct())


def match_key(c, corrections: DataFrame | None = None) -> Column:
    """Forgiving place-name key before aliases: trimmed, lower case, combining marks removed, and the
    apostrophe-like characters deleted. Aliases are applied by ``with_match_key``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(strip_accents(F.lower(trim_ws(c))), config.MATCH_KEY_DROPPED, "")


def with_match_key(df: DataFrame, column: str, corrections: DataFrame, output: str) -> DataFrame:
    """Adds ``output``: the match key of ``column`` with the 'match_key' aliases (whole value) applied."""
    keyed = df.withColumn(output, match_key(column))
    rules = whole_value_rules(corrections, config.SET_MATCH_KEY).withColumnsRenamed(
        {"wrong": "_alias_wrong", "fixed": "_alias_fixed"})
    joined = keyed.join(rules, keyed[output] == rules["_alias_wrong"], "left")
    return (joined.withColumn(output, F.coalesce("_alias_fixed", output))
            .drop("_alias_wrong", "_alias_fixed"))


def join_by_match_key(buildings: DataFrame, catalog: DataFrame, corrections: DataFrame) -> DataFrame:
    """Buildings (left) matched to municipalities on the match key of the address town and the site name.

    Right columns whose names clash with left ones are dropped."""
    left = with_match_key(buildings.select("id_imovel", "endereco_municipio"), "endereco_municipio",
                          corrections, "_key")
    right = with_match_key(catalog, "municipio_tjsp", corrections, "_key_r")
    right = right.select("_key_r", *[c for c in ("id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp_corrigido")
                                     if c not in left.columns])
    joined = left.join(right, left["_key"] == right["_key_r"], "left")
    return joined.select("id_imovel", "endereco_municipio", "id_municipio_ibge", "id_municipio_tjsp",
                         "municipio_tjsp_corrigido")
