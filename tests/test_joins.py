"""Joins without a reference statement, against brute-force versions over the jobs' own inputs."""

import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from dirharvest.plans import jobs

from conftest import data_dir
from helpers import bag, spark_bag

SCALES = ["sf0.01", "odd"]


def _aliases(folder):
    """The 'match_key' set as wrong -> fixed, the lowest position winning."""
    rules = pd.read_parquet(f"{folder}/corrections.parquet")
    rules = rules[rules["set_name"] == "match_key"].sort_values(["position", "correction_id"])
    out = {}
    for wrong, fixed in zip(rules["wrong"], rules["fixed"]):
        out.setdefault(wrong, fixed)
    return out


def _match_key(name, aliases):
    if name is None:
        return None
    key = "".join(ch for ch in unicodedata.normalize("NFD", name.strip().lower())
                  if unicodedata.category(ch) != "Mn")
    key = key.translate({ord(c): None for c in "’´'"})
    return aliases.get(key, key)


@pytest.mark.parametrize("scale", SCALES)
def test_join_by_match_key_brute_force(spark, scale):
    folder = data_dir(scale)
    aliases = _aliases(folder)
    catalog = defaultdict(list)
    for r in jobs.municipality_catalog(spark, folder).collect():
        key = _match_key(r["municipio_tjsp"], aliases)
        if key is not None:
            catalog[key].append((r["id_municipio_ibge"], r["id_municipio_tjsp"], r["municipio_tjsp_corrigido"]))
    expected = []
    for r in jobs.building_details(spark, folder).collect():
        key = _match_key(r["endereco_municipio"], aliases)
        partners = catalog.get(key, []) if key is not None else []
        for p in partners or [(None, None, None)]:
            expected.append((r["id_imovel"], r["endereco_municipio"], *p))
    assert spark_bag(jobs.join_by_match_key(spark, folder)) == bag(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_dim_sector_brute_force(spark, scale):
    folder = data_dir(scale)
    buildings = defaultdict(list)
    for r in jobs.dim_building(spark, folder).collect():
        buildings[r["id_imovel"]].append((r["imovel"], r["id_municipio_ibge"], r["id_municipio_tjsp"],
                                          r["municipio_tjsp_corrigido"]))
    expected = []
    for s in jobs.sector_details(spark, folder).collect():
        hosts = buildings.get(s["id_unidade"], []) if s["id_unidade"] is not None else []
        for b in hosts or [(None, None, None, None)]:
            expected.append((s["id_setor"], s["setor"], s["id_unidade"], *b, s["telefone"], s["email"]))
    assert spark_bag(jobs.dim_sector(spark, folder)) == bag(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_unmatched_keys_brute_force(spark, scale):
    folder = data_dir(scale)
    h = jobs.hierarchy(spark, folder)
    expected = set()
    for r in jobs.municipality_catalog(spark, folder).collect():
        if r["id_municipio_tjsp"] is None:
            expected.add(("registry", r["id_municipio_ibge"], r["municipio_tjsp_corrigido"]))
    registry_names = {r["municipio_nome"] for r in jobs.registry_scan(spark, folder).collect()}
    for r in h.scraped.collect():
        if r["municipio_tjsp_corrigido"] not in registry_names:
            expected.add(("scraped", r["id_municipio_tjsp"], r["municipio_tjsp_corrigido"]))
    towns = {}
    for r in jobs.building_details(spark, folder).collect():
        towns.setdefault(r["id_imovel"], set()).add(r["endereco_municipio"])
    for r in jobs.dim_building(spark, folder).collect():
        if r["id_municipio_tjsp"] is None:
            for town in towns[r["id_imovel"]]:
                expected.add(("building_town", r["id_imovel"], town))
    for r in jobs.dim_municipality(spark, folder).collect():
        if r["id_comarca_ibge"] is None:
            expected.add(("district_seat", r["id_municipio_tjsp"], r["comarca_tjsp"]))
    got = spark_bag(jobs.unmatched_keys(spark, folder))
    assert all(n == 1 for n in got.values())
    assert set(got) == expected
