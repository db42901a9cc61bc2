"""The dimensions of a small made-up harvest, against rows written by hand (all names and numbers are invented).

It has a corrected name (Florinia), a district without a seat (Perdida), one with two seats (Serra Alta), a municipality that
the site lacks (Sem Site) and a building in an unknown town (Longe).
"""

import json

import pytest

from dirharvest import config
from dirharvest.operators import reconcile
from dirharvest.plans.hierarchy import Hierarchy
from dirharvest.sources.http import RESPONSE_SCHEMA
from dirharvest.sources.tables import Harvest

from helpers import bag, spark_bag
from test_extraction import T0, building_page

REGISTRY = {100: "Vale Azul", 101: "Rio Manso", 102: "Florínea", 103: "Serra Alta", 104: "Sem Site"}
SITE = {10: "Vale Azul", 11: "Rio Manso", 12: "Florinia", 13: "Serra Alta", 14: "Serra Alta"}
HEADINGS = {10: "Vale Azul da Comarca Vale Azul", 11: "Rio Manso está jurisdicionado à Comarca Vale Azul",
            12: "Florinia está jurisdicionado à Comarca Perdida", 13: "Serra Alta da Comarca Serra Alta",
            14: "Serra Alta da Comarca Serra Alta"}
REGIONS = ('<div style="background: #eee"><p>1ª RAJ - Vale Azul</p><p>Juiz Diretor: Pessoa Exemplo</p><p>(a@example.org)</p>'
           '</div><ul><li>Vale Azul - 5ª CJ</li></ul>')


@pytest.fixture(scope="module")
def h(spark):
    pages = [(config.REGISTRY, "", json.dumps([{"id": i, "nome": n} for i, n in REGISTRY.items()])),
             (config.MUNICIPALITY_SEARCH, "abc", json.dumps([{"Codigo": i, "Descricao": n} for i, n in SITE.items()])),
             (config.HIERARCHY, "pagina=0", REGIONS),
             (config.BUILDING_PAGE, "1", building_page()),
             (config.BUILDING_PAGE, "2", building_page(fields={"endereco": "Rua Dois - CEP 02000-000 - Longe - SP"}))]
    pages += [(config.MUNICIPALITY_PAGE, str(i), f"<h4>Município {text} - 1ª RAJ</h4><span>Fórum</span>")
              for i, text in HEADINGS.items()]
    log = spark.createDataFrame([(i, "run-a", e, k, 200, body, None, T0) for i, (e, k, body) in enumerate(pages)], RESPONSE_SCHEMA)
    rules = spark.createDataFrame([(1, config.SET_MUNICIPALITY, 1, "Florinia", "Florínea")],
                                  "correction_id long, set_name string, position int, wrong string, fixed string")
    return Hierarchy(Harvest(responses=log, crawl_queue=None, crawl_runs=None, corrections=rules))


def test_municipality_catalog(h):
    got = h.municipality_catalog.select("id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp", "municipio_tjsp_corrigido")
    assert spark_bag(got) == bag([
        (100, 10, "Vale Azul", "Vale Azul"), (101, 11, "Rio Manso", "Rio Manso"), (102, 12, "Florinia", "Florínea"),
        (103, 13, "Serra Alta", "Serra Alta"), (103, 14, "Serra Alta", "Serra Alta"), (104, None, None, "Sem Site")])


def test_seats(h):
    got = reconcile.resolve_seat(h.municipality_details).select("id_municipio_tjsp", "id_seat_tjsp")
    assert spark_bag(got) == bag([(10, 10), (11, 10), (12, None), (13, 13), (13, 14), (14, 13), (14, 14)])


def test_dim_municipality(h):
    got = h.dim_municipality.select("id_municipio_ibge", "id_municipio_tjsp", "id_comarca_ibge", "municipio_tjsp_corrigido",
                                    "comarca_tjsp", "comarca_tjsp_corrigido", "comarca_sede")
    assert spark_bag(got) == bag([
        (100, 10, 100, "Vale Azul", "Vale Azul", "Vale Azul", 1), (101, 11, 100, "Rio Manso", "Vale Azul", "Vale Azul", 0),
        (102, 12, None, "Florínea", "Perdida", None, 0), (103, 13, 103, "Serra Alta", "Serra Alta", "Serra Alta", 1),
        (103, 14, 103, "Serra Alta", "Serra Alta", "Serra Alta", 1)])


def test_dim_district(h):
    got = h.dim_district.select("id_comarca_ibge", "id_cj", "comarca_tjsp", "comarca_tjsp_corrigido")
    assert spark_bag(got) == bag([(100, 5, "Vale Azul", "Vale Azul"), (103, None, "Serra Alta", "Serra Alta")])


def test_dim_building(h):
    got = h.dim_building.select("id_imovel", "id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp_corrigido", "cep")
    assert spark_bag(got) == bag([(1, 100, 10, "Vale Azul", "01000-000"), (2, None, None, None, "02000-000")])
