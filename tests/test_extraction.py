"""Extraction and cleaning rules on small made-up pages (all names, phones and addresses are invented)."""

import datetime

import pytest

from dirharvest import config
from dirharvest.plans.hierarchy import Hierarchy
from dirharvest.sources.http import RESPONSE_SCHEMA
from dirharvest.sources.tables import Harvest

T0 = datetime.datetime(2026, 5, 1, 12, 0, 0)

HIERARCHY_PAGE = """<html><body><section>
<div style="background: #eee"><p>1ª RAJ – Vale Azul</p><p>Juiz Diretor: Pessoa Exemplo</p><p>(raj1@example.org)</p></div>
<ul><li>Serra-Alta - 52ª CJ</li><li>Vale Azul - Capital</li><li>Vila D’Oeste - 4ª CJ</li><li>Sem hífen</li></ul>
<div style="background: #ddd"><p>2ª RAJ - Rio &amp; Mar</p><p>só um</p></div>
<ul><li>Perdido - 9ª CJ</li></ul>
<div style="background: #ccc"><p>3ª RAJ - SJ das Pedras</p><p>Juiz Diretor: Outra Pessoa</p><p>(raj3@example.org)</p></div>
</section></body></html>"""

SEAT = ('<h4>Município Vale Azul da Comarca Vale Azul - 1ª RAJ</h4>'
        '<span>Fórum Central</span><span> Anexo Fiscal </span>')
MEMBER = '<h4>Município Rio Manso está jurisdicionado à Comarca Vale Azul - 1ª RAJ</h4><span>Fórum &amp; Anexo</span>'
NO_HEADING = '<div><span>Fórum Perdido</span></div>'
TWO_HEADINGS = '<h4>Município A da Comarca A - 1ª RAJ</h4><h4>Município A da Comarca A - 1ª RAJ</h4><span>x</span>'
NO_SPAN = '<h4>Município Serra Alta da Comarca Serra Alta - 2ª RAJ</h4>'


def building_page(name="Fórum Central", fields=None, drop=()):
    values = dict(endereco="Rua Um, 10 - Centro - CEP 01000-000 - Vale Azul - SP", telefone="(11) 0000-0001;",
                  fax="Não Informado", email="forum@example.org", cj="1ª CJ", num_varas="3", entrancia="Final",
                  comarca_tjsp="Vale Azul", dist_capital="72.5 km", tensao_eletrica="220 V")
    values.update(fields or {})
    head = "" if name is None else f'<h3 id="imovelNome">{name}</h3>'
    dls = "".join(f"<dl><dt>{label}</dt><dd><span>{values[col]}</span></dd></dl>"
                  for label, col in config.BUILDING_LABELS if col not in drop)
    return head + dls


PLACEHOLDER = building_page("", {c: "Não Informado" for c in config.BUILDING_PLACEHOLDER_FIELDS} |
                            {"endereco": " - CEP  -  - ", "num_varas": "0"})
NAMELESS_PLACEHOLDER = building_page(None, {c: "Não Informado" for c in config.BUILDING_PLACEHOLDER_FIELDS} |
                                     {"num_varas": "0"})

SECTOR = ('<h2 class="setortitle">1ª Vara Cível </h2><input type="hidden" id="hdCodigoImovel" value="7">'
          '<dl class="dl-lista-telefonica"><dt>Dados Gerais</dt><dd>Sala 4</dd></dl>'
          '<dl class="dl-lista-telefonica"><dt>Telefone Principal</dt><dd><span>(11) 0000-0002;;</span></dd></dl>'
          '<dl class="dl-lista-telefonica"><dt>Telefone Principal</dt><dd><span>(11) 0000-0009;</span></dd></dl>'
          '<dl class="dl-lista-telefonica"><dt>Email Setor</dt><dd><span> vara1@example.org; </span></dd></dl>')
SECTOR_NO_TITLE = '<input id="hdCodigoImovel" value="abc"><dl class="dl-lista-telefonica"><dt>Fax</dt><dd><span>1;</span></dd></dl>'


def rows():
    def ok(endpoint, key, body, minutes=0, fid=None):
        return (fid or abs(hash((endpoint, key, minutes))) % 10**9, "run-a", endpoint, key, 200, body, None,
                T0 + datetime.timedelta(minutes=minutes))
    return [
        ok(config.HIERARCHY, "pagina=0", HIERARCHY_PAGE),
        ok(config.MUNICIPALITY_PAGE, "10", SEAT), ok(config.MUNICIPALITY_PAGE, " 11", MEMBER),
        ok(config.MUNICIPALITY_PAGE, "12", NO_HEADING), ok(config.MUNICIPALITY_PAGE, "13", TWO_HEADINGS),
        ok(config.MUNICIPALITY_PAGE, "14", NO_SPAN), ok(config.MUNICIPALITY_PAGE, "0", SEAT),
        ok(config.BUILDING_PAGE, "1", building_page()),
        ok(config.BUILDING_PAGE, "2", PLACEHOLDER),
        ok(config.BUILDING_PAGE, "3", NAMELESS_PLACEHOLDER),
        ok(config.BUILDING_PAGE, "4", building_page(drop=("fax",))),
        ok(config.BUILDING_PAGE, "5", building_page(fields={"num_varas": "dois"})),
        ok(config.BUILDING_PAGE, "6", building_page(fields={"endereco": "Rua - CEP 1 - Vila - SP - Brasil",
                                                            "dist_capital": "12,5 km"})),
        ok(config.SECTOR_PAGE, "7", SECTOR), ok(config.SECTOR_PAGE, "8", SECTOR_NO_TITLE),
        ok(config.MUNICIPALITY_SEARCH, "Val", '[{"Codigo": 6504, "Descricao": "\\tVale Azul\\u00a0"}, '
                                              '{"Codigo": "6505", "Descricao": "Rio Manso"}, {"Descricao": "x"}]'),
        ok(config.MUNICIPALITY_SEARCH, "Rio", '"listaVazia"'),
        ok(config.MUNICIPALITY_SEARCH, "Ser", "<html>manutenção</html>"),
        (1, "run-a", config.MUNICIPALITY_SEARCH, "Zzz", 503, None, "HTTP 503 Service Unavailable", T0),
        (2, "run-a", config.MUNICIPALITY_SEARCH, "Zzz", None, None, "timeout", T0 + datetime.timedelta(hours=1)),
    ]


CORRECTIONS = [(1, "district", 1, "D’Oeste", "d'Oeste"), (2, "region", 1, "SJ das Pedras", "São José das Pedras"),
               (3, "circuit", 1, "CJ", "Circunscrição Judiciária")]


@pytest.fixture(scope="module")
def h(spark):
    log = spark.createDataFrame(rows(), RESPONSE_SCHEMA)
    empty = spark.createDataFrame([], "request_id long, endpoint string, key string, payload string, run_id string, "
                                      "enqueued_at timestamp_ntz")
    runs = spark.createDataFrame([], "run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, state string, "
                                     "scope string")
    corr = spark.createDataFrame(CORRECTIONS, "correction_id long, set_name string, position int, wrong string, "
                                              "fixed string")
    return Hierarchy(Harvest(responses=log, crawl_queue=empty, crawl_runs=runs, corrections=corr))


def test_region_blocks_reject_short_block_alone(h):
    blocks = {r["block_no"]: r for r in h.region_blocks.collect()}
    assert sorted(blocks) == [1, 3]
    assert blocks[1]["title"] == "1ª RAJ – Vale Azul" and blocks[1]["email"] == "(raj1@example.org)"
    reasons = {(r["key"], r["reason"]) for r in h.rejects.collect() if r["stage"] == "parse"}
    assert ("pagina=0", "bad block") in reasons and ("pagina=0", "bad item") in reasons


def test_regions_and_circuits(h):
    regions = {r["id_raj"]: r for r in h.regions.collect()}
    assert regions[1]["raj_nome"] == "1ª RAJ - Vale Azul" and regions[1]["raj_regiao"] == "Vale Azul"
    assert regions[1]["juiz_diretor_nome"] == "Pessoa Exemplo" and regions[1]["juiz_diretor_email"] == "raj1@example.org"
    assert regions[3]["raj_nome"] == "3ª RAJ - São José das Pedras" and regions[3]["raj_regiao"] == "São José das Pedras"
    circuits = {tuple(r) for r in h.circuits.collect()}
    assert circuits == {(52, "52ª CJ", "52ª Circunscrição Judiciária", 1), (0, "Capital", "Capital", 1),
                        (4, "4ª CJ", "4ª Circunscrição Judiciária", 1)}
    districts = {tuple(r) for r in h.district_circuits.collect()}
    assert districts == {("Serra-Alta", 52), ("Vale Azul", 0), ("Vila d'Oeste", 4)}


def test_block_without_following_list_has_no_items(h):
    assert {r["block_no"] for r in h.region_items.collect()} == {1}


def test_unclosed_items_and_paragraphs_end_at_the_next(spark):
    page = ('<div style="background: #eee"><p>1ª RAJ - Vale Azul<p>Juiz Diretor: Pessoa Exemplo<p>(raj1@example.org)</div>'
            '<ul><li>Serra - 1ª CJ<li>Praia - 2ª CJ<ul><li>Ilha - 3ª CJ</ul><li>Monte - 4ª CJ</ul>')
    log = spark.createDataFrame([(1, "run-a", config.HIERARCHY, "pagina=0", 200, page, None, T0)], RESPONSE_SCHEMA)
    tables = Hierarchy(Harvest(responses=log, crawl_queue=None, crawl_runs=None, corrections=None))
    assert [tuple(r)[2:] for r in tables.region_blocks.collect()] == [
        ("1ª RAJ - Vale Azul", "Juiz Diretor: Pessoa Exemplo", "(raj1@example.org)")]
    assert [r["item"] for r in tables.region_items.orderBy("item_no").collect()] == [
        "Serra - 1ª CJ", "Praia - 2ª CJIlha - 3ª CJ", "Ilha - 3ª CJ", "Monte - 4ª CJ"]


def test_jurisdiction_and_details(h):
    pages = {r["id_municipio_tjsp"]: r for r in h.jurisdiction.collect()}
    assert set(pages) == {10, 11, 14}
    assert (pages[10]["municipio_tjsp"], pages[10]["comarca_tjsp"], pages[10]["raj"], pages[10]["comarca_sede"]) == (
        "Vale Azul", "Vale Azul", "1ª RAJ", 1)
    assert (pages[11]["municipio_tjsp"], pages[11]["comarca_tjsp"], pages[11]["comarca_sede"]) == (
        "Rio Manso", "Vale Azul", 0)
    details = {(r["id_municipio_tjsp"], r["imovel"]) for r in h.municipality_details.collect()}
    assert details == {(10, "Fórum Central"), (10, "Anexo Fiscal"), (11, "Fórum & Anexo")}
    reasons = {(r["key"], r["reason"]) for r in h.rejects.collect()}
    assert ("12", "no heading") in reasons and ("13", "several headings") in reasons


def test_headings_with_several_separators_and_phrases(spark):
    headings = {1: "Município Itu da Comarca Itu - Sede - 1ª RAJ", 2: "A da Comarca B da Comarca C - 2ª RAJ",
                3: "Município Salto da Comarca Salto está jurisdicionado à Comarca Porto - 3ª RAJ", 4: "Município Só"}
    log = spark.createDataFrame([(i, "run-a", config.MUNICIPALITY_PAGE, str(i), 200, f"<h4>{text}</h4>", None, T0)
                                 for i, text in headings.items()], RESPONSE_SCHEMA)
    tables = Hierarchy(Harvest(responses=log, crawl_queue=None, crawl_runs=None, corrections=None))
    assert sorted(map(tuple, tables.jurisdiction.collect())) == [
        (1, "Itu", "Itu", "1ª RAJ", 1), (2, "A", "C", "2ª RAJ", 0), (3, "Salto", "Porto", "3ª RAJ", 0), (4, "Só", "Só", "Município Só", 1)]


def test_blocks_whose_code_has_no_digit_are_reported(spark):
    page = "".join(f'<div style="background: #eee"><p>{title}</p><p>x</p><p>y</p></div>' for title in ("RAJ - Ilha", "2ª RAJ - Mar"))
    log = spark.createDataFrame([(1, "run-a", config.HIERARCHY, "pagina=0", 200, page, None, T0)], RESPONSE_SCHEMA)
    tables = Hierarchy(Harvest(responses=log, crawl_queue=None, crawl_runs=None, corrections=None))
    assert [tuple(r) for r in tables.blocks_without_code.collect()] == [("pagina=0", 1, "RAJ - Ilha")]


def test_building_names_ignore_the_heading(h):
    names = {(r["id_municipio_tjsp"], r["span_no"], r["imovel"]) for r in h.building_names.collect()}
    assert (12, 1, "Fórum Perdido") in names and (13, 1, "x") in names and (10, 2, "Anexo Fiscal") in names


def test_building_fields_and_details(h):
    fields = {r["id_imovel"]: r for r in h.building_fields.collect()}
    assert set(fields) == {1, 2, 3, 5, 6}
    assert fields[3]["imovel"] == "Sem nome"
    details = {r["id_imovel"]: r for r in h.building_details.collect()}
    assert set(details) == {1, 3}
    one = details[1]
    assert (one.telefone, one.num_varas_instaladas, one.dist_capital, one.endereco_lougradouro, one.endereco_cep,
            one.endereco_municipio, one.endereco_uf) == ("(11) 0000-0001", 3, 72.5, "Rua Um, 10 - Centro",
                                                         "01000-000", "Vale Azul", "SP")
    reasons = {(r["key"], r["stage"], r["reason"]) for r in h.rejects.collect()}
    assert ("4", "parse", "missing field") in reasons
    assert ("5", "clean", "bad count") in reasons
    assert ("6", "clean", "address parts") in reasons


def test_sector_pages(h):
    sectors = {r["id_setor"]: r for r in h.sector_map.collect()}
    assert sectors[7]["setor"] == "1ª Vara Cível" and sectors[7]["codigo_imovel"] == "7"
    assert sectors[7]["detalhes"] == {"Dados Gerais": "Sala 4", "Telefone Principal": "(11) 0000-0009",
                                      "Email Setor": "vara1@example.org"}
    assert sectors[8]["setor"] is None
    fields = {r["id_setor"]: r for r in h.sector_fields.collect()}
    assert (fields[7]["telefone"], fields[7]["fax"], fields[7]["dados_gerais"]) == ("(11) 0000-0002;;", "Não Encontrado",
                                                                                     "Sala 4")
    assert fields[8]["setor"] == "Sem nome" and fields[8]["codigo_imovel"] == "abc"
    details = {r["id_setor"]: r for r in h.sector_details.collect()}
    assert set(details) == {7} and details[7]["telefone"] == "(11) 0000-0002;" and details[7]["id_unidade"] == 7
    assert ("8", "clean", "bad building id") in {(r["key"], r["stage"], r["reason"]) for r in h.rejects.collect()}


def test_autocomplete_hits_and_rejects(h):
    hits = {(r["id"], r["name"]) for r in h.hits.collect()}
    assert hits == {(6504, "Vale Azul"), (6505, "Rio Manso")}
    reasons = {(r["key"], r["stage"], r["reason"]) for r in h.rejects.collect()}
    assert ("Val", "parse", "bad code") in reasons and ("Ser", "parse", "not json") in reasons
    assert not any(k == "Rio" for k, _, _ in reasons)
    assert ("Zzz", "fetch", "timeout") in reasons
