"""The end-to-end publishing run, the SQL views and the CSV jobs.

A publishing run reads the response log once into the latest view, writes it partitioned by endpoint (so
each extractor's endpoint filter prunes to its own folder), writes the extracted tables once, and builds the
dimensions from those written copies: every page is parsed exactly once per run. The five dimension tables,
the checks and the rejects are written together into one new folder under the shared folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirharvest.operators import quality
from dirharvest.operators.ordering import sort_by_id
from dirharvest.operators.requests import resume_stopped_run, resumed_runs
from dirharvest.plans.hierarchy import Hierarchy
from dirharvest.session import output_dir, ship_package
from dirharvest.sources.csv import csv_scan, csv_sink
from dirharvest.sources.tables import Harvest

# Parsed pages, one table per page type: every page is read by Python once per run.
PARSED_PAGES = ("_hierarchy_pages", "_listing", "_building_pages", "_sector_pages")

# Extracted tables written once and read back before the dimensions are built on them.
STAGED_TABLES = ("municipality_catalog", "municipality_details", "district_circuits", "building_details",
                 "sector_details", "building_catalog", "sector_catalog")

# The published dimensions, by output name. Those of the hierarchy page are extracted tables themselves.
PAGE_DIMENSIONS = {"df_cj": "circuits", "df_raj": "regions"}
JOINED_DIMENSIONS = {"df_imovel": "dim_building", "df_municipio": "dim_municipality", "df_comarca": "dim_district", "df_setor": "dim_sector"}

# Small tables leave most of a cluster idle, so independent ones are written at the same time.
WRITES_AT_ONCE = 8

# Sort keys of tables that are published in order.
ORDER = {"df_imovel": ["id_imovel"], "df_municipio": ["id_municipio_tjsp", "id_municipio_ibge"],
         "df_comarca": ["id_comarca_ibge", "id_cj"], "df_cj": ["id_cj", "id_raj"], "df_raj": ["id_raj"], "df_setor": ["id_setor"],
         "building_details": ["id_imovel"], "sector_details": ["id_setor"]}


def _write(df: DataFrame, path: str, order=None) -> DataFrame:
    if order:
        df = sort_by_id(df, *order)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_all(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Writes tables that don't build on each other to ``out``, each under its name, and reads them back."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return dict(zip(tables, pool.map(lambda name: _write(tables[name], os.path.join(out, name), ORDER.get(name)), tables)))


def publish_hierarchy(spark: SparkSession, folder: str, out: str | None = None, strict: bool = False,
                      fail_on_unmatched: bool = False) -> DataFrame:
    """Run the whole harvest: latest view, extracted tables, dimensions, checks and rejects.

    Returns one row per written table: name, path and row count. ``strict`` fails the run (after writing
    the report) when the catalog count check fails; ``fail_on_unmatched`` when any join found no partner.
    """
    ship_package(spark)
    out = out or output_dir(spark, "publish")
    harvest = Harvest.read(spark, folder)
    h = Hierarchy.staged(harvest, os.path.join(out, "latest_responses"))
    h.check_registry_complete()

    pages = {name.strip("_"): getattr(h, name) for name in PARSED_PAGES}
    for name, table in _write_all(pages, os.path.join(out, "pages")).items():
        h.pin(f"_{name}", table)
    extracted = {name: name for name in STAGED_TABLES} | PAGE_DIMENSIONS
    written = _write_all({name: getattr(h, table) for name, table in extracted.items()}, out)
    for name, table in extracted.items():
        h.pin(table, written[name])

    plan = (harvest.crawl_queue, harvest.crawl_runs, harvest.responses)
    written |= _write_all({name: getattr(h, table) for name, table in JOINED_DIMENSIONS.items()} | {
        "row_count_check": h.catalog_count_check(), "unmatched_keys": h.unmatched, "rejected_records": h.rejects,
        "blocks_without_code": h.blocks_without_code, "resume_requests": resume_stopped_run(*plan), "resumed_runs": resumed_runs(*plan)}, out)
    written["latest_responses"] = h.latest

    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        # range-partitioned and sorted: the part files, read in name order, hold the rows in order
        list(pool.map(lambda name: csv_sink(sort_by_id(written[name], *ORDER[name]), os.path.join(out, "csv", name)),
                      PAGE_DIMENSIONS | JOINED_DIMENSIONS))
        counts = [(name, os.path.join(out, name), rows) for name, rows in zip(written, pool.map(DataFrame.count, written.values()))]
    if strict:
        quality.enforce_row_count(written["row_count_check"])
    if fail_on_unmatched:
        quality.fail_on_rows(written["unmatched_keys"], "publishing run")
    return spark.createDataFrame(counts, "table_name string, path string, rows long")


# --- SQL views ---------------------------------------------------------------------------------------------

VIEWS = {"raj": "regions", "cj": "circuits", "comarcas": "district_circuits",
         "municipio_search": "municipality_catalog", "municipio_detalhes": "municipality_details",
         "imovel_detalhes": "building_details"}

# The dimensions written in SQL over the views above.
DIMENSION_SQL = {
    "df_municipio": """
        WITH base AS (
            SELECT DISTINCT id_municipio_tjsp, municipio_tjsp, comarca_tjsp, comarca_sede FROM municipio_detalhes),
        m AS (
            SELECT b.*, s.id_municipio_ibge, s.municipio_tjsp_corrigido
            FROM base b LEFT JOIN municipio_search s ON s.id_municipio_tjsp = b.id_municipio_tjsp),
        seats AS (
            SELECT DISTINCT comarca_tjsp, id_municipio_ibge AS id_comarca_ibge,
                   municipio_tjsp_corrigido AS comarca_tjsp_corrigido
            FROM m WHERE comarca_sede = 1)
        SELECT DISTINCT m.id_municipio_ibge, m.id_municipio_tjsp, seats.id_comarca_ibge, m.municipio_tjsp,
               m.municipio_tjsp_corrigido, m.comarca_tjsp, seats.comarca_tjsp_corrigido, m.comarca_sede
        FROM m LEFT JOIN seats ON seats.comarca_tjsp = m.comarca_tjsp""",
    "df_comarca": """
        SELECT DISTINCT s.id_municipio_ibge AS id_comarca_ibge, c.id_cj, d.comarca_tjsp,
               s.municipio_tjsp_corrigido AS comarca_tjsp_corrigido
        FROM municipio_detalhes d
        LEFT JOIN municipio_search s ON s.id_municipio_tjsp = d.id_municipio_tjsp
        LEFT JOIN comarcas c ON c.comarca_tjsp = d.comarca_tjsp
        WHERE d.comarca_sede = 1""",
    "df_imovel": """
        SELECT i.id_imovel, s.id_municipio_ibge, s.id_municipio_tjsp, i.imovel, i.telefone, i.fax, i.email,
               i.dist_capital, i.tensao_eletrica, i.endereco_lougradouro AS lougradouro, i.endereco_cep AS cep,
               s.municipio_tjsp_corrigido, i.endereco_uf AS uf, i.num_varas_instaladas
        FROM imovel_detalhes i LEFT JOIN municipio_search s ON s.municipio_tjsp = i.endereco_municipio""",
    "df_cj": "SELECT * FROM cj",
    "df_raj": "SELECT * FROM raj",
}


def register_views(spark: SparkSession, h: Hierarchy) -> None:
    """Expose the six extracted tables as temporary views under their fixed names."""
    for view, table in VIEWS.items():
        getattr(h, table).createOrReplaceTempView(view)


def sql_views(spark: SparkSession, folder: str, statement: str = "df_municipio") -> DataFrame:
    """Register the views and run one dimension statement (default: the municipality dimension)."""
    ship_package(spark)
    register_views(spark, Hierarchy(Harvest.read(spark, folder)))
    return spark.sql(DIMENSION_SQL[statement])


# --- CSV ------------------------------------------------------------------------------------------------

CORRECTIONS_SCHEMA = "correction_id long, set_name string, position int, wrong string, fixed string"
BUILDING_CATALOG_SCHEMA = "id_imovel long, imovel_tjsp string"


def csv_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the correction sets as CSV into a new folder and return the file read back."""
    out = os.path.join(output_dir(spark, "csv"), "corrections")
    csv_sink(Harvest.read(spark, folder).corrections, out)
    return csv_scan(spark, out, CORRECTIONS_SCHEMA)


def csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the building catalog as CSV and read it back with its declared schema."""
    ship_package(spark)
    out = os.path.join(output_dir(spark, "csv"), "building_catalog")
    csv_sink(Hierarchy(Harvest.read(spark, folder)).building_catalog, out)
    return csv_scan(spark, out, BUILDING_CATALOG_SCHEMA)
