"""Job entry points: each takes a session and the folder holding the harvest tables and returns a lazy
DataFrame with the published columns. Jobs that write (CSV, publishing, fetching, streaming) put their
output in a new folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions import text as T
from dirharvest.functions.formats import read_formats
from dirharvest.functions.unicode import ascii_fold as fold_ascii
from dirharvest.functions.unicode import strip_accents as remove_accents
from dirharvest.operators import (
    agreement, buildings, clean, coverage, linkage, monitor, ordering, placement, quality, reconcile, requests, responses, rules,
    suggestions, summary, terms,
)
from dirharvest.operators import extract as X
from dirharvest.operators.corrections import replace_values as apply_values
from dirharvest.operators.corrections import apply_substring_set
from dirharvest.plans import directory
from dirharvest.plans.hierarchy import Hierarchy
from dirharvest.session import output_dir, ship_package
from dirharvest.sources.tables import Harvest, of_folder


def harvest(spark: SparkSession, folder: str) -> Harvest:
    ship_package(spark)
    return Harvest.read(spark, folder)


def hierarchy(spark: SparkSession, folder: str) -> Hierarchy:
    return Hierarchy(harvest(spark, folder))


def _write_new(spark: SparkSession, job: str, name: str, table: DataFrame) -> DataFrame:
    """``table`` written to a new folder of the job and read back."""
    path = os.path.join(output_dir(spark, job), name)
    table.write.parquet(path)
    return spark.read.parquet(path)


# --- response log ---------------------------------------------------------------------------------------

def latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.latest_responses(harvest(spark, folder).responses)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return responses.distinct_rows(harvest(spark, folder).responses)


def body_changes(spark: SparkSession, folder: str) -> DataFrame:
    return responses.body_changes(harvest(spark, folder).attempts)


def fetch_attempts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The response log without its bodies, written to ``path``, which must not exist yet (default: a new table).
    Once the setting ``spark.dirharvest.attempts`` names it, monitoring and planning read no body; write a new one when the
    log has grown."""
    path = path or os.path.join(output_dir(spark, "attempts"), "attempts")
    rows = responses.attempts(harvest(spark, folder).responses).distinct()
    of_folder(rows, folder).write.parquet(path)
    return spark.read.parquet(path)


def fetch_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.fetch_status_daily(harvest(spark, folder).attempts)


def recent_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """About how many distinct keys each endpoint was asked for in the last 1, 7 and 30 days, from one written sketch per day."""
    sketches = monitor.daily_key_sketches(harvest(spark, folder).attempts)
    return monitor.recent_distinct_keys(_write_new(spark, "sketches", "daily_key_sketches", sketches))


def answer_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Every field, label and element of the site's answers, with when it was first and last seen."""
    rows = responses.successful(harvest(spark, folder).responses).select("endpoint", "fetched_at", "fetch_id", "body")
    return monitor.answer_formats(_write_new(spark, "formats", "answer_items", read_formats(rows)))


def crawl_run_report(spark: SparkSession, folder: str) -> DataFrame:
    h = harvest(spark, folder)
    return monitor.crawl_run_report(h.attempts, h.crawl_queue, h.crawl_runs)


# --- request queue --------------------------------------------------------------------------------------

def valid_keys(spark: SparkSession, folder: str) -> DataFrame:
    return requests.valid_keys(harvest(spark, folder).crawl_queue)


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.build_requests(requests.valid_keys(harvest(spark, folder).crawl_queue))


def id_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of building and sector page ids that are still untried, up to the largest id the harvest has seen: a search
    reveals only some ids."""
    h = hierarchy(spark, folder)
    searches = {config.BUILDING_PAGE: config.BUILDING_SEARCH, config.SECTOR_PAGE: config.SECTOR_SEARCH}
    return requests.id_range_scan(h.harvest.crawl_queue, h.harvest.attempts, h.hits, searches)


def unseen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How many municipalities, buildings and sectors the site probably has, by how many searches found each known one."""
    searches = hierarchy(spark, folder).latest.where(F.col("endpoint").isin(list(config.AUTOCOMPLETE_ENDPOINTS)))
    return coverage.unseen_ids(X.parse_hits(searches)[0], "endpoint", "key", "id")


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    h = harvest(spark, folder)
    return requests.pending_requests(h.crawl_queue, h.attempts)


def refetch_plan(spark: SparkSession, folder: str, budget: int = 1000, as_of=None) -> DataFrame:
    """The known pages to fetch again within a budget of requests, those most likely to have changed first."""
    return requests.refetch_plan(harvest(spark, folder).attempts, budget, as_of)


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    h = harvest(spark, folder)
    return requests.resume_stopped_run(h.crawl_queue, h.crawl_runs, h.attempts)


def count_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.count_distinct_values(harvest(spark, folder).crawl_queue)


def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    return clean.trim_strings(harvest(spark, folder).crawl_queue)


# Default conforming of the request queue: id, endpoint, key; 'priority' is absent and skipped.
QUEUE_CONFORM = [("request_id", "id"), ("endpoint", "endpoint"), ("key", "key"), ("priority", "priority")]


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.conform_columns(harvest(spark, folder).crawl_queue, QUEUE_CONFORM, {"origin": "queue"})


# --- JSON sources ---------------------------------------------------------------------------------------

def registry_scan(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    h.check_registry_complete()
    return h.registry


def autocomplete_hits(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).hits


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    log = harvest(spark, folder).responses
    rows = (log.where((F.col("endpoint") == config.MUNICIPALITY_SEARCH) & responses.is_success())
            .select("fetch_id", "endpoint", "run_id", "key", "body").distinct())
    hits, _ = X.parse_hits(rows, keep=("endpoint", "run_id", "key"))
    return hits.select("run_id", "key", "id", "name")


def _search_names(h: Hierarchy) -> DataFrame:
    return h.hits.where(F.col("endpoint") == config.MUNICIPALITY_SEARCH).select(F.col("name")).distinct()


def ascii_fold(spark: SparkSession, folder: str) -> DataFrame:
    return _search_names(hierarchy(spark, folder)).select("name", fold_ascii("name").alias("folded"))


def strip_accents(spark: SparkSession, folder: str) -> DataFrame:
    return _search_names(hierarchy(spark, folder)).select("name", remove_accents("name").alias("stripped"))


def replace_values(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    return apply_values(_search_names(h), "name", h.corrections, config.SET_MUNICIPALITY, output="fixed")


def collapse_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    rows = h.latest.where(F.col("endpoint").isin(list(config.AUTOCOMPLETE_ENDPOINTS)))
    elements = rows.select(F.explode(X.json_array("body", "struct<Descricao:string>")).alias("_h"))
    texts = elements.select(F.col("_h.Descricao").alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", T.collapse_whitespace("text").alias("collapsed"))


def max_name_length(spark: SparkSession, folder: str) -> DataFrame:
    return terms.max_name_length(hierarchy(spark, folder).registry, "municipio_nome")


def name_prefix_terms(spark: SparkSession, folder: str) -> DataFrame:
    return terms.name_prefix_terms(hierarchy(spark, folder).registry, "municipio_nome")


def word_prefix_terms(spark: SparkSession, folder: str) -> DataFrame:
    names = hierarchy(spark, folder).municipality_details.select("imovel").distinct()
    return terms.word_prefix_terms(names, "imovel")


def sector_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Prefixes of the building names as search terms for sectors, flagged as planned and as answered."""
    h = hierarchy(spark, folder)
    names = h.municipality_details.select("imovel").distinct().where(F.length("imovel") >= 3)
    found = terms.name_prefix_terms(names, "imovel")
    return requests.flag_terms(found, config.SECTOR_SEARCH, h.harvest.crawl_queue, h.harvest.attempts)


def fewest_search_terms(spark: SparkSession, folder: str, max_hits: int = 10) -> DataFrame:
    """The fewest prefix searches that reach every registry municipality when a search returns ``max_hits`` names."""
    return terms.fewest_search_terms(hierarchy(spark, folder).registry, "municipio_nome", max_hits)


def next_search_terms(spark: SparkSession, folder: str, max_hits: int = config.MAX_HITS) -> DataFrame:
    """The searches to send next: those whose answers were cut off, made longer by one letter."""
    answers = terms.search_answers(harvest(spark, folder).responses)
    return terms.next_search_terms(_write_new(spark, "search-terms", "answers", answers), max_hits)


def unfetched_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Generated search terms that were never planned or never fetched successfully: municipality name
    prefixes for the municipality search and building-name word prefixes for the building search, each
    flagged as planned and as fetched. A gap here is a hole in the enumeration behind the ten-hit cap."""
    h = hierarchy(spark, folder)
    names = terms.name_prefix_terms(h.registry, "municipio_nome").select(
        F.lit(config.MUNICIPALITY_SEARCH).alias("endpoint"), "term")
    words = terms.word_prefix_terms(h.municipality_details.select("imovel").distinct(), "imovel").select(
        F.lit(config.BUILDING_SEARCH).alias("endpoint"), "term")
    return requests.unfetched_terms(names.unionByName(words), h.harvest.crawl_queue, h.harvest.attempts)

# --- hierarchy page -------------------------------------------------------------------------------------

def extract_region_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).region_blocks


def extract_region_items(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).region_items.select("key", "block_no", "item_no", "raj_sigla", "item")


def regions(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.sort_by_id(hierarchy(spark, folder).regions, "id_raj")


def circuits(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.sort_by_id(hierarchy(spark, folder).circuits, "id_cj", "id_raj", "cj_sigla")


def district_circuits(spark: SparkSession, folder: str) -> DataFrame:
    from dirharvest.functions.unicode import nfkd
    dc = hierarchy(spark, folder).district_circuits
    return dc.orderBy(nfkd("comarca_tjsp").asc_nulls_last(), F.col("comarca_tjsp").asc_nulls_last(), "id_cj")


def sort_by_nfkd(spark: SparkSession, folder: str) -> DataFrame:
    names = hierarchy(spark, folder).district_circuits.select("comarca_tjsp").distinct()
    return ordering.sort_by_nfkd(names, "comarca_tjsp")


def between_parentheses(spark: SparkSession, folder: str) -> DataFrame:
    texts = hierarchy(spark, folder).region_blocks.select(F.col("email").alias("text")).distinct()
    return texts.select("text", T.between_parentheses("text").alias("inner"))


def label_value(spark: SparkSession, folder: str) -> DataFrame:
    texts = hierarchy(spark, folder).region_blocks.select(F.col("director").alias("text")).distinct()
    return texts.select("text", T.label_value("text").alias("value"))


def split_title(spark: SparkSession, folder: str) -> DataFrame:
    titles = hierarchy(spark, folder).region_blocks.select("title").distinct()
    code, name, full = T.split_title("title")
    return titles.select("title", code.alias("code"), name.alias("name"), full.alias("full"))


def split_last(spark: SparkSession, folder: str) -> DataFrame:
    items = hierarchy(spark, folder).region_items.select("item").distinct()
    before, after = T.split_last("item")
    return items.select("item", before.alias("before"), after.alias("after"))


def digits_to_id(spark: SparkSession, folder: str) -> DataFrame:
    items = hierarchy(spark, folder).region_items
    _, after = T.split_last("item")
    labels = items.select(after.alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select("label", T.digits_to_id("label").alias("id"))


def replace_patterns(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    items = h.region_items.select("item").distinct()
    return apply_substring_set(items, "item", "fixed", h.corrections, config.SET_DISTRICT)


# --- municipalities -------------------------------------------------------------------------------------

def reconcile_registry(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).reconciled


def municipality_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).municipality_catalog


def check_row_count(spark: SparkSession, folder: str, expected: int | None = None, strict: bool = False) -> DataFrame:
    """Compares the catalog's row count with ``expected``, by default the registry's; ``strict`` fails on a difference."""
    report = hierarchy(spark, folder).catalog_count_check(expected)
    if strict:
        quality.enforce_row_count(report)
    return report


def filter_text(spark: SparkSession, folder: str) -> DataFrame:
    return clean.filter_text(hierarchy(spark, folder).municipality_catalog, "municipio_tjsp", "São", "Mirim|do Sul")


def extract_jurisdiction(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).jurisdiction


def extract_building_names(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).building_names


def municipality_details(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).municipality_details


def link_building_names(spark: SparkSession, folder: str) -> DataFrame:
    """The building id behind each building name on the municipality pages."""
    h = hierarchy(spark, folder)
    return linkage.link_building_names(h.municipality_details, h.dim_building, h.corrections)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return clean.filter_equals(hierarchy(spark, folder).municipality_details, "comarca_sede", 1)


def join_by_id(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    return reconcile.join_by_id(h.municipality_details, h.municipality_catalog).select(
        "id_municipio_tjsp", "raj", "municipio_tjsp", "comarca_tjsp", "comarca_sede", "imovel",
        "id_municipio_ibge", "municipio_tjsp_corrigido")


def join_by_name(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    names = h.municipality_details.select("comarca_tjsp").distinct()
    right = h.district_circuits.select(F.col("comarca_tjsp").alias("_district"), "id_cj")
    return reconcile.join_by_name(names, right, "comarca_tjsp", "_district").select("comarca_tjsp", "id_cj")


def resolve_seat(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.resolve_seat(hierarchy(spark, folder).municipality_details)


def match_key(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    names = (h.district_circuits.select(F.col("comarca_tjsp").alias("name"))
             .unionByName(h.municipality_catalog.select(F.col("municipio_tjsp").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return reconcile.with_match_key(names, "name", h.corrections, "key")


def suggest_corrections(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """The nearest registry names of every place name that the registry lacks, beside the hand-kept fix."""
    h = hierarchy(spark, folder)
    names = (_search_names(h).unionByName(h.building_details.select(F.col("endereco_municipio").alias("name")))
             .unionByName(h.district_circuits.select(F.col("comarca_tjsp").alias("name"))))
    return suggestions.suggest_corrections(names, h.registry.select(F.col("municipio_nome").alias("name")), h.corrections,
                                           max_distance)


def learned_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling rules that the hand-kept fixes of whole names have in common, with the registry names that would be exceptions."""
    h = hierarchy(spark, folder)
    pairs = h.corrections.where(F.col("set_name").isin(config.SET_REGISTRY, config.SET_MUNICIPALITY))
    return rules.learn_rules(pairs, h.registry.select("municipio_nome"))


def dim_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).dim_municipality


def dim_district(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).dim_district


def hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Districts that the site's pages place in different circuits or regions."""
    h = staged_hierarchy(spark, folder, "conflicts")
    claims = agreement.district_claims(h.district_circuits, h.circuits, merge_building_pages(spark, folder), h.municipality_details)
    return agreement.hierarchy_conflicts(claims)


def district_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The judicial level of every district, as most of its court buildings show it."""
    h = hierarchy(spark, folder)
    return agreement.district_levels(h.dim_district, h.building_details)


def head_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    dim = hierarchy(spark, folder).dim_municipality
    order = ["id_municipio_tjsp", "id_municipio_ibge", "municipio_tjsp_corrigido", "comarca_tjsp", "comarca_sede",
             "id_comarca_ibge", "municipio_tjsp", "comarca_tjsp_corrigido"]
    return ordering.head_tail(dim, n, order).select("end", "id_municipio_tjsp", "id_municipio_ibge",
                                                    "municipio_tjsp_corrigido")


# --- buildings ------------------------------------------------------------------------------------------

def building_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).sorted_building_catalog()


def sort_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).sorted_building_catalog()


def extract_building_fields(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).building_fields


def drop_placeholder_rows(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).building_records.drop("endpoint", "key")


def strip_terminator(spark: SparkSession, folder: str) -> DataFrame:
    fields = hierarchy(spark, folder).building_fields
    values = fields.select(F.explode(F.array("telefone", "fax", "email")).alias("value")).distinct()
    return values.select("value", T.strip_one_terminator("value").alias("one"),
                         T.strip_all_terminators("value").alias("all"))


def split_address(spark: SparkSession, folder: str) -> DataFrame:
    addresses = hierarchy(spark, folder).building_fields.select("endereco").distinct()
    parts = T.split_address("endereco")
    return addresses.select("endereco", *[parts[c].alias(c) for c in ("lougradouro", "cep", "municipio", "uf")],
                            parts["parts"].alias("parts"), (parts["parts"] > 3).alias("extra"))


def first_number(spark: SparkSession, folder: str) -> DataFrame:
    texts = hierarchy(spark, folder).building_fields.select(F.col("dist_capital").alias("text")).distinct()
    return texts.select("text", T.first_number("text").alias("number"))


def to_integer(spark: SparkSession, folder: str) -> DataFrame:
    texts = hierarchy(spark, folder).building_fields.select(F.col("num_varas").alias("text")).distinct()
    return texts.select("text", T.to_integer("text").alias("value")).withColumn("ok", F.col("value").isNotNull())


def building_details(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.sort_by_id(hierarchy(spark, folder).building_details, "id_imovel")


def building_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each building's record with its time span, written to a new table."""
    return _write_new(spark, "history", "building_history", buildings.building_history(harvest(spark, folder).responses))


def merge_building_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One record per building from both kinds of building page, written to a new folder beside the rejected pages."""
    h = harvest(spark, folder)
    fields = _write_new(spark, "buildings", "page_fields", buildings.page_fields(h.responses, h.building_answers))
    _write_new(spark, "buildings", "rejected_pages", buildings.page_rejects(fields).distinct())
    return _write_new(spark, "buildings", "merged_buildings", buildings.merge_pages(fields))


def dim_building(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).dim_building


def join_by_match_key(spark: SparkSession, folder: str) -> DataFrame:
    h = hierarchy(spark, folder)
    return reconcile.join_by_match_key(h.building_details, h.municipality_catalog, h.corrections)


# --- sectors --------------------------------------------------------------------------------------------

def sector_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.sort_by_id(hierarchy(spark, folder).sector_catalog, "id_setor", "setor_tjsp")


def split_sector_label(spark: SparkSession, folder: str) -> DataFrame:
    labels = hierarchy(spark, folder).sector_catalog.select(F.col("setor_tjsp").alias("label")).distinct()
    setor, unidade = T.split_sector_label("label")
    return labels.select("label", setor.alias("setor"), unidade.alias("unidade"))


def extract_sector_map(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).sector_map


def extract_sector_fields(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy(spark, folder).sector_fields


def sector_details(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.sort_by_id(hierarchy(spark, folder).sector_details, "id_setor")


def dim_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Sector dimension: each sector with its building and the building's municipality."""
    return hierarchy(spark, folder).dim_sector


def sector_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """The building of every sector, from sector pages, buildings' lists of sectors and search labels. Lists and elements that
    can't be read are written as a table of rejects in the shared folder."""
    h = hierarchy(spark, folder)
    listed, bad = placement.listed_sectors(h.harvest.responses, h.harvest.building_answers)
    _write_new(spark, "sector-lists", "rejected_lists", bad)
    on_page = h.sector_details.select("id_setor", F.col("id_unidade").alias("id_imovel"))
    return placement.place_sectors(on_page, listed, placement.searched_sectors(h.sector_catalog, h.building_catalog))


def court_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The whole hierarchy in one table, from sector up to region, written to a new folder."""
    return directory.write_directory(harvest(spark, folder), output_dir(spark, "directory"))


def directory_changes(spark: SparkSession, folder: str, since=None, until=None) -> DataFrame:
    """Rows added to and removed from the court directory between two moments, by default since the last crawl run began."""
    h = harvest(spark, folder)
    since = h.crawl_runs.agg(F.max("started_at")).first()[0] if since is None else since
    until = h.responses.agg(F.max("fetched_at")).first()[0] if until is None else until
    moments = [F.lit(moment).cast("timestamp_ntz") for moment in (since, until)]
    return directory.write_changes(h, *moments, output_dir(spark, "changes"))


def hierarchy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities, buildings, courts and sectors of each region, circuit and district, and in all."""
    return summary.hierarchy_summary(court_directory(spark, folder))


# --- checks ---------------------------------------------------------------------------------------------

def staged_hierarchy(spark: SparkSession, folder: str, job: str) -> Hierarchy:
    """The hierarchy over a latest view written once (partitioned by endpoint) into a new folder under the
    shared folder, for jobs that read many page types: one scan of the log instead of one per page type."""
    return Hierarchy.staged(harvest(spark, folder), os.path.join(output_dir(spark, job), "latest_responses"))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    return staged_hierarchy(spark, folder, "rejects").rejects


def unmatched_keys(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Rows without a join partner; with ``fail`` any such row is a failure."""
    misses = staged_hierarchy(spark, folder, "unmatched").unmatched
    if fail:
        quality.fail_on_rows(misses, "unmatched keys")
    return misses


# --- writers: CSV, SQL views, publishing, fetching, streaming -----------------------------------------------

def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    from dirharvest.plans.publish import csv_sink_job
    return csv_sink_job(spark, folder)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    from dirharvest.plans.publish import csv_scan_job
    return csv_scan_job(spark, folder)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    from dirharvest.plans.publish import sql_views as run_views
    return run_views(spark, folder)


def publish_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    from dirharvest.plans.publish import publish_hierarchy as publish
    return publish(spark, folder)


def _transport(spark: SparkSession):
    """The HTTP transport to the sites that the session names; without an address nothing is sent."""
    from dirharvest.sources.http import UrlTransport
    return UrlTransport(spark.conf.get("spark.dirharvest.fetch.site", None), spark.conf.get("spark.dirharvest.fetch.registry", None))


def _known_responses(spark: SparkSession, h: Harvest, log: str | None) -> DataFrame:
    """The harvest's attempts and those that earlier runs appended to ``log``, if there are any."""
    from pyspark.errors import AnalysisException
    if log is None:
        return h.attempts
    try:
        return h.attempts.unionByName(responses.attempts(spark.read.parquet(log)))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return h.attempts


def refresh_responses(spark: SparkSession, folder: str, log: str | None = None, as_of=None, max_age=None,
                      transport=None) -> DataFrame:
    """One refresh run: each valid planned request with its outcome, 'reused', 'fetched', 'failed' or 'not sent'.

    New attempts, failed ones too, are appended to the response log ``log`` (default: the setting
    ``spark.dirharvest.fetch.log``), which the next run reads beside the harvest. Requests are sent only when the setting
    ``spark.dirharvest.fetch.site`` names a site or a ``transport`` is given.
    """
    from datetime import timedelta

    h, log = harvest(spark, folder), log or spark.conf.get("spark.dirharvest.fetch.log", None)
    age = timedelta(days=config.DEFAULT_MAX_AGE_DAYS) if max_age is None else max_age
    plan = requests.refresh_plan(h.crawl_queue, _known_responses(spark, h, log), as_of, age)
    known = plan.where(F.col("fetch_id").isNotNull()).select("endpoint", "key", F.lit("reused").alias("outcome"), "fetch_id", "fetched_at")
    asked = plan.where(F.col("fetch_id").isNull()).select("endpoint", "key")
    if transport is None and not spark.conf.get("spark.dirharvest.fetch.site", None):
        none = F.lit(None)
        return known.unionByName(asked.select("endpoint", "key", F.lit("not sent").alias("outcome"), none.cast("long").alias("fetch_id"),
                                              none.cast("timestamp_ntz").alias("fetched_at")))
    known = known.checkpoint()  # the log grows below, and the outcome is that of the log before
    new = _fetch(spark, requests.build_requests(asked), log, transport)
    outcome = F.when(responses.is_success(), F.lit("fetched")).otherwise(F.lit("failed"))
    return known.unionByName(new.select("endpoint", "key", outcome.alias("outcome"), "fetch_id", "fetched_at"))


def fetch_responses(spark: SparkSession, folder: str, transport=None, partitions: int | None = None) -> DataFrame:
    """Fetch every pending planned request (valid, without a fresh success) and append the answers to the response log
    that the setting ``spark.dirharvest.fetch.log`` names, by default a new one; failures are kept as rows and the batch
    goes on. Without a site in ``spark.dirharvest.fetch.site`` nothing is sent and each request fails."""
    h, log = harvest(spark, folder), spark.conf.get("spark.dirharvest.fetch.log", None)
    pending = requests.pending_requests(h.crawl_queue, _known_responses(spark, h, log))
    return _fetch(spark, requests.build_requests(pending), log, transport, partitions)


def _fetch(spark: SparkSession, pending: DataFrame, log: str | None, transport, partitions: int | None = None) -> DataFrame:
    """Sends the requests, appends the attempts to ``log`` and returns them."""
    import uuid

    from dirharvest.sources.http import fetch_into

    out = log or os.path.join(output_dir(spark, "fetch"), "responses")
    # requests in flight at once, whatever the cluster size: the site sets the limit (default 32)
    concurrency = int(spark.conf.get("spark.dirharvest.fetch.concurrency", "32"))
    parts = partitions or min(concurrency, int(spark.conf.get("spark.dirharvest.fetch.partitions",
                                                              str(spark.sparkContext.defaultParallelism))))
    threads = -(-concurrency // parts)
    # optional pacing: at most one request start per partition every ``minInterval`` seconds
    interval = float(spark.conf.get("spark.dirharvest.fetch.minInterval", "0"))
    run_id = f"fetch-{uuid.uuid4().hex[:12]}"
    return fetch_into(pending, out, run_id, transport or _transport(spark), parts, interval, threads)


def _stream_source(folder: str) -> str:
    for candidate in ("responses", "responses.parquet"):
        path = os.path.join(folder, candidate)
        if os.path.isdir(path):
            return path
    # a single Parquet file: a glob that matches only it (a stream source must name a folder or a glob)
    return os.path.join(folder, "responses[.]parquet")


def _run_stream(spark: SparkSession, folder: str) -> str:
    from dirharvest.streaming.responses import fold, start

    ship_package(spark)
    base = output_dir(spark, "stream")
    out = os.path.join(base, "out")
    files = int(spark.conf.get("spark.dirharvest.stream.filesPerBatch", "200"))
    start(spark, _stream_source(folder), out, os.path.join(base, "checkpoint"), max_files_per_trigger=files).awaitTermination()
    fold(spark, out)
    return out


def stream_latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    from dirharvest.streaming.responses import resolved_latest
    return resolved_latest(spark, _run_stream(spark, folder))


def stream_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    from dirharvest.streaming.responses import resolved_rejects
    out = _run_stream(spark, folder)
    return resolved_rejects(spark, out, harvest(spark, folder).corrections)
