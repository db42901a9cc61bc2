"""Record extraction from the latest responses: JSON answers with ``from_json``, HTML pages with one
Arrow-batched read per page (``functions.html.read_pages``) followed by native rules.

Every extractor returns ``(rows, rejects)``. Rejects have the columns of ``REJECT_COLUMNS`` and let a
batch go on when a page is malformed; ``operators.quality.rejected_records`` gathers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.html import read_pages
from dirharvest.functions.text import is_plain_integer, strip_all_terminators, title_code, trim_ws
from dirharvest.operators.corrections import replace_values
from dirharvest.operators.responses import is_success

REJECT_COLUMNS = ("endpoint", "key", "stage", "reason")

_HIT_SCHEMA = "struct<Codigo:string,Descricao:string>"
_REGISTRY_SCHEMA = "struct<id:string,nome:string>"


def rejects(df: DataFrame, stage: str, reason) -> DataFrame:
    """Reject rows for the (endpoint, key) of ``df``; ``reason`` is a literal or a Column."""
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return df.select("endpoint", "key", F.lit(stage).alias("stage"), reason_col.alias("reason"))


def id_key(positive: bool = False) -> Column:
    """The trimmed key as a long when it is a plain decimal integer (and > 0 when ``positive``)."""
    k = trim_ws("key")
    value = F.when(is_plain_integer(k), k.try_cast("long"))
    return F.when(value > 0, value) if positive else value


# --- JSON answers -------------------------------------------------------------------------------------

def json_array(body, element: str) -> Column:
    """A JSON array's elements as ``element`` (a type), NULL unless the text is an array. JSON readers also take a lone
    object for an array of one, so the first character decides."""
    text = trim_ws(body)
    return F.when(text.startswith("["), F.from_json(text, f"array<{element}>"))


def parse_hits(rows: DataFrame, keep=("endpoint", "key")) -> tuple[DataFrame, DataFrame]:
    """Autocomplete answers to hits (``keep`` columns, id, name, raw_name).

    The JSON string "listaVazia" means no hits and is no rejection; a body that is not a JSON array is
    rejected ('not json'); an element whose Codigo is missing or not an integer is rejected ('bad code').
    ``Codigo`` is read as text, so both JSON numbers and quoted digits work; the name is trimmed.
    """
    parsed = rows.select(*keep, json_array("body", "string").alias("_hits"),
                         (trim_ws("body") == config.EMPTY_HITS).alias("_empty"))
    bad_body = rejects(parsed.where(F.col("_hits").isNull() & ~F.col("_empty")), "parse", "not json")
    elements = parsed.where(F.col("_hits").isNotNull()).select(
        *keep, F.explode("_hits").alias("_element"))
    # an element that is no object has no code
    elements = elements.withColumn("_h", F.from_json("_element", _HIT_SCHEMA))
    code = F.col("_h.Codigo")
    elements = elements.withColumn(
        "id", F.when(code.rlike(r"^[0-9]+\z"), code.try_cast("long")))
    hits = elements.where(F.col("id").isNotNull()).select(
        *keep, "id", trim_ws("_h.Descricao").alias("name"), F.col("_h.Descricao").alias("raw_name"))
    bad_code = rejects(elements.where(F.col("id").isNull()), "parse", "bad code")
    return hits, bad_body.unionByName(bad_code)


def autocomplete_hits(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per distinct (endpoint, id, name) of the three autocomplete endpoints, with the smallest
    key (by code point) whose answer held it."""
    rows = latest.where(F.col("endpoint").isin(list(config.AUTOCOMPLETE_ENDPOINTS)))
    hits, bad = parse_hits(rows)
    return hits.groupBy("endpoint", "id", "name").agg(F.min("key").alias("key")), bad


def registry_rows(latest: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry pages to (id_municipio, municipio_nome), registry spelling fixes applied."""
    rows = latest.where(F.col("endpoint") == config.REGISTRY).select(
        "endpoint", "key", json_array("body", _REGISTRY_SCHEMA).alias("_items"))
    bad = rejects(rows.where(F.col("_items").isNull()), "parse", "not json")
    items = rows.where(F.col("_items").isNotNull()).select(F.inline("_items"))
    items = items.select(F.col("id").try_cast("long").alias("id_municipio"), F.col("nome").alias("municipio_nome"))
    fixed = replace_values(items, "municipio_nome", corrections, config.SET_REGISTRY)
    return fixed.distinct(), bad


def registry_keys_without_success(responses: DataFrame) -> DataFrame:
    """Registry page keys that have only failed fetches."""
    reg = responses.where(F.col("endpoint") == config.REGISTRY)
    return reg.groupBy("key").agg(F.max(is_success().cast("int")).alias("_ok")).where(F.col("_ok") == 0).select("key")


# --- hierarchy page -------------------------------------------------------------------------------------

def hierarchy_pages(latest: DataFrame, keep=()) -> DataFrame:
    """Hierarchy pages read once: endpoint, key, fetch position, the columns ``keep`` and the ``_blocks`` array."""
    rows = latest.where(F.col("endpoint") == config.HIERARCHY).select(
        "endpoint", "key", "fetched_at", "fetch_id", *keep, "body")
    return read_pages(rows, "hierarchy", "_blocks")


def region_blocks(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Region blocks of the hierarchy pages: key, block_no, title, director, email, the page's fetch
    position (fetched_at, fetch_id) and the raw list items. A block with fewer than three ``p`` is rejected
    alone ('bad block')."""
    blocks = pages.select("endpoint", "key", "fetched_at", "fetch_id",
                          F.posexplode("_blocks").alias("_pos", "_b"))
    ok = F.col("_b.n_paragraphs") >= 3
    bad = rejects(blocks.where(~ok), "parse", "bad block")
    good = blocks.where(ok).select(
        "endpoint", "key", (F.col("_pos") + 1).cast("int").alias("block_no"),
        trim_ws(F.get("_b.paragraphs", 0)).alias("title"),
        trim_ws(F.get("_b.paragraphs", 1)).alias("director"),
        trim_ws(F.get("_b.paragraphs", 2)).alias("email"),
        "fetched_at", "fetch_id", F.col("_b.items").alias("_items"))
    return good, bad


def region_items(blocks: DataFrame) -> DataFrame:
    """One row per list item of each accepted block: key, block_no, item_no, raj_sigla, item."""
    return blocks.select("endpoint", "key", "block_no", "title", "fetched_at", "fetch_id",
                         F.posexplode("_items").alias("_pos", "_item")).select(
        "endpoint", "key", "block_no", (F.col("_pos") + 1).cast("int").alias("item_no"),
        title_code("title").alias("raj_sigla"), trim_ws("_item").alias("item"), "fetched_at", "fetch_id")


# --- municipality pages ---------------------------------------------------------------------------------

def listing_pages(latest: DataFrame, keep=()) -> DataFrame:
    """Municipality pages with a positive integer key, read once: headings and spans, after the columns ``keep``."""
    pages = latest.where(F.col("endpoint") == config.MUNICIPALITY_PAGE).withColumn("id_municipio_tjsp", id_key(positive=True))
    rows = pages.where(F.col("id_municipio_tjsp").isNotNull()).select("endpoint", "key", "id_municipio_tjsp", *keep, "body")
    return read_pages(rows, "listing", "_page")


def jurisdiction(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Heading of each municipality page to municipality, district, region and seat flag.

    A page must hold exactly one ``h4`` ('no heading', 'several headings' otherwise). The region is the text after the
    last ' - ', the place is the text before the first one, without any 'Município '. In the place, the municipality comes
    before the first member or seat phrase and the district after the last one; without a phrase both are the whole place.
    A seat is a page whose two names are equal.
    """
    n = F.size("_page.headings")
    bad = rejects(pages.where(n != 1), "parse",
                  F.when(n == 0, F.lit("no heading")).otherwise(F.lit("several headings")))
    heading = F.get("_page.headings", 0)
    place = F.replace(F.substring_index(heading, " - ", 1), F.lit(config.HEADING_PREFIX), F.lit(""))
    names = F.split(place, f"{config.HEADING_MEMBER_PHRASE}|{config.HEADING_SEAT_PHRASE}")
    good = pages.where(n == 1).select(
        "endpoint", "key", "id_municipio_tjsp", "_page",
        trim_ws(F.get(names, 0)).alias("municipio_tjsp"), trim_ws(F.element_at(names, -1)).alias("comarca_tjsp"),
        trim_ws(F.substring_index(heading, " - ", -1)).alias("raj"))
    good = good.withColumn("comarca_sede", (F.col("municipio_tjsp") == F.col("comarca_tjsp")).cast("long"))
    return good, bad


def building_names(pages: DataFrame) -> DataFrame:
    """One row per ``span`` of each municipality page: id_municipio_tjsp, span_no, imovel (trimmed)."""
    return pages.select("id_municipio_tjsp", F.posexplode("_page.spans").alias("_pos", "_span")).select(
        "id_municipio_tjsp", (F.col("_pos") + 1).cast("int").alias("span_no"), trim_ws("_span").alias("imovel"))


# --- building and sector pages ----------------------------------------------------------------------------

def _field(terms: str, label: str, part: str) -> Column:
    """``part`` of the first term whose text contains ``label`` (case-sensitive), trimmed."""
    return trim_ws(F.get(F.filter(terms, lambda t: t["term"].contains(label)), 0)[part])


def building_pages(latest: DataFrame, keep=()) -> DataFrame:
    """Building pages with an integer key, read once: endpoint, key, id_imovel, the columns ``keep`` and the ``_rec``
    struct."""
    pages = latest.where(F.col("endpoint") == config.BUILDING_PAGE).withColumn("id_imovel", id_key())
    rows = pages.where(F.col("id_imovel").isNotNull()).select("endpoint", "key", "id_imovel", *keep, "body")
    return read_pages(rows, "record", "_rec")


def building_field_rows(pages: DataFrame, keep=()) -> DataFrame:
    """Name and the ten labelled fields of each building page, as raw trimmed text, with ``_complete``
    telling whether every field was found.

    A field is the first ``span`` of the first ``dd`` under the parent of the first ``dt`` containing the
    label; a page without the name heading gets 'Sem nome'.
    """
    fields = [_field("_rec.terms", label, "span").alias(name) for label, name in config.BUILDING_LABELS]
    rows = pages.select("endpoint", "key", "id_imovel", *keep,
                        F.coalesce(trim_ws("_rec.building_name"), F.lit(config.NO_NAME)).alias("imovel"), *fields)
    complete = F.lit(True)
    for _, name in config.BUILDING_LABELS:
        complete = complete & F.col(name).isNotNull()
    return rows.withColumn("_complete", complete)


def sector_pages(latest: DataFrame, keep=()) -> DataFrame:
    """Sector pages with an integer key, read once: endpoint, key, id_setor, the columns ``keep`` and the ``_rec`` struct."""
    pages = latest.where(F.col("endpoint") == config.SECTOR_PAGE).withColumn("id_setor", id_key())
    rows = pages.where(F.col("id_setor").isNotNull()).select("endpoint", "key", "id_setor", *keep, "body")
    return read_pages(rows, "record", "_rec")


def sector_map(pages: DataFrame) -> DataFrame:
    """Each sector page to its title, building id and a label -> value map of every listed field.

    Values lose every trailing ';'; a repeated label keeps its last value.
    """
    entries = F.transform("_rec.entries", lambda e: F.struct(trim_ws(e["label"]).alias("label"),
                                                             strip_all_terminators(e["value"]).alias("value")))
    pages = pages.select("id_setor", trim_ws("_rec.sector_title").alias("setor"),
                         F.col("_rec.building_code").alias("codigo_imovel"), entries.alias("_e"))
    last_only = F.filter("_e", lambda e, i: ~F.exists(F.slice("_e", i + 2, F.size("_e") + 1),
                                                      lambda later: later["label"] == e["label"]))
    return pages.select("id_setor", "setor", "codigo_imovel", F.map_from_entries(last_only).alias("detalhes"))


def sector_fields(pages: DataFrame, keep=()) -> DataFrame:
    """Lenient fixed-field reading of sector pages: 'Sem nome' for a missing title, 'Não Encontrado' for
    any other missing part; values keep their ';'. No page is rejected. The columns ``keep`` stay."""
    cols = []
    for label, name in config.SECTOR_LABELS:
        part = "definition" if label in config.SECTOR_WHOLE_TEXT_LABELS else "span"
        cols.append(F.coalesce(_field("_rec.terms", label, part), F.lit(config.NOT_FOUND)).alias(name))
    return pages.select(
        "endpoint", "key", "id_setor", *keep,
        F.coalesce(trim_ws("_rec.sector_title"), F.lit(config.NO_NAME)).alias("setor"), *cols,
        F.coalesce(trim_ws("_rec.building_code"), F.lit(config.NOT_FOUND)).alias("codigo_imovel"))
