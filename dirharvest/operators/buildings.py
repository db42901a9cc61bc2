"""Court buildings: typed records from the labelled page fields, and the history of every building's record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.html import read_pages
from dirharvest.functions.text import first_number, split_address, strip_one_terminator, to_integer, trim_ws
from dirharvest.operators import extract as X
from dirharvest.operators.clean import all_equal, trim_strings
from dirharvest.operators.requests import latest_by
from dirharvest.operators.responses import changed_rows, successful

DETAIL_COLUMNS = ("id_imovel", "imovel", "telefone", "fax", "email", "cj", "num_varas_instaladas", "entrancia",
                  "comarca_tjsp", "dist_capital", "tensao_eletrica", "endereco_lougradouro", "endereco_cep",
                  "endereco_municipio", "endereco_uf")


def is_placeholder() -> Column:
    """True for the trimmed fields of a page that the site shows when no building has the id."""
    return all_equal({"imovel": "", **{c: config.NOT_INFORMED for c in config.BUILDING_PLACEHOLDER_FIELDS}})


def typed_buildings(rows: DataFrame, *keep: str) -> DataFrame:
    """``DETAIL_COLUMNS`` of trimmed building fields, after the columns ``keep``, with ``_parts``, the number of parts
    of the address."""
    address = split_address("endereco")
    return rows.select(
        *keep, "id_imovel", "imovel",
        strip_one_terminator("telefone").alias("telefone"), strip_one_terminator("fax").alias("fax"),
        strip_one_terminator("email").alias("email"), "cj",
        to_integer("num_varas").alias("num_varas_instaladas"), "entrancia", "comarca_tjsp",
        first_number("dist_capital").alias("dist_capital"), "tensao_eletrica",
        address["lougradouro"].alias("endereco_lougradouro"), address["cep"].alias("endereco_cep"),
        address["municipio"].alias("endereco_municipio"), address["uf"].alias("endereco_uf"),
        address["parts"].alias("_parts"))


def is_clean() -> Column:
    """True for typed buildings with a court count and a well-formed address."""
    return F.col("num_varas_instaladas").isNotNull() & ~(F.col("_parts") > 3)


def page_rejects(fields: DataFrame) -> DataFrame:
    """Why building pages give no clean record: 'missing field' (parse), 'bad count' and 'address parts' (clean), from one pass
    over the page fields. Placeholder pages are no rejects."""
    t = {name: trim_ws(name) for _, name in config.BUILDING_LABELS}
    placeholder = (trim_ws("imovel") == "")
    for name in config.BUILDING_PLACEHOLDER_FIELDS:
        placeholder = placeholder & (t[name] == config.NOT_INFORMED)
    kept = F.col("_complete") & ~placeholder

    def when(condition: Column, stage: str, reason: str) -> Column:
        return F.when(condition, F.struct(F.lit(stage).alias("stage"), F.lit(reason).alias("reason")))

    reasons = F.array_compact(F.array(
        when(~F.col("_complete"), "parse", "missing field"),
        when(kept & to_integer(t["num_varas"]).isNull(), "clean", "bad count"),
        when(kept & (split_address(t["endereco"])["parts"] > 3), "clean", "address parts")))
    return fields.select("endpoint", "key", F.inline(reasons))


def newest_pages(rows: DataFrame, endpoint: str) -> DataFrame:
    """The newest successful answer of ``endpoint`` for each building id, whatever white space its keys had."""
    pages = successful(rows).where(F.col("endpoint") == endpoint).withColumn("id_imovel", X.id_key())
    return latest_by(pages.where(F.col("id_imovel").isNotNull()), ["id_imovel"], ["fetched_at", "fetch_id"])


def page_fields(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """Raw fields of each building's newest page from either source: the building page of ``responses`` and that of the
    directory search in ``answers`` (``searched`` tells which). Every page is read once."""
    columns = ("endpoint", "key", "id_imovel", "fetched_at", "searched", "body")
    pages = (newest_pages(responses, config.BUILDING_PAGE).withColumn("searched", F.lit(False)).select(*columns)
             .unionByName(newest_pages(answers, config.BUILDING_LIST_PAGE).withColumn("searched", F.lit(True)).select(*columns)))
    return X.building_field_rows(read_pages(pages, "record", "_rec"), ("fetched_at", "searched"))


def merge_pages(fields: DataFrame) -> DataFrame:
    """One record per building from its pages in ``page_fields``; rejected and placeholder pages don't count.

    The page fetched later gives the record, in a tie that of the directory search. A value that it lacks is taken from the
    other page. ``differs`` names the columns in which both have a value, but not the same.
    """
    clean = trim_strings(fields.where("_complete")).where(~is_placeholder())
    records = typed_buildings(clean, "fetched_at", "searched").where(is_clean())
    values = DETAIL_COLUMNS[1:]
    page = F.struct("fetched_at", "searched", *values)
    both = records.groupBy("id_imovel").agg(F.max(page).alias("new"), F.min(page).alias("old"), F.count("*").cast("int").alias("n_pages"))

    def present(side: str, name: str) -> Column:
        value = F.col(f"{side}.{name}")
        return value.isNotNull() & ~value.cast("string").isin("", config.NOT_INFORMED, config.NO_NAME)

    merged = [F.when(~present("new", c) & present("old", c), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in values]
    differs = [F.when(present("new", c) & present("old", c) & (F.col(f"new.{c}") != F.col(f"old.{c}")), F.lit(c)) for c in sorted(values)]
    return both.select("id_imovel", *merged, "new.fetched_at", "n_pages", F.array_compact(F.array(*differs)).alias("differs"))


def building_history(responses: DataFrame) -> DataFrame:
    """Every version of each building's record, with the time span in which the site showed it.

    Pages count in the order of their fetch, whatever order the log stores them in. Rejected pages are skipped; a
    placeholder page ends a version and starts none. Only pages that differ from the one before them reach the window
    over a building, so a building fetched again and again costs one row per change there.
    """
    at = ("fetched_at", "fetch_id")
    fields = X.building_field_rows(X.building_pages(successful(responses), at), at)
    fields = trim_strings(fields.where("_complete")).withColumn("_gone", is_placeholder())
    records = typed_buildings(fields, *at, "_gone").where(F.col("_gone") | is_clean())
    content = F.to_json(F.struct(*DETAIL_COLUMNS))
    records = records.withColumn("digest", F.when(F.col("_gone"), F.lit("gone")).otherwise(F.sha2(content, 256)))
    # written first: ordering the records reads them twice, the pages behind them once
    changes = changed_rows(records.checkpoint(), ["id_imovel"])

    in_order = Window.partitionBy("id_imovel").orderBy(*at)
    spans = changes.withColumn("valid_to", F.lead("fetched_at").over(in_order)).where(~F.col("_gone"))
    return spans.select("id_imovel", F.row_number().over(in_order).cast("long").alias("version"),
                        F.col("fetched_at").alias("valid_from"), "valid_to", *DETAIL_COLUMNS[1:])
