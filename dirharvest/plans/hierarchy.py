"""The published tables, built lazily from one harvest.

``Hierarchy`` holds the chain responses -> latest responses -> extracted records -> cleaned tables ->
dimensions as cached properties: each is a lazy DataFrame defined once, so a job that needs several
tables shares their common sub-plans (Spark reuses identical exchanges inside one plan, and the publishing
run materialises the latest responses once).

Every table that can reject input also exposes its rejects; ``rejects`` gathers them all.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.text import (
    digits_to_id, label_value, split_address, split_last, split_title, strip_one_terminator,
    title_code, to_integer, trim_ws,
)
from dirharvest.operators import extract as X
from dirharvest.operators import quality as Q
from dirharvest.operators import reconcile as J
from dirharvest.operators.buildings import DETAIL_COLUMNS, is_clean, is_placeholder, page_rejects, typed_buildings
from dirharvest.operators.clean import drop_placeholder_rows, trim_strings
from dirharvest.operators.corrections import apply_substring_set
from dirharvest.operators.ordering import sort_by_id
from dirharvest.operators.requests import latest_by
from dirharvest.operators.responses import latest_responses
from dirharvest.sources.tables import Harvest


class Hierarchy:
    """All tables of one harvest. ``latest`` may be given (e.g. read back from a materialised table); pages and the records
    read from them keep its columns ``marks``."""

    def __init__(self, harvest: Harvest, latest: DataFrame | None = None, marks: tuple[str, ...] = ()):
        self.harvest = harvest
        self._latest = latest
        self.marks = marks

    @classmethod
    def staged(cls, harvest: Harvest, path: str) -> "Hierarchy":
        """A hierarchy whose latest view is written once to ``path``, partitioned by endpoint, and read back.

        A job that reads several page types then scans the response log once for them all, and each page
        type reads only its own endpoint's folder (partition pruning), whatever the layout of the log.
        """
        cls(harvest).latest.write.mode("overwrite").partitionBy("endpoint").parquet(path)
        return cls(harvest, latest=harvest.responses.sparkSession.read.parquet(path))

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a cached table by ``df`` (e.g. the same table read back after writing it once), so that
        every table built on it reads the written copy instead of recomputing it."""
        self.__dict__[name] = df
        return df

    # --- clean view of the log -----------------------------------------------------------------------

    @cached_property
    def latest(self) -> DataFrame:
        return self._latest if self._latest is not None else latest_responses(self.harvest.responses)

    @property
    def corrections(self) -> DataFrame:
        return self.harvest.corrections

    # --- JSON sources ----------------------------------------------------------------------------------

    @cached_property
    def _hits(self):
        return X.autocomplete_hits(self.latest)

    @property
    def hits(self) -> DataFrame:
        """autocomplete_hits: endpoint, id, name, key."""
        return self._hits[0].select("endpoint", "id", "name", "key")

    @cached_property
    def _registry(self):
        return X.registry_rows(self.latest, self.corrections)

    @property
    def registry(self) -> DataFrame:
        """registry_scan: id_municipio, municipio_nome."""
        return self._registry[0]

    def check_registry_complete(self) -> None:
        """Fail when a registry page key has only failed fetches."""
        missing = X.registry_keys_without_success(self.harvest.responses)
        if not missing.isEmpty():
            keys = [r["key"] for r in missing.limit(20).collect()]
            raise RuntimeError(f"registry pages without any successful fetch: {keys}")

    # --- hierarchy page --------------------------------------------------------------------------------

    @cached_property
    def _hierarchy_pages(self) -> DataFrame:
        return X.hierarchy_pages(self.latest, self.marks)

    @cached_property
    def _blocks(self):
        return X.region_blocks(self._hierarchy_pages)

    @property
    def region_blocks(self) -> DataFrame:
        return self._blocks[0].select("key", "block_no", "title", "director", "email")

    @cached_property
    def region_items(self) -> DataFrame:
        return X.region_items(self._blocks[0])

    @cached_property
    def regions(self) -> DataFrame:
        """Region table: one row per id_raj, from the page fetched last."""
        code, _, full = split_title("title")
        regiao = trim_ws(F.get(F.split("title", "[-–]"), 1))
        rows = self._blocks[0].select(
            digits_to_id(code, none_value=None).alias("id_raj"),
            trim_ws(full).alias("raj_nome"),
            code.alias("raj_sigla"), regiao.alias("raj_regiao"),
            label_value("director", drop_parentheses=False).alias("juiz_diretor_nome"),
            trim_ws(F.translate("email", "()", "")).alias("juiz_diretor_email"),
            "fetched_at", "fetch_id", F.col("block_no"))
        for name in ("raj_nome", "raj_regiao"):
            rows = apply_substring_set(rows, name, name, self.corrections, config.SET_REGION)
        rows = rows.withColumn("_neg_block", -F.col("block_no"))
        best = latest_by(rows.where(F.col("id_raj").isNotNull()), ["id_raj"], ["fetched_at", "fetch_id", "_neg_block"])
        return best.select("id_raj", "raj_nome", "raj_sigla", "raj_regiao", "juiz_diretor_nome", "juiz_diretor_email")

    @property
    def blocks_without_code(self) -> DataFrame:
        """Region blocks that give no region because their code has no digit: key, block_no, title."""
        return self._blocks[0].where(digits_to_id(title_code("title"), none_value=None).isNull()).select("key", "block_no", "title")

    @cached_property
    def _split_items(self) -> DataFrame:
        before, after = split_last("item")
        return self.region_items.select("endpoint", "key", "raj_sigla", "item",
                                        before.alias("_before"), after.alias("_after"))

    @cached_property
    def circuits(self) -> DataFrame:
        """Circuit table: (id_cj, cj_sigla, cj_nome, id_raj), district and circuit items alike."""
        rows = self._split_items.where(F.col("_after").isNotNull()).select(
            digits_to_id("_after").alias("id_cj"), F.col("_after").alias("cj_sigla"),
            F.col("_after").alias("cj_nome"), digits_to_id("raj_sigla", none_value=None).alias("id_raj"))
        return apply_substring_set(rows, "cj_nome", "cj_nome", self.corrections, config.SET_CIRCUIT).distinct()

    @cached_property
    def district_circuits(self) -> DataFrame:
        """(comarca_tjsp, id_cj): district names respelled by the 'district' set, with their circuit."""
        rows = self._split_items.where(F.col("_after").isNotNull()).select(
            F.col("_before").alias("comarca_tjsp"), digits_to_id("_after").alias("id_cj"))
        return apply_substring_set(rows, "comarca_tjsp", "comarca_tjsp", self.corrections,
                                   config.SET_DISTRICT).distinct()

    # --- municipality search and pages -----------------------------------------------------------------

    @cached_property
    def scraped(self) -> DataFrame:
        return J.scraped_municipalities(self.hits, self.corrections)

    @cached_property
    def reconciled(self) -> DataFrame:
        return J.reconcile_registry(self.registry, self.scraped)

    @cached_property
    def municipality_catalog(self) -> DataFrame:
        return J.municipality_catalog(self.reconciled)

    @property
    def scraped_misses(self) -> DataFrame:
        return J.unmatched_scraped(self.registry, self.scraped)

    @property
    def registry_misses(self) -> DataFrame:
        return self.municipality_catalog.where(F.col("id_municipio_tjsp").isNull())

    def catalog_count_check(self, expected=None) -> DataFrame:
        if expected is None:
            expected = self.registry.agg(F.count_distinct("id_municipio")).scalar()
        return Q.check_row_count(self.municipality_catalog, "municipality_catalog", expected)

    @cached_property
    def _listing(self) -> DataFrame:
        return X.listing_pages(self.latest, self.marks)

    @cached_property
    def _jurisdiction(self):
        return X.jurisdiction(self._listing)

    @property
    def jurisdiction(self) -> DataFrame:
        return self._jurisdiction[0].select("id_municipio_tjsp", "municipio_tjsp", "comarca_tjsp", "raj",
                                            "comarca_sede")

    @property
    def building_names(self) -> DataFrame:
        return X.building_names(self._listing)

    @cached_property
    def municipality_details(self) -> DataFrame:
        """One row per span of each accepted page, repeating the heading fields; trimmed, distinct."""
        pages = self._jurisdiction[0]
        rows = pages.select("id_municipio_tjsp", "raj", "municipio_tjsp", "comarca_tjsp", "comarca_sede",
                            F.explode("_page.spans").alias("_span"))
        return rows.select("id_municipio_tjsp", "raj", "municipio_tjsp", "comarca_tjsp", "comarca_sede",
                           trim_ws("_span").alias("imovel")).distinct()

    # --- buildings ---------------------------------------------------------------------------------------

    @cached_property
    def building_catalog(self) -> DataFrame:
        return (self.hits.where(F.col("endpoint") == config.BUILDING_SEARCH)
                .select(F.col("id").alias("id_imovel"), F.col("name").alias("imovel_tjsp")).distinct())

    @cached_property
    def _building_pages(self) -> DataFrame:
        return X.building_pages(self.latest, self.marks)

    @cached_property
    def _building_fields_all(self) -> DataFrame:
        return X.building_field_rows(self._building_pages, self.marks)

    @property
    def _building_fields(self) -> DataFrame:
        return self._building_fields_all.where("_complete").drop("_complete")

    @property
    def building_fields(self) -> DataFrame:
        cols = ["id_imovel", "imovel"] + [name for _, name in config.BUILDING_LABELS]
        return self._building_fields.select(*cols)

    @cached_property
    def building_records(self) -> DataFrame:
        """Extracted building fields, trimmed, without placeholder pages; keeps endpoint and key."""
        return trim_strings(self._building_fields).where(~is_placeholder())

    @cached_property
    def _building_typed(self) -> DataFrame:
        return typed_buildings(self.building_records, "endpoint", "key", *self.marks)

    @cached_property
    def building_details(self) -> DataFrame:
        return self._building_typed.where(is_clean()).select(*DETAIL_COLUMNS).distinct()

    # --- sectors -----------------------------------------------------------------------------------------

    @cached_property
    def sector_catalog(self) -> DataFrame:
        return (self.hits.where(F.col("endpoint") == config.SECTOR_SEARCH)
                .select(F.col("id").alias("id_setor"), F.col("name").alias("setor_tjsp")).distinct())

    @cached_property
    def _sector_pages(self) -> DataFrame:
        return X.sector_pages(self.latest, self.marks)

    @cached_property
    def sector_map(self) -> DataFrame:
        return X.sector_map(self._sector_pages)

    @cached_property
    def _sector_fields(self) -> DataFrame:
        return X.sector_fields(self._sector_pages, self.marks)

    @property
    def sector_fields(self) -> DataFrame:
        return self._sector_fields.drop("endpoint", "key")

    @cached_property
    def _sector_typed(self) -> DataFrame:
        rows = trim_strings(self._sector_fields)
        sentinels = {"setor": config.NO_NAME}
        sentinels.update({c: config.NOT_FOUND for c in config.SECTOR_PLACEHOLDER_FIELDS})
        rows = drop_placeholder_rows(rows, sentinels)
        return rows.select(
            "endpoint", "key", *self.marks, "id_setor", "setor", "dados_gerais",
            trim_ws(strip_one_terminator("telefone")).alias("telefone"),
            trim_ws(strip_one_terminator("fax")).alias("fax"),
            trim_ws(strip_one_terminator("email")).alias("email"),
            to_integer("codigo_imovel").alias("id_unidade"))

    @property
    def sector_rejects(self) -> DataFrame:
        return X.rejects(self._sector_typed.where(F.col("id_unidade").isNull()), "clean", "bad building id")

    @cached_property
    def sector_details(self) -> DataFrame:
        return (self._sector_typed.where(F.col("id_unidade").isNotNull())
                .select("id_setor", "setor", "dados_gerais", "telefone", "fax", "email", "id_unidade").distinct())

    # --- dimensions --------------------------------------------------------------------------------------

    @cached_property
    def _dim_building(self) -> DataFrame:
        b = self.building_details
        c = self.municipality_catalog.select(F.col("municipio_tjsp").alias("_town"), "id_municipio_ibge",
                                             "id_municipio_tjsp", "municipio_tjsp_corrigido")
        joined = b.join(c, b["endereco_municipio"] == c["_town"], "left")
        return joined.select(
            "id_imovel", "id_municipio_ibge", "id_municipio_tjsp", "imovel", "telefone", "fax", "email",
            "dist_capital", "tensao_eletrica", F.col("endereco_lougradouro").alias("lougradouro"),
            F.col("endereco_cep").alias("cep"), "municipio_tjsp_corrigido", F.col("endereco_uf").alias("uf"),
            "num_varas_instaladas", F.col("endereco_municipio").alias("_town"))

    @property
    def dim_building(self) -> DataFrame:
        return self._dim_building.drop("_town")

    @property
    def building_misses(self) -> DataFrame:
        return self._dim_building.where(F.col("id_municipio_tjsp").isNull()).select(
            "id_imovel", F.col("_town").alias("endereco_municipio"))

    @cached_property
    def _municipalities(self) -> DataFrame:
        base = self.municipality_details.select("id_municipio_tjsp", "municipio_tjsp", "comarca_tjsp",
                                                "comarca_sede").distinct()
        return J.join_by_id(base, self.municipality_catalog)

    @cached_property
    def dim_municipality(self) -> DataFrame:
        """Each municipality with its district and the district seat's registry id and corrected name.

        The municipality rows (one per municipality) are checkpointed to the shared folder first: both the
        seat lookup and the join read that copy, so the pages behind them are read once. The seats of each
        district are a grouped set (partial aggregation; at most a few seats per district) joined back.
        """
        m = self._municipalities.checkpoint()
        seat = F.struct(F.col("id_municipio_ibge").alias("id_comarca_ibge"),
                        F.col("municipio_tjsp_corrigido").alias("comarca_tjsp_corrigido"))
        seats = m.groupBy("comarca_tjsp").agg(
            F.collect_set(F.when(F.col("comarca_sede") == 1, seat)).alias("_seats"))
        joined = m.join(seats, "comarca_tjsp", "left").select("*", F.explode_outer("_seats").alias("_seat"))
        return joined.select("id_municipio_ibge", "id_municipio_tjsp", F.col("_seat.id_comarca_ibge"),
                             "municipio_tjsp", "municipio_tjsp_corrigido", "comarca_tjsp",
                             F.col("_seat.comarca_tjsp_corrigido"), "comarca_sede").distinct()

    @property
    def seat_misses(self) -> DataFrame:
        return self.dim_municipality.where(F.col("id_comarca_ibge").isNull())

    @cached_property
    def dim_district(self) -> DataFrame:
        seats = self.municipality_details.where(F.col("comarca_sede") == 1)
        with_ids = J.join_by_id(seats, self.municipality_catalog)
        circuits = self.district_circuits.select(F.col("comarca_tjsp").alias("_district"), "id_cj")
        joined = with_ids.join(circuits, with_ids["comarca_tjsp"] == circuits["_district"], "left")
        return joined.select(F.col("id_municipio_ibge").alias("id_comarca_ibge"), "id_cj", "comarca_tjsp",
                             F.col("municipio_tjsp_corrigido").alias("comarca_tjsp_corrigido")).distinct()

    @cached_property
    def dim_sector(self) -> DataFrame:
        """Sectors with the building that hosts them and that building's municipality (left join on the
        building id; a sector whose building is unknown keeps NULLs)."""
        b = self._dim_building.select(F.col("id_imovel").alias("_building"), F.col("imovel"),
                                      "id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp_corrigido")
        s = self.sector_details
        joined = s.join(b, s["id_unidade"] == b["_building"], "left")
        return joined.select("id_setor", "setor", F.col("id_unidade").alias("id_imovel"), "imovel",
                             "id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp_corrigido", "telefone",
                             "email")

    # --- checks ------------------------------------------------------------------------------------------

    @property
    def unmatched(self) -> DataFrame:
        return Q.unmatched_keys(self.registry_misses, self.scraped_misses, self.building_misses, self.seat_misses)

    @property
    def _hierarchy_page_rejects(self) -> DataFrame:
        """'bad block' and 'bad item' of the hierarchy pages, from one pass over the parsed pages."""
        blocks = self._hierarchy_pages.select("endpoint", "key", F.explode("_blocks").alias("_b"))
        bad_item = F.exists(F.coalesce("_b.items", F.array().cast("array<string>")),
                            lambda i: ~trim_ws(i).contains("-"))
        reasons = F.array_compact(F.array(F.when(F.col("_b.n_paragraphs") < 3, F.lit("bad block")),
                                          F.when((F.col("_b.n_paragraphs") >= 3) & bad_item, F.lit("bad item"))))
        return X.rejects(blocks.select("endpoint", "key", F.explode(reasons).alias("_reason")), "parse",
                         F.col("_reason"))

    @property
    def _building_page_rejects(self) -> DataFrame:
        return page_rejects(self._building_fields_all)

    @property
    def page_rejects(self) -> list[DataFrame]:
        """Parse and cleaning rejects, from one pass over each page type."""
        return [self._hits[1], self._registry[1], self._jurisdiction[1], self._hierarchy_page_rejects,
                self._building_page_rejects, self.sector_rejects]

    @property
    def rejects(self) -> DataFrame:
        return Q.rejected_records([Q.fetch_failures(self.harvest.responses), *self.page_rejects])

    def sorted_building_catalog(self) -> DataFrame:
        return sort_by_id(self.building_catalog, "id_imovel", "imovel_tjsp")
