"""The hierarchy as one table, and counts per level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def court_directory(sectors: DataFrame, buildings: DataFrame, municipalities: DataFrame, districts: DataFrame,
                    circuits: DataFrame, regions: DataFrame) -> DataFrame:
    """Every sector, building and municipality with what stands above it, one row per distinct combination.

    Sectors, buildings and municipalities without a partner keep their row with NULLs; districts, circuits and regions
    appear only above a municipality.
    """
    s = sectors.select("id_setor", "setor", "telefone", "email", F.col("id_unidade").alias("s_building"))
    b = buildings.select(F.col("id_imovel").alias("b_building"), "imovel", F.col("telefone").alias("imovel_telefone"),
                         F.col("email").alias("imovel_email"), "num_varas_instaladas",
                         *[F.col(c).alias(f"b_{c}") for c in ("id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp_corrigido")])
    m = municipalities.select("id_comarca_ibge", "comarca_tjsp",
                              *[F.col(c).alias(f"m_{c}") for c in ("id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp_corrigido")])
    housed = s.join(b, F.col("s_building") == F.col("b_building"), "full")
    placed = housed.join(m.withColumn("known", F.lit(True)), F.col("b_id_municipio_tjsp") == F.col("m_id_municipio_tjsp"), "full")
    own = [F.when(F.col("known"), F.col(f"m_{c}")).otherwise(F.col(f"b_{c}")).alias(c)
           for c in ("id_municipio_ibge", "id_municipio_tjsp", "municipio_tjsp_corrigido")]
    placed = placed.select("*", *own, F.coalesce("b_building", "s_building").alias("id_imovel"))
    above = (placed.join(districts.select("id_comarca_ibge", "id_cj").distinct(), "id_comarca_ibge", "left")
             .join(circuits.select("id_cj", "cj_nome", "id_raj").distinct(), "id_cj", "left")
             .join(regions.select("id_raj", "raj_nome").distinct(), "id_raj", "left"))
    return above.select("id_setor", "setor", "telefone", "email", "id_imovel", "imovel", "imovel_telefone", "imovel_email",
                        F.col("num_varas_instaladas").cast("long").alias("num_varas_instaladas"), "id_municipio_ibge",
                        "id_municipio_tjsp", "municipio_tjsp_corrigido", "id_comarca_ibge", "comarca_tjsp", "id_cj", "cj_nome",
                        "id_raj", "raj_nome").distinct()


def hierarchy_summary(directory: DataFrame) -> DataFrame:
    """Distinct municipalities, buildings and sectors and the installed courts per district, circuit and region, and in all.

    Missing ids form groups of their own. A building's courts count once per group, however many sectors it has.
    """
    keys = ("id_raj", "id_cj", "id_comarca_ibge")
    levels = [F.struct(F.lit(name).alias("level"), *[(F.col(k) if i < depth else F.lit(None).cast("long")).alias(k)
                                                    for i, k in enumerate(keys)])
              for name, depth in (("district", 3), ("circuit", 2), ("region", 1), ("total", 0))]
    one = F.lit(1).cast("long")
    counted = [F.struct(F.lit(name).alias("what"), F.col(column).alias("id"), amount.alias("n")) for name, column, amount in (
        ("municipios", "id_municipio_tjsp", one), ("imoveis", "id_imovel", one),
        ("varas", "id_imovel", F.col("num_varas_instaladas")), ("setores", "id_setor", one))]
    # each thing once per group, then plain sums
    things = (directory.select(F.explode(F.array(*levels)).alias("group"), F.array(*counted).alias("counted"))
              .select("group.*", F.inline("counted")).distinct())
    amount = F.when(F.col("id").isNotNull(), F.col("n"))
    found = things.groupBy("level", *keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("what") == name, amount)), F.lit(0)).alias(name)
        for name in ("municipios", "imoveis", "varas", "setores")])
    # an empty table has a total too
    empty = directory.limit(1).agg(F.count("*").alias("n")).where("n = 0").select(
        F.lit("total").alias("level"), *[F.lit(None).cast("long").alias(c) for c in ("id_raj", "id_cj", "id_comarca_ibge")],
        *[F.lit(0).cast("long").alias(c) for c in ("municipios", "imoveis", "varas", "setores")])
    return found.unionByName(empty)


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two tables with the same columns and without repeated rows holds: ``change`` is 'removed' for those
    of ``old`` and 'added' for those of ``new``. NULL equals NULL."""
    sides = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
    found = sides.groupBy(*new.columns).agg(F.sum("_side").alias("_side")).where("_side != 0")
    return found.select(F.when(F.col("_side") > 0, "added").otherwise("removed").alias("change"), *new.columns)
