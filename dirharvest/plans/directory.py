"""The court directory as a written table, and what changed in it between two moments.

Each page is read and cleaned once: the records are written, and every table of the directory is built from them. For two
moments a page that was the newest at both is shared. The directory of each moment is written before the two are compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.operators import summary
from dirharvest.operators.responses import latest_at
from dirharvest.plans.hierarchy import Hierarchy
from dirharvest.sources.tables import Harvest

# Tables of a hierarchy that hold one row per page.
PAGE_TABLES = ("_hierarchy_pages", "_listing", "_building_typed", "_sector_typed")


def _written(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.parquet(path)


def directories(harvest: Harvest, moments: dict[str, Column], out: str) -> dict[str, DataFrame]:
    """The court directory as the log shows it at each moment, a condition on the fetches that count. Registry pages count
    whenever they were fetched. Working tables go to the new folder ``out``."""
    names = list(moments)
    registry = F.col("endpoint") == config.REGISTRY
    latest = latest_at(harvest.responses, {name: registry | counts for name, counts in moments.items()})
    latest = _written(latest, os.path.join(out, "latest_responses"), "endpoint")
    read = Hierarchy(harvest, latest, tuple(names))
    pages = {table: _written(getattr(read, table), os.path.join(out, "pages", table.strip("_"))) for table in PAGE_TABLES}
    found = {}
    for name in names:
        h = Hierarchy(harvest, latest.where(name).drop(*names))
        for table, rows in pages.items():
            h.pin(table, rows.where(name).drop(*names))
        # buildings, municipalities and districts all look names up in it
        h.pin("municipality_catalog", _written(h.municipality_catalog, os.path.join(out, "municipality_catalog", name)))
        directory = summary.court_directory(h.sector_details, h.dim_building, h.dim_municipality, h.dim_district, h.circuits,
                                            h.regions)
        found[name] = _written(directory, os.path.join(out, "court_directory", name))
    return found


def write_directory(harvest: Harvest, out: str) -> DataFrame:
    """The whole directory, written to ``out``."""
    return directories(harvest, {"now": F.lit(True)}, out)["now"]


def write_changes(harvest: Harvest, since, until, out: str) -> DataFrame:
    """Rows 'added' to or 'removed' from the directory between two moments, written to ``out``."""
    both = directories(harvest, {"since": F.col("fetched_at") <= since, "until": F.col("fetched_at") <= until}, out)
    return _written(summary.table_changes(both["since"], both["until"]), os.path.join(out, "directory_changes"))
