"""The publishing run writes the same tables the jobs compute one by one."""

from dirharvest.plans import jobs

from conftest import data_dir
from helpers import spark_bag

# published table -> job computing the same rows
PUBLISHED = {
    "df_municipio": jobs.dim_municipality, "df_comarca": jobs.dim_district, "df_imovel": jobs.dim_building,
    "df_cj": jobs.circuits, "df_raj": jobs.regions, "municipality_catalog": jobs.municipality_catalog,
    "building_details": jobs.building_details, "sector_details": jobs.sector_details,
    "unmatched_keys": jobs.unmatched_keys, "rejected_records": jobs.rejected_records,
    "resume_requests": jobs.resume_stopped_run,
}


def test_publishing_run_writes_the_job_results(spark):
    folder = data_dir("sf0.01")
    report = {r["table_name"]: (r["path"], r["rows"]) for r in jobs.publish_hierarchy(spark, folder).collect()}
    assert set(PUBLISHED) <= set(report)
    for name, job in PUBLISHED.items():
        path, rows = report[name]
        written = spark.read.parquet(path)
        expected = job(spark, folder)
        assert written.columns == expected.columns, name
        assert rows == written.count(), name
        assert spark_bag(written) == spark_bag(expected), name
