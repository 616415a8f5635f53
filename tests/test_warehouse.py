"""Validated loads, fact loads, checks and the full warehouse build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlane import jobs, schemas
from starlane.plans import quality, tables, warehouse
from starlane.sources.files import publish_partitioned
from starlane.sources.tables import RawTables
from tests.duckdb_compare import assert_matches_sql, normalized

CASES = [
    ("stage_immigration", warehouse.STAGE_IMMIGRATION_SQL),
    ("load_dimension_rejects", warehouse.LOAD_DIMENSION_REJECTS_SQL),
    ("reconcile_counts", warehouse.RECONCILE_COUNTS_SQL),
    ("validate_arrivals", quality.VALIDATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def test_stage_replaces_staging_with_accepted_rows(spark, odd_dir):
    wh = jobs.new_warehouse(spark)
    clean = tables.clean_immigration(RawTables(spark, odd_dir).arrivals)
    result = wh.stage(clean)
    staged = wh.table(schemas.STAGING)
    assert staged.count() == result.accepted.count()
    assert result.accepted.count() + result.refused.count() == clean.count()
    # A second batch replaces, never appends.
    wh.stage(clean.limit(10))
    assert wh.table(schemas.STAGING).count() <= 10


def test_failed_validation_keeps_previous_staging(spark, small_dir):
    wh = jobs.new_warehouse(spark)
    clean = tables.clean_immigration(RawTables(spark, small_dir).arrivals)
    wh.stage(clean)
    before = wh.table(schemas.STAGING).count()
    broken = clean.withColumn("cicid", F.assert_true(F.lit(False)).cast("bigint"))
    with pytest.raises(Exception):
        wh.stage(broken)
    assert wh.table(schemas.STAGING).count() == before


def test_fact_append_gives_new_ids_above_existing(spark, small_dir):
    wh = jobs.new_warehouse(spark)
    clean = tables.clean_immigration(RawTables(spark, small_dir).arrivals)
    wh.stage(clean)
    staged = wh.table(schemas.STAGING)
    wh.load_fact_append(staged)
    first = wh.table(schemas.IMMIGRATION)
    n, lo, hi, distinct = first.agg(F.count("*"), F.min("id"), F.max("id"),
                                    F.count_distinct("id")).first()
    assert n == staged.count() == distinct and lo >= 1
    wh.load_fact_append(staged)
    both = wh.table(schemas.IMMIGRATION)
    assert both.count() == 2 * n
    assert both.where(F.col("id") > hi).count() == n
    assert both.select("id").distinct().count() == 2 * n


def test_fact_replace_months_keeps_other_months(spark, small_dir):
    wh = jobs.new_warehouse(spark)
    clean = tables.clean_immigration(RawTables(spark, small_dir).arrivals)
    wh.stage(clean)
    staged = wh.table(schemas.STAGING)
    wh.load_fact_replace_months(staged.where("i94mon <= 6"))
    early = wh.table(schemas.IMMIGRATION).where("i94mon < 6").collect()
    top = wh.table(schemas.IMMIGRATION).agg(F.max("id")).first()[0]
    batch = staged.where("i94mon >= 6")
    for _ in range(2):
        wh.load_fact_replace_months(batch)
    fact = wh.table(schemas.IMMIGRATION)
    assert normalized(fact.where("i94mon < 6").collect()) == normalized(early)
    assert fact.where("i94mon >= 6").count() == batch.count()
    assert fact.where("i94mon >= 6").agg(F.min("id")).first()[0] > top
    assert fact.select("id").distinct().count() == fact.count()


def test_build_twice_leaves_same_tables(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    wh = jobs.new_warehouse(spark)
    args = (raw.arrivals, raw.airport_codes, raw.city_demographics, raw.country_codes,
            raw.visa_codes, f"{wh.root}/_published/arrivals")
    first = normalized(warehouse.build(wh, *args).collect())
    snapshot = {s.name: normalized(wh.table(s).drop(*(["id"] if s.key else [])).collect())
                for s in schemas.WAREHOUSE_TABLES}
    second = normalized(warehouse.build(wh, *args).collect())
    assert first == second
    for s in schemas.WAREHOUSE_TABLES:
        assert normalized(wh.table(s).drop(*(["id"] if s.key else [])).collect()) == snapshot[s.name]
    by_name = {r[0]: r for r in first}
    assert by_name["immigration"][1] == by_name["staging_immigration"][1]


def test_publish_partitioned_codecs_and_refusal(spark, small_dir, tmp_path):
    clean = tables.clean_immigration(RawTables(spark, small_dir).arrivals)
    target = str(tmp_path / "out")
    for codec in ("none", "zstd", "snappy"):
        back = publish_partitioned(clean, target, codec)
    assert back.columns == clean.columns
    assert normalized(back.collect()) == normalized(clean.collect())
    with pytest.raises(ValueError):
        publish_partitioned(spark.read.parquet(target), target, "snappy")


def test_publish_refuses_declared_source_folder(spark, small_dir, tmp_path):
    clean = tables.clean_immigration(RawTables(spark, small_dir).arrivals)
    with pytest.raises(ValueError):
        publish_partitioned(clean, str(tmp_path / "x"), "snappy", sources=[str(tmp_path)])


def test_dimension_append_continues_ids(spark, small_dir):
    wh = jobs.new_warehouse(spark)
    pop = tables.dim_population(RawTables(spark, small_dir).city_demographics)
    wh.load_dimension(schemas.POPULATION, pop)
    first = wh.table(schemas.POPULATION)
    n, top = first.count(), first.agg(F.max("id")).first()[0]
    wh.load_dimension(schemas.POPULATION, pop, replace=False)
    both = wh.table(schemas.POPULATION)
    assert both.count() == 2 * n
    assert both.select("id").distinct().count() == 2 * n
    assert both.where(F.col("id") > top).count() == n


def test_fact_load_from_sql(spark, small_dir):
    wh = jobs.new_warehouse(spark)
    wh.stage(tables.clean_immigration(RawTables(spark, small_dir).arrivals))
    wh.load_fact_sql(f"SELECT * FROM {wh.name(schemas.STAGING)} WHERE i94visa = 2")
    assert wh.table(schemas.IMMIGRATION).count() == \
        wh.table(schemas.STAGING).where("i94visa = 2").count()


def test_fact_load_from_sorted_and_grouped_sql_keeps_every_row(spark, mid_dir):
    wh = jobs.new_warehouse(spark)
    wh.stage(tables.clean_immigration(RawTables(spark, mid_dir).arrivals))
    staging = wh.name(schemas.STAGING)
    n, distinct = wh.table(schemas.STAGING).count(), wh.table(schemas.STAGING).distinct().count()
    wh.load_fact_sql(f"SELECT * FROM {staging} ORDER BY cicid")
    wh.load_fact_sql(f"SELECT DISTINCT * FROM {staging}")
    fact = wh.table(schemas.IMMIGRATION)
    assert fact.agg(F.count("*"), F.count_distinct("id")).first() == (n + distinct, n + distinct)


def test_counts_and_checks_agree_with_the_build(spark, small_dir):
    build = {r["table_name"]: r for r in jobs.build_warehouse(spark, small_dir).collect()}
    counts = {r["table_name"]: r["row_count"] for r in jobs.table_row_counts(spark, small_dir).collect()}
    assert counts == {name: r["loaded"] for name, r in build.items()}
    checks = jobs.check_not_empty(spark, small_dir).collect()
    assert len(checks) == 6 and all(r["passed"] and r["non_null"] >= 1 for r in checks)
    assert {r["table_name"] for r in checks} == set(build) - {"staging_immigration"}
    staged = jobs.stage_immigration(spark, small_dir)
    assert build["staging_immigration"]["loaded"] == staged.where(F.size("reasons") == 0).count()
    assert build["staging_immigration"]["rejected"] == staged.where(F.size("reasons") > 0).count()


def test_reset_drops_and_recreates_the_tables(spark):
    wh = jobs.new_warehouse(spark)
    names = {r.name for r in spark.catalog.listTables(wh.database)}
    assert names == {s.name for s in schemas.WAREHOUSE_TABLES}
    wh.drop_tables()
    assert spark.catalog.listTables(wh.database) == []
    wh.create_tables()
    assert {r.name for r in spark.catalog.listTables(wh.database)} == names
    assert all(wh.table(s).count() == 0 for s in schemas.WAREHOUSE_TABLES)
