"""Hot keys and hot groups of copies: one value holding a third of all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starlane import session
from starlane.operators.components import linked_components
from starlane.operators.merge import latest_versions
from starlane.plans import arrivals as reports
from starlane.plans import corrections
from starlane.schemas import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA
from starlane.sources.tables import RawTables
from starlane.streaming.arrivals import DistinctRowStore, arrival_stream, run_until_caught_up


def _arrivals(spark, n: int = 3000):
    names = [c for c, _ in ARRIVAL_COLUMNS]
    rows = []
    for i in range(n):
        row = dict.fromkeys(names)
        hot = i % 3 == 0
        row.update(cicid=7.0 if hot else float(i), i94yr=2016.0, i94mon=float(1 + i % 12),
                   i94port="HOT" if hot else f"P{i % 50}", arrdate=20454.0 + (0 if hot else i % 300),
                   count=1.0, i94visa=2.0, visatype="B2", airline="XX" if hot else f"A{i % 7}",
                   dtadfile="20160101")
        rows.append(tuple(row[c] for c in names))
    return spark.createDataFrame(rows, ARRIVAL_SCHEMA).repartition(6)


def test_hot_copies_are_stored_once(spark, tmp_path):
    df = _arrivals(spark)
    store = DistinctRowStore(spark, str(tmp_path / "rows"),
                             {"i94yr": F.col("i94yr"), "i94mon": F.col("i94mon")})
    store.add(df)
    store.add(df)
    assert spark.read.parquet(store.path).count() == df.distinct().count()


def test_rows_are_shuffled_once_to_find_new_ones(spark, tmp_path):
    df = _arrivals(spark)
    store = DistinctRowStore(spark, str(tmp_path / "rows"), {"i94mon": F.col("i94mon")})
    store.add(df.where("i94mon <= 6"))
    new = store.unseen(store.with_partitions(df), df.select("i94mon").distinct())
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(cicid") == 1
    assert new.count() == df.where("i94mon > 6").distinct().count()


def test_hot_record_number_keeps_one_current_version(spark):
    df = _arrivals(spark)
    current = corrections.current_versions(df)
    assert current.count() == df.select("cicid").distinct().count()
    assert current.where("cicid = 7.0").count() == 1


def test_versions_of_a_hot_record_are_thinned_out_before_they_meet(spark):
    df = _arrivals(spark)
    order = corrections.version_order()
    thinned = latest_versions(df, "cicid", order, rows_per_task=100)
    assert "partial_max" in thinned._jdf.queryExecution().toString()
    assert sorted(thinned.collect(), key=str) == sorted(latest_versions(df, "cicid", order).collect(), key=str)


def test_hot_record_number_in_duplicate_report(spark):
    df = _arrivals(spark)
    report = {r["cicid"]: r for r in reports.duplicate_record_report(df).collect()}
    hot = df.where("cicid = 7.0")
    assert report[7]["copies"] == hot.count()
    assert report[7]["versions"] == hot.distinct().count()
    assert set(report) == {7}


def test_hot_port_shares(spark):
    from starlane.plans.tables import clean_immigration
    df = _arrivals(spark).withColumn("i94addr", F.lit("NY"))
    shares = reports.airline_share_by_port(clean_immigration(df)).where("i94port = 'HOT'").collect()
    assert len(shares) == 1 and shares[0]["arrivals"] == 1000 and shares[0]["share"] == 1.0


def test_components_of_a_long_chain_in_random_order(spark):
    ids = list(range(3000))
    random.Random(5).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a bigint, b bigint")
    found = linked_components(links.unionByName(spark.createDataFrame([(7000, 7001), (7002, 7001)], "a bigint, b bigint")))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 3000), (7000, 3)}


def test_a_value_in_another_column_is_another_version(spark, small_dir):
    one = RawTables(spark, small_dir).arrivals.where("i94cit is not null").limit(1)
    moved = one.withColumn("i94res", F.col("i94cit")).withColumn("i94cit", F.lit(None).cast("double"))
    kept = one.withColumn("i94res", F.lit(None).cast("double"))
    report = reports.duplicate_record_report(kept.unionByName(moved)).first()
    assert (report["copies"], report["versions"], report["exact_only"]) == (2, 2, False)


def test_streams_read_a_large_file_in_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SHORT_SPLIT", "64k")
    (spark.range(20_000, numPartitions=1)
     .select(*[F.hash("id", F.lit(c)).cast(kind).alias(c) for c, kind in ARRIVAL_COLUMNS]).write.parquet(f"{tmp_path}/landing"))
    tasks = []
    run_until_caught_up(arrival_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/checkpoint",
                        lambda batch, _: tasks.append(batch.rdd.getNumPartitions()))
    assert len(tasks) == 1 and tasks[0] > 5
