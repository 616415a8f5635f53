"""Generated keys: dense, unique and independent of how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from starlane.operators.keys import assign_ids, unique_ids

VALUES = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)),
                            st.one_of(st.none(), st.sampled_from(["a", "b", "é", ""]))),
                  min_size=0, max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows=VALUES, parts=st.integers(1, 5), start=st.integers(0, 3))
def test_assign_ids_dense_ordered_and_partition_independent(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "k int, v string").repartition(parts)
    got = assign_ids(df, ["k", "v"], start=start, partitions=3).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(start, start + len(rows)))
    key = lambda r: (r["k"] is not None, r["k"] or 0, r["v"] is not None, (r["v"] or "").encode())
    by_id = [(r["k"], r["v"]) for r in sorted(got, key=lambda r: r["id"])]
    assert by_id == [(r["k"], r["v"]) for r in sorted(got, key=key)]


@settings(max_examples=12, deadline=None)
@given(rows=VALUES, parts=st.integers(1, 6), start=st.integers(1, 100))
def test_unique_ids_keep_every_row(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "k int, v string").repartition(parts)
    got = unique_ids(df, start=start).collect()
    assert len({r["id"] for r in got}) == len(rows) and all(r["id"] >= start for r in got)
    assert sorted(map(repr, ((r["k"], r["v"]) for r in got))) == sorted(map(repr, rows))


def test_ids_of_shuffled_rows_stay_distinct_when_written(spark, tmp_path):
    # A shuffled input may come in another order each time it is evaluated.
    n = 500_000
    rows = spark.range(n).select((F.col("id") % 1000).alias("k"), F.hash("id").alias("extra"), "id").repartition(16, "k")
    assign_ids(rows.withColumnRenamed("id", "row"), ["k"]).write.parquet(str(tmp_path / "dense"))
    dense = spark.read.parquet(str(tmp_path / "dense"))
    assert dense.agg(F.count_distinct("id"), F.count_distinct("row"), F.min("id"), F.max("id")).first() == (n, n, 0, n - 1)
    unique_ids(rows.withColumnRenamed("id", "row").orderBy("extra"), 5).write.parquet(str(tmp_path / "unique"))
    assert spark.read.parquet(str(tmp_path / "unique")).agg(F.count_distinct("id"), F.count_distinct("row")).first() == (n, n)
