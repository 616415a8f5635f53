"""Models evaluated on held-out rows, approximate aggregates against exact counts,
and the stratified sample against its rates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starlane import jobs
from starlane.plans import models
from starlane.plans import arrivals as reports
from starlane.sources.tables import RawTables
from starlane.plans.tables import clean_immigration


@pytest.fixture(scope="module")
def clean(spark, mid_dir):
    return clean_immigration(RawTables(spark, mid_dir).arrivals).cache()


def _median(values):
    values = sorted(values)
    n = len(values)
    return values[n // 2] if n % 2 else (values[n // 2 - 1] + values[n // 2]) / 2


def test_stay_model_not_worse_than_visa_median(spark, clean):
    pred = models.stay_length_model({"arrivals": clean}).collect()
    rows = models._features(models._nights(clean)).select("cicid", "visatype", "nights").collect()
    train = [r for r in rows if r["cicid"] % 5 != 0]
    by_type = {}
    for r in train:
        by_type.setdefault(r["visatype"], []).append(r["nights"])
    overall = _median([r["nights"] for r in train])
    med = {k: _median(v) for k, v in by_type.items()}
    base = sum(abs(med.get(p["visatype"], overall) - p["actual_nights"]) for p in pred) / len(pred)
    model = sum(abs(p["predicted_nights"] - p["actual_nights"]) for p in pred) / len(pred)
    assert all(p["predicted_nights"] >= 0 for p in pred)
    model_mae, base_mae = models.stay_baseline_mae(clean)
    assert model_mae <= base_mae + 1e-9
    assert len(pred) == sum(1 for r in rows if r["cicid"] % 5 == 0)
    assert model <= base + 1e-9


def test_stays_of_the_year_before_follow_more_than_the_visa_class(spark, mid_dir):
    model, base = models.stay_baseline_mae(clean_immigration(RawTables(spark, mid_dir).earlier_arrivals))
    assert model <= 0.9 * base


def test_departure_model_ranks_better_than_visa_rate(spark, clean):
    scored = models.departure_missing_model(clean)
    n_test = clean.where(F.col("cicid") % 5 == 0).count()
    assert scored.count() == n_test
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    model_auc = models.auc(scored)
    base_auc = models.auc(models.departure_baseline_scores(clean))
    assert model_auc >= 0.5 and model_auc >= base_auc - 0.01


def test_training_rows_of_one_large_file_are_dealt_into_pieces(spark):
    rows = spark.range(0, 2_000_000, 1, 1).toDF("cicid")
    assert rows.rdd.getNumPartitions() == 1
    assert models.in_even_pieces(rows, "cicid").rdd.getNumPartitions() > 1


def test_auc_matches_pairwise_count(spark):
    rows = [(0.1, False), (0.4, True), (0.35, False), (0.8, True), (0.4, False), (0.9, True)]
    df = spark.createDataFrame(rows, "score double, missing boolean")
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert math.isclose(models.auc(df), pairs / (len(pos) * len(neg)))


def test_climate_clusters_cover_measured_places(spark, mid_dir):
    out = jobs.city_climate_clusters(spark, mid_dir)
    temps = RawTables(spark, mid_dir).city_temperatures
    measured = temps.where(F.col("AverageTemperature").isNotNull()) \
        .select("City", "Country", "Latitude", "Longitude").distinct().count()
    assert out.count() == measured
    assert 1 <= out.select("cluster").distinct().count() <= 8


def test_forecast_backtest_beats_zero(spark, clean):
    last = clean.agg(F.max("start_time")).first()[0]
    cut = last - 30 * 86400
    history = clean.where(F.col("start_time") <= cut)
    fc = models.arrival_volume_forecast(history, horizon=30)
    actual = clean.where(F.col("start_time") > cut).groupBy(
        "i94port", F.date_from_unix_date((F.col("start_time") / 86400).cast("int")).alias("day")) \
        .agg(F.sum("count").alias("arrivals"))
    joined = fc.join(actual, ["i94port", "day"], "left").fillna({"arrivals": 0})
    # Squared error: the forecast is a mean, so it must beat forecasting nothing.
    err = joined.agg(F.avg((F.col("forecast") - F.col("arrivals")) ** 2),
                     F.avg(F.col("arrivals") ** 2), F.sum("forecast"), F.sum("arrivals")).first()
    assert fc.select("day").distinct().count() == 30
    assert err[0] < err[1]
    assert abs(err[2] - err[3]) <= 0.25 * err[3]


def test_approx_distinct_within_tolerance(spark, mid_dir):
    raw = RawTables(spark, mid_dir).arrivals
    exact = {r[0]: r[1] for r in raw.where(F.col("i94port").isNotNull()).groupBy("i94port")
             .agg(F.count_distinct("i94res")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_countries_per_port(spark, mid_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)


def test_approx_quantiles_within_rank_tolerance(spark, clean):
    got = reports.approx_stay_quantiles(clean).collect()
    nights = reports._nights(clean).select("visatype", "nights").collect()
    groups = {}
    for r in nights:
        groups.setdefault(r["visatype"], []).append(r["nights"])
    for row in got:
        values = groups[row["visatype"]]
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_top_airlines_thresholds(spark, mid_dir):
    raw = RawTables(spark, mid_dir).arrivals.where(F.col("airline").isNotNull())
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("airline").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_airlines(spark, mid_dir).collect()}
    assert {a for a, c in exact.items() if c >= 0.02 * n} <= set(got)
    assert all(exact[a] >= 0.01 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_stratified_sample_rates_and_repeatability(spark, mid_dir):
    raw = RawTables(spark, mid_dir).arrivals
    first = jobs.sample_arrivals_by_visa(spark, mid_dir, seed=7)
    again = jobs.sample_arrivals_by_visa(spark, mid_dir, seed=7)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    sizes = {r[0]: r[1] for r in raw.groupBy("i94visa").count().collect()}
    kept = {r[0]: r[1] for r in first.groupBy("i94visa").count().collect()}
    for visa, p in ((1.0, 0.1), (2.0, 0.01), (3.0, 0.1)):
        n = sizes.get(visa, 0)
        assert abs(kept.get(visa, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert set(kept) <= {1.0, 2.0, 3.0}


def test_stay_model_learns_a_real_signal(spark):
    # Made-up stays: nights depend on the travel mode far more than on the visa class.
    import random
    rng = random.Random(3)
    rows = []
    for cicid in range(1, 6001):
        mode = rng.choice([1, 2, 3])
        nights = {1: 5, 2: 30, 3: 90}[mode] + rng.randint(0, 3)
        rows.append((cicid, "B2", mode, 20454, 20454 + nights, 1461283200, 30, 2, "F"))
    df = spark.createDataFrame(rows, "cicid long, visatype string, i94mode int, arrdate int, "
                                     "depdate int, start_time long, i94bir int, i94visa int, "
                                     "gender string") \
        .withColumn("i94res", F.lit(None).cast("int")).withColumn("i94cit", F.lit(None).cast("int")) \
        .withColumn("i94port", F.lit("NYC"))
    stays = models._features(models._nights(df))
    train, _ = models.split_test(stays)
    assert ["visatype", "i94mode"] in models.choose_stay_groups(train)
    pred = models.stay_length_model({"made up": df}).collect()
    assert {p["source"] for p in pred} == {"made up"}
    mae = sum(abs(p["predicted_nights"] - p["actual_nights"]) for p in pred) / len(pred)
    assert mae < 3


def test_climate_clusters_separate_cold_from_hot_places(spark):
    import datetime as dt
    # Made-up places: three cold ones, three hot ones, one with a gap month.
    rows = []
    for city, base in (("C1", -10.0), ("C2", -11.0), ("C3", -9.5), ("H1", 30.0), ("H2", 29.0),
                       ("H3", 31.0)):
        for month in range(1, 13):
            temp = None if (city == "C3" and month == 5) else base + (month % 3)
            rows.append((dt.date(2000, month, 1), temp, 0.1, city, "Land", "1N", "1E"))
    df = spark.createDataFrame(rows, "dt date, AverageTemperature double, "
                                     "AverageTemperatureUncertainty double, City string, "
                                     "Country string, Latitude string, Longitude string")
    got = {r["City"]: r["cluster"] for r in models.city_climate_clusters(df, k=2).collect()}
    assert got["C1"] == got["C2"] == got["C3"] != got["H1"] == got["H2"] == got["H3"]
    assert models.city_climate_clusters(df).count() == 6
