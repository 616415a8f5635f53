"""Learned models over the arrivals and temperatures.

* ``stay_length_model`` predicts nights stayed with group medians (the
  constant that minimises absolute error within a group). Groupings are
  chosen greedily on a validation slice of the training rows, finer groups
  backing off to coarser ones when they hold too few rows; the per-visa-class
  median is always a candidate, so the chosen model is never worse than it on
  validation.
* ``departure_missing_model`` scores the chance that a traveller has no
  recorded departure with a Spark ML logistic regression over one-hot arrival
  attributes.
* ``city_climate_clusters`` groups places by their twelve monthly normals
  with Spark ML k-means.
* ``arrival_volume_forecast`` forecasts daily arrivals per port from the
  same weekday of recent weeks.

All training data stays distributed: medians are per-group aggregations and
the ML estimators train on the cluster.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.dates import epoch_to_date
from starlane.plans.climate import PLACE, temperature_monthly_normals

# Attributes a model may use (never depdate, matflag or entdepd).
FEATURES = ["i94visa", "visatype", "i94res", "i94cit", "i94port", "i94mode", "age_band",
            "gender", "month"]
TEST_MODULUS = 5
# Training rows a group needs before its own median counts.
MIN_GROUP_ROWS = 30


def _features(clean: DataFrame) -> DataFrame:
    age = F.col("i94bir")
    band = F.when(age.isNull() | (age < 0), F.lit(-1)).otherwise(F.least(F.floor(age / 10), F.lit(9)))
    return clean.withColumn("age_band", band.cast("int")) \
        .withColumn("month", F.month(epoch_to_date("start_time")))


def split_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test): test rows are those whose record number is divisible by 5."""
    is_test = (F.col("cicid") % TEST_MODULUS) == 0
    return df.where(~is_test | F.col("cicid").isNull()), df.where(is_test)


# Stay length ---------------------------------------------------------------

def _nights(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                       & (F.col("depdate") >= F.col("arrdate"))) \
        .withColumn("nights", F.col("depdate") - F.col("arrdate"))


def _medians(train: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median nights per group; the aggregate keeps one counter per distinct
    nights value, so its memory is bounded by the range of stay lengths."""
    return train.groupBy(*keys).agg(F.median("nights").cast("double").alias("_med"),
                                    F.count(F.lit(1)).alias("_n"))


def _predict(rows: DataFrame, train: DataFrame, chain: list[list[str]],
             min_rows: int) -> DataFrame:
    """Predict the median of the finest group with at least ``min_rows`` training rows."""
    overall = train.agg(F.median("nights").cast("double")).first()[0]
    pred = F.lit(overall if overall is not None else 0.0)
    out = rows
    for i, keys in enumerate(chain):
        renamed = {k: f"_k{i}_{k}" for k in keys}
        med = _medians(train, keys).select(*[F.col(k).alias(v) for k, v in renamed.items()],
                                           F.col("_med").alias(f"_m{i}"),
                                           F.col("_n").alias(f"_n{i}"))
        cond = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
        out = out.join(med, cond, "left").drop(*renamed.values())
    for i in range(len(chain)):
        # Finer groups override coarser ones once they hold enough training rows.
        need = 1 if i == 0 else min_rows
        pred = F.when(F.col(f"_n{i}") >= need, F.col(f"_m{i}")).otherwise(pred)
    return out.withColumn("predicted_nights", F.greatest(pred, F.lit(0.0))) \
        .drop(*[c for i in range(len(chain)) for c in (f"_m{i}", f"_n{i}")])


def _mae(pred: DataFrame) -> float:
    return pred.agg(F.avg(F.abs(F.col("predicted_nights") - F.col("nights")))).first()[0] or 0.0


def choose_stay_groups(train: DataFrame, min_rows: int = MIN_GROUP_ROWS, depth: int = 3,
                       min_gain: float = 0.01) -> list[list[str]]:
    """Greedy choice of grouping keys, refining the visa class, on a validation slice.

    A refinement is kept only when it lowers the validation error by at least
    ``min_gain`` (relative), so noise in small groups does not pass for signal.
    """
    fit, valid = train.where((F.col("cicid") % TEST_MODULUS) != 1), \
        train.where((F.col("cicid") % TEST_MODULUS) == 1)
    chain = [["visatype"]]
    best = _mae(_predict(valid, fit, chain, min_rows))
    for _ in range(depth):
        candidates = [f for f in FEATURES if f not in chain[-1]]
        if not candidates:
            break
        scores = _refinement_errors(fit, valid, chain, candidates, min_rows)
        score, feature = min((scores[i], f) for i, f in enumerate(candidates))
        if score > best * (1.0 - min_gain):
            break
        best, chain = score, chain + [chain[-1] + [feature]]
    return chain


def _group_key(cols: list[str]) -> F.Column:
    """One text key per combination of values, nulls included."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                   for c in cols])


def _refinement_errors(fit: DataFrame, valid: DataFrame, chain: list[list[str]],
                       candidates: list[str], min_rows: int) -> dict[int, float]:
    """Validation error of refining the finest grouping by each candidate, in one pass.

    Every row is expanded once per candidate (candidate number, group key), so
    the medians of all candidate groupings come from one aggregation and all
    validation errors from one join and one aggregation.
    """
    finest = chain[-1]

    def expand(df: DataFrame, *keep: str) -> DataFrame:
        keyed = F.array(*[F.struct(F.lit(i).alias("cand"), _group_key(finest + [f]).alias("k"))
                          for i, f in enumerate(candidates)])
        return df.select(*keep, F.explode(keyed).alias("_c")).select(*keep, "_c.cand", "_c.k")

    medians = expand(fit, "nights").groupBy("cand", "k").agg(
        F.median("nights").alias("_m"), F.count(F.lit(1)).alias("_n"))
    current = _predict(valid, fit, chain, min_rows).withColumnRenamed("predicted_nights", "_base")
    scored = expand(current, "nights", "_base").join(medians, ["cand", "k"], "left")
    pred = F.when(F.col("_n") >= min_rows, F.col("_m")).otherwise(F.col("_base"))
    errors = scored.groupBy("cand").agg(F.avg(F.abs(F.greatest(pred, F.lit(0.0))
                                                     - F.col("nights"))).alias("mae"))
    return {r["cand"]: r["mae"] for r in errors.collect()}


def stay_length_model(sources: dict[str, DataFrame], min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Predicted nights for every held-out arrival (cicid divisible by 5) of each source.

    ``sources`` maps names to cleaned arrivals. Each has a model of its own,
    since lengths of stay follow other attributes from year to year.
    """
    parts = [predict_stays(clean, min_rows).select(F.lit(name).alias("source"), "*") for name, clean in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def predict_stays(clean: DataFrame, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Predicted nights for the held-out arrivals of one source."""
    stays = _features(_nights(clean))
    train, test = split_test(stays)
    chain = choose_stay_groups(train, min_rows)
    pred = _predict(test, train, chain, min_rows)
    return pred.select("cicid", "visatype", F.col("nights").cast("int").alias("actual_nights"),
                       "predicted_nights")


def stay_baseline_mae(clean: DataFrame) -> tuple[float, float]:
    """(model MAE, per-visa-class median MAE) on the held-out rows, for evaluation."""
    stays = _features(_nights(clean))
    train, test = split_test(stays)
    model = predict_stays(clean).withColumnRenamed("actual_nights", "nights")
    base = _predict(test, train, [["visatype"]], 1)
    return _mae(model), _mae(base)


# Missing departure ----------------------------------------------------------

CATEGORICAL = ["i94visa", "visatype", "i94res", "i94cit", "i94port", "i94mode", "age_band",
               "gender", "month"]


def in_even_pieces(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows into pieces of bounded size, however large the files are that they come from.

    Training keeps the encoded rows of a piece together and reads them in every pass.
    """
    return rows.hint("rebalance", key)


def departure_missing_model(clean: DataFrame, reg: float = 0.01) -> DataFrame:
    """Score held-out arrivals by the modelled chance that no departure is recorded."""
    rows = _features(clean).withColumn("missing", F.col("depdate").isNull())
    text = rows.select("cicid", "missing", F.col("missing").cast("double").alias("label"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(c)
                         for c in CATEGORICAL])
    train, test = split_test(text)
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           maxIter=50, probabilityCol="prob"),
    ])
    model = pipeline.fit(in_even_pieces(train, "cicid"))
    scored = model.transform(test)
    return scored.select("cicid", "missing",
                         vector_to_array("prob")[1].alias("score"))


def auc(scored: DataFrame, score: str = "score", label: str = "missing") -> float:
    """Exact area under the ROC curve of ``score`` against ``label`` (ties count half).

    Spark ML's evaluator sorts the distinct scores across the cluster and
    sums the curve per partition; ``numBins=0`` keeps every threshold.
    """
    rows = scored.select(F.col(score).cast("double").alias("_s"),
                         F.col(label).cast("double").alias("_y"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(rows))


def departure_baseline_scores(clean: DataFrame) -> DataFrame:
    """Baseline: the training share of missing departures of the row's visa category."""
    rows = clean.withColumn("missing", F.col("depdate").isNull())
    train, test = split_test(rows)
    rates = train.groupBy("i94visa").agg(F.avg(F.col("missing").cast("double")).alias("score"))
    return test.join(rates, test["i94visa"].eqNullSafe(rates["i94visa"]), "left") \
        .select("cicid", "missing", F.coalesce("score", F.lit(0.0)).alias("score"))


# Climate clusters -----------------------------------------------------------

def city_climate_clusters(temps: DataFrame, k: int | None = None, seed: int = 7,
                          candidates: tuple[int, ...] = (3, 4, 5, 6, 7, 8)) -> DataFrame:
    """Climate type of every place from its twelve monthly temperature normals.

    Months without a normal take the place's mean normal; places with no
    measured temperature at all have a null cluster. Without ``k`` the number of
    types is the candidate with the best silhouette score. The feature table
    holds one row per place, so it is cached while the candidates are fitted.
    """
    normals = temperature_monthly_normals(temps)
    wide = normals.groupBy(*PLACE).pivot("month", list(range(1, 13))).agg(F.first("normal"))
    months = [str(m) for m in range(1, 13)]
    mean = F.try_divide(sum(F.coalesce(F.col(m), F.lit(0.0)) for m in months),
                        sum(F.col(m).isNotNull().cast("double") for m in months))
    filled = wide.withColumn("_mean", mean).where(F.col("_mean").isNotNull()) \
        .select(*PLACE, *[F.coalesce(F.col(m), F.col("_mean")).alias(f"m{m}") for m in months])
    vec = VectorAssembler(inputCols=[f"m{m}" for m in months], outputCol="features") \
        .transform(filled).cache()
    places = vec.count()

    def fit(n: int):
        return KMeans(k=n, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)

    if k is None:
        scorer = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
        usable = [n for n in candidates if n < places] or [max(1, min(places, 2))]
        scored = []
        for n in usable:
            model = fit(n)
            score = scorer.evaluate(model.transform(vec)) if n > 1 else 0.0
            scored.append((score, -n, model))
        model = max(scored, key=lambda t: (t[0], t[1]))[2]
    else:
        model = fit(k)
    out = model.transform(vec)
    annual = sum(F.col(f"m{m}") for m in months) / 12.0
    typed = out.select(*PLACE, F.col("cluster").cast("int"), annual.alias("annual_mean"),
                      F.least(*[F.col(f"m{m}") for m in months]).alias("coldest_month_mean"),
                      F.greatest(*[F.col(f"m{m}") for m in months]).alias("warmest_month_mean"))
    return wide.select(*PLACE).join(typed, PLACE, "left")


# Forecast -------------------------------------------------------------------

def arrival_volume_forecast(clean: DataFrame, horizon: int = 30, weeks: int = 4) -> DataFrame:
    """Daily arrivals per port for the ``horizon`` days after the last arrival day.

    Each forecast day gets the mean arrivals of the same weekday over the last
    ``weeks`` weeks of data (days without arrivals count as zero).
    """
    daily = clean.where(F.col("i94port").isNotNull()) \
        .groupBy("i94port", epoch_to_date("start_time").alias("day")) \
        .agg(F.sum("count").alias("arrivals"))
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.select("i94port", F.col("day"), F.lit(0.0).alias("forecast"))
    first = last - _dt.timedelta(days=7 * weeks - 1)
    recent = daily.where(F.col("day") >= F.lit(first))
    ports = daily.select("i94port").distinct()
    history = ports.select("i94port", F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))
    dense = history.join(recent, ["i94port", "day"], "left") \
        .withColumn("arrivals", F.coalesce("arrivals", F.lit(0)))
    profile = dense.groupBy("i94port", F.dayofweek("day").alias("dow")) \
        .agg(F.avg("arrivals").alias("forecast"))
    future = ports.select("i94port", F.explode(F.sequence(
        F.lit(last + _dt.timedelta(days=1)), F.lit(last + _dt.timedelta(days=horizon)),
        F.expr("INTERVAL 1 DAY"))).alias("day"))
    return future.join(profile, (future["i94port"] == profile["i94port"])
                       & (F.dayofweek(future["day"]) == profile["dow"]), "left") \
        .select(future["i94port"], future["day"],
                F.coalesce(profile["forecast"], F.lit(0.0)).alias("forecast"))
