"""Studies of how far the classifier can be trusted: over time, at unseen
sites, with more components, and by measurement.

All use the complete clean rows and fit every preparation and model on
training rows only. Scored rows of a whole study are written as one table and
evaluated together. Models are fitted a few at a time, so that a cluster
stays busy while the driver waits for one of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope import schema
from labelscope.operators import clean, evaluation, models
from labelscope.operators.features import FeaturePreparation
from labelscope.operators.joins import lookup_join
from labelscope.operators.shuffle import with_shuffled
from labelscope.operators.stats import grouped_products, principal_weights
from labelscope.plans import modelling
from labelscope.plans.tables import CLINICS, features_of, finish, labelled, measurements, written
from labelscope.sources.files import read_table

AT_ONCE = 4
REGRESSION = {"elasticNetParam": 0.0, "regParam": 0.01}
# One fixed setting of each algorithm, for studies that compare data rather than settings.
FIXED_SETTINGS = {
    "DecisionTree": {"maxDepth": 5},
    "logisticRegression": REGRESSION,
    "GradientBoostingTree": {"maxDepth": 5},
    "LinearSVC": {"regParam": 0.1},
    "RandomForest": {"featureSubsetStrategy": "sqrt", "maxDepth": 5},
}


def complete_records(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Clean rows with all features and a double ``label``, every column kept."""
    rows = clean.clean_rows(measurements(spark, folder), schema.KEY)
    features = features_of(rows)
    rows = labelled(clean.complete_rows(rows, features))
    return rows.withColumn("label", F.col(schema.LABEL).cast("double")), features


def _at_once(task: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        return list(pool.map(task, items))


def _weighted_sum(values: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(values, weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)


def _doubles(values: Iterable[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def _decided(rows: DataFrame, margin: Column, *keep: str) -> DataFrame:
    """Score and predicted class of a linear model: positive above a margin of 0."""
    scored = rows.select(*keep, "label", margin.alias("score"))
    return scored.withColumn("prediction", (F.col("score") > 0).cast("double"))


# Over time --------------------------------------------------------------------


def monthly_retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's records scored by a model fitted on all that was measured and received before the month.

    The sums from which scaling and components follow are taken once, for the
    rows that each month adds, and added up over the months. Only the
    regression reads training rows again, reduced to two components.
    """
    from pyspark.ml.functions import array_to_vector

    rows, features = complete_records(spark, folder)
    known = F.when(F.col("received_at").isNotNull(), F.trunc(F.greatest("measured_at", "received_at"), "month"))
    values = F.array(*[F.col(f).cast("double") for f in features]).alias("x")
    rows = rows.where("measured_at IS NOT NULL").select(F.trunc("measured_at", "month").alias("month"), known.alias("known"), "label", values)
    rows = written(rows, "dated-records")
    tested = {r["month"]: r["count"] for r in rows.groupBy("month").count().collect()}
    added = grouped_products(rows.where("known IS NOT NULL"), "known", "x", len(features))
    positives = {r["known"]: r["p"] for r in rows.groupBy("known").agg(F.sum("label").alias("p")).collect()}

    def fitted(month: dt.date) -> tuple[dt.date, int, list[float], float] | None:
        before = [m for m in sorted(added) if m < month]
        ill = sum(positives[m] for m in before)
        total = reduce(np.add, [added[m] for m in before], np.zeros((len(features) + 1,) * 2))
        n = int(total[-1, -1])
        if not 0 < ill < n:
            return None
        mean, weights = principal_weights(total, 2)
        parts = [_weighted_sum(F.col("x"), _doubles(w)) - F.lit(float(mean @ w)) for w in weights.T]
        train = rows.where(F.col("known") < F.lit(month)).select("label", array_to_vector(F.array(*parts)).alias("features"))
        model = models.ALGORITHMS["logisticRegression"].estimator(REGRESSION).fit(train)
        combined = weights @ model.coefficients.toArray()
        return month, n, combined.tolist(), float(model.intercept - mean @ combined)

    made = [x for x in _at_once(fitted, sorted(tested)) if x]
    found = spark.createDataFrame(made, "month date, n_train long, weights array<double>, constant double")
    scored = rows.select("month", "label", "x").join(F.broadcast(found), "month")  # one row a month
    margin = _weighted_sum(F.col("x"), F.col("weights")) + F.col("constant")
    scored = written(_decided(scored, margin, "month", "n_train"), "monthly-scores")
    sizes = scored.groupBy("month", "n_train").agg(F.count("*").alias("n_test"))
    metrics = evaluation.evaluate_models(scored, ["month"]).select("month", "f1", "auc")
    return finish(sizes.join(metrics, "month").select("month", "n_train", "n_test", "f1", "auc"))


# By number of components --------------------------------------------------------


def component_count_study(spark: SparkSession, folder: str) -> DataFrame:
    """The hold-out scored with 1 to 30 principal components, from one decomposition and one projection."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rows = modelling.complete_labelled(spark, folder)
    features = [f for f in features_of(rows) if f != schema.LABEL]
    prep = FeaturePreparation.fit(rows.where("split = 'train'"), features, target=schema.LABEL, k=len(features))
    projected = prep.transform(rows).select("split", "label", vector_to_array("features").alias("x"))
    projected = written(projected, "all-components")
    train, held = projected.where("split = 'train'"), projected.where("split = 'test'")

    def fitted(k: int) -> tuple[int, list[float], float]:
        part = train.select("label", array_to_vector(F.slice("x", 1, k)).alias("features"))
        model = models.ALGORITHMS["logisticRegression"].estimator(REGRESSION).fit(part)
        return k, [*model.coefficients.toArray().tolist(), *[0.0] * (len(features) - k)], float(model.intercept)

    shares = np.cumsum(prep.pca.explainedVariance.toArray())
    made = [(k, float(shares[k - 1] / shares[-1]), w, b) for k, w, b in _at_once(fitted, range(1, len(features) + 1))]
    found = spark.createDataFrame(made, "n_components int, variance_share double, weights array<double>, constant double")
    each = held.crossJoin(F.broadcast(found.drop("variance_share")))  # one row for each number of components
    margin = _weighted_sum(F.col("x"), F.col("weights")) + F.col("constant")
    scored = written(_decided(each, margin, "n_components"), "component-scores")
    metrics = evaluation.evaluate_models(scored, ["n_components"])
    return finish(found.join(metrics, "n_components", "left").select("n_components", "variance_share", "f1", "auc"))


# At unseen sites ------------------------------------------------------------------


def unseen_region_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Each region scored by five algorithms fitted on the others, without patients who were also seen in it."""
    rows, features = complete_records(spark, folder)
    regions = read_table(spark, folder, CLINICS).select("clinic_id", "region").where("region IS NOT NULL")
    rows = lookup_join(rows.select(schema.KEY, "clinic_id", schema.LABEL, *features), regions, ["clinic_id"])
    # Only patients seen in several regions need more than their row's own region.
    several = rows.groupBy(schema.KEY).agg(F.collect_set("region").alias("seen")).where(F.size("seen") > 1)
    rows = rows.join(several, schema.KEY, "left").withColumn("seen", F.coalesce("seen", F.array("region")))
    rows = written(rows.select("region", "seen", schema.LABEL, *features), "records-by-region")

    def evaluated(region: str) -> list[DataFrame]:
        train, test = rows.where(~F.array_contains("seen", region)), rows.where(F.col("region") == region)
        sizes = {r[schema.LABEL]: r["count"] for r in train.groupBy(schema.LABEL).count().collect()}
        if len(sizes) < 2:
            return []
        prep = FeaturePreparation.fit(train, features, target=schema.LABEL)
        prepared = written(prep.transform(train).select("label", "features"), "region-training")
        held = written(prep.transform(test).select("label", "features"), "region-test")
        out = []
        for name, settings in FIXED_SETTINGS.items():
            algorithm = models.ALGORITHMS[name]
            scored = models.score_table(algorithm.estimator(settings).fit(prepared), held, algorithm, keep=["label"])
            marks = [F.lit(region).alias("region"), F.lit(name).alias("algorithm"), F.lit(sum(sizes.values())).cast("long").alias("n_train")]
            out.append(written(scored.select(*marks, "*"), "region-scores"))
        return out

    names = sorted(r[0] for r in rows.select("region").distinct().collect())
    parts = [part for found in _at_once(evaluated, names) for part in found]
    columns = "region string, algorithm string, n_train long, label double, score double, prediction double"
    scored = reduce(DataFrame.unionByName, parts, spark.createDataFrame([], columns))
    sizes = scored.groupBy("region", "algorithm", "n_train").agg(F.count("*").alias("n_test"))
    metrics = evaluation.evaluate_models(scored, ["region", "algorithm"])
    return finish(sizes.join(metrics, ["region", "algorithm"]).select("region", "algorithm", "n_train", "n_test", "f1", "auc"))


# By measurement ---------------------------------------------------------------------


def measurement_importance(spark: SparkSession, folder: str, seed: int = 13) -> DataFrame:
    """How much worse the best model gets when one measurement is shuffled among the held-out rows."""
    store = modelling.trained_store(spark, folder)
    name = modelling.best_algorithm(store)
    rows = store.rows(folder).where("split = 'test'")
    features = store.preparation().features
    rows = with_shuffled(rows.select(schema.KEY, schema.LABEL, *features), features, seed)
    # Each row once as it is, and once for each feature with that value exchanged.
    each = rows.withColumn("which", F.explode(F.sequence(F.lit(-1), F.lit(len(features) - 1))))
    changed = [F.when(F.col("which") == k, F.col("shuffled")[k]).otherwise(F.col(f)).alias(f) for k, f in enumerate(features)]
    prepared = store.preparation().transform(each.select("which", schema.LABEL, *changed))
    scored = models.score_table(store.model(name), prepared, models.ALGORITHMS[name], keep=["which", "label"])
    f1 = written(evaluation.weighted_f1(scored, ["which"]), "shuffled-scores")
    whole = f1.where("which = -1").select(F.col("f1").alias("f1"))
    named = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("which") + 1)
    drops = f1.where("which >= 0").select(named.alias("feature"), F.col("f1").alias("f1_shuffled")).crossJoin(F.broadcast(whole))
    drops = finish(drops.withColumn("f1_drop", F.col("f1") - F.col("f1_shuffled")))
    rank = F.row_number().over(Window.orderBy(F.desc("f1_drop"), "feature")).cast("int")  # one row a feature
    return drops.select(rank.alias("rank"), "feature", F.lit(name).alias("algorithm"), "f1", "f1_shuffled", "f1_drop")
