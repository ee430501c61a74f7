"""Feature preparation and model queries: reference SQL where exact, brute force otherwise."""

import numpy as np
import pytest

from labelscope.plans import modelling
from labelscope.session import fresh_folder

QUERIES = {
    "train_test_split": modelling.train_test_split_query,
    "assign_folds": modelling.assign_folds_query,
    "index_label": modelling.index_label_query,
    "assemble_vector": modelling.assemble_vector_query,
    "standardize": modelling.standardize_query,
}


def _complete_matrix(spark, folder):
    from labelscope.operators import clean
    from labelscope.plans.tables import clean_measurements, features_of

    df = clean_measurements(spark, folder)
    feats = features_of(df)
    rows = clean.complete_rows(df, feats).select("id", *feats).collect()
    ids = [r[0] for r in rows]
    x = np.array([[float(v) for v in r[1:]] for r in rows])
    return ids, x, feats


def _components(x):
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.abs(vecs[:, j]).argmax(), j] < 0:
            vecs[:, j] *= -1
    return z, vals, vecs


def test_pca_matches_numpy_eigen_decomposition(spark, mid_dir):
    ids, x, feats = _complete_matrix(spark, mid_dir)
    z, vals, vecs = _components(x)
    loadings = {(r.component, r.feature): r.loading for r in modelling.pca_loadings(spark, mid_dir).collect()}
    for j in range(2):
        for i, f in enumerate(feats):
            assert loadings[(j + 1, f)] == pytest.approx(vecs[i, j], abs=1e-5)
    explained = sorted(modelling.pca_explained_variance(spark, mid_dir).collect())
    assert [r.component for r in explained] == list(range(1, 31))
    for r in explained:
        assert r.eigenvalue == pytest.approx(vals[r.component - 1], rel=1e-5, abs=1e-6)
    assert explained[-1].cumulative == pytest.approx(1.0)
    projected = sorted((r.id, r.pc1, r.pc2) for r in modelling.pca_project(spark, mid_dir).collect())
    expected = z @ vecs[:, :2]
    wanted = sorted((key, expected[k, 0], expected[k, 1]) for k, key in enumerate(ids))
    assert len(projected) == len(wanted)
    for (ka, a1, a2), (kb, b1, b2) in zip(projected, wanted):
        assert ka == kb
        assert a1 == pytest.approx(b1, rel=1e-4, abs=1e-4)
        assert a2 == pytest.approx(b2, rel=1e-4, abs=1e-4)


def test_preparation_refuses_target_among_features(spark):
    from labelscope.operators.features import FeaturePreparation

    df = spark.createDataFrame([(1.0, 2.0, 1), (2.0, 1.0, 0), (3.0, 5.0, 1)], "a double, b double, nlabel int")
    with pytest.raises(ValueError):
        FeaturePreparation.fit(df, ["a", "b", "nlabel"], target="nlabel")


def test_preparation_is_fitted_on_training_rows_only(spark, mid_dir):
    from pyspark.sql import functions as F

    base = sorted((r.id, r.pc1, r.pc2) for r in modelling.prepare_features_fit_on_train(spark, mid_dir).where("split = 'train'").collect())
    # Changing held-out rows must not move any training row's projection.
    rows = modelling.complete_labelled(spark, mid_dir)
    from labelscope.operators.features import FeaturePreparation
    from labelscope.plans.tables import features_of

    feats = features_of(rows)
    shifted = rows.withColumn("radius_mean", F.when(F.col("split") == "test", F.col("radius_mean") * 3).otherwise(F.col("radius_mean")))
    prep = FeaturePreparation.fit(shifted.where("split = 'train'"), feats)
    again = sorted((r.id, r.pc1, r.pc2) for r in prep.transform(shifted.where("split = 'train'")).collect())
    assert len(again) == len(base)
    for (ka, a1, a2), (kb, b1, b2) in zip(base, again):
        assert ka == kb
        assert a1 == pytest.approx(b1, rel=1e-4, abs=1e-4)
        assert a2 == pytest.approx(b2, rel=1e-4, abs=1e-4)


def test_split_is_independent_of_partitioning(spark, mid_dir):
    from labelscope import schema
    from labelscope.operators.features import train_test_split
    from labelscope.plans.tables import clean_measurements

    df = clean_measurements(spark, mid_dir)
    a = sorted(tuple(r) for r in train_test_split(df, schema.KEY).select("id", "split").collect())
    b = sorted(tuple(r) for r in train_test_split(df.repartition(13), schema.KEY).select("id", "split").collect())
    assert a == b
    share = sum(1 for _, s in a if s == "train") / len(a)
    assert 0.65 < share < 0.75


def test_decision_tree_tuning_laws(spark, mid_dir):
    rows = modelling.tune_decision_tree(spark, mid_dir).collect()
    assert [r.candidate for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.params for r in rows] == [f"maxDepth={d}" for d in (2, 3, 4, 5, 6, 7)]
    assert sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: (r.mean_f1, -r.candidate))
    assert best.is_best
    assert all(0 <= r.mean_f1 <= 1 for r in rows)
    # A store of its own, trained on the same rows in other partitions, repeats exactly.
    store = modelling.ModelStore(spark, fresh_folder(spark, "second-store"))
    store.ensure_all(modelling.complete_labelled(spark, mid_dir).repartition(5), ["DecisionTree"])
    assert modelling.finish(store.tuning("DecisionTree").orderBy("candidate")).collect() == rows


def test_training_rows_of_one_patient_are_spread_and_keep_their_place(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 7).otherwise(F.col("id")).alias("id"), (F.col("id") % 2).cast("double").alias("label"), array_to_vector(F.array(F.col("id") * 1.0)).alias("features"))
    places = [modelling.placed_by_value(rows.repartition(n), 4).rdd.glom().collect() for n in (2, 9)]
    assert places[0] == places[1]
    assert all(150 < sum(r.id == 7 for r in part) < 350 for part in places[0])


def test_preparation_depends_on_means_and_covariances_alone(spark):
    from pyspark.sql import functions as F

    from labelscope.operators.features import same_moments

    rows = spark.range(500).select((F.sin("id") + 1e6).alias("a"), (F.cos("id") * 3 + F.sin("id")).alias("b"), F.lit(0.1).alias("c"))
    small = same_moments(rows, ["a", "b", "c"])
    assert small.count() == 6
    wanted = [F.avg("a"), F.avg("b"), F.var_samp("a"), F.var_samp("b"), F.covar_samp("a", "b"), F.var_samp("c")]
    assert tuple(small.agg(*wanted).first()) == pytest.approx(tuple(rows.agg(*wanted).first()), rel=1e-8, abs=1e-12)
