"""Operators used directly on small tables built in the test."""

import pytest


def _separable(spark, n=120):
    import random

    rng = random.Random(5)
    rows = []
    for i in range(n):
        label = 1.0 if i % 3 == 0 else 0.0
        rows.append((i, label, rng.gauss(2.0 * label, 0.6), rng.gauss(-1.0 * label, 0.6), i % 5))
    return spark.createDataFrame(rows, "id long, label double, a double, b double, fold int")


def test_compare_models_over_named_tables(spark):
    from labelscope.operators.evaluation import compare_models

    good = spark.createDataFrame([(1.0, 0.9, 1.0), (0.0, 0.1, 0.0), (1.0, 0.8, 1.0), (0.0, 0.3, 0.0)], "label double, score double, prediction double")
    bad = spark.createDataFrame([(1.0, 0.1, 0.0), (0.0, 0.9, 1.0), (1.0, 0.2, 0.0), (0.0, 0.8, 1.0)], "label double, score double, prediction double")
    out = {r.algorithm: r for r in compare_models({"good": good, "bad": bad}).collect()}
    assert out["good"].f1 == pytest.approx(1.0) and out["good"].auc == pytest.approx(1.0)
    assert out["bad"].accuracy == pytest.approx(0.0) and out["bad"].auc == pytest.approx(0.0)


def test_pca_operator_signs_and_orthogonality(spark):
    import numpy as np

    from labelscope.operators.features import assemble_vector, pca_project, standardize

    df = standardize(assemble_vector(_separable(spark), ["a", "b"], "raw"), "raw", "z")
    out = np.array([r.features.toArray() for r in pca_project(df, "z", k=2).collect()])
    assert abs(np.corrcoef(out[:, 0], out[:, 1])[0, 1]) < 1e-8
    assert out[:, 0].var() >= out[:, 1].var()


def test_random_split_is_disjoint_and_exhaustive(spark):
    from labelscope.operators.features import split_tables

    df = _separable(spark)
    train, test = split_tables(df, "id", method="random")
    a = {r.id for r in train.collect()}
    b = {r.id for r in test.collect()}
    assert not a & b and len(a | b) == 120
    train, test = split_tables(df, "id")
    assert train.count() + test.count() == 120


def test_command_line_lists_and_runs_a_job(spark, small_dir, tmp_path, capsys):
    from labelscope.__main__ import main
    from labelscope.plans.catalog import jobs

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert all(name in listed for name in jobs())
    out = str(tmp_path / "rank")
    jobs()["target_correlation_ranking"](spark, small_dir).write.parquet(out)
    assert spark.read.parquet(out).count() == 31


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_check",
        "describe_numeric",
        "corr_matrix",
        "target_correlation_ranking",
        "feature_drift_by_clinic",
    ],
)
def test_plans_stay_in_the_jvm(spark, small_dir, capsys, name):
    from labelscope.plans.catalog import jobs

    jobs()[name](spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
