"""The studies of the classifier against direct computations and their laws."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from labelscope.operators.shuffle import randomly_numbered, with_shuffled
from labelscope.operators.stats import grouped_products, principal_weights
from labelscope.plans import studies
from labelscope.plans.tables import written


def test_rows_are_numbered_without_gaps_whatever_their_partitions(spark):
    rows = spark.range(2000).withColumn("x", F.col("id") % 7)
    first, n = randomly_numbered(rows.repartition(7), 5)
    second, _ = randomly_numbered(rows.repartition(2), 5)
    other, _ = randomly_numbered(rows, 6)
    order = lambda df: [r.id for r in df.orderBy("number").collect()]
    assert n == 2000 and sorted(r.number for r in first.collect()) == list(range(2000))
    assert order(first) == order(second) != order(other) != list(range(2000))


def test_a_shuffled_column_keeps_its_values(spark):
    rows = spark.range(1000).select("id", (F.col("id") * 1.0).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") * 2.0).alias("b"))
    found = with_shuffled(rows, ["a", "b"]).collect()
    assert len(found) == 1000 and all(r.a == r.id for r in found)
    assert Counter(r.shuffled[0] for r in found) == Counter(r.a for r in found)
    assert Counter(r.shuffled[1] for r in found) == Counter(r.b for r in found)
    assert sum(r.shuffled[0] == r.a for r in found) == 0 and len({(r.shuffled[0] - r.a) % 1000 for r in found}) > 300
    assert with_shuffled(rows.limit(1), ["a"]).first().shuffled == [rows.limit(1).first().a]
    assert with_shuffled(rows.limit(0), ["a"]).count() == 0


def test_components_from_added_products(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(5, [1, 2, 0], (300, 3)) @ np.array([[1, 0.4, 0], [0, 1, 0], [0, 0, 1.0]])
    rows = spark.createDataFrame([(k % 3, row.tolist()) for k, row in enumerate(x)], "g int, x array<double>")
    parts = grouped_products(rows.repartition(4), "g", "x", 3)
    mean, weights = principal_weights(sum(parts.values()), 2)
    z = (x[:, :2] - x[:, :2].mean(0)) / x[:, :2].std(0, ddof=1)
    _, vectors = np.linalg.eigh(np.cov(z.T))
    assert np.allclose(abs((x - mean) @ weights), abs(z @ vectors[:, ::-1]))


@pytest.fixture(scope="module")
def backtest(spark, small_dir):
    return {r.month: r for r in studies.monthly_retraining_backtest(spark, small_dir).collect()}


def test_later_months_change_no_earlier_result(spark, small_dir, backtest, monkeypatch):
    cut = sorted(backtest)[len(backtest) // 2]
    whole = studies.measurements
    monkeypatch.setattr(studies, "measurements", lambda *a: whole(*a).where(F.trunc("measured_at", "month") <= F.lit(cut)))
    found = {r.month: r for r in studies.monthly_retraining_backtest(spark, small_dir).collect()}
    assert found == {m: r for m, r in backtest.items() if m <= cut}
    sizes = [backtest[m].n_train for m in sorted(backtest)]
    assert sizes == sorted(sizes)


def test_more_components_never_hold_less(spark, small_dir):
    rows = sorted(studies.component_count_study(spark, small_dir).collect())
    shares = [r.variance_share for r in rows]
    assert [r.n_components for r in rows] == list(range(1, 31))
    assert shares == sorted(shares) and shares[-1] == 1.0 and min(r.f1 for r in rows) > 0.5


def test_importance_ranks_every_measurement(spark, small_dir):
    rows = sorted(studies.measurement_importance(spark, small_dir).collect())
    assert [r.rank for r in rows] == list(range(1, 31)) and len({r.feature for r in rows}) == 30
    assert len({(r.algorithm, r.f1) for r in rows}) == 1
    assert all(math.isclose(r.f1_drop, r.f1 - r.f1_shuffled, abs_tol=2e-6) for r in rows)
    assert rows == sorted(studies.measurement_importance(spark, small_dir).collect())
