"""Evaluation queries over held-out scores against their reference SQL, plus small known cases."""

from contextlib import contextmanager

import numpy as np
import pytest

from labelscope.operators import evaluation


def _known_case(spark):
    # Positives score 0.9, 0.8, 0.4; negatives 0.7, 0.6, 0.4, 0.2, 0.1; predict 1 above 0.5.
    rows = [(1.0, s) for s in (0.9, 0.8, 0.4)] + [(0.0, s) for s in (0.7, 0.6, 0.4, 0.2, 0.1)]
    data = [("m", lab, sc, 1.0 if sc > 0.5 else 0.0) for lab, sc in rows]
    return spark.createDataFrame(data, "model string, label double, score double, prediction double")


def test_metrics_of_a_known_case(spark):
    df = _known_case(spark)
    m = evaluation.evaluate_models(df, ["model"]).collect()[0]
    assert m.f1 == pytest.approx(0.630952, abs=1e-6)
    assert m.accuracy == pytest.approx(0.625)
    assert m.recall == pytest.approx(0.625)
    assert m.precision == pytest.approx(0.65625)
    assert m.auc == pytest.approx(0.833333, abs=1e-6)


@contextmanager
def spread(spark):
    """Many small ranges and batches, as large tables have."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "20", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_screening_limit_of_models_spread_over_ranges(spark, percent):
    rng = np.random.default_rng(percent)
    rows = [(g, float(rng.random() < 0.4), float(np.round(rng.normal(), 2))) for g, n in (("hot", 3000), ("small", 30)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    with spread(spark):
        found = {r.g: r for r in evaluation.sensitivity_threshold(df, ["g"], percent).collect()}
    for g in ("hot", "small"):
        ill = sorted((s for m, label, s in rows if m == g and label), reverse=True)
        limit = ill[-(-len(ill) * percent // 100) - 1]
        assert found[g].threshold == limit and found[g].n_flagged == sum(m == g and s >= limit for m, _, s in rows)


def test_blocked_auc_matches_brute_force_with_many_ties_and_one_hot_group(spark):
    import random

    rng = random.Random(7)
    rows = []
    for g, size in (("hot", 3000), ("small", 40), ("one_class", 10)):
        for _ in range(size):
            label = 1.0 if (g != "one_class" and rng.random() < 0.3) else 0.0
            score = round(rng.gauss(label, 1.0), 1)
            rows.append((g, label, score))
    df = spark.createDataFrame(rows, "g string, label double, score double")
    got = {r.g: r.auc for r in evaluation.roc_auc(df, ["g"]).collect()}
    with spread(spark):
        blocked = {r.g: r.auc for r in evaluation.roc_auc(df, ["g"]).collect()}
    binned = {r.g: r.auc for r in evaluation.roc_auc_binned(df, ["g"], bins=50).collect()}
    for g in ("hot", "small", "one_class"):
        pos = [s for gg, lab, s in rows if gg == g and lab == 1.0]
        neg = [s for gg, lab, s in rows if gg == g and lab == 0.0]
        if not pos or not neg:
            assert got[g] is None and binned[g] is None and blocked[g] is None
            continue
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert blocked[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert abs(binned[g] - got[g]) <= 0.01


def test_binned_auc_with_two_heavily_tied_neighbours(spark):
    rows = [("g", float(k % 2), k / 10_000) for k in range(10_000)]
    rows += [("g", 0.0, 0.50001)] * 20_000 + [("g", 1.0, 0.50002)] * 20_000
    df = spark.createDataFrame(rows, "g string, label double, score double")
    exact = evaluation.roc_auc(df, ["g"]).first().auc
    assert abs(evaluation.roc_auc_binned(df, ["g"]).first().auc - exact) <= 0.01
