"""Curated records, contradictory measurements and screening thresholds against plain Python."""

import hashlib
import math
import os
import statistics
from collections import Counter

import pytest

from labelscope.plans import cleaning
from labelscope.plans.tables import features_of
from labelscope.sources.files import read_table


def present(x):
    return x is not None and not math.isnan(x)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} tables")


def test_impossible_measurements(spark, folder):
    table = read_table(spark, folder, "nucleus_measurements")
    measures = [f[:-6] for f in features_of(table) if f.endswith("_worst")]
    expected = Counter(
        (r.id, r.source_file, m, r[f"{m}_mean"], r[f"{m}_worst"])
        for r in table.where("id IS NOT NULL").distinct().collect()
        for m in measures
        if present(r[f"{m}_mean"]) and present(r[f"{m}_worst"]) and r[f"{m}_worst"] < r[f"{m}_mean"]
    )
    assert Counter(map(tuple, cleaning.impossible_measurements(spark, folder).collect())) == expected


def order(value):
    """NULL lowest, NaN highest."""
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def test_curated_training_table(spark, folder):
    table = read_table(spark, folder, "nucleus_measurements")
    features, classes = features_of(table), {"m": 1, "malignant": 1, "b": 0, "benign": 0}
    newest = {}
    for r in table.where("id IS NOT NULL").collect():
        label = classes.get((r.diagnosis or "").strip(" ").lower())
        rank = [order(x) for x in (r.measured_at, r.received_at, *r)]
        if label is not None and (r.id not in newest or rank > newest[r.id][0]):
            newest[r.id] = (rank, label, r)
    split = {i: "train" if int(hashlib.md5(f"split:13:{i}".encode()).hexdigest()[:8], 16) % 10000 < 7000 else "test" for i in newest}
    medians = {f: statistics.median([r[f] for i, (_, _, r) in newest.items() if split[i] == "train" and present(r[f])]) for f in features}
    found = cleaning.curated_training_table(spark, folder).collect()
    assert sorted(r.id for r in found) == sorted(newest)
    for r in found:
        _, label, row = newest[r.id]
        assert (r.split, r.nlabel) == (split[r.id], label)
        assert [r[f] for f in features] == pytest.approx([row[f] if present(row[f]) else medians[f] for f in features], rel=1e-14)
