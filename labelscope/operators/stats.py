"""Summary statistics and correlations for many features at once.

Each operator but the correlation matrix is one grouped aggregate over the
long form of the table (one row per row and feature), however many features
there are: partial aggregates on every map task leave one row
per feature and task before the shuffle. The number of Spark jobs and the
size of the generated code do not grow with the number of features.

NaN is treated as missing throughout (see ``nan_to_null``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelscope.functions.columns import nan_to_null


def _clamp_unit(r: Column) -> Column:
    """Clamp a correlation against rounding past +-1, keeping NULL as NULL
    (``least`` and ``greatest`` skip NULLs, so they cannot be used bare)."""
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, feature, value)``: one row per input row and column, NaN as NULL.

    The fan-out is generated and consumed by the partial aggregate in the
    same code-generated stage, so only one row per group and task is shuffled.
    """
    wide = df.select(*keep, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return wide.unpivot(list(keep), list(cols), "feature", "value")


def _every_feature(df: DataFrame, features: Sequence[str], stats: DataFrame) -> DataFrame:
    """One row per feature even when the table is empty (the list is schema, not data)."""
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(stats, "feature", "left")


def describe_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, n, mean, stddev, min, max)``: non-NULL count, mean, sample
    standard deviation (NULL below two values) and range, as numbers."""
    stats = _long(df, features).groupBy("feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    out = _every_feature(df, features, stats)
    return out.select("feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "stddev", "min", "max")


def column_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, min, max)``: the global extremes, i.e. the fitted state of min-max scaling."""
    stats = _long(df, features).groupBy("feature").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return _every_feature(df, features, stats)


def class_feature_means(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """``(label, feature, n, mean, stddev)`` for each label value side by side."""
    return _long(df, features, keep=[label]).groupBy(label, "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature_a, feature_b, r)`` for every ordered pair, diagonal included.

    Each pair uses the rows where both values are present (pairwise
    complete), so one missing cell does not discard a whole row. Undefined
    correlations are NULL.

    Columns are centred first. Every row is then one vector of its values (0
    where missing), their squares and marks of presence; each task adds up
    the products of all pairs in one matrix, and the sums over the rows that
    a pair has in common are entries of the total. Only that matrix, three
    rows a column, reaches the driver.
    """
    cols = list(cols)
    stats = {r["feature"]: r for r in describe_numeric(df, cols).collect()}
    vector = []
    for c in cols:
        s, x = stats[c], nan_to_null(F.col(c).cast("double"))
        # A constant column must become exactly 0, which its rounded mean doesn't promise.
        vector.append(x - F.lit(s["min"] if s["min"] == s["max"] else s["mean"]))
    present = [F.when(v.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vector]
    filled = [F.coalesce(v, F.lit(0.0)) for v in vector]
    rows = df.select(array_to_vector(F.array(*filled, *[v * v for v in filled], *present)).alias("v"))
    k = len(cols)
    if not any(s["n"] for s in stats.values()):
        total = np.zeros((3 * k, 3 * k))
    else:
        total = RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "v"), 0, 3 * k).computeGramianMatrix().toArray()
    n, sums, squares, products = total[2 * k :, 2 * k :], total[:k, 2 * k :], total[k : 2 * k, 2 * k :], total[:k, :k]
    spread = n * squares - sums**2
    # Below this share, what is left of a variance is rounding.
    spread = np.where(spread > 1e-12 * n * squares, spread, np.nan)
    r = np.clip((n * products - sums * sums.T) / np.sqrt(spread * spread.T), -1.0, 1.0)
    np.fill_diagonal(r, np.where(np.isnan(np.diag(r)), np.nan, 1.0))
    pairs = [(a, b, None if np.isnan(r[i, j]) else float(r[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, r double")


def target_corr_rank(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """``(rank, feature, r)``: features and the target itself ordered by their
    correlation with the target, ascending; NULL last, ties by name.

    Answers which measurements move with the positive class. Each feature's
    r uses the rows where it is present; one grouped aggregate over the long
    form computes them all, and the ranking window sees one row per feature.
    """
    y = nan_to_null(F.col(target).cast("double")).alias("_y")
    long = _long(df.select("*", y), [f for f in features if f != target], keep=["_y"])
    present = F.col("value").isNotNull() & F.col("_y").isNotNull()
    per_feature = long.groupBy("feature").agg(
        _clamp_unit(
            F.try_divide(
                F.covar_samp("value", "_y"),
                F.stddev_samp(F.when(present, F.col("value"))) * F.stddev_samp(F.when(present, F.col("_y"))),
            )
        ).alias("r")
    )
    itself = df.select(y).agg(F.lit(target).alias("feature"), F.when(F.stddev_samp("_y") > 0, F.lit(1.0)).alias("r"))
    both = per_feature.unionByName(itself)
    order = Window.orderBy(F.col("r").asc_nulls_last(), F.col("feature"))
    return both.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "r")


def top_correlated_pairs(corr: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, feature_a, feature_b, r)``: the ``k`` unordered pairs of distinct
    features with the largest ``|r|`` from a ``corr_matrix`` result; ties by
    names. A top-k report: the limit is the point of the query."""
    pairs = corr.where((F.col("feature_a") < F.col("feature_b")) & F.col("r").isNotNull())
    order = Window.orderBy(F.abs("r").desc(), F.col("feature_a"), F.col("feature_b"))
    ranked = pairs.select(F.row_number().over(order).cast("int").alias("rank"), "feature_a", "feature_b", "r")
    return ranked.where(F.col("rank") <= k)


def group_shift(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """``(group, feature, n, mean, rest_n, rest_mean, shift)``: each group's
    mean of every feature against all other rows, and the standardised
    difference ``(mean - rest_mean) / pooled sample standard deviation``
    (NULL when either side has fewer than two values or no spread).

    The rest is derived from per-group and overall moments (count, mean,
    sum of squared deviations), so only one row per group and feature is
    ever shuffled, however dominant a group is.
    """
    long = _long(df, features, keep=[group]).where(F.col("value").isNotNull())
    per_group = long.groupBy(group, "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("_var")
    )
    overall = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_N"), F.avg("value").alias("_M"), F.var_samp("value").alias("_V")
    )
    j = per_group.join(overall, "feature")
    n, m = F.col("n").cast("double"), F.col("mean")
    big_n, big_m = F.col("_N").cast("double"), F.col("_M")
    rest_n = big_n - n
    rest_mean = F.try_divide(big_n * big_m - n * m, rest_n)
    ss_total = F.coalesce(F.col("_V"), F.lit(0.0)) * (big_n - 1)
    ss_group = F.coalesce(F.col("_var"), F.lit(0.0)) * (n - 1)
    # Total squares = within each part + between the parts and the overall mean.
    ss_rest = ss_total - ss_group - n * F.pow(m - big_m, 2) - rest_n * F.pow(rest_mean - big_m, 2)
    pooled = F.sqrt(F.greatest(ss_group + ss_rest, F.lit(0.0)) / (big_n - 2))
    usable = (n >= 2) & (rest_n >= 2)
    shift = F.when(usable, F.try_divide(m - rest_mean, pooled))
    return j.select(group, "feature", "n", "mean", rest_n.cast("bigint").alias("rest_n"), rest_mean.alias("rest_mean"), shift.alias("shift"))


def grouped_products(df: DataFrame, group: str, values: str, k: int) -> dict[object, np.ndarray]:
    """For each group the sums of all products of two of its ``k`` values, with a 1 put after them.

    The last row thus holds the sums of the values, and its last entry the
    number of rows. Sums of several groups can be added. Each task adds up
    one matrix per group; groups must be few.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[object, np.ndarray] = {}
        for batch in batches:
            names, at = np.unique(batch.column("group").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
            x = np.hstack([x, np.ones((len(x), 1))])
            for n, name in enumerate(names):
                part = x[at == n]
                total[name] = total.get(name, 0.0) + part.T @ part
        cells = [pa.array([m.ravel() for m in total.values()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), *cells], ["group", "cells"])

    keys = {str(r[0]): r[0] for r in df.select(group).distinct().collect()}
    sums = df.select(F.col(group).cast("string").alias("group"), F.col(values).alias("x")).mapInArrow(summed, "group string, cells array<double>")
    out = {key: np.zeros((k + 1) ** 2) for key in keys.values()}
    for r in sums.select("group", F.posexplode("cells")).groupBy("group", "pos").agg(F.sum("col").alias("value")).collect():
        out[keys[r["group"]]][r["pos"]] = r["value"]
    return {key: cells.reshape(k + 1, k + 1) for key, cells in out.items()}


def principal_weights(products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The means of the values behind ``grouped_products``, and what a deviation from them weighs in each of the top ``k`` components.

    The values are scaled to a sample standard deviation of 1 first; a
    constant one weighs nothing. Each component's largest loading is positive.
    """
    n = products[-1, -1]
    mean = products[-1, :-1] / n
    covariance = (products[:-1, :-1] - n * np.outer(mean, mean)) / (n - 1)
    variance = np.diag(covariance)
    # Below this share of the squares, what is left of a variance is rounding.
    spread = np.where(variance > 1e-12 * np.diag(products)[:-1] / n, np.sqrt(np.maximum(variance, 0.0)), np.inf)
    _, vectors = np.linalg.eigh(covariance / np.outer(spread, spread))
    top = vectors[:, ::-1][:, :k]
    top = top * np.where(top[abs(top).argmax(0), range(k)] < 0, -1.0, 1.0)
    return mean, top / spread[:, None]
