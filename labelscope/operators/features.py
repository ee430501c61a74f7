"""Feature preparation: min-max scaling, repeatable splits and folds, label
indexing, vector assembly, standardisation and principal components.

Fitted state is always small (two numbers per feature, a feature-by-feature
covariance, a label mapping) and is computed by one distributed aggregate;
applying it is a row-local projection. Nothing here collects data rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelscope.functions.columns import hash_bucket, key_hash, nan_to_null
from labelscope.operators.stats import column_ranges, grouped_products

# Min-max scaling ----------------------------------------------------------


@dataclass(frozen=True)
class MinMaxState:
    """Fitted min-max scaling: the global range of each column."""

    ranges: dict[str, tuple[float | None, float | None]]

    def scaled(self, name: str):
        """The scaled expression of one column: NULL for a missing value or a constant column."""
        lo, hi = self.ranges[name]
        v = nan_to_null(F.col(name).cast("double"))
        if lo is None or hi is None or hi == lo:
            return F.lit(None).cast("double")
        return F.try_divide(v - F.lit(lo), F.lit(hi - lo))


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> MinMaxState:
    """One aggregate over the table gives every column's range (2 numbers per column)."""
    rows = column_ranges(df, cols).collect()
    return MinMaxState({r["feature"]: (r["min"], r["max"]) for r in rows})


def minmax_scale(
    df: DataFrame,
    cols: Sequence[str],
    prefix: str = "scaled_",
    drop: bool = False,
    state: MinMaxState | None = None,
) -> DataFrame:
    """Add ``prefix + name = (x - min) / (max - min)`` for each column.

    A NULL or NaN value, or a constant column, gives NULL rather than a
    division error or a made-up 0.5. With ``drop`` the originals go.
    """
    state = state or fit_minmax(df, cols)
    scaled = [state.scaled(c).alias(prefix + c) for c in cols]
    kept = [c for c in df.columns if not (drop and c in set(cols))]
    return df.select(*kept, *scaled)


# Repeatable splits and folds ---------------------------------------------


def train_test_split(
    df: DataFrame,
    key: str,
    train_share: float = 0.7,
    seed: int = 13,
    out: str = "split",
) -> DataFrame:
    """Label each row ``train`` or ``test`` by a hash of its key.

    A row trains when ``key_hash(key, "split", seed) % 10000 < 10000 * share``.
    Rows sharing a key share a split; row order and partitioning do not
    matter, unlike ``randomSplit``. Keys must be present.
    """
    threshold = int(round(train_share * 10000))
    is_train = (key_hash(key, "split", seed) % F.lit(10000)) < F.lit(threshold)
    return df.withColumn(out, F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def split_tables(
    df: DataFrame, key: str, train_share: float = 0.7, seed: int = 13, method: str = "hash"
) -> tuple[DataFrame, DataFrame]:
    """The training and held-out rows as two tables (disjoint and exhaustive).

    ``method="hash"`` splits by key (repeatable under any partitioning);
    ``method="random"`` is Spark's ``randomSplit``, which is seeded but changes
    with the input's partitioning.
    """
    if method == "random":
        train, test = df.randomSplit([train_share, 1.0 - train_share], seed=seed)
        return train, test
    labelled = train_test_split(df, key, train_share, seed, out="_split")
    train = labelled.where(F.col("_split") == "train").drop("_split")
    test = labelled.where(F.col("_split") == "test").drop("_split")
    return train, test


def assign_folds(df: DataFrame, key: str, folds: int = 5, seed: int = 13, out: str = "fold") -> DataFrame:
    """Add a validation fold in ``[0, folds)`` from a hash of the key, shared by all models."""
    return df.withColumn(out, hash_bucket(key, "fold", seed, folds))


# Label indexing -----------------------------------------------------------


def label_index_table(df: DataFrame, col: str) -> DataFrame:
    """``(value, n_rows, label)``: values indexed 0.0, 1.0, ... by falling
    frequency, ties by the value's text, as ``StringIndexer`` orders them.

    The window runs over one row per distinct value, never over data rows.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("n_rows").desc(), F.col(col).cast("string"))
    return counts.select(col, "n_rows", (F.row_number().over(order) - 1).cast("double").alias("label"))


def index_label(df: DataFrame, col: str, out: str = "label"):
    """Fit a ``StringIndexer`` (falling frequency) and apply it.

    NULL or unseen values raise, as the stock indexer does. Note that the
    index of a 0/1 column follows frequency, so 1.0 means the rarer value;
    ``pinned_label_indexer`` fixes the order instead.
    """
    from pyspark.ml.feature import StringIndexer

    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc").fit(df)
    return model.transform(df)


def pinned_label_indexer(col: str, out: str = "label", labels: Sequence[str] = ("0", "1")):
    """A fitted indexer with a fixed mapping, so class 1 is always index 1.0."""
    from pyspark.ml.feature import StringIndexerModel

    return StringIndexerModel.from_labels(list(labels), inputCol=col, outputCol=out, handleInvalid="error")


# Vectors, standardisation and components --------------------------------


def assemble_vector(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the columns, in the given order, into one ML vector; NULL raises."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def standardize(df: DataFrame, vector: str, out: str = "scaled_features"):
    """Fit and apply a ``StandardScaler``: subtract the mean, divide by the
    sample standard deviation; a constant feature becomes 0."""
    from pyspark.ml.feature import StandardScaler

    scaler = StandardScaler(inputCol=vector, outputCol=out, withMean=True, withStd=True)
    return scaler.fit(df).transform(df)


def component_signs(pc_matrix) -> list[float]:
    """+1 or -1 per component so that its largest-magnitude loading is positive.

    Eigenvector signs are arbitrary; fixing them makes projections repeatable.
    """
    loadings = pc_matrix.toArray()
    signs = []
    for j in range(loadings.shape[1]):
        column = loadings[:, j]
        signs.append(1.0 if column[abs(column).argmax()] >= 0 else -1.0)
    return signs


def pca_project(df: DataFrame, vector: str, k: int = 2, out: str = "features") -> DataFrame:
    """Project a (standardised) vector column on its top ``k`` principal
    components, each signed so its largest loading is positive.

    Spark's PCA does not centre when projecting, so standardise first.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector, vector_to_array

    model = PCA(k=k, inputCol=vector, outputCol="_pca").fit(df)
    comps = vector_to_array(F.col("_pca"))
    signed = F.array(*[comps[j] * F.lit(s) for j, s in enumerate(component_signs(model.pc))])
    return model.transform(df).withColumn(out, array_to_vector(signed)).drop("_pca")


def feature_pipeline(train: DataFrame, features: Sequence[str], target: str = "nlabel", k: int = 2) -> "FeaturePreparation":
    """Fit the preparation (assemble, standardise, ``k`` components) on training rows only."""
    return FeaturePreparation.fit(train, features, target=target, k=k)


def same_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """A table of two rows per feature with the means and covariances of ``df``, which is read once.

    Scaling and principal components depend on nothing else. Rows that are
    too few, or not finite, come back as they are.
    """
    names = list(features)
    first = df.select(*names).first()
    if first is None or any(x is None for x in first):
        return df
    # Measured from the first row: nothing of a small spread is lost beside a large mean.
    away = F.array(*[F.col(f).cast("double") - F.lit(float(x)) for f, x in zip(names, first)])
    sums = grouped_products(df.select(F.lit("all").alias("group"), away.alias("x")), "group", "x", len(names))["all"]
    n, m = sums[-1, -1], 2 * len(names)
    if n <= m or not np.isfinite(sums).all():
        return df
    mean = sums[-1, :-1] / n
    covariance = (sums[:-1, :-1] - n * np.outer(mean, mean)) / (n - 1)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0.0))
    scale = np.where(spread > 0, spread, 1.0)
    values, vectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    steps = (vectors * np.sqrt(np.maximum(values, 0.0) * (m - 1) / 2)).T * spread
    centre = mean + np.array(first, dtype=float)
    rows = np.vstack([centre + steps, centre - steps])
    return df.sparkSession.createDataFrame(rows.tolist(), ", ".join(f"`{f}` double" for f in names)).coalesce(1)


class FeaturePreparation:
    """Fitted preparation: assemble, standardise and project onto ``k`` principal components.

    Fitted on training rows only (``fit``) and then applied unchanged to any
    rows, training, held-out or arriving later (``transform``), so the test
    set never influences the scale or the basis. The state is a stock Spark
    ``PipelineModel`` (assembler, scaler, PCA), saved and loaded with Spark's
    ML persistence. ``transform`` adds ``pc1..pck`` with fixed signs, the
    model input vector ``features`` and, when the target column is present,
    the double ``label`` (0.0 for class 0, 1.0 for class 1, never by frequency).
    """

    RAW = "raw_features"
    SCALED = "scaled_features"
    PROJECTED = "pca_features"

    def __init__(self, model, target: str = "nlabel", out: str = "features", label: str = "label"):
        self.model = model
        self.target = target
        self.out = out
        self.label = label

    @property
    def features(self) -> list[str]:
        return list(self.model.stages[0].getInputCols())

    @property
    def k(self) -> int:
        return self.model.stages[2].getK()

    @property
    def scaler(self):
        return self.model.stages[1]

    @property
    def pca(self):
        return self.model.stages[2]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], target: str = "nlabel", k: int = 2, out: str = "features"):
        """Fit on training rows; refuses a target listed among the features."""
        from pyspark.ml import Pipeline
        from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler

        if target in features:
            raise ValueError(f"the target {target!r} must not be one of the features")
        stages = [
            VectorAssembler(inputCols=list(features), outputCol=cls.RAW, handleInvalid="error"),
            StandardScaler(inputCol=cls.RAW, outputCol=cls.SCALED, withMean=True, withStd=True),
            PCA(k=k, inputCol=cls.SCALED, outputCol=cls.PROJECTED),
        ]
        return cls(Pipeline(stages=stages).fit(same_moments(train, features)), target=target, out=out)

    def signs(self) -> list[float]:
        return component_signs(self.pca.pc)

    def transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector, vector_to_array

        projected = self.model.transform(df)
        comps = vector_to_array(F.col(self.PROJECTED))
        pcs = [(comps[j] * F.lit(s)).alias(f"pc{j + 1}") for j, s in enumerate(self.signs())]
        out = projected.select("*", *pcs)
        out = out.withColumn(self.out, array_to_vector(F.array(*[F.col(f"pc{j + 1}") for j in range(self.k)])))
        if self.target in df.columns:
            out = pinned_label_indexer(self.target, self.label).transform(out)
        return out

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, target: str = "nlabel", out: str = "features"):
        from pyspark.ml import PipelineModel

        return cls(PipelineModel.load(path), target=target, out=out)
