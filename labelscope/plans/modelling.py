"""Model preparation, tuning, scoring and comparison over the clean table.

The flow: complete clean rows (every feature present) are split 70/30 by a
hash of the patient key; a preparation (standardise, two principal
components) is fitted on the training rows only; five classifiers are
tuned by five-fold cross-validation on shared hash folds, the best
candidate of each refit on all training rows; the held-out rows are scored
and compared.

Fitted state goes to a model store, a folder under the shared checkpoint
root: the preparation and each tuned model (Spark ML persistence), the
tuning and per-fold tables and the held-out scores (Parquet). Later jobs,
such as scoring unlabelled or arriving rows, load from the store instead of
refitting. Each part is written once and marked complete, so a rerun after
a stop redoes only what is missing.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from labelscope import schema
from labelscope.operators import clean, evaluation, models
from labelscope.operators.features import (
    FeaturePreparation,
    assemble_vector,
    assign_folds,
    label_index_table,
    standardize,
    train_test_split,
)
from labelscope.plans.tables import clean_measurements, features_of, finish, labelled, measurements, written
from labelscope.session import lasting_root

ROWS_PER_TRAINING_PARTITION = 250_000

TUNING_SCHEMA = StructType(
    [
        StructField("candidate", IntegerType()),
        StructField("params", StringType()),
        StructField("mean_f1", DoubleType()),
        StructField("is_best", BooleanType()),
    ]
)
FOLD_SCHEMA = StructType(
    [
        StructField("algorithm", StringType()),
        StructField("candidate", IntegerType()),
        StructField("fold", IntegerType()),
        StructField("params", StringType()),
        StructField("f1", DoubleType()),
    ]
)


# Inputs ----------------------------------------------------------------------


def _complete_labelled(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_measurements(spark, folder)
    features = features_of(rows)
    complete = clean.complete_rows(labelled(rows.select(schema.KEY, schema.CLASS, *features)), features)
    return assign_folds(train_test_split(complete, schema.KEY), schema.KEY)


def complete_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with every feature present, with ``nlabel``, ``split`` and ``fold``.

    Written once with these columns, so that the passes of a fit neither check
    30 features nor hash keys again.
    """
    return written(_complete_labelled(spark, folder), "complete-rows")


# Feature queries -------------------------------------------------------------


def train_test_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row's split, ``train`` (about 70%) or ``test``, by a hash of its key."""
    return train_test_split(clean_measurements(spark, folder), schema.KEY).select(schema.KEY, "split")


def assign_folds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's validation fold (0..4), shared by all models."""
    split = train_test_split(clean_measurements(spark, folder), schema.KEY)
    train = split.where(F.col("split") == "train")
    return assign_folds(train, schema.KEY).select(schema.KEY, "fold")


def index_label_query(spark: SparkSession, folder: str) -> DataFrame:
    """The label index each integer label gets by falling frequency."""
    return label_index_table(labelled(clean_measurements(spark, folder)), schema.LABEL)


def _complete(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    df = clean_measurements(spark, folder, reuse=True)
    features = features_of(df)
    return clean.complete_rows(df, features), features


def assemble_vector_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 features of each complete row packed in table order, as stored."""
    from pyspark.ml.functions import vector_to_array

    df = clean_measurements(spark, folder)
    features = features_of(df)
    packed = assemble_vector(clean.complete_rows(df, features), features, "vec")
    return packed.select(schema.KEY, vector_to_array("vec").alias("features"))


def standardize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete row's features as z-scores (mean 0, sample standard deviation 1)."""
    from pyspark.ml.functions import vector_to_array

    complete, features = _complete(spark, folder)
    scaled = standardize(assemble_vector(complete, features, "vec"), "vec", "z")
    return finish(scaled.select(schema.KEY, vector_to_array("z").alias("scaled_features")))


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete row projected on the top two components of the standardised features."""
    complete, features = _complete(spark, folder)
    prep = FeaturePreparation.fit(complete, features, k=2)
    return finish(prep.transform(complete).select(schema.KEY, "pc1", "pc2"))


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalue, share and cumulative share of variance of every component."""
    complete, features = _complete(spark, folder)
    prep = FeaturePreparation.fit(complete, features, k=len(features))
    ratios = [float(r) for r in prep.pca.explainedVariance.toArray()]
    # Standardised features each have variance 1 (0 when constant), so the
    # eigenvalues sum to the number of varying features.
    total = float(sum(1 for s in prep.scaler.std.toArray() if s > 0))
    rows, running = [], 0.0
    for i, ratio in enumerate(ratios):
        running += ratio
        rows.append((i + 1, ratio * total, ratio, running))
    out = spark.createDataFrame(rows, "component int, eigenvalue double, ratio double, cumulative double")
    return finish(out)


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every feature in the top two components (largest loading positive)."""
    complete, features = _complete(spark, folder)
    prep = FeaturePreparation.fit(complete, features, k=2)
    pc = prep.pca.pc.toArray()
    signs = prep.signs()
    rows = [(j + 1, f, float(pc[i, j] * signs[j])) for j in range(2) for i, f in enumerate(features)]
    return finish(spark.createDataFrame(rows, "component int, feature string, loading double"))


def prepare_features_fit_on_train(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation fitted on training rows, saved to the model store, and
    applied from the saved state to every complete row."""
    store = ModelStore.for_data(spark, folder)
    rows = store.rows(folder)
    prep = store.ensure_preparation(rows)
    out = prep.transform(rows).select(schema.KEY, "split", "label", "pc1", "pc2")
    return finish(out)


# Model store -----------------------------------------------------------------


class ModelStore:
    """Folder layout of fitted state: complete rows, preparation, models, tuning tables, scores."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, folder: str) -> ModelStore:
        """The store for one data folder as it is now, in the shared folder that outlasts the application.

        Its name covers the names, sizes and times of the measurement files,
        so changed data gets a store of its own and everything is refitted.
        """
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("string"))
        files = measurements(spark, folder).select(file.alias("file")).distinct()
        state = files.agg(F.count("*"), F.bit_xor("file")).first()
        tag = hashlib.sha1(f"{folder.rstrip('/')}|{state[0]}|{state[1]}".encode()).hexdigest()[:16]
        return cls(spark, f"{lasting_root(spark)}/model-store-{tag}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _done(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path("done", name)).limit(1).collect()
            return True
        except AnalysisException:
            return False

    def _mark(self, name: str) -> None:
        self.spark.createDataFrame([(name,)], "part string").write.mode("overwrite").parquet(self.path("done", name))

    def rows(self, folder: str) -> DataFrame:
        """The data folder's rows as ``complete_labelled`` gives them, cleaned once for all that uses the store."""
        if not self._done("rows"):
            _complete_labelled(self.spark, folder).write.mode("overwrite").parquet(self.path("rows"))
            self._mark("rows")
        return self.spark.read.parquet(self.path("rows"))

    def preparation(self) -> FeaturePreparation:
        return FeaturePreparation.load(self.path("preparation"), target=schema.LABEL)

    def model(self, algorithm: str):
        return models.load_model(algorithm, self.path("models", algorithm))

    def tuning(self, algorithm: str) -> DataFrame:
        return self.spark.read.parquet(self.path("tuning", algorithm))

    def folds(self, algorithm: str) -> DataFrame:
        return self.spark.read.parquet(self.path("folds", algorithm))

    def scores(self, algorithm: str) -> DataFrame:
        return self.spark.read.parquet(self.path("scores", algorithm))

    def ensure_preparation(self, rows: DataFrame) -> FeaturePreparation:
        """Fit and save the preparation on the training rows, unless already saved."""
        if not self._done("preparation"):
            features = [f for f in features_of(rows) if f != schema.LABEL]
            prep = FeaturePreparation.fit(rows.where(F.col("split") == "train"), features, target=schema.LABEL)
            prep.save(self.path("preparation"))
            self._mark("preparation")
        return self.preparation()

    def _prepared(self, rows: DataFrame) -> DataFrame:
        prep = self.ensure_preparation(rows)
        return prep.transform(rows).select(schema.KEY, "split", "fold", "label", "features")

    def _tune_and_save(self, prepared: DataFrame, train: DataFrame, algorithm: str, parallelism: int) -> None:
        spec = models.ALGORITHMS[algorithm]
        result = models.cross_validate(train, spec, parallelism=parallelism)
        result.model.write().overwrite().save(self.path("models", algorithm))
        self.spark.createDataFrame(result.candidate_rows(), TUNING_SCHEMA).write.mode("overwrite").parquet(
            self.path("tuning", algorithm)
        )
        self.spark.createDataFrame(result.fold_rows(), FOLD_SCHEMA).write.mode("overwrite").parquet(
            self.path("folds", algorithm)
        )
        held = prepared.where(F.col("split") == "test")
        scored = models.score_table(result.model, held, spec, keep=[schema.KEY, "label"])
        scored.select(F.lit(algorithm).alias("algorithm"), "*").write.mode("overwrite").parquet(
            self.path("scores", algorithm)
        )
        self._mark(algorithm)

    def ensure_all(self, rows: DataFrame, algorithms=None, parallelism: int = 6) -> None:
        """Tune, refit, save and score every missing algorithm.

        The prepared rows are written once (cutting the cleaning and
        projection lineage), and those for training cached for the passes
        that the fits make. The algorithms are tuned concurrently: their fits
        are many small Spark jobs, and overlapping them keeps every core busy.
        """
        from concurrent.futures import ThreadPoolExecutor

        names = [n for n in (algorithms or list(models.ALGORITHMS)) if not self._done(n)]
        if not names:
            return
        prepared = written(self._prepared(rows), "prepared-rows")
        train = prepared.where(F.col("split") == "train")
        # Size partitions to the data: every fit makes many passes, and each
        # pass costs one task per partition, so small training sets should not
        # be spread thin while large ones keep a quarter of a million rows per task.
        parts = max(1, -(-train.count() // ROWS_PER_TRAINING_PARTITION))
        train = written(placed_by_value(train, parts), "training-rows").cache()
        try:
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                list(pool.map(lambda n: self._tune_and_save(prepared, train, n, parallelism), names))
        finally:
            train.unpersist()

    def all_scores(self) -> DataFrame:
        parts = [self.scores(name) for name in models.ALGORITHMS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def placed_by_value(train: DataFrame, parts: int) -> DataFrame:
    """Training rows in a place that only their values decide.

    Forests sample rows by their place, so they repeat exactly. The whole row
    is hashed, so a patient with many records is spread over all parts.
    """
    from pyspark.ml.functions import vector_to_array

    values = [schema.KEY, "label", vector_to_array("features")]
    return train.repartition(parts, *values).sortWithinPartitions(*values)


def trained_store(spark: SparkSession, folder: str, algorithms=None) -> ModelStore:
    """The model store of a data folder with the given algorithms (default all) trained."""
    store = ModelStore.for_data(spark, folder)
    if any(not store._done(name) for name in algorithms or models.ALGORITHMS):
        store.ensure_all(store.rows(folder), algorithms)
    return store


# Tuning and scoring queries ----------------------------------------------------


def _tuning(algorithm: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        store = trained_store(spark, folder, [algorithm])
        return finish(store.tuning(algorithm).orderBy("candidate"))

    query.__name__ = f"tune_{algorithm}"
    query.__doc__ = f"Cross-validated grid of {algorithm}: (candidate, params, mean_f1, is_best)."
    return query


tune_decision_tree = _tuning("DecisionTree")
tune_logistic_regression = _tuning("logisticRegression")
tune_gradient_boosted_trees = _tuning("GradientBoostingTree")
tune_linear_svc = _tuning("LinearSVC")
tune_random_forest = _tuning("RandomForest")


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted F1 of every candidate of every algorithm on every validation fold."""
    store = trained_store(spark, folder)
    parts = [store.folds(name) for name in models.ALGORITHMS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return finish(out)


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out row scored by each of the five tuned models."""
    store = trained_store(spark, folder)
    return finish(store.all_scores().select("algorithm", schema.KEY, "label", "score", "prediction"))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The five tuned classifiers' hold-out metrics in one table."""
    store = trained_store(spark, folder)
    return finish(evaluation.evaluate_models(store.all_scores(), ["algorithm"]))


def best_algorithm(store: ModelStore) -> str:
    """The algorithm with the best hold-out weighted F1 (ties: AUC, then name)."""
    metrics = evaluation.evaluate_models(store.all_scores(), ["algorithm"]).withColumn("_all", F.lit(1))
    return evaluation.best_models(metrics, ["_all"]).collect()[0]["algorithm"]


def saved_model_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved preparation and models in a new session and rescore the held-out rows."""
    trained_store(spark, folder)
    fresh = spark.newSession()
    store = ModelStore.for_data(fresh, folder)
    held = store.preparation().transform(store.rows(folder).where(F.col("split") == "test"))
    # Written, so that the rows are prepared once and not for each model.
    prepared = written(held.select(schema.KEY, "features"), "held-out-rows")
    parts = []
    for name, spec in models.ALGORITHMS.items():
        scored = models.score_table(store.model(name), prepared, spec, keep=[schema.KEY])
        parts.append(scored.select(F.lit(name).alias("algorithm"), schema.KEY, "score", "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return finish(out)


def unlabelled_rows(df: DataFrame) -> DataFrame:
    """Rows whose class text is missing or neither exact class name."""
    cls = F.col(schema.CLASS)
    return df.where(cls.isNull() | ~cls.isin(schema.POSITIVE, schema.NEGATIVE))


def score_unlabelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the class of complete rows whose diagnosis is missing or unusable,
    with the saved preparation and the best model (no refitting)."""
    store = trained_store(spark, folder)
    name = best_algorithm(store)
    prepared = store.preparation().transform(unlabelled_rows(store.rows(folder)))
    scored = models.score_table(store.model(name), prepared, models.ALGORITHMS[name], keep=[schema.KEY])
    return finish(scored.select(schema.KEY, F.lit(name).alias("algorithm"), "score", "prediction"))
