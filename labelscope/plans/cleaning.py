"""Cleaning jobs and checks over the stored measurement table.

Each function takes a session and the folder holding the tables and returns
a DataFrame; ``clean_labelled_table_job`` also writes its output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope import schema
from labelscope.functions.columns import nan_to_null
from labelscope.operators import clean, distributions, stats
from labelscope.operators.features import train_test_split
from labelscope.plans.tables import (
    FEATURE_DICTIONARY,
    clean_measurements,
    features_of,
    finish,
    labelled,
    measurements,
    written,
)
from labelscope.session import fresh_folder
from labelscope.sources.files import cache_table, parquet_scan, parquet_sink, read_table


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the measurement table, repeats and keyless rows included."""
    return clean.row_count(measurements(spark, folder))


def null_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement rows without a patient key."""
    return clean.null_key_count(measurements(spark, folder), schema.KEY)


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The reject set: measurement rows without a patient key, unchanged."""
    return clean.null_key_rows(measurements(spark, folder), schema.KEY)


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement rows with a patient key, unchanged and with repeats."""
    return clean.drop_null_keys(measurements(spark, folder), schema.KEY)


def duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any whole measurement row repeats, with the counts behind it."""
    return clean.duplicate_check(measurements(spark, folder))


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each whole measurement row."""
    return clean.dedup_rows(measurements(spark, folder))


def distinct_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patient keys, exactly; a NULL key counts once."""
    return clean.distinct_key_count(measurements(spark, folder), schema.KEY)


def distinct_key_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patient keys for very large tables (1% standard error)."""
    return clean.distinct_key_count_approx(measurements(spark, folder), schema.KEY)


def cached_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Hold the table in memory, count it twice over the held copy, release it.

    The two counts must agree; a mismatch means the cache changed rows.
    """
    held, first = cache_table(measurements(spark, folder))
    try:
        second = held.count()
    finally:
        held.unpersist()
    if first != second:
        raise RuntimeError(f"cached table changed between passes: {first} then {second} rows")
    return spark.createDataFrame([(first,)], "n_rows bigint")


def parquet_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """The stored measurement table, read with the schema in its Parquet files."""
    return parquet_scan(spark, f"{folder.rstrip('/')}/nucleus_measurements.parquet")


def select_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Key, class and the 30 features in table order; intake metadata dropped."""
    return clean.select_columns(measurements(spark, folder), exclude=schema.METADATA)


def drop_key_and_class(spark: SparkSession, folder: str) -> DataFrame:
    """Only the features: key, class, metadata and an absent label name dropped."""
    return clean.drop_columns(measurements(spark, folder), [schema.KEY, schema.CLASS, *schema.METADATA, schema.LABEL])


def slice_features(spark: SparkSession, folder: str, start: int = 1, stop: int = 10) -> DataFrame:
    """The class beside features ``start``..``stop - 1`` in dictionary order.

    The default slice, texture_mean to fractal_dimension_mean, is the one the
    distribution charts of the mean measures show.
    """
    dictionary = read_table(spark, folder, FEATURE_DICTIONARY)
    # The dictionary has one row per feature (30), not per measurement.
    ordered = [r["feature"] for r in dictionary.orderBy("position").select("feature").collect()]
    return clean.slice_features(measurements(spark, folder), [schema.CLASS], ordered, start, stop)


def filter_class(spark: SparkSession, folder: str, value: str = schema.POSITIVE) -> DataFrame:
    """Measurement rows of one class text, by exact equality."""
    return clean.filter_class(measurements(spark, folder), schema.CLASS, value)


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Key, class text and the integer label of every measurement row."""
    return labelled(measurements(spark, folder)).select(schema.KEY, schema.CLASS, schema.LABEL)


def unpivot_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measurement row and feature: key, class, feature, value."""
    df = measurements(spark, folder)
    return clean.unpivot_features(df, [schema.KEY, schema.CLASS], features_of(df))


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, NaN and valid cells per feature over all rows."""
    df = measurements(spark, folder)
    return clean.feature_null_profile(df, features_of(df))


def label_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every class text found, how often, and the label it receives."""
    return clean.label_value_audit(measurements(spark, folder), schema.CLASS, schema.POSITIVE, [schema.POSITIVE, schema.NEGATIVE])


def conflicting_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose key appears in more than one distinct row."""
    return clean.conflicting_keys(measurements(spark, folder), schema.KEY, schema.CLASS)


def clean_labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows (keyed, deduplicated) with the integer label, lazily."""
    return labelled(clean_measurements(spark, folder))


@dataclass
class CleanOutputs:
    """Where the cleaning job put its results."""

    clean_path: str
    reject_path: str


def clean_labelled_table_job(spark: SparkSession, source: DataFrame, out_folder: str) -> CleanOutputs:
    """Write the clean labelled table and the keyless reject set as Parquet.

    Outputs are replaced on a rerun, so a job stopped half-way is simply
    started again. Returns the two paths; read the clean table back from
    ``clean_path`` so later stages start from Parquet.
    """
    out = out_folder.rstrip("/")
    paths = CleanOutputs(f"{out}/clean", f"{out}/rejects")
    parquet_sink(clean.null_key_rows(source, schema.KEY), paths.reject_path, mode="overwrite")
    parquet_sink(labelled(clean.clean_rows(source, schema.KEY)), paths.clean_path, mode="overwrite")
    return paths


def clean_labelled_table_written(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job into a fresh folder and read the clean table back."""
    paths = clean_labelled_table_job(spark, measurements(spark, folder), fresh_folder(spark, "clean-table"))
    return spark.read.parquet(paths.clean_path)


def parquet_write_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean labelled table to a new Parquet folder and read it back.

    The write refuses an existing folder, so nothing is appended by accident.
    """
    target = fresh_folder(spark, "clean-parquet")
    parquet_sink(clean_labelled_table(spark, folder), target)
    return parquet_scan(spark, target)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation and range of every feature on clean rows."""
    df = clean_measurements(spark, folder)
    return finish(stats.describe_numeric(df, features_of(df)))


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Global minimum and maximum of every feature on keyed rows; repeated rows can't change them."""
    df = clean.drop_null_keys(measurements(spark, folder), schema.KEY)
    return finish(stats.column_ranges(df, features_of(df)))


def class_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of every feature for positive and negative rows."""
    df = labelled(clean_measurements(spark, folder))
    out = stats.class_feature_means(df, schema.LABEL, features_of(df))
    return finish(out.select(schema.LABEL, "feature", "n", "mean", "stddev"))


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of features and the label."""
    df = labelled(clean_measurements(spark, folder, reuse=True))
    return finish(stats.corr_matrix(df, [*features_of(df), schema.LABEL]))


def target_correlation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by their correlation with the malignant label."""
    df = labelled(clean_measurements(spark, folder))
    return finish(stats.target_corr_rank(df, features_of(df), schema.LABEL))


def top_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most strongly correlated feature pairs on clean rows."""
    df = clean_measurements(spark, folder, reuse=True)
    return finish(stats.top_correlated_pairs(stats.corr_matrix(df, features_of(df)), 10))


def clinic_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and malignant share per submitting clinic, with the clinic's name.

    Rows are counted per clinic first (map-side combined, so one dominant
    clinic is no hot spot) and only the per-clinic counts meet the clinic
    table, whose size is the number of clinics.
    """
    df = labelled(clean_measurements(spark, folder))
    per_clinic = df.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(schema.LABEL).cast("bigint").alias("n_positive"),
    )
    clinics = read_table(spark, folder, "clinics").select("clinic_id", F.trim("clinic_name").alias("clinic_name"))
    joined = per_clinic.join(clinics, "clinic_id", "left")
    return finish(
        joined.select(
            "clinic_id",
            "clinic_name",
            "n_rows",
            "n_positive",
            (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"),
        )
    )


def feature_drift_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Each clinic's mean of every feature against all other clinics' rows,
    with the standardised difference, to spot a site whose measurements
    are shifted before it skews the labelled table. Clean rows; a NULL
    clinic is one group; NaN counts as missing."""
    df = clean_measurements(spark, folder)
    return finish(stats.group_shift(df, "clinic_id", features_of(df)))


def duplicate_resubmission_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload batch (source file): its rows, exact resubmissions of a row,
    and re-sends that differ only in the intake time, to trace where the
    repeats that cleaning removes or keeps come from. All rows, keyless ones
    included."""
    return clean.repeat_sources(measurements(spark, folder), "source_file", "received_at")


def impossible_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements that contradict each other: the mean of the three largest nuclei below the mean of all.

    Clean rows with a finding go to a quarantine table and the others to a
    table of their own, before one typing error stretches a scaled feature.
    """
    rows = clean_measurements(spark, folder)
    measures = [f.removesuffix("_worst") for f in features_of(rows) if f.endswith("_worst")]
    judged = written(rows.withColumn("_found", clean.contradictions(rows, measures)), "judged-rows")
    suspect = F.size("_found") > 0
    written(judged.where(suspect).drop("_found"), "quarantined-contradictions")
    written(judged.where(~suspect).drop("_found"), "consistent-rows")
    return judged.where(suspect).select("id", "source_file", F.inline("_found"))


def curated_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """One record per patient with a repaired class and no missing measurement.

    The newest record of each patient counts. Missing features get the median
    of the training rows, so held-out rows never influence training. Rows
    without a key or a readable class go to tables of their own.
    """
    rows = measurements(spark, folder)
    features = features_of(rows)
    written(clean.null_key_rows(rows, schema.KEY), "rejected-keyless")
    keyed = clean.drop_null_keys(rows, schema.KEY)
    text = F.lower(F.trim(schema.CLASS))
    label = F.when(text.isin("m", "malignant"), 1).when(text.isin("b", "benign"), 0)
    written(keyed.where(label.isNull()), "quarantined-class")
    newest = clean.latest_records(keyed.where(label.isNotNull()), schema.KEY, ["measured_at", "received_at"])
    kept = newest.select(schema.KEY, label.alias(schema.LABEL), *[nan_to_null(f).alias(f) for f in features])
    kept = written(train_test_split(kept, schema.KEY), "newest-records")
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])
    values = kept.where("split = 'train'").select(F.inline(cells)).where("value IS NOT NULL")
    medians = {r["feature"]: r["q"][0] for r in distributions.exact_quantiles(values, ["feature"], [0.5]).collect()}
    filled = [F.coalesce(F.col(f), F.lit(medians.get(f)).cast("double")).alias(f) for f in features]
    return kept.select(schema.KEY, "split", schema.LABEL, *filled)
