"""Cleaning: projections, key and class filters, labels, counts and deduplication.

Every function is a narrow projection or filter, or a single aggregate with
map-side combining, so each costs at most one shuffle. Counts come back as
one-row DataFrames rather than Python numbers, so jobs can keep composing
them lazily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.functions.columns import binary_label, nan_to_null, stack_columns


# Projections -----------------------------------------------------------------


def select_columns(df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep ``include`` in the given order, or every column but ``exclude`` in
    table order. Excluded names the table lacks are ignored."""
    if include is not None:
        return df.select(*include)
    dropped = set(exclude)
    return df.select(*[c for c in df.columns if c not in dropped])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; absent names and repeats are ignored."""
    return df.drop(*dict.fromkeys(cols))


def slice_features(df: DataFrame, keep: Sequence[str], features: Sequence[str], start: int, stop: int) -> DataFrame:
    """``keep`` beside the half-open positional range ``features[start:stop]``."""
    return df.select(*keep, *features[start:stop])


def sanitize_names(df: DataFrame) -> DataFrame:
    """Delete spaces from column names so the table can be stored as Parquet.

    Raises when two names would become equal, instead of silently shadowing one.
    """
    names = [c.replace(" ", "") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r} without spaces")
        seen[new] = old
    return df.toDF(*names)


def unpivot_features(
    df: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    name_col: str = "feature",
    value_col: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and feature, NULL values kept."""
    return df.unpivot(list(ids), list(features), name_col, value_col)


# Filters and labels ----------------------------------------------------------


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """The reject set: rows whose key is NULL, unchanged."""
    return df.where(F.col(key).isNull())


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is present, unchanged. With ``null_key_rows`` it splits the input."""
    return df.where(F.col(key).isNotNull())


def filter_class(df: DataFrame, cls: str, value: str) -> DataFrame:
    """Rows of one class, by exact (case- and space-sensitive) text equality."""
    return df.where(F.col(cls) == F.lit(value))


def encode_label(df: DataFrame, cls: str, positive: str, out: str = "nlabel") -> DataFrame:
    """Add an integer label: 1 for exactly ``positive``, 0 for anything else, NULL included."""
    return df.withColumn(out, binary_label(cls, positive))


# Counts and deduplication ----------------------------------------------------


def row_count(df: DataFrame) -> DataFrame:
    """``(n_rows)``: all rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def null_key_count(df: DataFrame, key: str) -> DataFrame:
    """``(n_null_keys)``: rows without a key."""
    return df.agg(F.count_if(F.col(key).isNull()).cast("bigint").alias("n_null_keys"))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each whole row; NULL matches NULL and NaN matches NaN.

    Spark plans this as a hash aggregate on every column with a partial
    aggregate before the shuffle, so a row copied many times costs at most
    one copy per map task on the wire, however hot.
    """
    return df.dropDuplicates()


def duplicate_check(df: DataFrame) -> DataFrame:
    """``(n_rows, n_distinct_rows, has_duplicates)`` in one pass over the distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) > F.col("n_distinct_rows")).alias("has_duplicates"),
    )


def distinct_key_count(df: DataFrame, key: str) -> DataFrame:
    """``(n_keys)``: distinct keys, exactly; NULL, if present, counts as one key."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias("n_keys"))


def distinct_key_count_approx(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """``(n_keys_approx)``: HyperLogLog++ estimate of distinct non-NULL keys.

    One pass with a fixed-size sketch per task and no shuffle of keys; the
    relative standard deviation is ``rsd`` (1% by default, so the estimate
    stays well within 5% of the exact count).
    """
    return df.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("n_keys_approx"))


def clean_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows with a key, each whole-row duplicate kept once.

    The NULL-key filter runs first, so it reaches the scan and the
    deduplication shuffles fewer rows.
    """
    return dedup_rows(drop_null_keys(df, key))


def conflicting_keys(df: DataFrame, key: str, cls: str) -> DataFrame:
    """Keys held by at least two distinct whole rows, which deduplication leaves in place.

    ``(key, n_rows, n_distinct_rows, n_labels)``: rows (repeats included),
    distinct rows, and distinct non-NULL class texts. Whole rows collapse
    first (with map-side combining), then keys; a key with a third of all
    rows is pre-aggregated on every map task, never gathered in one.
    """
    per_row = drop_null_keys(df, key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct(cls).alias("n_labels"),
    )
    return per_key.where(F.col("n_distinct_rows") >= 2)


# Validation reports ----------------------------------------------------------


def label_value_audit(df: DataFrame, cls: str, positive: str, expected: Sequence[str]) -> DataFrame:
    """Every distinct class text with its row count, the integer label it
    gets and whether it is one of the ``expected`` texts. NULL is one group."""
    return (
        df.groupBy(cls)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            cls,
            "n_rows",
            binary_label(cls, positive).alias("nlabel"),
            F.coalesce(F.col(cls).isin(list(expected)), F.lit(False)).alias("is_expected"),
        )
    )


def feature_null_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: rows, NULL cells, NaN cells and the rest, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"{f}__null"),
            F.count_if(F.isnan(f)).alias(f"{f}__nan"),
        ]
    wide = df.agg(*aggs)
    long = wide.select("_rows", stack_columns(features, {"n_null": "{}__null", "n_nan": "{}__nan"}))
    return long.select(
        "feature",
        F.col("_rows").alias("n_rows"),
        F.col("n_null").cast("bigint").alias("n_null"),
        F.col("n_nan").cast("bigint").alias("n_nan"),
        (F.col("_rows") - F.col("n_null") - F.col("n_nan")).cast("bigint").alias("n_valid"),
    )


def nan_as_null(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace NaN with NULL in the given double columns, keeping column order."""
    wanted = set(features)
    return df.select(*[nan_to_null(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose every listed feature is present and not NaN."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    return df.where(cond)


def repeat_sources(df: DataFrame, source: str, arrival: str) -> DataFrame:
    """Per value of ``source``: ``n_rows``; ``n_exact_repeats``, rows that copy
    an earlier row exactly; and ``n_resends``, further distinct rows that
    differ from another row only in ``arrival``.

    Two aggregations, each combined on the map side: whole rows collapse to
    distinct rows with their copy counts, then distinct rows collapse on every
    column but the arrival time. A file resent a million times is reduced on
    every map task before anything is shuffled.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rest = [c for c in df.columns if c != arrival]
    per_content = per_row.groupBy(*rest).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_content.groupBy(source).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("n_exact_repeats"),
        (F.sum("_distinct") - F.count(F.lit(1))).cast("bigint").alias("n_resends"),
    )


def contradictions(df: DataFrame, measures: Sequence[str]) -> Column:
    """The measures whose worst value lies below their mean: an array of (measure, mean_value, worst_value).

    The worst value averages the three largest nuclei, so it can't be the
    smaller one. A measure with a missing or NaN value isn't judged.
    """
    found = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_mean").alias("mean_value"), F.col(f"{m}_worst").alias("worst_value")) for m in measures])
    return F.filter(found, lambda x: ~F.isnan(x["mean_value"]) & (x["worst_value"] < x["mean_value"]))


def latest_records(df: DataFrame, key: str, latest: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by the ``latest`` columns, then by all columns in table order (NULL lowest)."""
    newest = df.groupBy(key).agg(F.max(F.struct(*[F.col(c).alias(f"_{k}") for k, c in enumerate(latest)], F.struct(*df.columns).alias("row"))).alias("top"))
    return newest.select("top.row.*")
