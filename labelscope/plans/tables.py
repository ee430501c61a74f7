"""The tables the shipped jobs read from a data folder, and their common derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope import schema
from labelscope.functions.columns import round_significant
from labelscope.operators import clean
from labelscope.session import fresh_folder
from labelscope.sources.files import read_table

MEASUREMENTS = "nucleus_measurements"
CSV_LINES = "intake_csv_lines"
MODEL_SCORES = "model_scores"
CLINICS = "clinics"
FEATURE_DICTIONARY = "feature_dictionary"


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    """The stored measurement table, as intake wrote it."""
    return read_table(spark, folder, MEASUREMENTS)


def features_of(df: DataFrame) -> list[str]:
    """The feature columns of a measurement table: its doubles, in table order."""
    return schema.double_columns(df)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once as Parquet to a new folder under the shared
    checkpoint root and read it back.

    For jobs that pass over the same derived table several times (fit, then
    apply; statistics, then binning): each pass then scans compact columnar
    files instead of recomputing the lineage (for clean rows, a shuffle of
    every row), and the lineage is cut, so a lost executor costs a re-read.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_measurements(spark: SparkSession, folder: str, reuse: bool = False) -> DataFrame:
    """Measurement rows with a key, each whole-row duplicate once.

    With ``reuse`` the clean rows are written once and read back, for
    callers that make more than one pass over them; only the key, class and
    feature columns are written (chosen after whole-row deduplication, so
    rows differing in any column still count as distinct), which keeps
    free-text and intake metadata out of the intermediate table.
    """
    rows = clean.clean_rows(measurements(spark, folder), schema.KEY)
    if not reuse:
        return rows
    return written(rows.select(schema.KEY, schema.CLASS, *features_of(rows)), "clean-rows")


def labelled(df: DataFrame) -> DataFrame:
    """Add ``nlabel``: 1 for exactly the positive class text, else 0."""
    return clean.encode_label(df, schema.CLASS, schema.POSITIVE, schema.LABEL)


def finish(df: DataFrame, digits: int = 6) -> DataFrame:
    """Round every double (and array of doubles) to ``digits`` significant
    digits, so results compare equal across engines that differ only in the
    last bits of floating-point sums."""
    cols = []
    for name, dtype in df.dtypes:
        if dtype == "double":
            cols.append(round_significant(F.col(name), digits).alias(name))
        elif dtype == "array<double>":
            cols.append(F.transform(F.col(name), lambda x: round_significant(x, digits)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
