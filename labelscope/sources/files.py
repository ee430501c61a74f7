"""File sources and sinks: CSV, Parquet and the in-memory cache."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan_raw(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read CSV with a header, every column a string.

    No type inference (it would cost a full extra pass and guess differently
    per file); a blank header cell becomes ``_c<index>``.
    """
    return spark.read.option("header", "true").option("sep", sep).csv(path)


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    quote: str | None = None,
) -> DataFrame:
    """Read CSV under a declared schema, binding fields by position.

    Permissive: an unparsable, overflowing or missing cell becomes NULL and
    the row stays; fields past the schema are ignored. Failing or dropping
    malformed rows would lose every row of a file whose lines lack a
    trailing field.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("mode", "PERMISSIVE")
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.schema(schema).csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the schema stored in its files."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet.

    The default refuses to touch an existing folder; pass ``mode="overwrite"``
    to replace it, which is what a rerun after a stop should do.
    """
    df.write.mode(mode).parquet(path)


def cache_table(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a table in the executors' memory and return it with its row count.

    The caller unpersists it when done (or uses ``cached``). The cache is
    rebuilt from lineage if an executor is lost, so rows never change.
    """
    held = df.cache()
    return held, held.count()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Hold a table in memory for repeated passes and release it afterwards."""
    held = df.cache()
    try:
        yield held
    finally:
        held.unpersist()
