"""The patient registry: each patient's newest record, kept current as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope import schema
from labelscope.plans.tables import measurements
from labelscope.session import fresh_folder
from labelscope.sources.keyed_store import KeyedStore

ROWS_PER_BUCKET = 1_000_000


def monthly_deliveries(rows: DataFrame, received: str = "received_at") -> list[tuple[str, DataFrame]]:
    """The rows by the calendar month they were received in, oldest first; those without a time come first.

    They are written once, a folder per month, so that no delivery reads another's rows.
    """
    path = fresh_folder(rows.sparkSession, "deliveries")
    month = F.coalesce(F.date_format(received, "yyyy-MM"), F.lit("0000-00"))
    rows.withColumn("_delivery", F.concat(F.lit("m"), month)).write.partitionBy("_delivery").parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema)
    months = sorted(r[0] for r in rows.select(month).distinct().collect())
    return [(m, stored.parquet(f"{path}/_delivery=m{m}")) for m in months]


def patient_registry(spark: SparkSession, root: str, buckets: int) -> KeyedStore:
    """The registry stored under ``root``: per patient the record measured last, of those the one received last."""
    return KeyedStore(spark, root, schema.KEY, ["measured_at", "received_at"], buckets)


def upsert_patient_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the measurement table month by month into a registry and return it.

    With ``root`` an existing registry is continued: deliveries it holds are skipped.
    """
    rows = measurements(spark, folder)
    buckets = max(8, -(-rows.count() // ROWS_PER_BUCKET))
    registry = patient_registry(spark, root or fresh_folder(spark, "patient-registry"), buckets)
    for month, delivery in monthly_deliveries(rows):
        registry.merge(month, delivery)
    return registry.read() if registry.version().schema else rows.limit(0)
