"""The measurement table the shipped jobs read, and the CSV layout it arrives in.

Operators never import this module for their logic; jobs use it to name
the key, class and feature columns of the tumour-nucleus measurement table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

KEY = "id"
CLASS = "diagnosis"
POSITIVE = "M"
NEGATIVE = "B"
LABEL = "nlabel"

# The ten nucleus measures in the order the CSV lists them; each appears as a
# mean, a standard error and a "worst" (mean of the three largest) column.
MEASURES = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave points",
    "symmetry",
    "fractal_dimension",
]
STATISTICS = ["mean", "se", "worst"]

# CSV header names, with the space that "concave points" carries.
CSV_FEATURES = [f"{m}_{s}" for s in STATISTICS for m in MEASURES]
# Column names once spaces are removed, as stored in Parquet.
FEATURES = [name.replace(" ", "") for name in CSV_FEATURES]

# Columns of the stored table that are neither key, class nor feature.
METADATA = ["clinic_id", "measured_at", "received_at", "source_file", "note"]

# The name Spark gives an unnamed 33rd header cell (the header ends in a comma).
CSV_FILLER = "_c32"


def csv_schema() -> StructType:
    """The declared 33-field schema of an uploaded measurement CSV."""
    fields = [StructField(KEY, IntegerType(), True), StructField(CLASS, StringType(), True)]
    fields += [StructField(name, DoubleType(), True) for name in CSV_FEATURES]
    fields.append(StructField(CSV_FILLER, StringType(), True))
    return StructType(fields)


def double_columns(df: DataFrame) -> list[str]:
    """The double-typed columns of a table, in table order: its features."""
    return [name for name, dtype in df.dtypes if dtype == "double"]
