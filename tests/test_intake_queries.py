"""Intake of uploaded CSV lines against reference SQL, and the typed-CSV small case."""

import pytest


def test_typed_csv_keeps_bad_rows_with_null_cells(spark, tmp_path):
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

    from labelscope.sources.files import csv_scan_typed

    path = tmp_path / "in.csv"
    path.write_text("k,g,a b,\n1,M,1.5\n2,B,oops\n3000000000,m,3,\n")
    schema = StructType(
        [
            StructField("k", IntegerType()),
            StructField("g", StringType()),
            StructField("a b", DoubleType()),
            StructField("_c3", StringType()),
        ]
    )
    rows = sorted(csv_scan_typed(spark, str(path), schema).collect(), key=lambda r: r.g)
    assert [tuple(r) for r in rows] == [(2, "B", None, None), (1, "M", 1.5, None), (None, "m", 3.0, None)]


def test_sanitize_refuses_a_name_collision(spark):
    from labelscope.operators.clean import sanitize_names

    df = spark.createDataFrame([(1.0, 2.0)], "`a b` double, ab double")
    with pytest.raises(ValueError):
        sanitize_names(df)


def test_raw_csv_names_blank_header_cell(spark, tmp_path):
    from labelscope.sources.files import csv_scan_raw

    path = tmp_path / "raw.csv"
    path.write_text("id,diagnosis,\n1,M,\n")
    df = csv_scan_raw(spark, str(path))
    assert df.columns == ["id", "diagnosis", "_c2"]
    assert dict(df.dtypes) == {"id": "string", "diagnosis": "string", "_c2": "string"}
