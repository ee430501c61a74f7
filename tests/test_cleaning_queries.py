"""Cleaning and statistics queries against their reference SQL on the sf0.01 tables."""

import pytest

from labelscope.plans import cleaning

QUERIES = {
    "row_count": cleaning.row_count,
    "null_key_count": cleaning.null_key_count,
    "null_key_rows": cleaning.null_key_rows,
    "drop_null_keys": cleaning.drop_null_keys,
    "duplicate_check": cleaning.duplicate_check,
    "dedup_rows": cleaning.dedup_rows,
    "distinct_key_count": cleaning.distinct_key_count,
    "cached_row_count": cleaning.cached_row_count,
    "parquet_scan": cleaning.parquet_scan_query,
    "select_feature_columns": cleaning.select_feature_columns,
    "drop_key_and_class": cleaning.drop_key_and_class,
    "slice_features": cleaning.slice_features,
    "filter_class": cleaning.filter_class,
    "encode_label": cleaning.encode_label,
    "unpivot_features": cleaning.unpivot_features,
    "feature_null_profile": cleaning.feature_null_profile,
    "label_value_audit": cleaning.label_value_audit,
    "conflicting_patient_records": cleaning.conflicting_patient_records,
    "clean_labelled_table": cleaning.clean_labelled_table_written,
    "parquet_write_read": cleaning.parquet_write_read,
    "describe_numeric": cleaning.describe_numeric,
    "column_ranges": cleaning.column_ranges,
    "class_feature_means": cleaning.class_feature_means,
    "corr_matrix": cleaning.corr_matrix,
    "target_correlation_ranking": cleaning.target_correlation_ranking,
    "top_correlated_pairs": cleaning.top_correlated_pairs,
    "clinic_label_balance": cleaning.clinic_label_balance,
    "duplicate_resubmission_report": cleaning.duplicate_resubmission_report,
}


def test_distinct_key_count_approx_within_five_percent(spark, mid_dir):
    exact = spark.read.parquet(f"{mid_dir}/nucleus_measurements.parquet").where("id IS NOT NULL").select("id").distinct().count()
    approx = cleaning.distinct_key_count_approx(spark, mid_dir).collect()[0]["n_keys_approx"]
    assert abs(approx - exact) <= 0.05 * exact


def test_null_key_split_is_a_partition(spark, mid_dir):
    total = cleaning.row_count(spark, mid_dir).collect()[0][0]
    assert cleaning.null_key_rows(spark, mid_dir).count() + cleaning.drop_null_keys(spark, mid_dir).count() == total


def test_corr_matrix_is_symmetric(spark, mid_dir):
    rows = {(r.feature_a, r.feature_b): r.r for r in cleaning.corr_matrix(spark, mid_dir).collect()}
    assert len(rows) == 31 * 31
    for (a, b), r in rows.items():
        assert rows[(b, a)] == r
        if r is not None:
            assert -1.0 <= r <= 1.0


def test_parquet_write_refuses_existing_folder(spark, tmp_path):
    from labelscope.sources.files import parquet_sink

    df = spark.createDataFrame([(1, "M")], "id bigint, diagnosis string")
    target = str(tmp_path / "out")
    parquet_sink(df, target)
    with pytest.raises(Exception):
        parquet_sink(df, target)
    parquet_sink(df.union(df), target, mode="overwrite")
    assert spark.read.parquet(target).count() == 2


def test_feature_drift_by_clinic_matches_brute_force(spark, mid_dir):
    import math
    import statistics

    from labelscope.operators.stats import group_shift
    from labelscope.plans.tables import clean_measurements, features_of

    df = clean_measurements(spark, mid_dir)
    feats = features_of(df)[:4]
    rows = df.select("clinic_id", *feats).collect()
    got = {(r.clinic_id, r.feature): r for r in group_shift(df, "clinic_id", feats).collect()}
    for f in feats:
        values = [(r.clinic_id, r[f]) for r in rows if r[f] is not None and not math.isnan(r[f])]
        for clinic in {c for c, _ in values}:
            inside = [v for c, v in values if c == clinic]
            rest = [v for c, v in values if c != clinic]
            row = got[(clinic, f)]
            assert row.n == len(inside) and row.rest_n == len(rest)
            assert row.mean == pytest.approx(statistics.fmean(inside), rel=1e-9)
            assert row.rest_mean == pytest.approx(statistics.fmean(rest), rel=1e-9)
            if len(inside) >= 2 and len(rest) >= 2:
                pooled = math.sqrt(
                    (statistics.variance(inside) * (len(inside) - 1) + statistics.variance(rest) * (len(rest) - 1))
                    / (len(values) - 2)
                )
                expected = (statistics.fmean(inside) - statistics.fmean(rest)) / pooled
                assert row.shift == pytest.approx(expected, rel=1e-6, abs=1e-9)
            else:
                assert row.shift is None
