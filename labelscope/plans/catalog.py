"""Named batch jobs of the library, for the command line and for schedulers.

Each name maps to a function ``(spark, folder) -> DataFrame`` that reads the
tables in ``folder`` (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labelscope.plans import cleaning, evaluation, intake, modelling, profile, registry, studies

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every batch job by name."""
    return {
        # Cleaning and checks
        "row_count": cleaning.row_count,
        "null_key_count": cleaning.null_key_count,
        "null_key_rows": cleaning.null_key_rows,
        "drop_null_keys": cleaning.drop_null_keys,
        "duplicate_check": cleaning.duplicate_check,
        "dedup_rows": cleaning.dedup_rows,
        "distinct_key_count": cleaning.distinct_key_count,
        "distinct_key_count_approx": cleaning.distinct_key_count_approx,
        "clean_labelled_table": cleaning.clean_labelled_table_written,
        "feature_null_profile": cleaning.feature_null_profile,
        "label_value_audit": cleaning.label_value_audit,
        "conflicting_patient_records": cleaning.conflicting_patient_records,
        "clinic_label_balance": cleaning.clinic_label_balance,
        "feature_drift_by_clinic": cleaning.feature_drift_by_clinic,
        "duplicate_resubmission_report": cleaning.duplicate_resubmission_report,
        # Statistics and distributions
        "describe_numeric": cleaning.describe_numeric,
        "column_ranges": cleaning.column_ranges,
        "class_feature_means": cleaning.class_feature_means,
        "corr_matrix": cleaning.corr_matrix,
        "target_correlation_ranking": cleaning.target_correlation_ranking,
        "top_correlated_pairs": cleaning.top_correlated_pairs,
        "class_histogram": profile.class_histogram,
        "class_kde": profile.class_kde,
        "box_stats": profile.box_stats,
        "box_stats_approx": profile.box_stats_approx,
        "box_outliers": profile.box_outliers,
        "violin_profile": profile.violin_profile,
        "swarm_layout": profile.swarm_layout,
        "scaled_long_features": profile.scaled_long_features,
        "minmax_scale": profile.minmax_scale_query,
        "class_profile_report": profile.class_profile_report,
        # Features and models
        "train_test_split": modelling.train_test_split_query,
        "assign_folds": modelling.assign_folds_query,
        "prepare_features_fit_on_train": modelling.prepare_features_fit_on_train,
        "pca_explained_variance": modelling.pca_explained_variance,
        "pca_loadings": modelling.pca_loadings,
        "fold_metrics": modelling.fold_metrics,
        "score_holdout": modelling.score_holdout,
        "model_comparison": modelling.model_comparison,
        "score_unlabelled_records": modelling.score_unlabelled_records,
        # Studies of the classifier
        "monthly_retraining_backtest": studies.monthly_retraining_backtest,
        "component_count_study": studies.component_count_study,
        "unseen_region_evaluation": studies.unseen_region_evaluation,
        "measurement_importance": studies.measurement_importance,
        # Evaluation of stored scores
        "compare_models": evaluation.compare_models,
        "best_model": evaluation.best_model,
        "roc_auc": evaluation.roc_auc,
        "roc_curve": evaluation.roc_curve,
        "score_calibration": evaluation.score_calibration,
        "screening_threshold": evaluation.screening_threshold,
        "paired_model_test": evaluation.paired_model_test,
        "impossible_measurements": cleaning.impossible_measurements,
        "curated_training_table": cleaning.curated_training_table,
        "confusion_counts": evaluation.confusion_counts,
        # Intake
        "upsert_patient_records": registry.upsert_patient_records,
        "intake_quality_report": intake.intake_quality_report,
        "intake_rejected_lines": intake.intake_rejected_lines,
        "intake_csv_to_parquet": intake.intake_csv_to_parquet,
    }
