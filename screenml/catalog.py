"""Catalog of the screening jobs by name, and a command-line runner.

Every job takes (spark, data_dir), reads the tables in ``data_dir`` and
returns a DataFrame. Run one from the command line with::

    python -m screenml.catalog JOB DATA_DIR [--show N]
"""

from __future__ import annotations

import argparse
import sys

from screenml.plans import (
    cohort_jobs,
    feature_jobs,
    fix_jobs,
    load_jobs,
    model_jobs,
    patient_jobs,
    promotion_jobs,
    raw_jobs,
    report_jobs,
    request_jobs,
)
from screenml.streaming import jobs as stream_jobs

JOBS = {
    "bind_positions": cohort_jobs.bind_positions,
    "label_present": cohort_jobs.label_present,
    "complete_cases_core": cohort_jobs.complete_cases_core,
    "complete_cases_full": cohort_jobs.complete_cases_full,
    "load_core_cohort": cohort_jobs.load_core_cohort,
    "load_full_cohort": cohort_jobs.load_full_cohort,
    "core_quarantine": cohort_jobs.core_quarantine,
    "strict_parse_core": cohort_jobs.strict_parse_core,
    "strict_parse_full": cohort_jobs.strict_parse_full,
    "csv_positional_roundtrip": cohort_jobs.csv_positional_roundtrip,
    "impute_missing_predictors": cohort_jobs.impute_missing_predictors,
    "three_way_split": model_jobs.three_way_split,
    "random_three_way_split": model_jobs.random_three_way_split,
    "label_distribution_by_split": model_jobs.label_distribution_by_split,
    "baseline_majority_accuracy": model_jobs.baseline_majority_accuracy,
    "train_and_evaluate": model_jobs.train_and_evaluate,
    "validate_model": model_jobs.validate_model,
    "end_to_end": model_jobs.end_to_end,
    "predict_validation": model_jobs.predict_validation,
    "confusion_matrix": model_jobs.confusion_matrix,
    "calibration_by_probability": model_jobs.calibration_by_probability,
    "calibrated_risk": model_jobs.calibrated_risk,
    "roc_auc_validation": model_jobs.roc_auc_validation,
    "metrics_by_site": model_jobs.metrics_by_site,
    "feature_importance": model_jobs.feature_importance,
    "tree_structure": model_jobs.tree_structure,
    "model_persistence_roundtrip": model_jobs.model_persistence_roundtrip,
    "cross_validated_accuracy": model_jobs.cross_validated_accuracy,
    "depth_grid_search": model_jobs.depth_grid_search,
    "bootstrap_accuracy_interval": model_jobs.bootstrap_accuracy_interval,
    "full_feature_training": model_jobs.full_feature_training,
    "per_site_models": model_jobs.per_site_models,
    "score_unlabeled_records": model_jobs.score_unlabeled_records,
    "retrain_and_promote": promotion_jobs.retrain_and_promote,
    "model_drift_by_batch": promotion_jobs.model_drift_by_batch,
    "next_visit_onset": patient_jobs.next_visit_onset,
    "deidentified_cohort": patient_jobs.deidentified_cohort,
    "diabetes_free_survival": patient_jobs.diabetes_free_survival,
    "same_patient_links": patient_jobs.same_patient_links,
    "prevalence_by_site": report_jobs.prevalence_by_site,
    "prevalence_rollup_region_zone": report_jobs.prevalence_rollup_region_zone,
    "prevalence_by_year": report_jobs.prevalence_by_year,
    "age_band_prevalence": report_jobs.age_band_prevalence,
    "latest_visit_per_patient": report_jobs.latest_visit_per_patient,
    "incident_diabetes": report_jobs.incident_diabetes,
    "drift_by_year": report_jobs.drift_by_year,
    "feature_summary_stats": report_jobs.feature_summary_stats,
    "htadm_leakage_check": report_jobs.htadm_leakage_check,
    "cohort_attrition": report_jobs.cohort_attrition,
    "approx_glucose_quantiles_by_site": report_jobs.approx_glucose_quantiles_by_site,
    "raw_field_profile": raw_jobs.raw_field_profile,
    "approx_distinct_per_field": raw_jobs.approx_distinct_per_field,
    "codebook_coverage": raw_jobs.codebook_coverage,
    "encoding_damage_report": raw_jobs.encoding_damage_report,
    "unknown_site_codes": raw_jobs.unknown_site_codes,
    "duplicate_records_report": raw_jobs.duplicate_records_report,
    "late_arrivals_report": raw_jobs.late_arrivals_report,
    "dedupe_screenings": raw_jobs.dedupe_screenings,
    "intake_change_points": raw_jobs.intake_change_points,
    "field_rules": raw_jobs.field_rules,
    "apply_record_fixes": fix_jobs.apply_record_fixes,
    "orphan_fixes": fix_jobs.orphan_fixes,
    "fix_conflicts_report": fix_jobs.fix_conflicts_report,
    "cohort_history": fix_jobs.cohort_history,
    "assemble_core": feature_jobs.assemble_core,
    "assemble_full": feature_jobs.assemble_full,
    "category_maps": feature_jobs.category_maps,
    "index_features": feature_jobs.index_features,
    "chi_square_scores": feature_jobs.chi_square_scores,
    "select_features": feature_jobs.select_features,
    "project_selected": feature_jobs.project_selected,
    "feature_preview": feature_jobs.feature_preview,
    "selected_feature_training": feature_jobs.selected_feature_training,
    "binned_chi_square": feature_jobs.binned_chi_square,
    "non_redundant_features": feature_jobs.non_redundant_features,
    "request_validation_report": request_jobs.request_validation_report,
    "score_requests_batch": request_jobs.score_requests_batch,
    "risk_top_k_per_site": request_jobs.risk_top_k_per_site,
    "site_level_at_request": request_jobs.site_level_at_request,
    "explain_predictions": request_jobs.explain_predictions,
    "comparable_patients": request_jobs.comparable_patients,
    "write_partitioned_core_cohort": load_jobs.write_partitioned_core_cohort,
    "ingest_new_batches": load_jobs.ingest_new_batches,
    "retrain_with_fixes_delta": load_jobs.retrain_with_fixes_delta,
    "stream_core_cohort": stream_jobs.stream_core_cohort,
    "stream_dedupe_screenings": stream_jobs.stream_dedupe_screenings,
    "stream_record_fixes_merge": stream_jobs.stream_record_fixes_merge,
    "stream_daily_intake_by_site": stream_jobs.stream_daily_intake_by_site,
    "stream_label_counts_by_week": stream_jobs.stream_label_counts_by_week,
    "stream_score_requests": stream_jobs.stream_score_requests,
    "stream_scoring_volume_by_site_day": stream_jobs.stream_scoring_volume_by_site_day,
    "stream_patient_alerts": stream_jobs.stream_patient_alerts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a screening job on a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    from screenml.session import local_session

    spark = local_session()
    df = JOBS[args.job](spark, args.data_dir)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
