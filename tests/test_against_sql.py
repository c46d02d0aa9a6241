"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from learnflow.plans import behaviour, course, explore, forecasting, modelling, profiling
from tests.oracle import diff, duck, rows_of_spark, rows_of_sql

CASES = {
    "ingest_step_events": (explore.ingest_step_events, explore.INGEST_STEP_EVENTS_SQL),
    "ingest_step_submissions": (explore.ingest_step_submissions, explore.INGEST_STEP_SUBMISSIONS_SQL),
    "log_summary": (explore.log_summary, explore.LOG_SUMMARY_SQL),
    "log_quality_report": (explore.log_quality_report, explore.LOG_QUALITY_REPORT_SQL),
    "action_values": (explore.action_values, explore.ACTION_VALUES_SQL),
    "daily_active_users": (explore.daily_active_users, explore.DAILY_ACTIVE_USERS_SQL),
    "action_pivot": (explore.action_pivot, explore.ACTION_PIVOT_SQL),
    "status_pivot": (explore.status_pivot, explore.STATUS_PIVOT_SQL),
    "daily_first_visits": (explore.daily_first_visits, explore.DAILY_FIRST_VISITS_SQL),
    "visit_arrays": (explore.visit_arrays, explore.VISIT_ARRAYS_SQL),
    "visit_gaps": (explore.visit_gaps, explore.VISIT_GAPS_SQL),
    "visit_gap_report": (explore.visit_gap_report, explore.VISIT_GAP_REPORT_SQL),
    "gap_histogram": (explore.gap_histogram, explore.GAP_HISTOGRAM_SQL),
    "discovered_histogram": (explore.discovered_histogram, explore.DISCOVERED_HISTOGRAM_SQL),
    "gap_threshold_sweep": (explore.gap_threshold_sweep, explore.GAP_THRESHOLD_SWEEP_SQL),
    "log_head": (explore.log_head, explore.LOG_HEAD_SQL),
    "log_tail": (explore.log_tail, explore.LOG_TAIL_SQL),
    "csv_export": (explore.csv_export, explore.CSV_EXPORT_SQL),
    "user_profile": (profiling.user_profile, profiling.USER_PROFILE_SQL),
    "user_coverage": (profiling.user_coverage, profiling.USER_COVERAGE_SQL),
    "class_non_null_counts": (profiling.class_non_null_counts, profiling.CLASS_NON_NULL_COUNTS_SQL),
    "completion_rate": (profiling.completion_rate, profiling.COMPLETION_RATE_SQL),
    "outcome_counts": (profiling.outcome_counts, profiling.OUTCOME_COUNTS_SQL),
    "censored_users": (profiling.censored_users, profiling.CENSORED_USERS_SQL),
    "early_features": (profiling.early_features, profiling.EARLY_FEATURES_SQL),
    "training_set": (profiling.training_set, profiling.TRAINING_SET_SQL),
    "early_events": (profiling.early_events, profiling.EARLY_EVENTS_SQL),
    "early_submissions": (profiling.early_submissions, profiling.EARLY_SUBMISSIONS_SQL),
    "user_time_keys": (profiling.user_time_keys, profiling.USER_TIME_KEYS_SQL),
    "window_day_check": (profiling.window_day_check, profiling.WINDOW_DAY_CHECK_SQL),
    "step_funnel": (course.step_funnel, course.STEP_FUNNEL_SQL),
    "step_difficulty": (course.step_difficulty, course.STEP_DIFFICULTY_SQL),
    "dropout_steps": (course.dropout_steps, course.DROPOUT_STEPS_SQL),
    "cohort_activity": (course.cohort_activity, course.COHORT_ACTIVITY_SQL),
    "module_progress": (course.module_progress, course.MODULE_PROGRESS_SQL),
    "completion_time": (course.completion_time, course.COMPLETION_TIME_SQL),
    "pre_start_submissions": (course.pre_start_submissions, course.PRE_START_SUBMISSIONS_SQL),
    "unknown_steps": (course.unknown_steps, course.UNKNOWN_STEPS_SQL),
    "daily_activity_summary": (course.daily_activity_summary, course.DAILY_ACTIVITY_SUMMARY_SQL),
    "module_dropout_funnel": (course.module_dropout_funnel, course.MODULE_DROPOUT_FUNNEL_SQL),
    "stratified_folds": (modelling.stratified_folds, modelling.STRATIFIED_FOLDS_SQL),
    "retention_curve": (forecasting.retention_curve, forecasting.RETENTION_CURVE_SQL),
    "feature_drift": (forecasting.feature_drift, forecasting.FEATURE_DRIFT_SQL),
    "learner_sessions": (behaviour.learner_sessions, behaviour.LEARNER_SESSIONS_SQL),
    "learner_status_history": (behaviour.learner_status_history, behaviour.LEARNER_STATUS_HISTORY_SQL),
    "knn_scores": (modelling.knn_scores, modelling.KNN_SCORES_SQL),
    "knn_grid_search": (modelling.knn_grid_search, modelling.KNN_GRID_SEARCH_SQL),
    "knn_risk_ranking": (modelling.knn_risk_ranking, modelling.KNN_RISK_RANKING_SQL),
}


def _dirs():
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    dirs = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        dirs.append(f"{root}/odd")
    return dirs


@pytest.mark.parametrize("data_dir", _dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data_dir):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert got == want, diff(got, want)
