"""DuckDB statements stating what some jobs return, used to test them.

Each statement runs over views named after the tables of a data folder.
Jobs whose result depends on random draws, approximations or eigenvectors
have no statement here; their tests compare against brute-force versions.
"""

from __future__ import annotations

from lampyris.plans import detection_sql as D
from lampyris.plans import feed_sql as FS
from lampyris.plans import history_sql as H
from lampyris.plans import readings_sql as R


def reference_sql() -> dict[str, str]:
    return {
        "load_readings": R.LOAD_READINGS,
        "load_towns": R.LOAD_TOWNS,
        "monthly_energy": R.MONTHLY_ENERGY,
        "distinct_months": R.DISTINCT_MONTHS,
        "month_coverage": R.MONTH_COVERAGE,
        "pod_missing_months": R.POD_MISSING_MONTHS,
        "monthly_energy_change": R.MONTHLY_ENERGY_CHANGE,
        "build_features": R.BUILD_FEATURES,
        "build_features_required_months": R.BUILD_FEATURES_REQUIRED_MONTHS,
        "unmatched_town_codes": R.UNMATCHED_TOWN_CODES,
        "towns_key_check": R.TOWNS_KEY_CHECK,
        "unparseable_periods": R.UNPARSEABLE_PERIODS,
        "duplicate_readings": R.DUPLICATE_READINGS,
        "dedupe_readings": R.DEDUPE_READINGS,
        "pod_positions": R.POD_POSITIONS,
        "panel_monthly_energy": R.PANEL_MONTHLY_ENERGY,
        "town_monthly_energy": R.TOWN_MONTHLY_ENERGY,
        "measure_cast_failures": R.MEASURE_CAST_FAILURES,
        "document_validity": R.DOCUMENT_VALIDITY,
        "property_name_inventory": R.PROPERTY_NAME_INVENTORY,
        "dedupe_flag_history": H.DEDUPE_FLAG_HISTORY,
        "pod_flag_summary": H.POD_FLAG_SUMMARY,
        "run_summary": H.RUN_SUMMARY,
        "latest_run_flags": H.LATEST_RUN_FLAGS,
        "flag_state_upsert": H.FLAG_STATE_UPSERT,
        "new_and_cleared_flags": H.NEW_AND_CLEARED_FLAGS,
        "detector_drift_by_run": H.DETECTOR_DRIFT_BY_RUN,
        "lof_score_history": H.LOF_SCORE_HISTORY,
        "inspection_list": R.INSPECTION_LIST,
        "validate_readings": R.VALIDATE_READINGS,
        "standardized_features": D.STANDARDIZED_FEATURES,
        "knn_graph": D.KNN_GRAPH,
        "lof_scores": D.LOF_SCORES,
        "tune_lof": D.TUNE_LOF,
        "lof_anomalies": D.LOF_ANOMALIES,
        "feature_null_profile": D.FEATURE_NULL_PROFILE,
        "load_statistics": D.LOAD_STATISTICS,
        "quarantine_feed_messages": FS.QUARANTINE_FEED_MESSAGES,
        "feed_partition_health": FS.FEED_PARTITION_HEALTH,
    }
