"""Jobs with a SQL statement of their result, checked against DuckDB on real and odd tables."""

import os
import datetime as dt

import numpy as np
import pytest

from lampyris.plans import detection, features, feed, history, quality, readings, validation
from lampyris.plans.oracles import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {
    "load_readings": readings.load_readings,
    "load_towns": readings.load_towns,
    "monthly_energy": features.monthly_energy,
    "distinct_months": features.distinct_months,
    "month_coverage": features.month_coverage,
    "pod_missing_months": features.pod_missing_months,
    "monthly_energy_change": features.monthly_energy_change,
    "build_features": features.build_features,
    "build_features_required_months": features.build_features_required_months,
    "unmatched_town_codes": features.unmatched_town_codes,
    "towns_key_check": features.towns_key_check,
    "unparseable_periods": quality.unparseable_periods,
    "duplicate_readings": quality.duplicate_readings,
    "dedupe_readings": quality.dedupe_readings,
    "pod_positions": quality.pod_positions,
    "panel_monthly_energy": quality.panel_monthly_energy,
    "town_monthly_energy": quality.town_monthly_energy,
    "measure_cast_failures": quality.measure_cast_failures,
    "document_validity": quality.document_validity,
    "property_name_inventory": quality.property_name_inventory,
    "dedupe_flag_history": history.dedupe_flag_history,
    "pod_flag_summary": history.pod_flag_summary,
    "run_summary": history.run_summary,
    "latest_run_flags": history.latest_run_flags,
    "flag_state_upsert": history.flag_state_upsert,
    "new_and_cleared_flags": history.new_and_cleared_flags,
    "detector_drift_by_run": history.detector_drift_by_run,
    "lof_score_history": history.lof_score_history,
    "inspection_list": history.inspection_list,
    "validate_readings": validation.validate_readings,
    "standardized_features": detection.standardized_features,
    "knn_graph": detection.knn_graph,
    "lof_scores": detection.lof_scores,
    "tune_lof": detection.tune_lof,
    "lof_anomalies": detection.lof_anomalies,
    "feature_null_profile": features.feature_null_profile,
    "load_statistics": features.load_statistics,
    "quarantine_feed_messages": feed.quarantine_feed_messages,
    "feed_partition_health": feed.feed_partition_health,
}

FOLDERS = ["sf0.01", "odd"]


def _duck_rows(folder, sql):
    con = duck(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_plain(v) for v in r) for r in res.fetchall()]
    return rows, cols


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.exists(os.path.join(path, "meter_documents.parquet")):
        pytest.skip(f"no tables in {path}")
    sql = reference_sql()[name]
    want, cols = _duck_rows(path, sql)
    got = JOBS[name](spark, path)
    assert_same_rows(got, want, cols)
