"""Reference SQL (DuckDB dialect) stating what each job returns.

Each job with a reference is described by an independent DuckDB query over the same
stored tables, registered as views under their table names.  Queries over
observations share a prelude (deduplication, date parsing, finite numerics) and, where
useful, a second shared part; ``reference_sql`` assembles the pieces.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Pieces each reference query is assembled from, in order.
PIECES = {
    "profile_stats": ["profile_stats"],
    "missing_summary": ["observations_prelude", "missing_summary"],
    "outliers_iqr": ["observations_prelude", "numeric_long", "outliers_iqr"],
    "outliers_zscore": ["observations_prelude", "numeric_long", "outliers_zscore"],
    "box_stats": ["observations_prelude", "numeric_long", "box_stats"],
    "histogram": ["observations_prelude", "numeric_long", "histogram"],
    "corr_matrix": ["observations_prelude", "numeric_long", "corr_matrix"],
    "categorical_freq": ["observations_prelude", "categorical_freq"],
    "bar_top10": ["observations_prelude", "bar_top10"],
    "pie_top8": ["observations_prelude", "pie_top8"],
    "build_series": ["observations_prelude", "series_points", "build_series"],
    "train_test_split": ["observations_prelude", "series_points", "train_test_split"],
    "future_dates": ["observations_prelude", "series_points", "future_dates"],
    "trend_series": ["observations_prelude", "series_points", "trend_series"],
    "rolling_avg": ["observations_prelude", "series_points", "rolling_avg"],
    "ts_overview": ["observations_prelude", "ts_overview"],
    "calendar_features": ["observations_prelude", "calendar_features"],
    "datetime_coerce": ["observations_prelude", "date_like", "datetime_coerce"],
    "dataset_overview": ["observations_prelude", "date_like", "dataset_overview"],
    "detect_target": ["observations_prelude", "detect_target"],
    "fill_mean": ["observations_prelude", "fill_mean"],
    "scale_minmax": ["observations_prelude", "scale_minmax"],
    "fill_drop": ["observations_prelude", "fill_drop"],
    "encode_onehot": ["observations_prelude", "encode_onehot"],
    "model_comparison": ["run_scores", "model_comparison"],
    "forecast_output_write": ["run_scores", "forecast_output_write"],
    "actual_vs_pred": ["run_scores", "actual_vs_pred"],
    "metric_bars": ["run_scores", "metric_bars"],
    "forecast_periods": ["run_scores", "forecast_periods"],
    "latest_per_dataset": ["latest_per_dataset"],
    "catalog_status": ["catalog_status"],
    "step_exists": ["step_exists"],
    "history_recent": ["history_recent"],
    "dashboard_counts": ["dashboard_counts"],
    "best_model_leaderboard": ["best_model_leaderboard"],
    "recent_activity": ["recent_activity"],
    "catalog_page": ["catalog_page"],
    "history_append": ["history_append"],
    "observation_stream_dedupe": ["observations_prelude", "observation_stream_dedupe"],
    "activity_stream_workflow": ["activity_stream_workflow"],
    "profile_store_refresh": ["observations_prelude", "profile_store_refresh"],
    "validation_run": ["observations_prelude", "validation_findings", "validation_run"],
    "validation_issues": ["observations_prelude", "validation_findings", "validation_issues"],
    "fill_mode": ["observations_prelude", "fill_mode"],
    "fill_ffill": ["observations_prelude", "fill_ffill"],
    "fill_bfill": ["observations_prelude", "fill_bfill"],
    "cap_zscore": ["observations_prelude", "numeric_long", "cap_zscore"],
    "scale_robust": ["observations_prelude", "numeric_long", "scale_robust"],
    "column_details": ["observations_prelude", "column_details"],
    "column_health": ["observations_prelude", "validation_findings", "column_health"],
    "fill_report": ["observations_prelude", "validation_findings", "cell_missing", "fill_report"],
    "scale_params": ["observations_prelude", "numeric_long", "auto_params", "scale_params"],
    "auto_preprocess": ["observations_prelude", "numeric_long", "auto_params", "auto_preprocess"],
    "missing_heatmap": ["observations_prelude", "cell_missing", "missing_heatmap"],
    "quality_score": ["observations_prelude", "validation_findings", "quality_score"],
    "corr_high_pairs": ["observations_prelude", "numeric_long", "corr_high_pairs"],
    "ts_frequency": ["observations_prelude", "ts_frequency"],
    "comparison_export": ["run_scores", "comparison_export"],
    "history_plus_forecast": ["run_scores", "history_plus_forecast"],
    "rank_reasons": ["run_scores", "rank_reasons"],
    "best_explanation": ["run_scores", "best_explanation"],
    "forecast_trend": ["run_scores", "forecast_trend"],
    "forecast_summary": ["run_scores", "forecast_summary"],
    "model_lookup": ["run_scores", "model_lookup"],
    "full_report": ["latest_reports", "full_report"],
    "steps_summary": ["latest_reports", "steps_summary"],
    "report_payload_parse": ["report_payload_parse"],
    "detect_date_column": ["observations_prelude", "detect_date_column"],
    "series_catalog": ["observations_prelude", "series_frequency", "series_catalog"],
    "feature_insights": ["observations_prelude", "numeric_long", "feature_insights"],
}


def reference_sql(name: str) -> str:
    """The assembled DuckDB query of job ``name``."""
    parts = []
    for piece in PIECES[name]:
        with open(os.path.join(_HERE, piece + ".sql"), encoding="utf-8") as f:
            parts.append(f.read())
    return "\n".join(parts)
