"""Reference SQL (DuckDB) for the jobs whose result SQL can state, by job name.

The raw tables must be registered as views under their table names, with
the session time zone set to UTC. Each statement lives beside its job.
"""

from __future__ import annotations

from plantpulse.plans import analysis, environment, exports, machines, models


def oracle_queries() -> dict[str, str]:
    return {
        "decode_machine_payloads": machines.DECODE_MACHINE_PAYLOADS_SQL,
        "payload_rejects": machines.PAYLOAD_REJECTS_SQL,
        "reading_minutes": machines.READING_MINUTES_SQL,
        "alarm_filter": machines.ALARM_FILTER_SQL,
        "machine_average": machines.MACHINE_AVERAGE_SQL,
        "trailing_average": machines.TRAILING_AVERAGE_SQL,
        "alarms_with_average": machines.ALARMS_WITH_AVERAGE_SQL,
        "alarm_moving_average": machines.ALARM_MOVING_AVERAGE_SQL,
        "alarm_arrival_average": machines.ALARM_ARRIVAL_AVERAGE_SQL,
        "alarm_job_restart": machines.ALARM_MOVING_AVERAGE_SQL,
        "alarm_counts_by_machine_hour": machines.ALARM_COUNTS_BY_MACHINE_HOUR_SQL,
        "stream_alarm_counts": machines.STREAM_ALARM_COUNTS_SQL,
        "alarm_rate_by_type_location": machines.ALARM_RATE_BY_TYPE_LOCATION_SQL,
        "collect_machine_readings": machines.MACHINE_DATA_SQL,
        "merge_machine_readings": machines.MACHINE_DATA_SQL,
        "export_collected_csv": machines.MACHINE_DATA_SQL,
        "machine_utilisation_daily": machines.MACHINE_UTILISATION_DAILY_SQL,
        "latest_machine_reading": machines.LATEST_MACHINE_READING_SQL,
        "stream_sliding_average": machines.STREAM_SLIDING_AVERAGE_SQL,
        "alarm_episodes": machines.ALARM_EPISODES_SQL,
        "decode_environment_payloads": environment.DECODE_ENVIRONMENT_PAYLOADS_SQL,
        "environment_rejects": environment.ENVIRONMENT_REJECTS_SQL,
        "collect_environment_readings": environment.ENV_DATA_SQL,
        "merge_environment_readings": environment.ENV_DATA_SQL,
        "environment_hourly_summary": environment.ENVIRONMENT_HOURLY_SUMMARY_SQL,
        "environment_revisions": environment.ENVIRONMENT_REVISIONS_SQL,
        "environment_minute_gaps": environment.ENVIRONMENT_MINUTE_GAPS_SQL,
        "stream_environment_latest": environment.STREAM_ENVIRONMENT_LATEST_SQL,
        "machine_catalog": environment.MACHINE_CATALOG_SQL,
        "sweep_poll_lists": environment.SWEEP_POLL_LISTS_SQL,
        "sweep_coverage": environment.SWEEP_COVERAGE_SQL,
        "fill_environment_gaps": environment.FILL_ENVIRONMENT_GAPS_SQL,
        "machine_ampere_hours": machines.MACHINE_AMPERE_HOURS_SQL,
        "machine_outages": machines.MACHINE_OUTAGES_SQL,
        "catalog_changes": environment.CATALOG_CHANGES_SQL,
        "minute_join": analysis.MINUTE_JOIN_SQL,
        "running_filter": analysis.RUNNING_FILTER_SQL,
        "stream_minute_alignment": analysis.STREAM_MINUTE_ALIGNMENT_SQL,
        "type_slices": analysis.TYPE_SLICES_SQL,
        "correlations_by_type": analysis.CORRELATIONS_BY_TYPE_SQL,
        "correlations_by_machine": analysis.CORRELATIONS_BY_MACHINE_SQL,
        "correlations_by_day": analysis.CORRELATIONS_BY_DAY_SQL,
        "hourly_current_environment": analysis.HOURLY_CURRENT_ENVIRONMENT_SQL,
        "late_arrivals_report": analysis.LATE_ARRIVALS_REPORT_SQL,
        "duplicate_poll_report": analysis.DUPLICATE_POLL_REPORT_SQL,
        "poll_failure_rates": analysis.POLL_FAILURE_RATES_SQL,
        "machine_attribute_variants": analysis.MACHINE_ATTRIBUTE_VARIANTS_SQL,
        "csv_environment_scan": exports.CSV_ENVIRONMENT_SCAN_SQL,
        "csv_machine_scan": exports.CSV_MACHINE_SCAN_SQL,
        "training_file_parse": exports.TRAINING_FILE_PARSE_SQL,
        "normalized_features": exports.NORMALIZED_FEATURES_SQL,
        "train_current_model": models.TRAIN_CURRENT_MODEL_SQL,
        "regression_fit": models.REGRESSION_FIT_SQL,
        "regression_fit_least_squares": models.REGRESSION_FIT_LEAST_SQUARES_SQL,
        "regression_predict": models.REGRESSION_PREDICT_SQL,
        "regression_rmse": models.REGRESSION_RMSE_SQL,
        "model_save_load": models.MODEL_SAVE_LOAD_SQL,
        "model_comparison": models.MODEL_COMPARISON_SQL,
        "score_environment_with_model": models.SCORE_ENVIRONMENT_WITH_MODEL_SQL,
        "residual_alerts": models.RESIDUAL_ALERTS_SQL,
        "preventive_alerts": models.RESIDUAL_ALERTS_SQL,
    }
