"""Every job by name, for the command line and the test suite.

Each value is a function ``(spark, data_dir, **params) -> DataFrame``.
"""

from __future__ import annotations

from gridsentry.plans import (
    backfill_jobs,
    clean_store,
    discrepancy_jobs,
    gap_jobs,
    hourly_run,
    prepare_jobs,
    profile_jobs,
    quality_jobs,
    source_jobs,
    station_jobs,
    stuck_jobs,
)
from gridsentry.streaming import stream_jobs

JOBS = {
    "discrepancy_alerts": discrepancy_jobs.discrepancy_alerts,
    "discrepancy_evidence": discrepancy_jobs.discrepancy_evidence,
    "stuck_value_alerts": stuck_jobs.stuck_value_alerts,
    "stuck_value_evidence": stuck_jobs.stuck_value_evidence,
    "data_gap_alerts": gap_jobs.data_gap_alerts,
    "record_sent_alerts": gap_jobs.record_sent_alerts,
    "publish_station_status": gap_jobs.publish_station_status,
    "discrepancy_digest": discrepancy_jobs.discrepancy_digest,
    "stuck_value_digest": stuck_jobs.stuck_value_digest,
    "discrepancy_chart_series": discrepancy_jobs.discrepancy_chart_series,
    "stuck_value_chart_series": stuck_jobs.stuck_value_chart_series,
    "source_pivot": discrepancy_jobs.source_pivot,
    "slot_differences": discrepancy_jobs.slot_differences,
    "unpaired_slots": discrepancy_jobs.unpaired_slots,
    "station_discrepancy_scores": discrepancy_jobs.station_discrepancy_scores,
    "discrepancy_rule_sweep": discrepancy_jobs.discrepancy_rule_sweep,
    "top_discrepant_stations": discrepancy_jobs.top_discrepant_stations,
    "approx_discrepancy_scores": discrepancy_jobs.approx_discrepancy_scores,
    "last_seen": gap_jobs.last_seen,
    "gap_escalation": gap_jobs.gap_escalation,
    "contact_directory": gap_jobs.contact_directory,
    "unrouted_gap_alerts": gap_jobs.unrouted_gap_alerts,
    "silence_intervals": gap_jobs.silence_intervals,
    "gap_alert_replay": gap_jobs.gap_alert_replay,
    "ingest_readings": source_jobs.ingest_readings,
    "load_station_master": source_jobs.load_station_master,
    "year_span_scan": source_jobs.year_span_scan,
    "stream_readings_ingest": stream_jobs.stream_readings_ingest,
    "stream_discrepancy_alerts": stream_jobs.stream_discrepancy_alerts,
    "stream_stuck_values": stream_jobs.stream_stuck_values,
    "stream_data_gaps": stream_jobs.stream_data_gaps,
    "stream_last_seen": stream_jobs.stream_last_seen,
    "lookback_readings": prepare_jobs.lookback_readings,
    "trailing_window": prepare_jobs.trailing_window,
    "round_readings": prepare_jobs.round_readings,
    "solar_night_mask": prepare_jobs.solar_night_mask,
    "energy_type_filter": prepare_jobs.energy_type_filter,
    "station_selection": prepare_jobs.station_selection,
    "enriched_readings": prepare_jobs.enriched_readings,
    "latest_timestamp": prepare_jobs.latest_timestamp,
    "report_span": prepare_jobs.report_span,
    "series_profile": profile_jobs.series_profile,
    "feed_completeness_daily": profile_jobs.feed_completeness_daily,
    "duplicate_measurements": profile_jobs.duplicate_measurements,
    "late_arrivals": profile_jobs.late_arrivals,
    "off_grid_readings": profile_jobs.off_grid_readings,
    "orphan_stations": profile_jobs.orphan_stations,
    "hourly_discrepancy_backfill": backfill_jobs.hourly_discrepancy_backfill,
    "hourly_stuck_backfill": backfill_jobs.hourly_stuck_backfill,
    "discrepancy_episodes": backfill_jobs.discrepancy_episodes,
    "approx_distinct_values": profile_jobs.approx_distinct_values,
    "value_runs": stuck_jobs.value_runs,
    "long_runs": stuck_jobs.long_runs,
    "run_flags_on_readings": stuck_jobs.run_flags_on_readings,
    "flagged_series": stuck_jobs.flagged_series,
    "zero_first_suppression": stuck_jobs.zero_first_suppression,
    "repeat_rule_sweep": stuck_jobs.repeat_rule_sweep,
    "repeat_rule_counts": stuck_jobs.repeat_rule_counts,
    "run_invariant_violations": stuck_jobs.run_invariant_violations,
    "top_stuck_series": stuck_jobs.top_stuck_series,
    "meter_zero_while_scada_live": profile_jobs.meter_zero_while_scada_live,
    "feed_clock_faults": profile_jobs.feed_clock_faults,
    "corrected_readings": clean_store.corrected_readings,
    "hourly_alert_run": hourly_run.hourly_alert_run,
    "client_generation_check": station_jobs.client_generation_check,
    "station_incidents": station_jobs.station_incidents,
    "gap_recovery_notices": station_jobs.gap_recovery_notices,
    "escalation_audit": station_jobs.escalation_audit,
    "daily_energy_reconciliation": station_jobs.daily_energy_reconciliation,
    "delivery_latency": quality_jobs.delivery_latency,
    "station_power_series": quality_jobs.station_power_series,
    "discrepancy_causes": quality_jobs.discrepancy_causes,
    "station_quality_scorecard": quality_jobs.station_quality_scorecard,
}
