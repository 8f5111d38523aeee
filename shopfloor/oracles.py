"""DuckDB statements of the queries that SQL can state, by query name.

Each statement runs over views named like the landing tables and restates,
independently of the Spark code, what its query returns. They serve as
tests; streaming jobs are checked against the statement of their batch twin.
"""

from __future__ import annotations

from shopfloor.operators import backtest as BT
from shopfloor.operators import conditions as SC
from shopfloor.operators import curation as C
from shopfloor.operators import downtime as D
from shopfloor.operators import incidents as I
from shopfloor.operators import intake as K
from shopfloor.operators import integrity as G
from shopfloor.operators import lines as L
from shopfloor.operators import logcheck as LC
from shopfloor.operators import oee as O
from shopfloor.operators import quality as Q
from shopfloor.operators import reliability as RL
from shopfloor.operators import rules as R
from shopfloor.operators import telemetry as T
from shopfloor.operators import tracing as TR
from shopfloor.operators import validation as V
from shopfloor.plans import batch as B

ORACLES: dict[str, str] = {
    "production_rejections": V.PRODUCTION_REJECTIONS_SQL,
    "telemetry_rejections": V.TELEMETRY_REJECTIONS_SQL,
    "downtime_rejections": V.DOWNTIME_REJECTIONS_SQL,
    "quality_rejections": V.QUALITY_REJECTIONS_SQL,
    "ingest_production": C.INGEST_PRODUCTION_SQL,
    "ingest_telemetry": C.INGEST_TELEMETRY_SQL,
    "ingest_downtime": C.INGEST_DOWNTIME_SQL,
    "ingest_quality": C.INGEST_QUALITY_SQL,
    "data_quality_report": B.DATA_QUALITY_REPORT_SQL,
    "ingest_batch": B.INGEST_BATCH_SQL,
    "seed_reference_dims": B.SEED_REFERENCE_DIMS_SQL,
    "refresh_views": B.REFRESH_VIEWS_SQL,
    "orphan_references": G.ORPHAN_REFERENCES_SQL,
    "duplicate_keys": G.DUPLICATE_KEYS_SQL,
    "domain_violations": G.DOMAIN_VIOLATIONS_SQL,
    "late_arrivals": K.LATE_ARRIVALS_SQL,
    "shift_oee": O.SHIFT_OEE_SQL,
    "daily_machine_oee": O.DAILY_MACHINE_OEE_SQL,
    "hourly_line_performance": O.HOURLY_LINE_PERFORMANCE_SQL,
    "rolling_7d_oee": O.ROLLING_7D_OEE_SQL,
    "oee_trends": O.OEE_TRENDS_SQL,
    "oee_30d_raw": O.OEE_30D_RAW_SQL,
    "oee_30d_from_view": O.OEE_30D_FROM_VIEW_SQL,
    "oee_band": O.OEE_BAND_SQL,
    "oee_rollup": O.OEE_ROLLUP_SQL,
    "oee_losses": O.OEE_LOSSES_SQL,
    "energy_intensity_trend": O.ENERGY_INTENSITY_TREND_SQL,
    "shift_line_summary": O.SHIFT_LINE_SUMMARY_SQL,
    "kpi_summary": O.KPI_SUMMARY_SQL,
    "machine_oee": O.MACHINE_OEE_SQL,
    "dashboard_slice": O.DASHBOARD_SLICE_SQL,
    "reliability_mtbf": RL.RELIABILITY_MTBF_SQL,
    "machine_reliability": RL.MACHINE_RELIABILITY_SQL,
    "mtbf_mttr_classic": RL.MTBF_MTTR_CLASSIC_SQL,
    "previous_failure_max_end": RL.PREVIOUS_FAILURE_MAX_END_SQL,
    "previous_failure_lag": RL.PREVIOUS_FAILURE_LAG_SQL,
    "mtbf_trend": RL.MTBF_TREND_SQL,
    "downtime_pareto": D.DOWNTIME_PARETO_SQL,
    "downtime_pareto_top15": D.DOWNTIME_PARETO_TOP15_SQL,
    "micro_stoppage_surge": D.MICRO_STOPPAGE_SURGE_SQL,
    "downtime_episodes": D.DOWNTIME_EPISODES_SQL,
    "stoppage_cascades": D.STOPPAGE_CASCADES_SQL,
    "machine_failure_groups": D.MACHINE_FAILURE_GROUPS_SQL,
    "fleet_status": T.FLEET_STATUS_SQL,
    "machine_telemetry": T.MACHINE_TELEMETRY_SQL,
    "telemetry_anomaly_scan": T.TELEMETRY_ANOMALY_SCAN_SQL,
    "telemetry_anomaly_flag_scan": T.TELEMETRY_ANOMALY_FLAG_SCAN_SQL,
    "threshold_flags": T.THRESHOLD_FLAGS_SQL,
    "anomaly_heatmap": T.ANOMALY_HEATMAP_SQL,
    "ewma_vibration": T.EWMA_VIBRATION_SQL,
    "telemetry_zscore_outliers": T.TELEMETRY_ZSCORE_OUTLIERS_SQL,
    "alerts_vibration": R.ALERTS_VIBRATION_SQL,
    "alerts_downtime": R.ALERTS_DOWNTIME_SQL,
    "incidents_from_alerts": R.INCIDENTS_FROM_ALERTS_SQL,
    "open_incidents_from_alerts": R.OPEN_INCIDENTS_FROM_ALERTS_SQL,
    "evaluate_rules": R.EVALUATE_RULES_SQL,
    "pressure_and_quality_alerts": R.PRESSURE_AND_QUALITY_ALERTS_SQL,
    "alert_listing": R.ALERT_LISTING_SQL,
    "batch_rejection_rates": R.BATCH_REJECTION_RATES_SQL,
    "sensor_rule_backtest": BT.SENSOR_RULE_BACKTEST_SQL,
    "scrap_by_condition": SC.SCRAP_BY_CONDITION_SQL,
    "downtime_log_audit": LC.DOWNTIME_LOG_AUDIT_SQL,
    "default_rules": R.DEFAULT_RULES_SQL,
    "defect_pareto": Q.DEFECT_PARETO_SQL,
    "scrap_rework_fpy": Q.SCRAP_REWORK_FPY_SQL,
    "apply_incident_actions": I.APPLY_INCIDENT_ACTIONS_SQL,
    "incident_listing": I.INCIDENT_LISTING_SQL,
    "incident_stats": I.INCIDENT_STATS_SQL,
    "incident_enriched": I.INCIDENT_ENRICHED_SQL,
    "incident_search": I.INCIDENT_SEARCH_SQL,
    "incident_response_times": I.INCIDENT_RESPONSE_TIMES_SQL,
    "incident_aging": I.INCIDENT_AGING_SQL,
    "incident_context": TR.INCIDENT_CONTEXT_SQL,
    "suspect_parts": TR.SUSPECT_PARTS_SQL,
    "shift_handover": L.SHIFT_HANDOVER_SQL,
    "line_bottlenecks": L.LINE_BOTTLENECKS_SQL,
    "stream_ingest_telemetry": C.INGEST_TELEMETRY_SQL,
    "stream_ingest_production": C.INGEST_PRODUCTION_SQL,
    "stream_hourly_line": O.HOURLY_LINE_PERFORMANCE_SQL,
    "stream_alerts": R.STREAM_ALERTS_SQL,
    "stream_micro_stoppage_surge": D.STREAM_MICRO_STOPPAGE_SURGE_SQL,
    "stream_incident_state": I.APPLY_INCIDENT_ACTIONS_SQL,
}
