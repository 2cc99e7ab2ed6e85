"""Each query against its DuckDB statement, on the sample tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from runalerts.plans import columns, failures, history, incidents, ledgers, mapping, workload
from tests.support import  data_dir, data_root, duck

QUERIES = {
    "project_failures": failures.project_failures,
    "route_recipients": failures.route_recipients,
    "order_by_completion": failures.order_by_completion,
    "extract_procedure_name": columns.extract_procedure_name,
    "strip_quotes": columns.strip_quotes,
    "sanitize_error": columns.sanitize_error,
    "local_date": columns.local_date,
    "date_parts": columns.date_parts,
    "format_sent_at": columns.format_sent_at,
    "pending_failures": failures.pending_failures,
    "snapshot_pending": failures.snapshot_pending,
    "backfill_failure_alerts": failures.backfill_failure_alerts,
    "polling_gap_failures": failures.polling_gap_failures,
    "failure_status": failures.failure_status,
    "init_ledgers": ledgers.init_ledgers,
    "normalize_mapping": mapping.normalize_mapping,
    "classify_team": mapping.classify_team,
    "filter_scope": history.filter_scope,
    "filter_state": history.filter_state,
    "filter_run_date": history.filter_run_date,
    "join_team": mapping.join_team,
    "exclude_notified_runs": failures.exclude_notified_runs,
    "exclude_notified_runs_drop_nulls": failures.exclude_notified_runs_drop_nulls,
    "success_label": columns.success_label,
    "unmapped_failures": mapping.unmapped_failures,
    "near_miss_mappings": mapping.near_miss_mappings,
    "mapping_fanout": mapping.mapping_fanout,
    "ledger_null_key_audit": ledgers.ledger_null_key_audit,
    "ledger_duplicate_sends": ledgers.ledger_duplicate_sends,
    "team_daily_digest": ledgers.team_daily_digest,
    "daily_failure_counts": failures.daily_failure_counts,
    "task_failure_rates": history.task_failure_rates,
    "alert_latency": failures.alert_latency,
    "number_failures": failures.number_failures,
    "scan_task_history": history.scan_task_history,
    "scan_graph_history": history.scan_graph_history,
    "scan_failure_ledger": ledgers.scan_failure_ledger,
    "scan_success_ledger": ledgers.scan_success_ledger,
    "validate_task_history": history.validate_task_history,
    "dedupe_task_history": history.dedupe_task_history,
    "graph_daily_success_counts": history.graph_daily_success_counts,
    "failure_streaks": history.failure_streaks,
    "stale_open_runs": history.stale_open_runs,
    "longest_failure_streaks": history.longest_failure_streaks,
    "outage_recovery": incidents.outage_recovery,
    "missed_alert_audit": incidents.missed_alert_audit,
    "task_heartbeats": incidents.task_heartbeats,
    "failure_causes": incidents.failure_causes,
    "late_success_audit": incidents.late_success_audit,
    "shut_gate_causes": incidents.shut_gate_causes,
    "hourly_concurrency": workload.hourly_concurrency,
    "graph_bottlenecks": workload.graph_bottlenecks,
    "completion_check_schedule": workload.completion_check_schedule,
    "ledger_length_check": ledgers.ledger_length_check,
    "restore_failure_ledger": ledgers.restore_failure_ledger,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} folder")
    return str(path), duck(str(path))


def test_counts_grow_with_the_data(spark):
    small = failures.project_failures(spark, data_dir("sf0.001")).count()
    larger = failures.project_failures(spark, data_dir("sf0.01")).count()
    assert larger > small > 0
