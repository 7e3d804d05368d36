"""Each query against the SQL statement that states what it returns, on two table sets.

``sf0.001`` is the small clean scale; ``odd`` has NULLs, repeated rows and repeated
keys in every table that may carry them.
"""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql
from syncwright.plans import accounts, appointment_changes, appointments, checks, holders, jobs, monitoring, propagation, reference_sql, run_history

QUERIES = {
    "appointment_source_view": appointments.appointment_source_view,
    "appointment_sync": appointments.appointment_sync,
    "appointment_sync_as_written": appointments.appointment_sync_as_written,
    "appointment_sync_changes": appointments.appointment_sync_changes,
    "date_audit_log": appointments.date_audit_log,
    "date_audit_as_written": appointments.date_audit_as_written,
    "appointment_match_classify": appointments.appointment_match_classify,
    "appointments_missing_in_report": appointments.appointments_missing_in_report,
    "report_rows_missing_in_source": appointments.report_rows_missing_in_source,
    "appointment_customer_moves": appointments.appointment_customer_moves,
    "case_insensitive_appointment_sync": appointments.case_insensitive_appointment_sync,
    "date_audit_drift": appointments.date_audit_drift,
    "sync_as_written_fixpoint": appointments.sync_as_written_fixpoint,
    "sync_preset_divergence": appointments.sync_preset_divergence,
    "daily_appointment_sync": jobs.daily_appointment_sync,
    "truncate_reload_report": jobs.truncate_reload_report,
    "consecutive_daily_syncs": jobs.consecutive_daily_syncs,
    "incremental_appointment_sync": appointment_changes.incremental_appointment_sync,
    "check_primary_key_appointments": checks.check_primary_key_appointments,
    "check_primary_key_accounts": checks.check_primary_key_accounts,
    "check_foreign_key_appointments": checks.check_foreign_key_appointments,
    "check_foreign_key_accounts": checks.check_foreign_key_accounts,
    "check_foreign_key_account_report": checks.check_foreign_key_account_report,
    "check_not_null_accounts": checks.check_not_null_accounts,
    "check_domain_accounts": checks.check_domain_accounts,
    "check_domain_names": checks.check_domain_names,
    "check_delete_restrict_holders": holders.check_delete_restrict_holders,
    "replica_integrity_after_propagation": propagation.replica_integrity_after_propagation,
    "holder_replica_apply": holders.holder_replica_apply,
    "holder_change_audit": holders.holder_change_audit,
    "holder_propagation": propagation.holder_propagation,
    "holder_replica_as_written": holders.holder_replica_as_written,
    "holder_audit_as_written": holders.holder_audit_as_written,
    "holder_replica_insert_as_written": jobs.holder_replica_insert_as_written,
    "holder_replica_as_of": holders.holder_replica_as_of,
    "holder_snapshot_diff": holders.holder_snapshot_diff,
    "holder_name_history": holders.holder_name_history,
    "holder_feed_staging": jobs.holder_feed_staging,
    "holder_feed_quarantine": holders.holder_feed_quarantine,
    "account_replica_apply": accounts.account_replica_apply,
    "account_change_audit": accounts.account_change_audit,
    "account_propagation": propagation.account_propagation,
    "propagation_run_history": run_history.propagation_run_history,
    "account_replica_as_written": accounts.account_replica_as_written,
    "account_audit_as_written": accounts.account_audit_as_written,
    "account_replica_insert_as_written": jobs.account_replica_insert_as_written,
    "account_replica_as_of": accounts.account_replica_as_of,
    "account_rate_history": accounts.account_rate_history,
    "account_snapshot_sync": accounts.account_snapshot_sync,
    "account_snapshot_diff": accounts.account_snapshot_diff,
    "account_feed_staging": jobs.account_feed_staging,
    "account_feed_quarantine": jobs.account_feed_quarantine_job,
    "forbidden_account_updates": accounts.forbidden_account_updates,
    "late_account_changes": accounts.late_account_changes,
    "update_rate_where": accounts.update_rate_where,
    "client_account_counts": propagation.client_account_counts,
    "cross_database_copy": jobs.cross_database_copy,
    "daily_change_summary": monitoring.daily_change_summary,
    "account_replica_daily_snapshots": jobs.account_replica_daily_snapshots,
    "holder_replica_daily_snapshots": jobs.holder_replica_daily_snapshots,
}

# Checks whose rule the clean tables keep: an empty result there is the right answer.
MAY_BE_EMPTY = {"check_foreign_key_accounts", "check_not_null_accounts", "check_delete_restrict_holders", "check_domain_names"}

CASES = [(name, tables) for name in QUERIES if reference_sql(name) for tables in ("sf0.001", "odd")]


@pytest.mark.parametrize("name,tables", CASES)
def test_query_matches_reference_sql(spark, name, tables):
    root = data_dir(tables)
    actual = rows_of_spark(QUERIES[name](spark, root))
    expected = rows_of_sql(duck(root), reference_sql(name))
    assert sum(expected.values()) > 0 or name in MAY_BE_EMPTY, "the reference statement finds no rows; the case tests nothing"
    assert_same_rows(actual, expected, f"{name} on {tables}")
