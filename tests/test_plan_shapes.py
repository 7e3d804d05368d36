"""Physical plans stay JVM-side and parallel: no Python UDF, Cartesian product or nested-loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from support import data_dir
from syncwright.plans import accounts, appointments, checks, holders, monitoring, propagation

QUERIES = [
    appointments.appointment_sync,
    appointments.appointment_sync_as_written,
    appointments.appointment_sync_changes,
    appointments.date_audit_log,
    appointments.date_audit_as_written,
    appointments.sync_as_written_fixpoint,
    appointments.sync_preset_divergence,
    appointments.case_insensitive_appointment_sync,
    holders.holder_replica_apply,
    holders.holder_change_audit,
    holders.holder_name_history,
    holders.check_delete_restrict_holders,
    accounts.account_replica_apply,
    accounts.account_change_audit,
    accounts.account_replica_as_written,
    accounts.account_rate_history,
    accounts.late_account_changes,
    accounts.account_snapshot_sync,
    accounts.forbidden_account_updates,
    checks.check_primary_key_accounts,
    checks.check_domain_names,
    propagation.client_account_counts,
    monitoring.daily_change_summary,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_python_or_cross_join(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{query.__name__} plans {operator}"


def test_feed_scans_read_only_needed_columns(spark):
    plan = _plan(monitoring.feed_distinct_accounts_approx(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<account_number:bigint,commit_time:timestamp_ntz>" in plan
