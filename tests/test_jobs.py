"""Publishing jobs over the odd tables: reruns, failures between writes, and publish gates."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from support import data_dir

from syncwright.functions.compare import differs_ignoring_case
from syncwright.functions.rates import rate_text_valid
from syncwright.functions.times import micros
from syncwright.plans import appointments, jobs, propagation
from syncwright.plans.context import RunContext
from syncwright.sources.runs import RunStore
from syncwright.sources.schemas import DATE_AUDIT, HOLDER_AUDIT


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_sync_rerun_adds_nothing_even_after_a_partial_failure(spark):
    root = data_dir("odd")
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ctx = RunContext(run_id="day-1")
    store = RunStore(spark, dest)
    # A first attempt that died after writing only the audit output.
    store.write("audit", ctx.run_id, appointments.date_audit_log(spark, root, ctx))
    assert not store.is_committed(ctx.run_id)

    first = _rows(jobs.daily_appointment_sync(spark, root, ctx, dest=dest))
    assert store.is_committed(ctx.run_id)
    second = _rows(jobs.daily_appointment_sync(spark, root, ctx, dest=dest))
    assert first == second == _rows(appointments.appointment_sync(spark, root))
    published_audit = store.read_published("audit", DATE_AUDIT.schema).drop("run_id")
    assert _rows(published_audit) == _rows(appointments.date_audit_log(spark, root, ctx))
    published = store.path("quarantine", ctx.run_id, store.committed_attempts()[ctx.run_id])
    quarantine = {r.reason for r in spark.read.parquet(published).collect()}
    assert quarantine == {"null_key", "conflicting_copies", "unknown_customer"}


def test_holder_propagation_rerun_keeps_one_audit(spark):
    root = data_dir("odd")
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ctx = RunContext(run_id="p-1")
    a = _rows(propagation.holder_propagation(spark, root, ctx, dest=dest))
    b = _rows(propagation.holder_propagation(spark, root, ctx, dest=dest))
    assert a == b
    store = RunStore(spark, dest)
    audit = store.read_published("audit", HOLDER_AUDIT)
    assert audit.count() == audit.select("change_seq").distinct().count()


def test_account_propagation_publishes_nothing_with_orphaned_owners(spark):
    root = data_dir("sf0.001")
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ctx = RunContext(run_id="p-1")
    replica = propagation.account_propagation(spark, root, ctx, dest=dest)
    store = RunStore(spark, dest)
    orphans = propagation.replica_integrity_after_propagation(spark, root).count()
    assert orphans > 0
    assert not store.is_committed(ctx.run_id)
    assert replica.count() > 0
    assert store.read_published("audit", replica.schema).count() == 0


def test_changes_applied_to_old_report_give_the_new_report(spark):
    from pyspark.sql import functions as F

    root = data_dir("odd")
    old = spark.read.parquet(f"{root}/appointment_report.parquet")
    changes = appointments.appointment_sync_changes(spark, root)
    columns = ["customer_id", "last_name", "first_name", "appointment_date", "modified_date"]
    untouched = old.join(changes.select("appointment_id"), "appointment_id", "left_anti")
    written = changes.where(F.col("action") != "DELETE").select("appointment_id", *[F.col(f"new_{c}").alias(c) for c in columns])
    rebuilt = untouched.unionByName(written)
    assert _rows(rebuilt) == _rows(appointments.appointment_sync(spark, root))


def test_key_violation_blocks_the_run_and_keeps_the_last_published_report(spark):
    from syncwright.plans.jobs import run_daily_sync
    from syncwright.sources.tables import read_table

    root = data_dir("sf0.001")
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = [read_table(spark, root, t) for t in ("appointments", "appt_customers")]
    report = read_table(spark, root, "appointment_report")
    audit = read_table(spark, root, "date_audit")
    good = _rows(run_daily_sync(spark, *args, report, audit, RunStore(spark, dest), RunContext(run_id="day-1")))
    # A report holding one key twice (made up for the test) gives a new report that breaks its key.
    broken = report.unionByName(report.limit(1))
    run_daily_sync(spark, *args, broken, audit, RunStore(spark, dest), RunContext(run_id="day-2"))
    store = RunStore(spark, dest)
    assert store.committed_runs() == ["day-1"]
    assert _rows(store.read("report", "day-1", report.schema)) == good


def test_combined_propagation_matches_the_single_queries_and_gates_on_owners(spark):
    from syncwright.plans import accounts, holders

    root = data_dir("sf0.001")
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ctx = RunContext(run_id="both-1")
    out = propagation.propagate_changes(spark, root, ctx, dest=dest)
    assert _rows(out["holder_replica"]) == _rows(holders.holder_replica_apply(spark, root))
    assert _rows(out["account_replica"]) == _rows(accounts.account_replica_apply(spark, root))
    assert _rows(out["owner_violations"]) == _rows(propagation.replica_integrity_after_propagation(spark, root))
    assert out["owner_violations"].count() > 0
    assert not RunStore(spark, dest).is_committed(ctx.run_id)


def test_combined_propagation_publishes_consistent_replicas(spark):
    from datetime import datetime
    from decimal import Decimal

    from syncwright.sources.schemas import ACCOUNT, ACCOUNT_FEED, ACCOUNT_REPORT, HOLDER, HOLDER_FEED, HOLDER_REPORT

    t = datetime(2024, 3, 1)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up tables: client 2 is inserted, then given account 20; client 1 keeps account 10.
    tables = {
        "holder_report": spark.createDataFrame([(1, "Ben", "Ann", t)], HOLDER_REPORT.schema),
        "holders": spark.createDataFrame([(1, "Ben", "Ann", t)], HOLDER.schema),
        "holder_feed": spark.createDataFrame([(5, "INSERT", 2, None, ("Cole", "Bo", t), t, t)], HOLDER_FEED.schema),
        "account_report": spark.createDataFrame([(10, 1, "SAV", Decimal("1.000"), t)], ACCOUNT_REPORT.schema),
        "accounts": spark.createDataFrame([(10, 1, "SAV", Decimal("1.000"), t)], ACCOUNT.schema),
        "account_feed": spark.createDataFrame(
            [(6, "INSERT", 20, None, (2, "CHK", "0.5", t), t, t), (7, "UPDATE", 10, (1, "SAV", "1.000", t), (1, "SAV", "oops", t), t, t)],
            ACCOUNT_FEED.schema,
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ctx = RunContext(run_id="both-1")
    out = propagation.propagate_changes(spark, root, ctx, dest=dest)
    assert RunStore(spark, dest).is_committed(ctx.run_id)
    assert {r.account_number: r.client_id for r in out["account_replica"].collect()} == {10: 1, 20: 2}
    assert [r.seq for r in out["account_quarantine"].collect()] == [7]
    again = propagation.propagate_changes(spark, root, ctx, dest=dest)
    assert _rows(again["account_audit"]) == _rows(out["account_audit"])


def test_daily_runs_chain_and_a_second_day_without_changes_logs_nothing(spark):
    root = data_dir("sf0.001")
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day1 = _rows(jobs.daily_appointment_sync(spark, root, RunContext(run_id="2024-04-01"), dest=dest, chain=True))
    day2 = _rows(jobs.daily_appointment_sync(spark, root, RunContext(run_id="2024-04-02"), dest=dest, chain=True))
    assert day1 == day2  # the same sources again: the specified sync is idempotent
    store = RunStore(spark, dest)
    assert store.committed_runs() == ["2024-04-01", "2024-04-02"]
    audit = store.read_published("audit", DATE_AUDIT.schema)
    assert audit.where("run_id = '2024-04-02'").count() == 0
    assert audit.count() == audit.select("log_id").distinct().count()


def test_timestamps_without_zone_keep_their_order_over_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:30:00' + make_dt_interval(0, 0, id * 10, id / 1000) AS t FROM range(18)")
        numbers = [r.n for r in times.select(micros(F.col("t"), times.schema["t"].dataType).alias("n"), "t").orderBy("t").collect()]
        assert {b - a for a, b in zip(numbers, numbers[1:])} == {600_001_000}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rates_and_names_at_the_edges(spark):
    row = spark.sql("SELECT '1.25\\n' AS rate, 'ΟΔΟΣ' AS upper, 'οδοσ' AS lower")
    assert row.select(~rate_text_valid(F.col("rate")), ~differs_ignoring_case(F.col("upper"), F.col("lower"))).first() == (True, True)


def test_published_log_with_a_missing_folder_is_an_error(spark, tmp_path):
    store = RunStore(spark, str(tmp_path / "log"))
    rows = spark.range(3)
    store.write("audit", "a", rows)
    store.commit("a", ["audit"], RunContext().now)
    store.commit("b", ["audit"], RunContext().now)  # committed, but its folder never existed
    with pytest.raises(AnalysisException):
        store.read_published("audit", rows.schema).count()
