"""Hand-traced scenarios of the report sync, the date audit, publishing runs and streams.

All people, dates and runs here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from syncwright.operators.changes import INSERT
from syncwright.plans import appointments as appt
from syncwright.plans.context import RunContext
from syncwright.sources.runs import RunStore, publish
from syncwright.sources.schemas import APPOINTMENT_REPORT, DATE_AUDIT, HOLDER_FEED, HOLDER_REPORT
from syncwright.streaming import feeds

D1 = date(2021, 9, 23)
D2 = date(2021, 9, 30)
M1 = datetime(2021, 9, 23)
M2 = datetime(2021, 9, 24)
START = (1, 1, "Ben", "Ann", D1, M1)


def _report(spark, rows):
    return spark.createDataFrame(rows, APPOINTMENT_REPORT.schema)


# (source row or None, as written, as specified) after one run from START.
SCENARIOS = {
    "no change": ((1, 1, "Ben", "Ann", D1, M1), START, START),
    "first name": ((1, 1, "Ben", "Anne", D1, M1), (1, 1, "Ben", "Anne", D1, M1), (1, 1, "Ben", "Anne", D1, M1)),
    "both dates": ((1, 1, "Ben", "Ann", D2, M2), (1, 1, "Ben", "Ann", D2, M2), (1, 1, "Ben", "Ann", D2, M2)),
    "names and dates": ((1, 1, "Bo", "Al", D2, M2), (1, 1, "Ben", "Al", D1, M1), (1, 1, "Bo", "Al", D2, M2)),
    "one date only": ((1, 1, "Ben", "Ann", D2, M1), START, (1, 1, "Ben", "Ann", D2, M1)),
    "first name to null": ((1, 1, "Ben", None, D1, M1), START, (1, 1, "Ben", None, D1, M1)),
    "null name and dates": ((1, 1, "Ben", None, D2, M2), START, (1, 1, "Ben", None, D2, M2)),
    "moved, same names, dates": ((1, 2, "Ben", "Ann", D2, M2), START, (1, 1, "Ben", "Ann", D2, M2)),
    "case only": ((1, 1, "Ben", "ann", D1, M1), (1, 1, "Ben", "ann", D1, M1), (1, 1, "Ben", "ann", D1, M1)),
    "gone": (None, None, None),
}


@pytest.mark.parametrize("name", list(SCENARIOS))
def test_report_sync_presets(spark, name):
    source_row, written, specified = SCENARIOS[name]
    report = _report(spark, [START])
    view = _report(spark, [source_row] if source_row else [])
    got_written = appt.sync_as_written(report, view).table.collect()
    got_specified = appt.sync_as_specified(report, view).table.collect()
    assert [tuple(r) for r in got_written] == ([written] if written else [])
    assert [tuple(r) for r in got_specified] == ([specified] if specified else [])


def test_as_written_needs_three_runs_for_names_and_dates(spark):
    report = _report(spark, [START])
    view = _report(spark, [(1, 1, "Bo", "Al", D2, M2), (2, 1, "Bo", "Al", D1, M1)])
    settled = {r.appointment_id: r for r in appt.settle_as_written(report, view).collect()}
    assert tuple(settled[1])[:6] == (1, 1, "Bo", "Al", D2, M2) and settled[1].settled_after_run == 3
    assert settled[2].settled_after_run == 1
    # The specified sync converges in one run and a second run changes nothing.
    once = appt.sync_as_specified(report, view).table
    assert appt.sync_as_specified(once, view).changes.count() == 0


def test_date_audit_presets_over_runs(spark):
    ctx = RunContext(now=datetime(2024, 2, 1), user="etl")
    empty_audit = spark.createDataFrame([], DATE_AUDIT.schema)
    empty_report = _report(spark, [])
    day1 = _report(spark, [(1, 1, "Ben", "Ann", D1, M1)])
    run1 = appt.sync_as_specified(empty_report, day1)
    log1 = appt.date_audit_rows(run1.changes, 1, ctx).collect()
    assert [(r.log_id, r.action, r.old_date, r.new_date, r.changed_by) for r in log1] == [(1, "INSERT", None, D1, "etl")]

    state1 = appt.merge_date_audit_as_written(empty_audit, run1.table, ctx)
    assert [(r.log_id, r.action, r.old_date, r.new_date) for r in state1.collect()] == [(1, "Added", None, D1)]
    day2 = _report(spark, [(1, 1, "Ben", "Ann", D2, M2)])
    run2 = appt.sync_as_specified(run1.table, day2)
    state2 = appt.merge_date_audit_as_written(state1, run2.table, ctx)
    assert [(r.action, r.old_date, r.new_date) for r in state2.collect()] == [("Changed", D1, D2)]
    # A third run with nothing new still rewrites the as-written state, and logs nothing as specified.
    run3 = appt.sync_as_specified(run2.table, day2)
    state3 = appt.merge_date_audit_as_written(state2, run3.table, ctx)
    assert [(r.action, r.old_date, r.new_date) for r in state3.collect()] == [("Changed", D2, D2)]
    assert run3.changes.count() == 0
    run4 = appt.sync_as_specified(run3.table, _report(spark, []))
    assert appt.merge_date_audit_as_written(state3, run4.table, ctx).count() == 0
    log4 = appt.date_audit_rows(run4.changes, 2, ctx).collect()
    assert [(r.action, r.old_date, r.new_date) for r in log4] == [("DELETE", D2, None)]


def test_publish_is_all_or_nothing_and_reruns_add_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = RunStore(spark, root)
    at = datetime(2024, 2, 1)
    audit = spark.createDataFrame([(1, "x")], "n long, v string")
    blocked = spark.createDataFrame([(1,)], "k long")
    publish(store, "r1", {"audit": audit, "violations": blocked}, at, gates=("violations",))
    assert not store.is_committed("r1")
    assert store.read_published("audit", audit.schema).count() == 0
    # A failed attempt that wrote only some outputs, then full reruns of the same id.
    store.write("audit", "r2", audit)
    for _ in range(2):
        rerun = RunStore(spark, root)
        if not rerun.is_committed("r2"):
            publish(rerun, "r2", {"audit": audit, "violations": blocked.limit(0)}, at, gates=("violations",))
    assert store.is_committed("r2")
    assert store.read_published("audit", audit.schema).count() == 1


def test_client_stream_survives_restart_late_rows_and_redelivery(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, output, checkpoint = (os.path.join(base, p) for p in ("landing", "output", "checkpoint"))
    t = datetime(2024, 3, 1)
    def img(last, first):
        return (last, first, t)

    start = spark.createDataFrame([(1, "Ben", "Ann", t), (2, "Cole", "Bo", t)], HOLDER_REPORT.schema)
    changes = [
        (10, "UPDATE", 1, img("Ben", "Ann"), img("Ben", "Anne"), t, t),
        (20, "INSERT", 3, None, img("Dee", "Cy"), t, t),
        (30, "DELETE", 2, img("Cole", "Bo"), None, t, t),
        (40, "UPDATE", 1, img("Ben", "Anne"), img("Benn", "Anne"), t, t),
        (50, "UPDATE", 9, img("X", "Y"), img("X", "Z"), t, t),  # a client found nowhere
    ]
    legs = [[changes[3], changes[1]], [changes[0], changes[2], changes[3], changes[4]]]  # seq 10 lands late, 40 twice
    for leg in legs:
        spark.createDataFrame(leg, HOLDER_FEED.schema).write.mode("append").parquet(landing)
        query = feeds.holder_replica_stream(spark, landing, start, output, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
    got = {r.client_id: (r.last_name, r.first_name) for r in feeds.holder_replica_now(spark, output, start).collect()}
    assert got == {1: ("Benn", "Anne"), 3: ("Dee", "Cy")}

    audit_out, audit_ckpt = os.path.join(base, "audit"), os.path.join(base, "audit_ckpt")
    for _ in range(2):
        feeds.holder_audit_stream(spark, landing, audit_out, audit_ckpt).awaitTermination()
    audit = feeds.holder_audit_now(spark, audit_out).collect()
    # Every change is audited once, the update of an unknown client included.
    assert sorted(r.change_seq for r in audit) == [10, 20, 30, 40, 50]
    assert len({r.audit_pk for r in audit}) == 5
    assert {r.action for r in audit if r.change_seq == 20} == {INSERT}


def test_account_stream_rejects_bad_rates_and_equals_the_batch_replica(spark):
    from syncwright.plans import accounts as acc
    from syncwright.sources.schemas import ACCOUNT_FEED, ACCOUNT_REPORT

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, output, checkpoint = (os.path.join(base, p) for p in ("landing", "output", "checkpoint"))
    t = datetime(2024, 3, 1)

    def img(owner, kind, rate):
        return (owner, kind, rate, t)

    start = spark.createDataFrame([(1, 7, "SAV", Decimal("1.000"), t), (2, 8, "CHK", None, t)], ACCOUNT_REPORT.schema)
    # Made-up changes: a valid update, an update with a rate text that must be rejected,
    # an insert landing after its own update, a delete, and one change delivered twice.
    changes = [
        (10, "UPDATE", 1, img(7, "SAV", "1.000"), img(7, "SAV", " 1.25 "), t, t),
        (20, "UPDATE", 1, img(7, "SAV", "1.25"), img(7, "SAV", "n/a"), t, t),
        (30, "INSERT", 3, None, img(9, "CHK", "2"), t, t),
        (40, "UPDATE", 3, img(9, "CHK", "2"), img(9, "CHK", "2.5"), t, t),
        (50, "DELETE", 2, img(8, "CHK", None), None, t, t),
    ]
    legs = [[changes[3], changes[0]], [changes[1], changes[2], changes[4], changes[0]]]
    for leg in legs:
        spark.createDataFrame(leg, ACCOUNT_FEED.schema).write.mode("append").parquet(landing)
        feeds.account_replica_stream(spark, landing, start, output, checkpoint, max_files_per_trigger=1).awaitTermination()
    streamed = {tuple(r) for r in feeds.account_replica_now(spark, output, start).collect()}
    batch = {tuple(r) for r in acc.replica_after(start, acc.accepted(spark.createDataFrame(changes, ACCOUNT_FEED.schema))).collect()}
    assert streamed == batch == {(1, 7, "SAV", Decimal("1.250"), t), (3, 9, "CHK", Decimal("2.500"), t)}


def test_client_stream_recovers_from_a_batch_that_failed_before_commit(spark):
    from pyspark.sql import functions as F

    from syncwright.operators.changes import apply_registers
    from syncwright.plans import holders as hold
    from syncwright.streaming.replica import current_replica, replica_stream

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, output, checkpoint = (os.path.join(base, p) for p in ("landing", "output", "checkpoint"))
    t = datetime(2024, 3, 1)
    start = spark.createDataFrame([(1, "Ben", "Ann", t)], HOLDER_REPORT.schema)
    # Made-up changes: an update of client 1 and an insert of client 2.
    changes = [
        (10, "UPDATE", 1, ("Ben", "Ann", t), ("Benn", "Ann", t), t, t),
        (20, "INSERT", 2, None, ("Cole", "Bo", t), t, t),
    ]
    spark.createDataFrame(changes, HOLDER_FEED.schema).write.parquet(landing)
    image = F.struct(*[F.col(f"after.{f}").alias(f) for f in hold.FIELDS])

    def apply(rows, regs):
        return apply_registers(rows, regs, hold.KEY, from_last=hold.FIELDS)

    def failing_apply(rows, regs):
        raise RuntimeError("executor lost while rebuilding rows")  # a made-up failure for the test

    broken = replica_stream(spark, landing, HOLDER_FEED.schema, start, hold.KEY, image, failing_apply, output, checkpoint)
    with pytest.raises(Exception):
        broken.awaitTermination()
    assert current_replica(spark, output, start).count() == 1  # nothing was published
    replica_stream(spark, landing, HOLDER_FEED.schema, start, hold.KEY, image, apply, output, checkpoint).awaitTermination()
    got = {r.client_id: r.last_name for r in current_replica(spark, output, start).collect()}
    assert got == {1: "Benn", 2: "Cole"}
