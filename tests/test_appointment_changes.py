"""The change-fed report, reloads and inserts from partial rows."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from support import data_dir

from syncwright.plans import appointment_changes, appointments, jobs
from syncwright.plans.context import RunContext
from syncwright.sources.runs import RunStore
from syncwright.sources.schemas import ACCOUNT, APPOINTMENT, APPOINTMENT_FEED, CUSTOMER, CUSTOMER_FEED, DATE_AUDIT
from syncwright.sources.tables import read_table

DAY = datetime(2024, 3, 1)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_delta_names_only_what_changes_can_affect(spark):
    # Made-up rows: customer 1 is renamed, 2 deleted, 3 inserted; appointment 13 moves from customer 1 to 4.
    old = [(10, 1), (11, 2), (12, 3), (13, 1), (14, 4), (15, None)]
    appts = spark.createDataFrame([(a, c, date(2024, 3, 1), DAY) for a, c in old], APPOINTMENT.schema)
    customers = spark.createDataFrame([(1, "A", "a"), (2, "B", "b"), (4, "D", "d")], CUSTOMER.schema)
    moved = (4, date(2024, 3, 2), DAY)
    appointment_feed = spark.createDataFrame(
        [(5, "UPDATE", 13, None, moved, DAY, DAY), (5, "UPDATE", 13, None, moved, DAY, DAY), (6, "UPDATE", 99, None, moved, DAY, DAY)], APPOINTMENT_FEED.schema
    )
    customer_feed = spark.createDataFrame(
        [(2, "UPDATE", 1, None, ("A2", None), DAY, DAY), (1, "UPDATE", 1, None, ("old", "old"), DAY, DAY), (3, "DELETE", 2, ("B", "b"), None, DAY, DAY),
         (4, "INSERT", 3, None, ("C", "c"), DAY, DAY)],
        CUSTOMER_FEED.schema,
    )
    sources = [(appts, appointment_feed, "appointment_id"), (customers, customer_feed, "customer_id")]
    changes = [appointment_changes.last_changes(feed, key, table.columns[1:]) for table, feed, key in sources]
    delta = appointment_changes.report_delta(
        *[appointment_changes.changed_source(table, changed, key) for (table, _, key), changed in zip(sources, changes)]
    )
    assert sorted(r[0] for r in delta.touched.collect()) == [10, 11, 12, 13, 99]  # 14 and 15 are never looked at
    assert {r.appointment_id: (r.customer_id, r.last_name, r.first_name) for r in delta.view.collect()} == {10: (1, "A2", None), 12: (3, "C", "c"), 13: (4, "D", "d")}


def test_incremental_sync_audits_its_changes_and_applying_them_again_changes_nothing(spark):
    root, dest = data_dir("odd"), _new_folder()
    new_report = appointment_changes.incremental_appointment_sync(spark, root, dest=dest)
    store = RunStore(spark, dest)
    audit = store.read_published("audit", DATE_AUDIT.schema)
    numbers = sorted(r.log_id for r in audit.collect())
    top = max(r.log_id for r in read_table(spark, root, "date_audit").collect())
    assert len(store.committed_runs()) == 2 and numbers == list(range(top + 1, top + 1 + len(numbers)))
    old_report = appointments.appointment_sync(spark, root)
    last = max(audit.collect(), key=lambda r: r.log_id).run_id
    changed = {r.appointment_id for r in audit.where(audit.run_id == last).collect()}
    assert {r[0] for r in (_rows(new_report) - _rows(old_report)) + (_rows(old_report) - _rows(new_report))} == changed
    clean, _ = appointments.clean_appointments(read_table(spark, root, "appointments"))
    args = [clean, *(read_table(spark, root, t) for t in ("appt_customers", "appointment_feed", "appt_customer_feed"))]
    again = appointment_changes.run_incremental_sync(new_report, audit.drop("run_id"), *args, store, RunContext(run_id="again"))
    assert _rows(again) == _rows(new_report)
    assert store.read("audit", "again", DATE_AUDIT.schema).isEmpty()


def test_cutover_check_lists_every_difference_of_the_two_reports(spark):
    root, dest = data_dir("odd"), _new_folder()
    jobs.consecutive_daily_syncs(spark, root, dest=dest)
    store = RunStore(spark, dest)
    old_way = {r[0]: tuple(r)[1:] for r in store.read("report", store.committed_runs()[-1], appointments.APPOINTMENT_REPORT.schema).collect()}
    new_way = {r[0]: tuple(r)[1:] for r in appointment_changes.incremental_appointment_sync(spark, root).collect()}
    expected = {
        i: ("values" if i in old_way and i in new_way else "feed_only" if i in new_way else "snapshot_only", old_way.get(i, (None,) * 5), new_way.get(i, (None,) * 5))
        for i in old_way.keys() | new_way.keys()
        if old_way.get(i) != new_way.get(i)
    }
    rows = appointment_changes.report_cutover_check(spark, root).collect()
    assert {r[0]: (r[1], tuple(r)[2::2], tuple(r)[3::2]) for r in rows} == expected and len(rows) == len(expected) > 0


def test_every_client_gets_an_account_with_number_and_date_filled_in(spark):
    root, dest = data_dir("odd"), _new_folder()
    accounts, clients = read_table(spark, root, "accounts"), read_table(spark, root, "holders")
    rows = jobs.open_account_for_every_client(spark, root, dest=dest).collect()
    top = max(r.account_number for r in accounts.collect())
    assert sorted(r.account_number for r in rows) == list(range(top + 1, top + 1 + clients.count()))
    assert sorted(r.client_id for r in rows) == sorted(r.client_id for r in clients.collect())
    assert {tuple(r)[2:] for r in rows} == {("Temorary", Decimal("4.330"), datetime(2024, 4, 1))}
    store = RunStore(spark, dest)
    whole = store.read("accounts", store.committed_runs()[0], ACCOUNT.schema)
    assert _rows(whole) == _rows(accounts) + Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("values", [("longer than ten", "4.33"), ("SAV", "12.5"), ("SAV", "4.3333"), ("SAV", "high")])
def test_an_insert_that_breaks_a_column_rule_writes_nothing(spark, values):
    dest = _new_folder()
    with pytest.raises(ValueError):
        jobs.open_account_for_every_client(spark, data_dir("odd"), *values, dest=dest)
    assert RunStore(spark, dest).committed_runs() == []


def test_reload_gives_every_customer_one_new_appointment(spark):
    root, dest = data_dir("odd"), _new_folder()
    customers = {r.customer_id: (r.last_name, r.first_name) for r in read_table(spark, root, "appt_customers").collect()}
    report = read_table(spark, root, "appointment_report")
    used = max(r[0] or 0 for t in ("appointments", "appointment_report") for r in read_table(spark, root, t).collect())
    for start in (used, used + len(customers)):  # the second reload goes on after the ids of the first
        rows = jobs.reload_appointments_and_sync(spark, root, dest=dest, chain=True).collect()
        assert {r.customer_id: (r.last_name, r.first_name) for r in rows} == customers
        assert sorted(r.appointment_id for r in rows) == list(range(start + 1, start + 1 + len(customers)))
        assert {(r.appointment_date, r.modified_date) for r in rows} == {(date(2021, 9, 23), datetime(2021, 9, 23))}
    audit = RunStore(spark, dest).read_published("audit", DATE_AUDIT.schema)
    assert Counter(r.action for r in audit.collect()) == {"DELETE": 2 * report.count(), "INSERT": 2 * len(customers)}
    assert audit.select("log_id").distinct().count() == audit.count()
    with pytest.raises(ValueError):
        jobs.reload_appointments_and_sync(spark, root, "2021-09-31", dest=dest)
