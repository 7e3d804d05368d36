"""Layered tables, and the report stream that keeps its sources and result in them."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F
from support import data_dir

from syncwright.plans import accounts as account_plans
from syncwright.plans import holders as holder_plans
from syncwright.plans.appointments import source_view, sync_as_specified
from syncwright.sources.layers import LayeredTable, layer_rows
from syncwright.sources.runs import RunStore
from syncwright.sources.schemas import APPOINTMENT, APPOINTMENT_FEED, APPOINTMENT_REPORT, CUSTOMER, CUSTOMER_FEED
from syncwright.sources.tables import read_tables
from syncwright.streaming.appointment_report import appointment_report_stream, current_report
from syncwright.streaming.linked_replicas import LinkedReplicas, linked_replica_stream

DAY = datetime(2024, 3, 1)


def _new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_layers_and_new_bases_read_like_a_table_updated_in_place(spark):
    pick = random.Random(4)
    schema = "v string, k long"  # the key needn't come first
    expected = {k: f"start {k}" for k in range(20)}
    table = LayeredTable(RunStore(spark, _new_folder()), "t", spark.createDataFrame([(v, k) for k, v in expected.items()], schema), "k")
    bases = 0
    for run in range(7):
        touched = pick.sample(range(30), 6)
        rows = {k: pick.choice([None, f"run {run}"]) for k in touched[:4]}
        layer = layer_rows(spark.createDataFrame([(k,) for k in touched], "k long"), spark.createDataFrame([(v, k) for k, v in rows.items()], schema), "k")
        outputs = table.write_layer(f"{run:03}", layer, compact_after=2)
        assert {r.k: r.v for r in table.current().collect()} == expected  # nothing shows before the commit
        table.store.commit(f"{run:03}", outputs, DAY)
        bases += len(outputs) - 1
        expected = {k: v for k, v in expected.items() if k not in touched} | rows
        assert {r.k: r.v for r in table.current().collect()} == expected
    assert bases == 2
    assert spark.read.parquet(table.store.path(table.layer, "006", table.store.committed_attempts()["006"])).count() == 6
    table.store.commit("007", table.compact("007"), DAY)
    assert {r.k: r.v for r in table.current().collect()} == expected


def test_report_stream_joins_changes_of_both_feeds_across_batches_and_a_restart(spark):
    # Made-up rows. Customer 3 arrives after its appointment 12; customer 1's last name arrives before an
    # older one; appointment 11 is deleted and, by a later change, back again; 10 moves to customer 2.
    base = _new_folder()
    appts = spark.createDataFrame([(i, c, date(2024, 3, 1), DAY) for i, c in ((10, 1), (11, 1), (12, 3), (13, 2))], APPOINTMENT.schema)
    customers = spark.createDataFrame([(1, "A", "a"), (2, "B", "b")], CUSTOMER.schema)
    report = sync_as_specified(spark.createDataFrame([], APPOINTMENT_REPORT.schema), source_view(appts, customers)).table

    def appointment(seq, op, key, customer=None):
        return (seq, op, key, None, None if op == "DELETE" else (customer, date(2024, 3, seq), DAY), DAY, DAY)

    def customer(seq, op, key, name=None):
        return (seq, op, key, None, None if op == "DELETE" else (name, name), DAY, DAY)

    batches = [
        ([appointment(4, "DELETE", 11), appointment(5, "INSERT", 14, 9)], [customer(6, "UPDATE", 1, "new")]),
        ([appointment(7, "UPDATE", 11, 1), appointment(4, "DELETE", 11)], [customer(2, "UPDATE", 1, "older"), customer(3, "INSERT", 3, "C")]),
        ([appointment(8, "UPDATE", 10, 2), appointment(9, "UPDATE", 77, 2)], [customer(10, "DELETE", 3), customer(11, "INSERT", 9, "I")]),
    ]
    expected = [
        {10: (1, "new", 1), 13: (2, "B", 1)},
        {10: (1, "new", 1), 11: (1, "new", 7), 12: (3, "C", 1), 13: (2, "B", 1)},
        {10: (1, "B", 8), 11: (1, "new", 7), 13: (2, "B", 1), 14: (9, "I", 5)},  # a kept row keeps its customer id
    ]
    folders = [os.path.join(base, name) for name in ("appointments", "customers", "output", "checkpoint")]
    for rows, after in zip(batches, expected):
        for part, folder, feed in zip(rows, folders, (APPOINTMENT_FEED, CUSTOMER_FEED)):
            spark.createDataFrame(part, feed.schema).coalesce(1).write.mode("append").parquet(folder)
        query = appointment_report_stream(spark, *folders[:2], report, appts, customers, *folders[2:], compact_after=1)
        query.awaitTermination()
        assert query.exception() is None
        found = current_report(spark, folders[2], report).select("appointment_id", "customer_id", "last_name", F.dayofmonth("appointment_date"))
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == after


def test_linked_replicas_hold_accounts_back_until_their_owner_is_there(spark):
    root, base = data_dir("odd"), _new_folder()
    clients, accounts, *feeds = read_tables(spark, root, "holder_report", "account_report", "holder_feed", "account_feed")
    folders = [os.path.join(base, name) for name in ("clients", "accounts", "output", "checkpoint")]
    for leg in range(2):
        # The second leg brings the other half of the changes, older ones included, and repeats some.
        for feed, folder in zip(feeds, folders):
            feed.where((F.col("seq") % 2 == leg) | (F.col("seq") % 10 == 0)).coalesce(1).write.mode("append").parquet(folder)
        query = linked_replica_stream(spark, *folders[:2], clients, accounts, *folders[2:], compact_after=1)
        query.awaitTermination()
        assert query.exception() is None
        arrived = [spark.read.parquet(folder) for folder in folders[:2]]
        owners = {tuple(r) for r in holder_plans.replica_after(clients, arrived[0]).collect()}
        known = {r[0] for r in owners}
        found = LinkedReplicas(spark, folders[2], clients, accounts)
        assert {tuple(r) for r in found.clients.current().select(clients.columns).collect()} == owners
        replica = account_plans.replica_after(accounts, account_plans.accepted(arrived[1])).select(accounts.columns).collect()
        rows = found.all_accounts().select(*accounts.columns, "held").collect()
        assert len(rows) == len(replica) and {tuple(r) for r in rows} == {(*r, r.client_id not in known) for r in replica}
        assert any(r.held for r in rows)
