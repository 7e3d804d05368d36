"""Backfilled runs, replica layers and snapshot corrections against replicas computed for single days."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from support import data_dir

from syncwright.operators import scan, versions
from syncwright.operators.changes import distinct_changes
from syncwright.plans import accounts, holders, owner_history, run_history
from syncwright.plans.context import RunContext
from syncwright.sources.layers import LayeredTable
from syncwright.sources.runs import RunStore
from syncwright.sources.schemas import ACCOUNT_AUDIT, HOLDER_AUDIT
from syncwright.sources.tables import read_table, read_tables, written


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_published_days_hold_the_replica_and_audits_of_the_last_published_run(spark):
    root, dest = data_dir("odd"), _new_folder()
    history = run_history.propagation_run_history(spark, root, dest=dest)
    last = max(r.run_id for r in history.collect() if r.published)
    assert any(not r.published for r in history.collect() if r.run_id > last)  # there are days that stay hidden
    store = RunStore(spark, dest)
    assert store.committed_runs()[-1] <= last
    clients, feed = read_table(spark, root, "holders"), read_table(spark, root, "holder_feed")
    until = feed.where(F.to_date("commit_time") <= last)
    published = LayeredTable(store, "client_replica", clients, holders.KEY)
    assert _rows(published.current()) == _rows(holders.replica_after(clients, until))
    audits = store.read_published("client_audit", HOLDER_AUDIT)
    assert {r.change_seq for r in audits.collect()} == {r.seq for r in holders.audited_changes(distinct_changes(until)).collect()}
    before = _rows(store.read_published("account_audit", ACCOUNT_AUDIT))
    again = run_history.propagation_run_history(spark, root, RunContext(run_id="again"), dest=dest)
    assert _rows(again) == _rows(history)
    assert _rows(RunStore(spark, dest).read_published("account_audit", ACCOUNT_AUDIT)) == before


def test_layers_over_the_base_are_the_replica_also_after_compaction(spark):
    root, dest = data_dir("odd"), _new_folder()
    layers = run_history.account_replica_layers(spark, root, dest=dest).collect()
    start, feed = read_tables(spark, root, "account_report", "account_feed")
    state = {r[0]: tuple(r)[1:] for r in start.collect()}
    days = sorted({r.layer_date for r in layers})
    for day in days:
        for r in (r for r in layers if r.layer_date == day):
            row = tuple(r)[3:]
            assert (r.op == "INSERT") == (r.account_number not in state) and state.get(r.account_number) != row  # only real changes
            if r.op == "DELETE":
                del state[r.account_number]
            else:
                state[r.account_number] = row
        if day in (days[0], days[len(days) // 2], days[-1]):
            arrived = accounts.accepted(feed).where(F.to_date("arrival_time") <= F.lit(day))
            assert state == {r[0]: tuple(r)[1:] for r in accounts.replica_after(start, arrived).collect()}
    table = run_history.account_layer_table(spark, root, dest)
    assert {r[0]: tuple(r)[1:] for r in table.current().collect()} == state
    table.store.commit("9999", table.compact("9999"), RunContext().now)
    assert {r[0]: tuple(r)[1:] for r in table.current().collect()} == state


def test_restatements_turn_published_snapshots_into_the_corrected_ones(spark):
    root = data_dir("odd")
    start, feed = read_tables(spark, root, "account_report", "account_feed")
    rows = run_history.account_snapshot_restatements(spark, root).collect()
    days = sorted({r.snapshot_date for r in rows})
    for day in (days[0], days[len(days) // 2], days[-1]):
        committed = accounts.accepted(feed).where(F.to_date("commit_time") <= F.lit(day))
        restated, published = (
            {r[0]: tuple(r)[1:] for r in accounts.replica_after(start, changes).collect()}
            for changes in (committed, committed.where(F.to_date("arrival_time") <= F.lit(day)))
        )
        expected = {k: (published.get(k), restated.get(k)) for k in published.keys() | restated.keys() if published.get(k) != restated.get(k)}
        found = {r.account_number: (None if r.op == "INSERT" else tuple(r)[3::2], None if r.op == "DELETE" else tuple(r)[4::2]) for r in rows if r.snapshot_date == day}
        assert found == expected


def _account_tables(spark):
    """A replica of 200 accounts, and a feed with 600 changes of 300 accounts on 20 days."""
    row = "id % 7 AS client_id, 'cheque' AS account_type, {} AS interest_rate, timestamp_ntz '2024-01-01' AS modified_date"
    start = spark.range(200).selectExpr("id AS account_number", *row.format("CAST(0.1 AS decimal(4,3))").split(", "))
    image = "struct(" + row.format("'0.' || id % 5") + ")"
    moment = "timestamp_ntz '2024-03-01' + make_dt_interval(id % 20, id % 3)"
    op = "CASE WHEN id % 11 = 0 THEN 'DELETE' WHEN id < 300 THEN 'INSERT' ELSE 'UPDATE' END AS op"
    feed = spark.range(600).selectExpr("id AS seq", op, "id % 300 AS account_number", f"{image} AS before", f"{image} AS after", f"{moment} AS commit_time", f"{moment} AS arrival_time")
    return start, feed


def _client_tables(spark):
    """A replica of 5 clients, and a feed that changes 10 of them at 60 moments on 20 days."""
    row = "'name ' || id % 4 AS last_name, 'Ann' AS first_name, timestamp_ntz '2024-01-01' AS modified_date"
    start = spark.range(5).selectExpr("id AS client_id", *row.split(", "))
    moment = "timestamp_ntz '2024-03-01' + make_dt_interval(id % 20, id % 7)"
    op = "CASE WHEN id % 7 = 0 THEN 'DELETE' ELSE 'INSERT' END AS op"
    feed = spark.range(60).selectExpr("id AS seq", op, "id % 10 AS client_id", f"struct({row}) AS before", f"struct({row}) AS after", f"{moment} AS commit_time", f"{moment} AS arrival_time")
    return start, feed


@pytest.mark.parametrize("plan, tables, rows_per_task", [(accounts, _account_tables, 500), (holders, _client_tables, 20)])
def test_daily_snapshots_are_dealt_to_tasks_by_their_own_rows(spark, monkeypatch, plan, tables, rows_per_task):
    monkeypatch.setattr(plan, "replicas_by_day", partial(versions.replicas_by_day, rows_per_task=rows_per_task))
    snapshots = plan.daily_replicas(*tables(spark))
    tasks = [r["count"] for r in snapshots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) > 4 * rows_per_task and max(tasks) < 3 * rows_per_task


def test_daily_states_exchange_changes_and_replica_no_more_than_needed(spark):
    start, feed = _account_tables(spark)
    states = run_history.account_states(start, feed, F.to_date("commit_time"))
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 3


def test_a_large_run_is_written_by_several_tasks(spark):
    folder = _new_folder()
    rows = spark.range(0, 200_000, 1, 8).select("id", F.lit("2024-03-01").alias("run_id"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        assert RunStore(spark, folder).write_runs("rows", rows) == {"2024-03-01"}
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = spark.read.parquet(f"{folder}/rows")
    assert written.count() == 200_000 and len(written.inputFiles()) > 1


def test_owner_history_gives_both_replicas_at_any_moment(spark):
    root = data_dir("odd")
    tables = read_tables(spark, root, "account_report", "account_feed", "holder_report", "holder_feed")
    account_rows, account_feed, client_rows, client_feed = tables
    history = [tuple(r) for r in owner_history.account_owner_history(spark, root).collect()]
    times = sorted({r.commit_time for feed in (account_feed, client_feed) for r in feed.select("commit_time").collect()})
    for moment in (times[0] - timedelta(days=1), times[0], times[len(times) // 2], times[-1]):
        until = F.col("commit_time") <= F.lit(moment).cast("timestamp_ntz")
        names = {r.client_id: (r.last_name, r.first_name) for r in holders.replica_after(client_rows, client_feed.where(until)).collect()}
        replica = accounts.replica_after(account_rows, accounts.accepted(account_feed).where(until)).collect()
        expected = Counter((r[0], r[1], r[2], r[3], r[1] in names, *names.get(r[1], (None, None))) for r in replica)
        assert Counter((r[0], *r[3:]) for r in history if (r[1] is None or r[1] <= moment) and (r[2] is None or moment < r[2])) == expected
    rows = {(r[0], r[1]): r[3:] for r in history}
    assert len(rows) == len(history)
    assert all(rows.get((r[0], r[2])) != r[3:] for r in history if r[2] is not None)  # periods are as long as can be


def test_owner_history_exchanges_ordinary_time_lines_once(spark, monkeypatch):
    tables = (*_account_tables(spark), *_client_tables(spark), datetime(2024, 1, 1))
    history = owner_history.owner_history(*tables)
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # The same rows when time lines of more than two rows count as too long for one task.
    monkeypatch.setattr(owner_history, "by_length", partial(scan.by_length, longest=2))
    assert _rows(owner_history.owner_history(*tables)) == _rows(history)


def test_running_max_across_segments(spark):
    values = [None, 3, None, 1, 5, 2, None, 4]
    df = spark.createDataFrame([(k, i, v) for k in (1, 2) for i, v in enumerate(values)], "k long, at long, v long")
    found = {(r.k, r.at): r.v for r in scan.running_max(df, "k", "at", ["v"], rows_per_segment=3).collect()}
    assert found == {(k, i): max((v for v in values[: i + 1] if v is not None), default=None) for k in (1, 2) for i in range(len(values))}


def test_intermediate_tables_take_less_room_than_plain_files(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.write.parquet(str(tmp_path / "plain"))

    def size(df) -> int:
        return sum(os.path.getsize(file.removeprefix("file://")) for file in df.inputFiles())

    packed = written(rows, "packed")
    assert packed.exceptAll(rows).isEmpty() and packed.count() == 20_000
    assert size(packed) < 0.75 * size(spark.read.parquet(str(tmp_path / "plain")))
