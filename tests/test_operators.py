"""Operators on small rows built here, checked against brute-force Python versions."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwright.functions.rates import parse_rate, rate_text_valid
from syncwright.operators.changes import apply_registers, change_registers, merge_registers
from syncwright.operators.clean import split_clean_rows
from syncwright.operators.constraints import check_primary_key
from syncwright.operators.identity import assign_identity, number_rows
from syncwright.operators.scan import max_before_within_key, next_within_key


def test_identity_equals_global_row_number_for_any_partitioning(spark):
    rng = random.Random(7)
    keys = rng.sample(range(-5000, 10**9), 900)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(13)
    numbered = assign_identity(df, "n", ["k"], start=41, rows_per_range=37)
    got = {r.k: r.n for r in numbered.collect()}
    expected = {k: 41 + i for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_identity_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert assign_identity(df, "n", ["k"]).count() == 0


def test_rate_texts(spark):
    cases = {
        "1.250": Decimal("1.250"),
        "1.25": Decimal("1.250"),
        " 1.250 ": Decimal("1.250"),
        "0": Decimal("0.000"),
        "9.999": Decimal("9.999"),
        "-2.5": Decimal("-2.500"),
        "": None,
        "n/a": None,
        "10.250": None,
        "1.2345": None,
        "1.": None,
    }
    valid = {"1.250", "1.25", " 1.250 ", "0", "9.999", "-2.5"}
    df = spark.createDataFrame([(t,) for t in cases] + [(None,)], "t string")
    rows = df.select("t", rate_text_valid(F.col("t")).alias("ok"), parse_rate(F.col("t")).alias("r")).collect()
    for row in rows:
        if row.t is None:
            assert row.ok is True and row.r is None
            continue
        assert row.ok == (row.t in valid), row.t
        assert row.r == cases[row.t], row.t


def test_clean_rows_drops_null_and_conflicting_keys(spark):
    rows = [
        (1, "a"), (1, "a"),          # exact repeat: kept once
        (2, "b"), (2, "c"),          # conflicting copies: dropped
        (3, None), (3, None),        # repeat with a NULL field: kept once
        (None, "x"),                 # NULL key: dropped
        (4, "d"),
    ]
    df = spark.createDataFrame(rows, "id long, v string")
    clean, rejected = split_clean_rows(df, ["id"])
    assert sorted(clean.collect(), key=lambda r: r.id) == [(1, "a"), (3, None), (4, "d")]
    assert sorted((r.id, r.reason) for r in rejected.collect() if r.id is not None) == [(2, "conflicting_copies")]
    assert [r.reason for r in rejected.collect() if r.id is None] == ["null_key"]
    pk = {r.id: (r.row_count, r.distinct_rows) for r in check_primary_key(df, ["id"]).collect()}
    assert pk == {1: (2, 1), 2: (2, 2), 3: (2, 1), None: (1, 1)}


IMAGE = T.StructType([T.StructField("name", T.StringType()), T.StructField("rate", T.LongType())])
FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("after", IMAGE),
    ]
)
START = "k long, name string, rate long"


def _random_feed(rng, n=400, keys=30):
    feed = []
    for seq in rng.sample(range(1, 10**6), n):
        # Key 0 is hot: about a third of the changes.
        k = 0 if rng.random() < 0.33 else rng.randrange(1, keys)
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
        after = None if op == "DELETE" else (rng.choice(["ann", "Ann", "ann ", None]), rng.randrange(0, 5))
        feed.append((seq, op, k, after))
    return feed


def _brute_force_replica(start, feed, from_insert):
    by_key = {}
    for change in sorted(feed):
        by_key.setdefault(change[2], []).append(change)
    out = dict(start)
    for k, changes in by_key.items():
        last = changes[-1]
        inserts = [c for c in changes if c[1] == "INSERT"]
        if last[1] == "DELETE" or (k not in start and not inserts):
            out.pop(k, None)
            continue
        name, rate = last[3] if last[3] is not None else (None, None)
        if "name" in from_insert:
            name = inserts[-1][3][0] if inserts else start[k][0]
        out[k] = (name, rate)
    return out


def test_registers_are_independent_of_batch_split_and_redelivery(spark):
    rng = random.Random(11)
    feed = _random_feed(rng)
    start = {k: (f"s{k}", 9) for k in range(0, 40, 3)}
    start_df = spark.createDataFrame([(k, *v) for k, v in start.items()], START)
    image = F.col("after")
    whole = apply_registers(start_df, change_registers(spark.createDataFrame(feed, FEED), "k", image), "k", ["name", "rate"])
    expected = _brute_force_replica(start, feed, from_insert=())
    assert {r.k: (r.name, r.rate) for r in whole.collect()} == expected

    # Any split, in any order, with some changes delivered twice, gives the same registers.
    shuffled = feed + rng.sample(feed, 60)
    rng.shuffle(shuffled)
    cuts = sorted(rng.sample(range(1, len(shuffled)), 5))
    batches = [shuffled[a:b] for a, b in zip([0] + cuts, cuts + [len(shuffled)])]
    partial = None
    for batch in batches:
        regs = change_registers(spark.createDataFrame(batch, FEED), "k", image)
        partial = regs if partial is None else partial.unionByName(regs)
    merged = apply_registers(start_df, merge_registers(partial, "k"), "k", ["name", "rate"])
    assert {r.k: (r.name, r.rate) for r in merged.collect()} == expected


def test_registers_take_frozen_columns_from_last_insert(spark):
    rng = random.Random(5)
    feed = _random_feed(rng, n=200)
    start = {k: (f"s{k}", 1) for k in range(0, 30, 2)}
    start_df = spark.createDataFrame([(k, *v) for k, v in start.items()], START)
    regs = change_registers(spark.createDataFrame(feed, FEED), "k", F.col("after"))
    got = apply_registers(start_df, regs, "k", from_last=["rate"], from_insert=["name"])
    assert {r.k: (r.name, r.rate) for r in got.collect()} == _brute_force_replica(start, feed, from_insert=("name",))


def test_segmented_scans_match_plain_windows(spark):
    rng = random.Random(3)
    rows = []
    base = datetime(2024, 3, 1)
    for i, seq in enumerate(rng.sample(range(1, 10**7), 600)):
        k = 17 if i % 3 == 0 else rng.randrange(1, 25)      # key 17 holds a third of the rows
        arrival = base + timedelta(seconds=rng.randrange(0, 5000))  # ties in arrival are frequent
        rows.append((seq, k, arrival))
    df = spark.createDataFrame(rows, "seq long, k long, arrival timestamp_ntz")
    got_next = {r.seq: r.nxt for r in next_within_key(df, "k", "seq", "arrival", "nxt", rows_per_segment=25).collect()}
    want_next = {
        r.seq: r.nxt
        for r in df.select("seq", F.lead("arrival").over(Window.partitionBy("k").orderBy("seq")).alias("nxt")).collect()
    }
    assert got_next == want_next

    got_max = {r.seq: r.m for r in max_before_within_key(df, "k", "arrival", "seq", "m", rows_per_segment=25).collect()}
    for seq, k, arrival in rows:
        earlier = [s for s, kk, a in rows if kk == k and a < arrival]
        assert got_max[seq] == (max(earlier) if earlier else None)


def test_merge_result_changes_rebuild_the_new_table(spark):
    from syncwright.operators.merge import merge_mutable_columns

    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3)], "k long, name string, v long")
    source = spark.createDataFrame([(2, "B", 2), (3, None, 3), (4, "d", 4)], "k long, name string, v long")
    result = merge_mutable_columns(target, source, ["k"], ["name", "v"])
    assert sorted(result.table.collect()) == [(2, "B", 2), (3, None, 3), (4, "d", 4)]
    changes = {r.k: r.action for r in result.changes.collect()}
    assert changes == {1: "DELETE", 2: "UPDATE", 4: "INSERT"}


def test_date_literals_do_not_depend_on_session_zone(spark):
    from syncwright.plans.context import stamp

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = spark.range(1).select(stamp(datetime(2024, 4, 1)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == datetime(2024, 4, 1)
    assert date(2024, 4, 1) == value.date()


def test_register_apply_gives_the_same_rows_broadcast_or_shuffled(spark):
    rng = random.Random(23)
    feed = _random_feed(rng, n=300)
    start = {k: (f"s{k}", 2) for k in range(0, 40, 2)}
    start_df = spark.createDataFrame([(k, *v) for k, v in start.items()], START)
    regs = change_registers(spark.createDataFrame(feed, FEED), "k", F.col("after"))
    expected = _brute_force_replica(start, feed, from_insert=("name",))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in ("-1", "10m"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            got = apply_registers(start_df, regs, "k", from_last=["rate"], from_insert=["name"])
            assert {r.k: (r.name, r.rate) for r in got.collect()} == expected, limit
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_identity_by_text_order(spark):
    rng = random.Random(9)
    words = list({"".join(rng.choice("abcé ") for _ in range(rng.randrange(1, 12))) for _ in range(500)})
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(7)
    got = {r.w: r.n for r in assign_identity(df, "n", ["w"], rows_per_range=20).collect()}
    ordered = sorted(words, key=lambda w: w.encode("utf-8"))
    assert got == {w: i + 1 for i, w in enumerate(ordered)}


def test_identity_numbers_null_order_values_first(spark):
    rows = [(None, "a"), (5, "b"), (None, "c"), (2, "d"), (9, "e")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {r.v: r.n for r in assign_identity(df, "n", ["k", "v"], start=10, rows_per_range=2).collect()}
    assert got == {"a": 10, "c": 11, "d": 12, "b": 13, "e": 14}


def test_daily_replicas_reach_the_last_day_of_the_feed_even_if_its_changes_are_rejected(spark):
    from syncwright.plans.accounts import daily_replicas
    from syncwright.sources.schemas import ACCOUNT_FEED, ACCOUNT_REPORT

    first, last = datetime(2024, 3, 1, 9), datetime(2024, 3, 4, 9)
    # Made-up changes: an insert, and an update three days later whose rate is no number.
    good, bad = (7, "SAV", "1.5", first), (7, "SAV", "none", last)
    feed = spark.createDataFrame([(1, "INSERT", 1, None, good, first, first), (2, "UPDATE", 1, good, bad, last, last)], ACCOUNT_FEED.schema)
    days = daily_replicas(spark.createDataFrame([], ACCOUNT_REPORT.schema), feed).collect()
    assert sorted((r.snapshot_date.day, str(r.interest_rate)) for r in days) == [(d, "1.500") for d in range(1, 5)]


def test_identity_ranges_stay_even_with_one_far_off_key(spark):
    keys = [*range(1000), 10**15]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    numbered = assign_identity(df, "n", ["k"], rows_per_range=101)
    assert {r.k: r.n for r in numbered.collect()} == {k: i for i, k in enumerate(keys, 1)}
    sizes = [spark.read.parquet(file).count() for file in set(numbered.inputFiles())]
    assert len(sizes) == 10 and max(sizes) < 300


def test_numbers_without_an_order_have_no_gap(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(500)], "v int").repartition(7)
    numbered = number_rows(df.where("v < 2"), "n", start=11, step=2)
    assert sorted(r.n for r in numbered.collect()) == list(range(11, 11 + 2 * df.where("v < 2").count(), 2))
    assert number_rows(df.where("v > 5"), "n").count() == 0
