"""The accounts' history together with the names of their owners, for reports as of any past moment.

Both replicas are followed from moment to moment. An owner's versions are joined to the spans during
which an account belongs to that owner, of which an account has few, not to each of the account's
versions. Both are then carried forward along the account's own time line, so an account and an owner
that both change very often never meet version by version. A time line is scanned whole, after one
exchange of its rows. Only those too long for one task are scanned in segments (``operators.scan``), so
a key with a large share of the changes is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.functions.compare import differs
from syncwright.operators.changes import DELETE, INSERT
from syncwright.operators.scan import by_length, max_before_within_key, next_within_key, running_max
from syncwright.plans import accounts as acc
from syncwright.plans import holders as hold
from syncwright.plans.context import stamp
from syncwright.sources.tables import read_tables, written

AT, UNTIL, PRESENT = "_at", "_until", "_present"


def _so_far(events: DataFrame, key: str, columns: Sequence[str], long: bool) -> DataFrame:
    """One row per key and moment ``_at``: the largest value of each of ``columns`` up to and including it."""
    if long:
        moments = events.groupBy(key, AT).agg(*[F.max(c).alias(c) for c in columns])
        return running_max(written(moments, "moments"), key, AT, list(columns))
    line = Window.partitionBy(key).orderBy(AT)  # its frame includes all rows of the same moment
    seen = events.select(key, AT, *[F.max(c).over(line).alias(c) for c in columns], F.lead(AT).over(line).alias(UNTIL))
    return seen.where(F.col(UNTIL).isNull() | (F.col(UNTIL) > F.col(AT))).drop(UNTIL)


def moment_states(
    start: DataFrame, changes: DataFrame, key: str, image: Column, begin: Column, from_last: Sequence[str], from_insert: Sequence[str] = ()
) -> DataFrame:
    """Each key's row of the replica from ``_at`` on: at ``begin``, and at every moment with changes of the key.

    ``_present`` tells whether the replica has the key then. The rules are those of ``apply_registers``:
    a row of ``start`` counts as an INSERT before all changes.
    """
    fields = [*from_last, *from_insert]
    types = {c: start.schema[c].dataType for c in fields}

    def event(at: Column, seq: Column, op: Column, value: Callable[[str], Column]) -> list[Column]:
        last = F.struct(seq.alias("seq"), (op != DELETE).alias("kept"), *[value(c).cast(types[c]).alias(c) for c in from_last])
        inserted = F.when(op == INSERT, F.struct(seq.alias("seq"), *[value(c).cast(types[c]).alias(c) for c in from_insert]))
        return [F.col(key), at.alias(AT), last.alias("last"), inserted.alias("inserted")]

    started = start.select(*event(begin, F.lit(-(2**63)), F.lit(INSERT), F.col))
    events = started.unionByName(changes.select(*event(F.col("commit_time"), F.col("seq"), F.col("op"), lambda c: image[c])))
    so_far = by_length(events, key, lambda rows, long: _so_far(rows, key, ["last", "inserted"], long))
    present = F.col("last.kept") & F.col("inserted").isNotNull()
    sides = {c: "last" if c in from_last else "inserted" for c in fields}
    return so_far.select(key, AT, present.alias(PRESENT), *[F.col(f"{side}.{c}").alias(c) for c, side in sides.items()])


def periods(states: DataFrame, key: str, value: str, long: bool = False) -> DataFrame:
    """The longest periods in which ``value`` stays the same, from ``_at`` until ``_until`` (null: for ever).

    A null value stands for nothing; such periods are left out.
    """
    if long:
        seen = written(states.select(key, AT, value, F.struct(AT, value).alias("_state")), "states")
        compared = max_before_within_key(seen, key, AT, "_state", "_before")
        changed = compared.where(differs(F.col(value), F.col(f"_before.{value}"))).select(key, AT, value)
        found = next_within_key(written(changed, "changed-states"), key, AT, AT, UNTIL)
    else:
        line = Window.partitionBy(key).orderBy(AT)
        changed = states.select(key, AT, value, F.lag(value).over(line).alias("_before")).where(differs(F.col(value), F.col("_before")))
        found = changed.select(key, AT, value, F.lead(AT).over(line).alias(UNTIL))
    return found.where(F.col(value).isNotNull())


def owner_history(accounts: DataFrame, account_changes: DataFrame, clients: DataFrame, client_changes: DataFrame, begin: datetime) -> DataFrame:
    """Periods in which an account and its owner's names stay the same; ``begin`` lies before all changes."""
    first = stamp(begin)
    names = F.struct(*[F.col(f"after.{f}").alias(f) for f in hold.NAMES])
    account_states = written(moment_states(accounts, account_changes, acc.KEY, acc.typed_image("after"), first, ["interest_rate"], acc.FROZEN), "account-states")
    client_states = written(moment_states(clients, client_changes, hold.KEY, names, first, hold.NAMES), "client-states")

    def owner(at: Column, known: Column, value: Callable[[str], Column]) -> Column:
        return F.struct(at.alias(AT), known.alias("owner_known"), *[F.when(known, value(c)).alias(c) for c in hold.NAMES]).alias("owner")

    owners = account_states.select(acc.KEY, AT, F.when(F.col(PRESENT), F.struct("client_id")).alias("owner"))
    spans = written(by_length(owners, acc.KEY, lambda rows, long: periods(rows, acc.KEY, "owner", long)), "owner-spans")
    versions = client_states.select(hold.KEY, AT, F.struct(PRESENT, *hold.NAMES).alias("names"))
    versions = by_length(versions, hold.KEY, lambda rows, long: periods(rows, hold.KEY, "names", long)).alias("version")
    span = spans.alias("span")
    begins_before_end = F.col(f"span.{UNTIL}").isNull() | (F.col(f"version.{AT}") < F.col(f"span.{UNTIL}"))
    ends_after_begin = F.col(f"version.{UNTIL}").isNull() | (F.col(f"version.{UNTIL}") > F.col(f"span.{AT}"))
    owned = span.join(versions, (F.col("span.owner.client_id") == F.col(f"version.{hold.KEY}")) & begins_before_end & ends_after_begin)
    at = F.greatest(f"span.{AT}", f"version.{AT}")
    named = owned.select(acc.KEY, at.alias(AT), owner(at, F.col(f"names.{PRESENT}"), lambda c: F.col(f"names.{c}")))
    # An owner is unknown from the start of a span until a version says otherwise; of one moment the largest counts.
    unnamed = spans.select(acc.KEY, AT, owner(F.col(AT), F.lit(False), lambda c: F.lit(None).cast("string")))

    account = F.struct(AT, PRESENT, "client_id", "account_type", "interest_rate").alias("account")
    owner_events = written(named.unionByName(unnamed), "owner-events")
    events = account_states.select(acc.KEY, AT, account).unionByName(owner_events, allowMissingColumns=True)
    columns = ["account.client_id", "account.account_type", "account.interest_rate", "owner.owner_known", "owner.last_name", "owner.first_name"]

    def history(rows: DataFrame, long: bool) -> DataFrame:
        line = _so_far(rows, acc.KEY, ["account", "owner"], long)
        return periods(line.withColumn("row", F.when(F.col(f"account.{PRESENT}"), F.struct(*columns))), acc.KEY, "row", long)

    found = by_length(events, acc.KEY, history)
    return found.select(acc.KEY, F.when(F.col(AT) > first, F.col(AT)).alias("valid_from"), F.col(UNTIL).alias("valid_to"), "row.*")


def account_owner_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each replica account with its owner's names; names are null while the owner is unknown."""
    accounts, account_feed, clients, client_feed = read_tables(spark, root, "account_report", "account_feed", "holder_report", "holder_feed")
    firsts = [feed.agg(F.min("commit_time")).first()[0] for feed in (account_feed, client_feed)]
    begin = min((t for t in firsts if t is not None), default=datetime(2000, 1, 1)) - timedelta(microseconds=1)
    return owner_history(accounts, acc.accepted(account_feed), clients, client_feed, begin)
