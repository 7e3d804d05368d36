"""Keep the client and account replicas current together, from both feeds read as streams.

Both feeds form one stream, whose state holds the last change and the last INSERT of each client and
each account by seq. Accounts can arrive before their owner. Such an account is held: it waits in a
table of its own, with its current values, until its owner is in the client replica, and goes back
there when the owner is deleted. A batch publishes its layers of the client replica, the account
replica and the held accounts together (``sources.layers``), so readers never see an account without
its owner. A batch looks at the accounts that it changed and at those of clients that came or went.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncwright.operators.changes import apply_registers, change_registers
from syncwright.plans import accounts as acc
from syncwright.plans import holders as hold
from syncwright.sources.layers import LayeredTable, layer_rows
from syncwright.sources.runs import RunStore
from syncwright.sources.schemas import ACCOUNT_FEED, HOLDER_FEED
from syncwright.sources.tables import written
from syncwright.streaming.replica import COMPACT_AFTER, version_id

CLIENT, ACCOUNT = "client", "account"


class LinkedReplicas:
    """The three tables as last published under ``output``, over the replicas that the stream started from."""

    def __init__(self, spark: SparkSession, output: str, clients: DataFrame, accounts: DataFrame):
        self.store = RunStore(spark, output)
        owner = clients.select(hold.KEY)
        self.clients = LayeredTable(self.store, "clients", clients, hold.KEY)
        self.accounts = LayeredTable(self.store, "accounts", accounts.join(owner, hold.KEY, "left_semi").select(*accounts.columns), acc.KEY)
        self.held = LayeredTable(self.store, "held_accounts", accounts.join(owner, hold.KEY, "left_anti").select(*accounts.columns), acc.KEY)

    def all_accounts(self) -> DataFrame:
        """Published and held accounts; ``held`` tells them apart."""
        return self.accounts.current().withColumn("held", F.lit(False)).unionByName(self.held.current().withColumn("held", F.lit(True)))


def _registers(updated: DataFrame, kind: str, key: str) -> DataFrame:
    """The batch's registers of one feed, in the shape that ``apply_registers`` takes."""
    last = F.struct(F.col("last.op").alias("op"), F.col(f"last.image.{kind}").alias("image")).alias("last")
    return updated.where(F.col("kind") == kind).select(F.col("id").alias(key), "last_seq", last, "insert_seq", F.col(f"inserted.{kind}").alias("inserted"))


def linked_replica_stream(
    spark: SparkSession,
    client_landing: str,
    account_landing: str,
    clients: DataFrame,
    accounts: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Start a stream that maintains both replicas from the feed files in the two landing folders.

    ``clients`` and ``accounts`` are the replicas at the start and must stay as they are while the
    stream is in use. Changes with an invalid rate text are rejected. Read the result by ``LinkedReplicas``.
    """

    def feed(landing: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader).parquet(landing)

    client_image = F.struct(*[F.col(f"after.{f}").alias(f) for f in hold.FIELDS])
    client_changes = feed(client_landing, HOLDER_FEED.schema).select(F.lit(CLIENT).alias("kind"), F.col(hold.KEY).alias("id"), "seq", "op", client_image.alias(CLIENT))
    account_changes = feed(account_landing, ACCOUNT_FEED.schema).where(acc.rates_valid())
    account_changes = account_changes.select(F.lit(ACCOUNT).alias("kind"), F.col(acc.KEY).alias("id"), "seq", "op", acc.typed_image("after").alias(ACCOUNT))
    both = client_changes.unionByName(account_changes, allowMissingColumns=True)
    tables = LinkedReplicas(spark, output, clients, accounts)
    store = tables.store

    def publish_batch(updated: DataFrame, batch_id: int) -> None:
        run = version_id(batch_id)
        if store.is_committed(run):
            # Spark commits its state only for a batch that was read to the end.
            updated.write.format("noop").mode("overwrite").save()
            return
        updated = store.write("registers", run, updated)
        if updated.isEmpty():
            return
        registers = _registers(updated, CLIENT, hold.KEY)
        touched_clients = registers.select(hold.KEY)
        new_clients = written(apply_registers(clients.join(touched_clients, hold.KEY, "left_semi"), registers, hold.KEY, from_last=hold.FIELDS), "changed-clients")
        known = tables.clients.current().select(hold.KEY)
        present = known.join(touched_clients, hold.KEY, "left_anti").unionByName(new_clients.select(hold.KEY))
        came = new_clients.select(hold.KEY).join(known, hold.KEY, "left_anti")
        went = known.join(touched_clients, hold.KEY, "left_semi").join(new_clients, hold.KEY, "left_anti")

        registers = _registers(updated, ACCOUNT, acc.KEY)
        touched = registers.select(acc.KEY)
        changed = acc.replica_from_registers(accounts.join(touched, acc.KEY, "left_semi"), registers)
        moved = tables.all_accounts().drop("held").join(came.unionByName(went), hold.KEY, "left_semi").join(touched, acc.KEY, "left_anti")
        rows = written(changed.unionByName(moved), "changed-accounts")
        keys = touched.unionByName(rows.select(acc.KEY)).distinct()

        outputs = tables.clients.write_layer(run, layer_rows(touched_clients, new_clients, hold.KEY), compact_after)
        outputs += tables.accounts.write_layer(run, layer_rows(keys, rows.join(present, hold.KEY, "left_semi"), acc.KEY), compact_after)
        outputs += tables.held.write_layer(run, layer_rows(keys, rows.join(present, hold.KEY, "left_anti"), acc.KEY), compact_after)
        store.commit(run, ["registers", *outputs], datetime.now(timezone.utc).replace(tzinfo=None))

    latest = change_registers(both, ["kind", "id"], F.struct(CLIENT, ACCOUNT))
    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
