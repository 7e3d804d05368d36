"""Keep a replica current from a change feed read as a stream.

The feed's files land in a directory and are read with Structured Streaming in
micro-batches of any size and order. A streaming aggregation keeps, per key, the
last-writer-wins register of ``operators.changes`` in Spark's state store:
because registers merge by maximum, batch splits, late arrivals and redeliveries
cannot change the result, and a late change never overwrites a newer one.

Each micro-batch receives the updated registers of the keys it touched. The batch
function rebuilds those keys' rows from the start replica and their registers and
publishes them, and only them, as a layer over the replica (``sources.layers``)
under the batch id. A batch that is retried after a failure rewrites only its own
layer, and the stream's checkpoint (offsets and state) makes a restarted query
continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from syncwright.operators.changes import INSERT
from syncwright.sources.layers import LayeredTable, layer_rows
from syncwright.sources.runs import RunStore

# Layers that readers put over a base before a batch writes a new one.
COMPACT_AFTER = 50


def version_id(batch_id: int) -> str:
    """Run id of a batch's version: zero-padded so that text order is batch order."""
    return f"{batch_id:012d}"


def replica_table(store: RunStore, start: DataFrame) -> LayeredTable:
    return LayeredTable(store, "replica", start, start.columns[0])


def current_replica(spark: SparkSession, output: str, start: DataFrame) -> DataFrame:
    """The replica as last published by a stream writing to ``output`` (the start replica before any batch)."""
    return replica_table(RunStore(spark, output), start).current()


def replica_stream(
    spark: SparkSession,
    landing: str,
    feed_schema: T.StructType,
    start: DataFrame,
    key: str,
    image: Column,
    apply: Callable[[DataFrame, DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    accept: Column | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Start a stream that maintains a replica of ``start`` from the feed files in ``landing``.

    ``image`` builds the register image from a change row (after image, typed);
    ``key`` is the first column of ``start``. ``apply(start_rows, registers)`` turns start rows and registers of the same keys
    into replica rows (``operators.changes.apply_registers`` with the table's
    column rules). ``accept`` filters out changes to reject. Layers of the replica
    are published under ``output``, and every ``compact_after`` of them become a new
    base; ``checkpoint`` holds the stream's offsets and the registers' state.
    """
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(landing)
    if accept is not None:
        feed = feed.where(accept)
    is_insert = F.col("op") == INSERT
    insert_seq = F.when(is_insert, F.col("seq"))
    registers = feed.groupBy(key).agg(
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct(F.col("op").alias("op"), image.alias("image")), F.col("seq")).alias("last"),
        F.max(insert_seq).alias("insert_seq"),
        F.max_by(F.when(is_insert, image), insert_seq).alias("inserted"),
    )
    store = RunStore(spark, output)
    replica = replica_table(store, start)

    def publish_batch(updated: DataFrame, batch_id: int) -> None:
        run = version_id(batch_id)
        if store.is_committed(run):
            # Spark commits its state only for a batch that was read to the end.
            updated.write.format("noop").mode("overwrite").save()
            return
        # The batch's registers are written once and read back, so the stateful
        # aggregation runs once per batch however often they are used below.
        updated = store.write("registers", run, updated)
        if updated.isEmpty():
            return
        touched = updated.select(key)
        rebuilt = apply(start.join(touched, key, "left_semi"), updated)
        outputs = replica.write_layer(run, layer_rows(touched, rebuilt, key), compact_after)
        store.commit(run, ["registers", *outputs], datetime.now(timezone.utc).replace(tzinfo=None))

    writer = (
        registers.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
