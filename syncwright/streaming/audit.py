"""Append audit rows continuously as a change feed streams in.

The feed is deduplicated by ``seq`` with Structured Streaming's stateful
``dropDuplicates``, so a change redelivered in a later batch is audited once, also
across a stop and restart (the seen seqs live in the checkpointed state). Each
micro-batch writes its audit rows as its own version through a ``RunStore``;
``audit_pk`` is the batch id in the high bits and the row's position by seq
within the batch in the low bits, so it is unique and grows with processing order.
``action_time`` is the time the batch was processed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from syncwright.plans.context import RunContext
from syncwright.sources.runs import RunStore
from syncwright.streaming.replica import version_id

# Rows per batch fit in the low 32 bits of audit_pk.
BATCH_SHIFT = 32


def published_audit(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Every audit row published so far by a stream writing to ``output``."""
    return RunStore(spark, output).read_published("audit", schema).drop("run_id")


def audit_stream(
    spark: SparkSession,
    landing: str,
    feed_schema: T.StructType,
    audit_rows: Callable[[DataFrame, RunContext], DataFrame],
    output: str,
    checkpoint: str,
    accept: Column | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream appending ``audit_rows(changes, ctx)`` for each new change in ``landing``.

    ``audit_rows`` selects the audited changes and numbers them from 1 by seq (as
    the batch audit functions do); the batch shifts the numbers into its own range.
    """
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(landing)
    if accept is not None:
        feed = feed.where(accept)
    changes = feed.dropDuplicates(["seq"])
    store = RunStore(spark, output)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        run = version_id(batch_id)
        if store.is_committed(run):
            # Spark commits its state only for a batch that was read to the end.
            batch.write.format("noop").mode("overwrite").save()
            return
        processed_at = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = audit_rows(batch, RunContext(now=processed_at, run_id=run))
        rows = rows.withColumn("audit_pk", F.col("audit_pk") + F.lit(batch_id << BATCH_SHIFT))
        store.write("audit", run, rows)
        store.commit(run, ["audit"], processed_at)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
