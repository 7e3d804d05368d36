"""Keep the appointment report current from the appointment and customer feeds read as streams.

Both feeds form one stream. Its state holds, for each appointment and each customer, the last change and
the last INSERT by seq, so repeated and late deliveries can't disturb the result, whichever feed comes
first. Each batch receives what changed on either side and works out the part of the report that this
affects (``plans.appointment_changes``): new customers bring in appointments that waited for them.

The sources as the feeds have changed them and the report are layered tables (``sources.layers``). A
batch publishes one layer of each, all together, and writes nothing else.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncwright.plans import appointments as appt
from syncwright.plans.appointment_changes import (
    APPOINTMENT_FIELDS,
    CUSTOMER_FIELDS,
    CUSTOMER_KEY,
    ChangedSource,
    changed_source,
    last_changes,
    report_delta,
)
from syncwright.sources.layers import REMOVED, LayeredTable, layer_rows
from syncwright.sources.runs import RunStore
from syncwright.sources.schemas import APPOINTMENT_FEED, CUSTOMER_FEED
from syncwright.sources.tables import written
from syncwright.streaming.replica import COMPACT_AFTER, version_id

IMAGE_FIELDS = [*APPOINTMENT_FIELDS, *CUSTOMER_FIELDS]


def _feed(spark: SparkSession, landing: str, schema, key: str, fields: list[str], max_files: int | None) -> DataFrame:
    """A feed in the shape that both share: the kind of key, the key, and an image with the fields of both."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    types = {f.name: f.dataType for feed in (APPOINTMENT_FEED, CUSTOMER_FEED) for f in feed.schema["after"].dataType.fields}
    image = F.struct(*[(F.col(f"after.{f}") if f in fields else F.lit(None).cast(types[f])).alias(f) for f in IMAGE_FIELDS])
    return reader.parquet(landing).select(F.lit(key).alias("kind"), F.col(key).alias("id"), "seq", "op", image.alias("after"))


def report_table(store: RunStore, start: DataFrame) -> LayeredTable:
    return LayeredTable(store, "report", start, appt.KEY)


def current_report(spark: SparkSession, output: str, start: DataFrame) -> DataFrame:
    """The report as last published by a stream writing to ``output`` (the start report before any batch)."""
    return report_table(RunStore(spark, output), start).current()


def appointment_report_stream(
    spark: SparkSession,
    appointment_landing: str,
    customer_landing: str,
    report: DataFrame,
    appointments: DataFrame,
    customers: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Start a stream that maintains ``report`` from the feed files in the two landing folders.

    ``report`` agrees with the clean ``appointments`` and with ``customers``, as a sync leaves it. All
    three must stay as they are while the stream is in use. Read the result by ``current_report``.
    """
    both = _feed(spark, appointment_landing, APPOINTMENT_FEED.schema, appt.KEY, APPOINTMENT_FIELDS, max_files_per_trigger).unionByName(
        _feed(spark, customer_landing, CUSTOMER_FEED.schema, CUSTOMER_KEY, CUSTOMER_FIELDS, max_files_per_trigger)
    )
    store = RunStore(spark, output)
    kept_report = report_table(store, report)
    kept_sources = {
        appt.KEY: LayeredTable(store, "appointments", appointments, appt.KEY),
        CUSTOMER_KEY: LayeredTable(store, "customers", customers, CUSTOMER_KEY),
    }

    def changed(updated: DataFrame, key: str) -> ChangedSource:
        table = kept_sources[key]
        changes = updated.where(F.col("kind") == key).withColumnRenamed("id", key)
        source = changed_source(table.start, changes, key, current=table.current())
        source.rows = written(source.rows, "changed-rows")
        return source

    def publish_batch(updated: DataFrame, batch_id: int) -> None:
        run = version_id(batch_id)
        if store.is_committed(run):
            # Spark commits its state only for a batch that was read to the end.
            updated.write.format("noop").mode("overwrite").save()
            return
        updated = store.write("registers", run, updated)
        if updated.isEmpty():
            return
        sources = {key: changed(updated, key) for key in kept_sources}
        delta = report_delta(*sources.values())
        touched = written(delta.touched, "touched-appointments")
        changes = appt.sync_as_specified(kept_report.current().join(touched, appt.KEY, "left_semi"), delta.view).changes
        new_values = [F.col(f"new_{c}").alias(c) for c in report.columns if c != appt.KEY]
        outputs = kept_report.write_layer(run, changes.select(appt.KEY, *new_values, (F.col("action") == "DELETE").alias(REMOVED)), compact_after)
        for key, source in sources.items():
            outputs += kept_sources[key].write_layer(run, layer_rows(source.keys, source.rows, key), compact_after)
        store.commit(run, ["registers", *outputs], datetime.now(timezone.utc).replace(tzinfo=None))

    registers = last_changes(both, ["kind", "id"], IMAGE_FIELDS)
    writer = registers.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
