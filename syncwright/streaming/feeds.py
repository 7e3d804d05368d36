"""The client and account streams: replicas and audit logs kept current from landed feed files.

Each function starts one streaming query over a landing directory of feed files
(Parquet, in the feed's declared schema) and returns it; ``trigger(availableNow)``
by default, so a scheduled run processes what has landed and stops, and the next
run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncwright.operators.changes import apply_registers
from syncwright.plans import accounts as acc
from syncwright.plans import holders as hold
from syncwright.sources.schemas import ACCOUNT_AUDIT, ACCOUNT_FEED, HOLDER_AUDIT, HOLDER_FEED
from syncwright.streaming.audit import audit_stream, published_audit
from syncwright.streaming.replica import current_replica, replica_stream


def holder_replica_stream(
    spark: SparkSession, landing: str, start: DataFrame, output: str, checkpoint: str, **options
) -> StreamingQuery:
    """Maintain the client replica from client feed files: last change by seq wins, deletes remove."""
    image = F.struct(*[F.col(f"after.{f}").alias(f) for f in hold.FIELDS])
    return replica_stream(
        spark,
        landing,
        HOLDER_FEED.schema,
        start,
        hold.KEY,
        image,
        lambda rows, regs: apply_registers(rows, regs, hold.KEY, from_last=hold.FIELDS),
        output,
        checkpoint,
        **options,
    )


def account_replica_stream(
    spark: SparkSession, landing: str, start: DataFrame, output: str, checkpoint: str, **options
) -> StreamingQuery:
    """Maintain the account replica from account feed files, rejecting invalid rate texts."""
    return replica_stream(
        spark,
        landing,
        ACCOUNT_FEED.schema,
        start,
        acc.KEY,
        acc.typed_image("after"),
        acc.replica_from_registers,
        output,
        checkpoint,
        accept=acc.rates_valid(),
        **options,
    )


def holder_audit_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, **options) -> StreamingQuery:
    """Append client audit rows (inserts, deletes, name changes) as client feed files land."""
    return audit_stream(
        spark,
        landing,
        HOLDER_FEED.schema,
        lambda changes, ctx: hold.audit_rows(hold.audited_changes(changes), ctx),
        output,
        checkpoint,
        **options,
    )


def account_audit_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, **options) -> StreamingQuery:
    """Append account audit rows (inserts, deletes, rate changes) as account feed files land."""
    return audit_stream(
        spark,
        landing,
        ACCOUNT_FEED.schema,
        lambda changes, ctx: acc.audit_rows(acc.audited_changes(changes), ctx),
        output,
        checkpoint,
        accept=acc.rates_valid(),
        **options,
    )


def holder_replica_now(spark: SparkSession, output: str, start: DataFrame) -> DataFrame:
    return current_replica(spark, output, start)


def account_replica_now(spark: SparkSession, output: str, start: DataFrame) -> DataFrame:
    return current_replica(spark, output, start)


def holder_audit_now(spark: SparkSession, output: str) -> DataFrame:
    return published_audit(spark, output, HOLDER_AUDIT)


def account_audit_now(spark: SparkSession, output: str) -> DataFrame:
    return published_audit(spark, output, ACCOUNT_AUDIT)
