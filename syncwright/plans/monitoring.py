"""Monitoring of the change feeds: volumes per day and operation, approximate key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators.changes import distinct_changes
from syncwright.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketch: 1% puts a 5% error
# budget five standard deviations out, for a sketch of a few kilobytes per day.
APPROX_RELATIVE_SD = 0.01


def change_counts(changes: DataFrame, feed_name: str) -> DataFrame:
    """Changes per commit day and operation of one feed."""
    return changes.groupBy(F.to_date("commit_time").alias("change_date"), "op").agg(
        F.count(F.lit(1)).alias("changes")
    ).select(F.lit(feed_name).alias("feed"), "change_date", "op", "changes")


def daily_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Changes per feed, commit day and operation, each delivered change counted once."""
    # Copies of a change are equal rows, so distinct (seq, op, commit_time) is one row per change.
    holders = distinct_changes(read_table(spark, root, "holder_feed").select("seq", "op", "commit_time"))
    accounts = distinct_changes(read_table(spark, root, "account_feed").select("seq", "op", "commit_time"))
    return change_counts(holders, "holder_feed").unionByName(change_counts(accounts, "account_feed"))


def feed_distinct_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts changed per commit day (HyperLogLog++ sketch per day)."""
    feed = read_table(spark, root, "account_feed")
    return feed.groupBy(F.to_date("commit_time").alias("change_date")).agg(
        F.approx_count_distinct("account_number", rsd=APPROX_RELATIVE_SD).cast("double").alias("approx_accounts")
    )
