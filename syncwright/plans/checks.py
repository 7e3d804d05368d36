"""Constraint checks over the source, replica and report tables.

The source database declared keys, references, required columns and string
lengths but the extracts do not honour them. Each query lists the violating rows
of one rule so they can be fixed or quarantined before a sync publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators.constraints import check_foreign_key, check_max_length, check_not_null, check_primary_key
from syncwright.sources.schemas import ACCOUNT, CUSTOMER, HOLDER, HOLDER_REPORT
from syncwright.sources.tables import read_table


def check_primary_key_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Appointment ids in the source extract that are NULL or on several rows."""
    return check_primary_key(read_table(spark, root, "appointments"), ["appointment_id"])


def check_primary_key_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account numbers in the source extract that are NULL or on several rows."""
    return check_primary_key(read_table(spark, root, "accounts"), ["account_number"])


def check_foreign_key_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Appointments naming a customer that does not exist (a NULL customer is allowed)."""
    return check_foreign_key(
        read_table(spark, root, "appointments"),
        read_table(spark, root, "appt_customers"),
        {"customer_id": "customer_id"},
        report=["appointment_id", "customer_id"],
    )


def check_foreign_key_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Source accounts whose owner is not a known client."""
    return check_foreign_key(
        read_table(spark, root, "accounts"),
        read_table(spark, root, "holders"),
        {"client_id": "client_id"},
        report=["account_number", "client_id"],
    )


def check_foreign_key_account_report(spark: SparkSession, root: str) -> DataFrame:
    """Replica accounts whose owner is missing from the client replica (the owner is required)."""
    replica = read_table(spark, root, "account_report").select("account_number", "client_id")
    clients = read_table(spark, root, "holder_report").select("client_id")
    return replica.join(clients, "client_id", "left_anti").select("account_number", "client_id")


def check_not_null_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Source accounts without their required owner, with the number of such rows."""
    return check_not_null(read_table(spark, root, "accounts"), ["account_number"], list(ACCOUNT.required)).select(
        "account_number", F.col("null_rows").cast("long")
    )


def check_domain_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account types longer than the declared 10 characters, in source and replica."""
    lengths = {"account_type": ACCOUNT.max_lengths["account_type"]}
    source = check_max_length(read_table(spark, root, "accounts"), "accounts", "account_number", lengths)
    replica = check_max_length(read_table(spark, root, "account_report"), "account_report", "account_number", lengths)
    return source.unionByName(replica)


def check_domain_names(spark: SparkSession, root: str) -> DataFrame:
    """Person names longer than the declared 50 characters in customer and client tables."""
    parts = [
        check_max_length(read_table(spark, root, "appt_customers"), "appt_customers", "customer_id", CUSTOMER.max_lengths),
        check_max_length(read_table(spark, root, "holders"), "holders", "client_id", HOLDER.max_lengths),
        check_max_length(read_table(spark, root, "holder_report"), "holder_report", "client_id", HOLDER_REPORT.max_lengths),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
