"""The sample statements of the source systems, replayed with the DML operators.

Names, dates and rates are made up for the tests; the clock is fixed.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwright.operators.changes import snapshot_diff
from syncwright.operators.dml import (
    apply_defaults,
    check_decimal_fit,
    delete_all,
    delete_where,
    insert_select,
    insert_values,
    pad_char,
    update_from,
    update_where,
)
from syncwright.plans.context import stamp

NOW = datetime(2024, 2, 1)
CUSTOMER = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("last_name", T.StringType()), T.StructField("first_name", T.StringType())])
APPOINTMENT = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("appointment_date", T.DateType()),
        T.StructField("modified_date", T.TimestampNTZType()),
    ]
)
CLIENT = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("modified_date", T.TimestampNTZType()),
    ]
)
ACCOUNT = T.StructType(
    [
        T.StructField("account_number", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("interest_rate", T.DecimalType(4, 3)),
        T.StructField("modified_date", T.TimestampNTZType()),
    ]
)


def default_now():
    return {"modified_date": stamp(NOW)}


def test_identity_continues_after_delete_and_reinsert(spark):
    customers = spark.createDataFrame([], CUSTOMER)
    customers = insert_values(spark, customers, ["first_name", "last_name"], [("Ann", "Ben")], identity="customer_id")
    assert [tuple(r) for r in customers.collect()] == [(1, "Ben", "Ann")]
    appointments = insert_values(
        spark,
        spark.createDataFrame([], APPOINTMENT),
        ["customer_id", "appointment_date", "modified_date"],
        [(1, "2021-09-23", "2021-09-23")],
        identity="appointment_id",
    )
    assert [tuple(r) for r in appointments.collect()] == [(1, 1, date(2021, 9, 23), datetime(2021, 9, 23))]
    # Deleting every row keeps the schema; numbering continues from the last number used.
    emptied = delete_all(customers)
    assert emptied.schema == customers.schema and emptied.count() == 0
    again = insert_select(emptied, customers.select("last_name", "first_name"), identity="customer_id", order_by=["last_name"])
    assert [tuple(r) for r in again.collect()] == [(1, "Ben", "Ann")]  # the table's maximum restarts at 0 once empty
    continued = insert_select(customers, customers.select("last_name", "first_name"), identity="customer_id", order_by=["last_name"])
    assert sorted(r.customer_id for r in continued.collect()) == [1, 2]


def test_client_and_account_samples(spark):
    clients = insert_values(spark, spark.createDataFrame([], CLIENT), ["last_name", "first_name"], [("john", "j")], default_now(), "client_id")
    assert [tuple(r) for r in clients.collect()] == [(1, "john", "j", NOW)]
    unchanged = update_where(clients, F.col("last_name") == "l", {"last_name": F.lit("k")})
    assert [tuple(r) for r in unchanged.collect()] == [(1, "john", "j", NOW)]

    accounts = insert_select(
        spark.createDataFrame([], ACCOUNT),
        clients.select("client_id", F.lit("Temorary").alias("account_type"), F.lit(4.33).alias("interest_rate")),
        default_now(),
        identity="account_number",
        order_by=["client_id"],
    )
    assert [tuple(r) for r in accounts.collect()] == [(1, 1, "Temorary", Decimal("4.330"), NOW)]
    updated = update_where(accounts, F.col("client_id") == 1, {"interest_rate": F.lit("0.23")})
    assert [tuple(r) for r in updated.collect()] == [(1, 1, "Temorary", Decimal("0.230"), NOW)]
    change = snapshot_diff(accounts, updated, "account_number", ["client_id", "account_type", "interest_rate", "modified_date"]).collect()
    assert [(r.op, r.before_interest_rate, r.after_interest_rate) for r in change] == [("UPDATE", Decimal("4.330"), Decimal("0.230"))]


def test_update_from_keeps_unmatched_rows_and_takes_nulls(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k long, name string, v long")
    source = spark.createDataFrame([(1, None), (3, "c")], "k long, new_name string")
    got = sorted(tuple(r) for r in update_from(target, source, ["k"], {"name": "new_name"}).collect())
    assert got == [(1, None, 1), (2, "b", 2)]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([("x", None)], "last_name string, modified_date timestamp_ntz")
    filled = apply_defaults(rows, CLIENT, default_now()).first()
    assert filled.modified_date is None  # an explicit NULL stays
    filled = apply_defaults(rows.drop("modified_date"), CLIENT, default_now()).first()
    assert filled.modified_date == NOW and filled.client_id is None


def test_delete_where_pad_and_decimal_fit(spark):
    df = spark.createDataFrame([(1, "U", 1.5), (2, None, 12.25), (3, "toolongvalue", None)], "k long, a string, r double")
    assert sorted(r.k for r in delete_where(df, F.col("a") == "U").collect()) == [2, 3]
    padded = {r.k: r.p for r in df.select("k", pad_char(F.col("a"), 6).alias("p")).collect()}
    assert padded == {1: "U     ", 2: None, 3: "toolongvalue"}
    assert [r.k for r in check_decimal_fit(df, "k", "r", 4, 3).collect()] == [2]
