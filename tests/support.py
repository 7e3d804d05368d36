"""Shared helpers of the tests: the test tables and result comparison."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = [
    "appt_customers",
    "appointments",
    "appointment_report",
    "date_audit",
    "holders",
    "holder_report",
    "holder_feed",
    "accounts",
    "account_report",
    "account_feed",
    "appt_customers_next",
    "appointments_next",
    "appt_customer_feed",
    "appointment_feed",
]


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (int, float, str, date, bool)) or value is None:
        return value
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    missing = expected - actual
    extra = actual - expected
    if missing or extra:
        def show(c):
            return "\n".join(repr(r) for r in list(c.elements())[:8])

        raise AssertionError(
            f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected\n"
            f"missing:\n{show(missing)}\nunexpected:\n{show(extra)}"
        )
