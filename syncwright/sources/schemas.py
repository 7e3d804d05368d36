"""Declared schemas and table specs of the source, replica and audit tables.

Every table is read under its declared schema, never an inferred one. A ``TableSpec``
adds what a ``StructType`` cannot say: the key, required columns, declared string
lengths and references to parent tables. The checks in ``operators.constraints``
enforce them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DATE = T.DateType()
STAMP = T.TimestampNTZType()
RATE = T.DecimalType(4, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableSpec:
    """Schema plus the rules a database would have enforced on the table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    mutable: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CUSTOMER = TableSpec(
    "appt_customers",
    _schema(("customer_id", LONG), ("last_name", STRING), ("first_name", STRING)),
    key=("customer_id",),
    max_lengths={"last_name": 50, "first_name": 50},
)

APPOINTMENT = TableSpec(
    "appointments",
    _schema(("appointment_id", LONG), ("customer_id", LONG), ("appointment_date", DATE), ("modified_date", STAMP)),
    key=("appointment_id",),
    references={"customer_id": ("appt_customers", "customer_id")},
)

APPOINTMENT_REPORT = TableSpec(
    "appointment_report",
    _schema(
        ("appointment_id", LONG),
        ("customer_id", LONG),
        ("last_name", STRING),
        ("first_name", STRING),
        ("appointment_date", DATE),
        ("modified_date", STAMP),
    ),
    key=("appointment_id",),
    max_lengths={"last_name": 50, "first_name": 50},
    # Only these columns may change when the report is synchronized.
    mutable=("last_name", "first_name", "appointment_date", "modified_date"),
)

DATE_AUDIT = TableSpec(
    "date_audit",
    _schema(
        ("log_id", LONG),
        ("action", STRING),
        ("appointment_id", LONG),
        ("old_date", DATE),
        ("new_date", DATE),
        ("changed_by", STRING),
        ("change_time", STAMP),
    ),
    key=("log_id",),
    max_lengths={"action": 10, "changed_by": 50},
)

HOLDER = TableSpec(
    "holders",
    _schema(("client_id", LONG), ("last_name", STRING), ("first_name", STRING), ("modified_date", STAMP)),
    key=("client_id",),
    max_lengths={"last_name": 50, "first_name": 50},
    mutable=("last_name", "first_name", "modified_date"),
)

HOLDER_REPORT = TableSpec(
    "holder_report",
    HOLDER.schema,
    key=("client_id",),
    max_lengths={"last_name": 50, "first_name": 50},
    mutable=("last_name", "first_name", "modified_date"),
)

ACCOUNT = TableSpec(
    "accounts",
    _schema(
        ("account_number", LONG),
        ("client_id", LONG),
        ("account_type", STRING),
        ("interest_rate", RATE),
        ("modified_date", STAMP),
    ),
    key=("account_number",),
    required=("client_id",),
    max_lengths={"account_type": 10},
    references={"client_id": ("holders", "client_id")},
    mutable=("interest_rate", "modified_date"),
)

ACCOUNT_REPORT = TableSpec(
    "account_report",
    ACCOUNT.schema,
    key=("account_number",),
    required=("client_id",),
    max_lengths={"account_type": 10},
    references={"client_id": ("holder_report", "client_id")},
    mutable=("interest_rate", "modified_date"),
)

HOLDER_IMAGE = _schema(("last_name", STRING), ("first_name", STRING), ("modified_date", STAMP))

# The account feed carries the rate as raw text; it is validated and read as
# DECIMAL(4,3) by functions.rates.
ACCOUNT_IMAGE = _schema(
    ("client_id", LONG), ("account_type", STRING), ("interest_rate", STRING), ("modified_date", STAMP)
)


def _feed_schema(key: str, image: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("seq", LONG, True),
            T.StructField("op", STRING, True),
            T.StructField(key, LONG, True),
            T.StructField("before", image, True),
            T.StructField("after", image, True),
            T.StructField("commit_time", STAMP, True),
            T.StructField("arrival_time", STAMP, True),
        ]
    )


HOLDER_FEED = TableSpec("holder_feed", _feed_schema("client_id", HOLDER_IMAGE), key=("seq",))
ACCOUNT_FEED = TableSpec("account_feed", _feed_schema("account_number", ACCOUNT_IMAGE), key=("seq",))

# The next day's appointment sources, as snapshots and as the changes between the two days.
CUSTOMER_NEXT = replace(CUSTOMER, name="appt_customers_next")
APPOINTMENT_NEXT = replace(APPOINTMENT, name="appointments_next")
CUSTOMER_FEED = TableSpec("appt_customer_feed", _feed_schema("customer_id", _schema(("last_name", STRING), ("first_name", STRING))), key=("seq",))
APPOINTMENT_FEED = TableSpec(
    "appointment_feed",
    _feed_schema("appointment_id", _schema(("customer_id", LONG), ("appointment_date", DATE), ("modified_date", STAMP))),
    key=("seq",),
)

# Audit log layouts: one row per audited change, numbered by audit_pk.
HOLDER_AUDIT = _schema(
    ("audit_pk", LONG),
    ("change_seq", LONG),
    ("client_id", LONG),
    ("new_last_name", STRING),
    ("old_last_name", STRING),
    ("new_first_name", STRING),
    ("old_first_name", STRING),
    ("action", STRING),
    ("action_time", STAMP),
)

ACCOUNT_AUDIT = _schema(
    ("audit_pk", LONG),
    ("change_seq", LONG),
    ("account_number", LONG),
    ("client_id", LONG),
    ("account_type", STRING),
    ("new_interest_rate", RATE),
    ("old_interest_rate", RATE),
    ("action", STRING),
    ("action_time", STAMP),
)

SPECS = {
    spec.name: spec
    for spec in (
        CUSTOMER,
        APPOINTMENT,
        APPOINTMENT_REPORT,
        DATE_AUDIT,
        HOLDER,
        HOLDER_REPORT,
        ACCOUNT,
        ACCOUNT_REPORT,
        HOLDER_FEED,
        ACCOUNT_FEED,
        CUSTOMER_NEXT,
        APPOINTMENT_NEXT,
        CUSTOMER_FEED,
        APPOINTMENT_FEED,
    )
}
