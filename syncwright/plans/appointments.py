"""The appointment report: a denormalized snapshot synchronized daily from two sources.

Sources are ``appt_customers`` (one row per customer) and ``appointments`` (a dirty
extract). The report holds one row per appointment with the customer's names, and
``date_audit`` records how each appointment's date changed.

Two sync presets exist. *As specified*: insert new appointments, delete vanished
ones, and update names and dates, compared null-safe, converging in one run. *As
written*: the legacy clause list of the first-match-wins MERGE, kept to show
and measure its quirks (clause 1 shadows clause 3; dates only sync when both
differ; comparisons with NULL are never true).

Every function taking ``(spark, root)`` reads the tables under ``root`` and returns
a lazy DataFrame; the others are DataFrame-to-DataFrame building blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.compare import differs, differs_ignoring_case, is_true
from syncwright.operators.clean import split_clean_rows
from syncwright.operators.identity import assign_identity, next_identity_frame
from syncwright.operators.merge import (
    DeleteBySource,
    Insert,
    MergeResult,
    Update,
    align,
    match_classify,
    merge,
    merge_mutable_columns,
    missing_in_source,
    missing_in_target,
    src,
    tgt,
)
from syncwright.plans.context import RunContext
from syncwright.sources.schemas import APPOINTMENT_REPORT, DATE_AUDIT
from syncwright.sources.tables import read_table

KEY = "appointment_id"
REPORT_COLUMNS = APPOINTMENT_REPORT.columns
MUTABLE = list(APPOINTMENT_REPORT.mutable)
NAMES = ["last_name", "first_name"]
DATES = ["appointment_date", "modified_date"]


# ---------------------------------------------------------------------------
# Source view


def clean_appointments(appointments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean appointments, rejected keys with reason 'null_key' or 'conflicting_copies')."""
    return split_clean_rows(appointments, [KEY])


def source_view(appointments: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean appointments joined to their customers; rows without a known customer drop out.

    Many-to-one join on customer_id. Adaptive execution broadcasts the customers
    when their measured size allows and otherwise splits the partition of a hot
    customer (skew join), so a customer with a large share of appointments does not
    land in one task.
    """
    clean, _ = clean_appointments(appointments)
    return view_of_clean(clean, customers)


def view_of_clean(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """The view from already cleaned appointments (see ``source_view``)."""
    return clean.where(F.col("customer_id").isNotNull()).join(
        customers.select("customer_id", "last_name", "first_name"), "customer_id", "inner"
    ).select(*REPORT_COLUMNS)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    report = read_table(spark, root, "appointment_report")
    view = source_view(read_table(spark, root, "appointments"), read_table(spark, root, "appt_customers"))
    return report, view


def appointment_source_view(spark: SparkSession, root: str) -> DataFrame:
    """Today's clean appointments with their customers' names: the report's source."""
    return source_view(read_table(spark, root, "appointments"), read_table(spark, root, "appt_customers"))


# ---------------------------------------------------------------------------
# Sync presets


def sync_as_specified(report: DataFrame, view: DataFrame) -> MergeResult:
    """Insert new, delete vanished, update names and dates (null-safe); ids never change."""
    return merge_mutable_columns(report, view, [KEY], MUTABLE)


def _as_written_clauses(t: dict[str, Column], s: dict[str, Column]) -> list[tuple[Column, list[str]]]:
    """The legacy matched clauses in order: (condition, columns it sets).

    Plain ``<>`` and ``=``: a comparison with NULL is unknown and never fires.
    """
    first_differs = t["first_name"] != s["first_name"]
    last_differs = t["last_name"] != s["last_name"]
    dates_move = (
        (t["customer_id"] == s["customer_id"])
        & (t["last_name"] == s["last_name"])
        & (t["first_name"] == s["first_name"])
        & (t["appointment_date"] != s["appointment_date"])
        & (t["modified_date"] != s["modified_date"])
    )
    return [
        (first_differs, ["first_name"]),
        (last_differs, ["last_name"]),
        (first_differs & last_differs, ["first_name", "last_name"]),
        (dates_move, DATES),
    ]


def sync_as_written(report: DataFrame, view: DataFrame) -> MergeResult:
    """The legacy clause list, first true clause wins; deletes and inserts as specified."""
    t = {c: tgt(c) for c in REPORT_COLUMNS}
    s = {c: src(c) for c in REPORT_COLUMNS}
    matched = [Update({c: src(c) for c in cols}, when=cond) for cond, cols in _as_written_clauses(t, s)]
    return merge(report, view, [KEY], matched=matched, not_matched=[Insert()], not_matched_by_source=[DeleteBySource()])


def sync_ignoring_case(report: DataFrame, view: DataFrame) -> MergeResult:
    """As specified, but a name is replaced only if it differs ignoring case and trailing spaces."""

    name_changed = {c: differs_ignoring_case(tgt(c), src(c)) for c in NAMES}
    any_change = name_changed["last_name"] | name_changed["first_name"]
    for c in DATES:
        any_change = any_change | differs(tgt(c), src(c))
    assignments = {c: F.when(name_changed[c], src(c)).otherwise(tgt(c)) for c in NAMES}
    assignments.update({c: src(c) for c in DATES})
    return merge(
        report,
        view,
        [KEY],
        matched=[Update(assignments, when=any_change)],
        not_matched=[Insert()],
        not_matched_by_source=[DeleteBySource()],
    )


def appointment_sync(spark: SparkSession, root: str) -> DataFrame:
    """The report after today's sync as specified."""
    return sync_as_specified(*_inputs(spark, root)).table


def appointment_sync_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The report after one run of the legacy clause list."""
    return sync_as_written(*_inputs(spark, root)).table


def case_insensitive_appointment_sync(spark: SparkSession, root: str) -> DataFrame:
    """The specified sync with names compared ignoring case and trailing spaces."""
    return sync_ignoring_case(*_inputs(spark, root)).table


def _change_columns(changes: DataFrame) -> DataFrame:
    cols = [KEY, "action"]
    for c in REPORT_COLUMNS[1:]:
        cols += [f"old_{c}", f"new_{c}"]
    return changes.select(*cols)


def appointment_sync_changes(spark: SparkSession, root: str) -> DataFrame:
    """One change row (action, old and new values) per key the specified sync inserts, updates or deletes."""
    return _change_columns(sync_as_specified(*_inputs(spark, root)).changes)


# ---------------------------------------------------------------------------
# Date audit


def date_audit_rows(changes: DataFrame, first_log_id: int | DataFrame, ctx: RunContext) -> DataFrame:
    """Audit rows for a sync's changes, numbered from ``first_log_id`` in appointment_id order.

    Name-only updates are logged too, with equal old and new dates.
    """
    rows = changes.select(
        F.col("action"),
        F.col(KEY),
        F.col("old_appointment_date").alias("old_date"),
        F.col("new_appointment_date").alias("new_date"),
        ctx.user_col.alias("changed_by"),
        ctx.now_col.alias("change_time"),
    )
    return assign_identity(rows, "log_id", [KEY], start=first_log_id).select(*DATE_AUDIT.columns)


def date_audit_log(spark: SparkSession, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Rows the specified daily sync appends to the date audit."""
    report, view = _inputs(spark, root)
    audit = read_table(spark, root, "date_audit")
    return date_audit_rows(sync_as_specified(report, view).changes, next_identity_frame(audit, "log_id"), ctx)


def merge_date_audit_as_written(audit: DataFrame, report: DataFrame, ctx: RunContext) -> DataFrame:
    """The legacy second merge: audit state describing each live appointment's last two dates.

    Matched audit rows become 'Changed' with old_date = previous new_date (on every
    run, even without a change); audit rows of vanished appointments are deleted;
    appointments without an audit row get an 'Added' row numbered after the
    largest log_id in appointment_id order.
    """
    first = next_identity_frame(audit, "log_id")
    result = merge(
        audit,
        report.select(KEY, "appointment_date"),
        [KEY],
        matched=[Update({"action": F.lit("Changed"), "old_date": tgt("new_date"), "new_date": src("appointment_date")})],
        not_matched=[
            Insert(
                {
                    KEY: src(KEY),
                    "action": F.lit("Added"),
                    "new_date": src("appointment_date"),
                    "changed_by": ctx.user_col,
                    "change_time": ctx.now_col,
                }
            )
        ],
        not_matched_by_source=[DeleteBySource()],
    )
    table = result.table
    kept = table.where(F.col("log_id").isNotNull())
    added = assign_identity(table.where(F.col("log_id").isNull()).drop("log_id"), "log_id", [KEY], start=first)
    return kept.unionByName(added.select(*DATE_AUDIT.columns))


def date_audit_as_written(spark: SparkSession, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Date audit state after the legacy second merge over the as-written report."""
    report, view = _inputs(spark, root)
    new_report = sync_as_written(report, view).table
    return merge_date_audit_as_written(read_table(spark, root, "date_audit"), new_report, ctx)


def audit_drift(audit: DataFrame, report: DataFrame) -> DataFrame:
    """Audit rows whose appointment has no report row, or whose new_date disagrees with the report."""
    joined = audit.select("log_id", KEY, "new_date").join(
        report.select(KEY, F.col("appointment_date").alias("report_date"), F.lit(True).alias("_in_report")), KEY, "left"
    )
    issue = F.when(F.col("_in_report").isNull(), "no_report_row").when(differs(F.col("new_date"), F.col("report_date")), "stale_date")
    return joined.select(
        "log_id", KEY, F.col("new_date").alias("audit_new_date"), "report_date", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def date_audit_drift(spark: SparkSession, root: str) -> DataFrame:
    """Date audit rows that disagree with the report they describe."""
    return audit_drift(read_table(spark, root, "date_audit"), read_table(spark, root, "appointment_report"))


# ---------------------------------------------------------------------------
# Match classes and what a sync will do


def appointment_match_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every appointment key of report and view: matched, source_only or target_only."""
    report, view = _inputs(spark, root)
    return match_classify(report, view, [KEY])


def appointments_missing_in_report(spark: SparkSession, root: str) -> DataFrame:
    """View rows the sync will insert."""
    report, view = _inputs(spark, root)
    return missing_in_target(view, report, [KEY])


def report_rows_missing_in_source(spark: SparkSession, root: str) -> DataFrame:
    """Report rows the sync will delete."""
    report, view = _inputs(spark, root)
    return missing_in_source(report, view, [KEY])


def customer_moves(report: DataFrame, view: DataFrame) -> DataFrame:
    """Appointments whose customer differs between report and view."""
    return (
        report.select(KEY, F.col("customer_id").alias("report_customer_id"))
        .join(view.select(KEY, F.col("customer_id").alias("source_customer_id")), KEY, "inner")
        .where(differs(F.col("report_customer_id"), F.col("source_customer_id")))
    )


def appointment_customer_moves(spark: SparkSession, root: str) -> DataFrame:
    """Appointments moved to another customer, which the sync never propagates."""
    return customer_moves(*_inputs(spark, root))


# ---------------------------------------------------------------------------
# Repeated runs and preset comparison


def settle_as_written(report: DataFrame, view: DataFrame) -> DataFrame:
    """The report after rerunning the as-written merge until nothing changes.

    The source is fixed, so each run is the same function of a row and its source
    row. Clause 1 can fire once, clause 2 once and clause 4 once, after which the
    row is stable; three applications therefore reach the fixed point of every
    matched row (a fourth run changes nothing). They are composed as projections
    over a single join instead of re-joining the report once per run.
    ``settled_after_run`` is the last run that inserted or changed the row.
    """
    sides = align(report, view, [KEY])
    state = {c: F.col(f"t_{c}") for c in REPORT_COLUMNS}
    s = {c: F.col(f"s_{c}") for c in REPORT_COLUMNS}
    matched = F.col("in_target") & F.col("in_source")
    frame = sides.select(
        KEY,
        "in_target",
        "in_source",
        *[v.alias(f"t_{c}") for c, v in state.items() if c != KEY],
        *[v.alias(f"s_{c}") for c, v in s.items() if c != KEY],
        F.lit(0).alias("settled"),
    )
    for run in (1, 2, 3):
        t = {c: F.col(f"t_{c}") for c in REPORT_COLUMNS if c != KEY}
        s = {c: F.col(f"s_{c}") for c in REPORT_COLUMNS if c != KEY}
        clauses = _as_written_clauses(t, s)
        chosen = None
        for i, (cond, _) in enumerate(clauses):
            chosen = F.when(matched & is_true(cond), i) if chosen is None else chosen.when(matched & is_true(cond), i)
        new_t = {}
        for c in t:
            expr = t[c]
            for i, (_, cols) in enumerate(clauses):
                if c in cols:
                    expr = F.when(chosen == i, s[c]).otherwise(expr)
            new_t[c] = expr
        frame = frame.select(
            KEY,
            "in_target",
            "in_source",
            *[v.alias(f"t_{c}") for c, v in new_t.items()],
            *[F.col(f"s_{c}") for c in s],
            F.when(chosen.isNotNull(), F.lit(run)).otherwise(F.col("settled")).alias("settled"),
        )
    inserted = F.col("in_source") & ~F.col("in_target")
    out = [F.col(KEY)]
    for c in REPORT_COLUMNS[1:]:
        out.append(F.when(inserted, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    out.append(F.when(inserted, F.lit(1)).otherwise(F.col("settled")).cast("int").alias("settled_after_run"))
    return frame.where(F.col("in_source")).select(*out)


def sync_as_written_fixpoint(spark: SparkSession, root: str) -> DataFrame:
    """The report once repeated as-written runs stop changing it, with the run each row settled in."""
    return settle_as_written(*_inputs(spark, root))


def _as_text(c: Column, column: str) -> Column:
    if column == "appointment_date":
        return F.date_format(c, "yyyy-MM-dd")
    if column == "modified_date":
        text = c.cast("string")  # formatting would go through the session's time zone
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return c


def preset_divergence(report: DataFrame, view: DataFrame) -> DataFrame:
    """Per key and mutable column, where one as-written run and the specified sync disagree.

    Both presets are computed from one aligned join; only matched keys can differ,
    since inserts and deletes are the same in both.
    """
    sides = align(report, view, [KEY]).where(F.col("in_target") & F.col("in_source"))
    t = {c: F.col(f"t_{c}") for c in REPORT_COLUMNS}
    s = {c: F.col(f"s_{c}") for c in REPORT_COLUMNS}
    clauses = _as_written_clauses(t, s)
    chosen = None
    for i, (cond, _) in enumerate(clauses):
        chosen = F.when(is_true(cond), i) if chosen is None else chosen.when(is_true(cond), i)
    rows = []
    for c in MUTABLE:
        written = t[c]
        for i, (_, cols) in enumerate(clauses):
            if c in cols:
                written = F.when(chosen == i, s[c]).otherwise(written)
        specified = s[c]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(specified, c).alias("as_specified"),
                _as_text(written, c).alias("as_written"),
                differs(specified, written).alias("_differs"),
            )
        )
    exploded = sides.select(KEY, F.explode(F.array(*rows)).alias("d"))
    return exploded.where(F.col("d._differs")).select(KEY, "d.column_name", "d.as_specified", "d.as_written")


def sync_preset_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Where one as-written run leaves the report different from the specified sync."""
    return preset_divergence(*_inputs(spark, root))

