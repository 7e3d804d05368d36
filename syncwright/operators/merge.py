"""MERGE for DataFrames: match a source against a target by key and apply clauses.

``merge`` does in one Spark plan what SQL ``MERGE`` does in one statement:

* one full outer join on the key, with a presence flag on each side, labels every
  key as matched, source only or target only (``match_classify``);
* a ``when`` chain picks, per row, the first clause whose condition is true
  (unknown is not true), following the standard's first-match-wins rule;
* one ``select`` computes every column from the target as it was before the merge,
  so assignments that read target columns see old values (simultaneous assignment).

The result carries both the new table and the change rows (action with old and new
images), so an audit log and the snapshot come from the same classified join and
the data is shuffled once. Conditions and assignments refer to target columns as
``tgt("col")`` and to source columns as ``src("col")``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.functions.compare import any_differs, is_true

_T = "_t"
_S = "_s"
_T_PRESENT = "_t_present"
_S_PRESENT = "_s_present"
ACTION = "_action"
MATCH = "_match"
CLAUSE = "_clause"
KEEP = "_keep"

MATCHED = "matched"
SOURCE_ONLY = "source_only"
TARGET_ONLY = "target_only"


def tgt(name: str) -> Column:
    """A target column, as it was before the merge."""
    return F.col(f"{_T}.{name}")


def src(name: str) -> Column:
    """A source column."""
    return F.col(f"{_S}.{name}")


@dataclass(frozen=True)
class Update:
    """WHEN MATCHED [AND when] THEN UPDATE SET column = expression, ..."""

    set: Mapping[str, Column]
    when: Column | None = None


@dataclass(frozen=True)
class Delete:
    """WHEN MATCHED [AND when] THEN DELETE."""

    when: Column | None = None


@dataclass(frozen=True)
class Insert:
    """WHEN NOT MATCHED [AND when] THEN INSERT; ``values=None`` copies every source column."""

    values: Mapping[str, Column] | None = None
    when: Column | None = None


@dataclass(frozen=True)
class DeleteBySource:
    """WHEN NOT MATCHED BY SOURCE [AND when] THEN DELETE."""

    when: Column | None = None


@dataclass(frozen=True)
class UpdateBySource:
    """WHEN NOT MATCHED BY SOURCE [AND when] THEN UPDATE SET ..."""

    set: Mapping[str, Column]
    when: Column | None = None


@dataclass
class MergeResult:
    """Outcome of a merge, lazily derived from one classified join.

    ``classified`` has, per key, the match class, the action taken (or NULL), the
    old target image as ``old_<col>`` and the new image as ``new_<col>``; persist
    it when both ``table`` and ``changes`` are consumed.
    """

    classified: DataFrame
    columns: list[str]
    key: list[str]

    @property
    def table(self) -> DataFrame:
        """The target after the merge, with the target's columns."""
        return self.classified.where(F.col(KEEP)).select(*[F.col(f"new_{c}").alias(c) for c in self.columns])

    @property
    def changes(self) -> DataFrame:
        """One row per inserted, updated or deleted key: action, old_* and new_* images."""
        changed = self.classified.where(F.col(CLAUSE).isNotNull())
        cols = [F.col(f"key_{k}").alias(k) for k in self.key] + [F.col(ACTION).alias("action")]
        for c in self.columns:
            cols.append(F.col(f"old_{c}"))
            cols.append(F.when(F.col(ACTION) != "DELETE", F.col(f"new_{c}")).alias(f"new_{c}"))
        return changed.select(*cols)


def _join(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    t = target.withColumn(_T_PRESENT, F.lit(True)).alias(_T)
    s = source.withColumn(_S_PRESENT, F.lit(True)).alias(_S)
    condition = None
    for k in key:
        part = tgt(k) == src(k)
        condition = part if condition is None else condition & part
    return t.join(s, condition, "full_outer")


def match_classify(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every key of either side labelled 'matched', 'source_only' or 'target_only'."""
    joined = _join(target.select(*key), source.select(*key), key)
    t_p = F.coalesce(F.col(_T_PRESENT), F.lit(False))
    s_p = F.coalesce(F.col(_S_PRESENT), F.lit(False))
    label = F.when(t_p & s_p, MATCHED).when(s_p, SOURCE_ONLY).otherwise(TARGET_ONLY)
    return joined.select(*[F.coalesce(tgt(k), src(k)).alias(k) for k in key], label.alias("match_class"))


def missing_in_target(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Source rows whose key has no target row (what a merge inserts)."""
    return source.join(target.select(*key), list(key), "left_anti")


def missing_in_source(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key has no source row (what a delete-by-source removes)."""
    return target.join(source.select(*key), list(key), "left_anti")


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    matched: Sequence[Update | Delete] = (),
    not_matched: Sequence[Insert] = (),
    not_matched_by_source: Sequence[DeleteBySource | UpdateBySource] = (),
) -> MergeResult:
    """Merge ``source`` into ``target`` on ``key`` with ordered clause lists.

    Each key gets at most one action, that of the first clause of its class whose
    condition is true. A target row no clause takes is kept unchanged and yields no
    change row. Source keys must be unique; check them first with
    ``constraints.check_primary_key``.
    """
    key = list(key)
    columns = target.columns
    joined = _join(target, source, key)
    t_p = F.coalesce(F.col(_T_PRESENT), F.lit(False))
    s_p = F.coalesce(F.col(_S_PRESENT), F.lit(False))
    is_matched = t_p & s_p
    source_only = s_p & ~t_p
    target_only = t_p & ~s_p

    # Clause number per row: 1.. for matched clauses, 101.. for inserts, 201.. for by-source.
    groups = [(is_matched, list(matched), 1), (source_only, list(not_matched), 101), (target_only, list(not_matched_by_source), 201)]
    chooser = None
    for presence, clauses, base in groups:
        for i, clause in enumerate(clauses):
            cond = presence if clause.when is None else presence & is_true(clause.when)
            chooser = F.when(cond, F.lit(base + i)) if chooser is None else chooser.when(cond, F.lit(base + i))
    clause_no = chooser if chooser is not None else F.lit(None).cast("int")

    all_clauses = {}
    for _, clauses, base in groups:
        for i, clause in enumerate(clauses):
            all_clauses[base + i] = clause

    def action_of(clause) -> str:
        if isinstance(clause, (Delete, DeleteBySource)):
            return "DELETE"
        if isinstance(clause, Insert):
            return "INSERT"
        return "UPDATE"

    # Stage 1, over the join: the chosen clause once per row, every value a clause may
    # assign, and the old image. Stage 2 refers to the clause number by name, so the
    # condition chain is evaluated once instead of once per output column.
    staged = [
        *[F.coalesce(tgt(k), src(k)).alias(f"key_{k}") for k in key],
        F.when(is_matched, MATCHED).when(source_only, SOURCE_ONLY).otherwise(TARGET_ONLY).alias(MATCH),
        clause_no.alias("_clause"),
        t_p.alias(_T_PRESENT),
        *[tgt(c).alias(f"old_{c}") for c in columns],
    ]
    choices: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for no, clause in all_clauses.items():
        for c in columns:
            if isinstance(clause, (Update, UpdateBySource)) and c in clause.set:
                value = clause.set[c]
            elif isinstance(clause, Insert):
                value = src(c) if clause.values is None else clause.values.get(c, F.lit(None))
            else:
                continue
            name = f"_v{no}_{c}"
            staged.append(value.alias(name))
            choices[c].append((no, name))
    stage1 = joined.select(*staged)

    chosen = F.col("_clause")
    action = None
    for no, clause in all_clauses.items():
        action = F.when(chosen == no, action_of(clause)) if action is None else action.when(chosen == no, action_of(clause))
    action = action if action is not None else F.lit(None).cast("string")
    new_cols = []
    for c in columns:
        expr = F.col(f"old_{c}")
        for no, name in reversed(choices[c]):
            expr = F.when(chosen == no, F.col(name)).otherwise(expr)
        new_cols.append(expr.cast(target.schema[c].dataType).alias(f"new_{c}"))
    # Whether the row stays in the table, from the clause number alone: filters on it
    # are pushed below these projections and should not carry the condition chain.
    code = F.coalesce(chosen, F.lit(0))
    inserts = [no for no, c in all_clauses.items() if isinstance(c, Insert)]
    updates = [no for no, c in all_clauses.items() if isinstance(c, (Update, UpdateBySource))]
    keep = F.when(F.col(_T_PRESENT), code.isin([0, *updates])).otherwise(code.isin(inserts) if inserts else F.lit(False))
    classified = stage1.select(
        *[F.col(f"key_{k}") for k in key],
        F.col(MATCH),
        chosen.alias(CLAUSE),
        keep.alias(KEEP),
        action.alias(ACTION),
        F.col(_T_PRESENT),
        *[F.col(f"old_{c}") for c in columns],
        *new_cols,
    )
    return MergeResult(classified=classified, columns=columns, key=key)


def merge_mutable_columns(target: DataFrame, source: DataFrame, key: Sequence[str], mutable: Sequence[str]) -> MergeResult:
    """A full sync in which updates may touch only ``mutable`` columns.

    Source-only keys are inserted with all source values, target-only keys are
    deleted, and a matched key is updated when any mutable column differs
    (null-safe); other target columns keep their values.
    """
    changed = any_differs((tgt(c), src(c)) for c in mutable)
    return merge(
        target,
        source,
        key,
        matched=[Update({c: src(c) for c in mutable}, when=changed)],
        not_matched=[Insert()],
        not_matched_by_source=[DeleteBySource()],
    )


def align(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target and source side by side per key, as flat columns.

    Columns: the key, ``in_target`` and ``in_source`` flags, ``t_<col>`` for every
    target column and ``s_<col>`` for every source column. One full outer join; use
    it for computations that compare several merge outcomes of the same inputs.
    """
    key = list(key)
    joined = _join(target, source, key)
    cols = [F.coalesce(tgt(k), src(k)).alias(k) for k in key]
    cols += [F.coalesce(F.col(_T_PRESENT), F.lit(False)).alias("in_target"), F.coalesce(F.col(_S_PRESENT), F.lit(False)).alias("in_source")]
    cols += [tgt(c).alias(f"t_{c}") for c in target.columns]
    cols += [src(c).alias(f"s_{c}") for c in source.columns]
    return joined.select(*cols)
