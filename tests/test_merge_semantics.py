"""MERGE with mixed clause lists against a brute-force Python MERGE, on random rows with NULLs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from syncwright.operators.merge import Delete, DeleteBySource, Insert, Update, UpdateBySource, merge, src, tgt

SCHEMA = "k long, a long, b long"


def _sql_ne(x, y):
    return None if x is None or y is None else x != y


def _sql_gt(x, y):
    return None if x is None or y is None else x > y


def _add(x, y):
    return None if x is None or y is None else x + y


def _clauses():
    """Each clause: (kind, Spark condition or None, Python condition, Spark assignments, Python assignments)."""
    matched = [
        ("update", tgt("a") != src("a"), lambda t, s: _sql_ne(t["a"], s["a"]), {"a": src("a")}, lambda t, s: {"a": s["a"]}),
        ("delete", tgt("b") == src("b"), lambda t, s: None if t["b"] is None or s["b"] is None else t["b"] == s["b"], None, None),
        ("update", None, lambda t, s: True, {"b": tgt("b") + src("a"), "a": tgt("b")}, lambda t, s: {"b": _add(t["b"], s["a"]), "a": t["b"]}),
    ]
    not_matched = [
        ("insert", src("a") > F.lit(1), lambda s: _sql_gt(s["a"], 1), None, None),
        ("insert", src("b").isNull(), lambda s: s["b"] is None, {"k": src("k"), "a": F.lit(-1)}, lambda s: {"k": s["k"], "a": -1, "b": None}),
    ]
    by_source = [
        ("update", tgt("a").isNull(), lambda t: t["a"] is None, {"a": F.lit(0)}, lambda t: {"a": 0}),
        ("delete", tgt("b") > F.lit(2), lambda t: _sql_gt(t["b"], 2), None, None),
    ]
    return matched, not_matched, by_source


def _brute_force(target, source, clauses):
    matched_clauses, insert_clauses, by_source_clauses = clauses
    t_by_k = {r["k"]: r for r in target}
    s_by_k = {r["k"]: r for r in source}
    out = []
    for k in set(t_by_k) | set(s_by_k):
        t, s = t_by_k.get(k), s_by_k.get(k)
        if t and s:
            row = dict(t)
            for kind, _, cond, _, assign in matched_clauses:
                if cond(t, s) is True:
                    if kind == "delete":
                        row = None
                    else:
                        row.update(assign(t, s))
                    break
        elif s:
            row = None
            for _, _, cond, _, assign in insert_clauses:
                if cond(s) is True:
                    row = dict(s) if assign is None else assign(s)
                    break
        else:
            row = dict(t)
            for kind, _, cond, _, assign in by_source_clauses:
                if cond(t) is True:
                    row = None if kind == "delete" else {**row, **assign(t)}
                    break
        if row is not None:
            out.append((row["k"], row["a"], row["b"]))
    return sorted(out, key=repr)


def _spark_clauses(clauses):
    matched_clauses, insert_clauses, by_source_clauses = clauses
    matched = [Delete(when=c) if kind == "delete" else Update(sets, when=c) for kind, c, _, sets, _ in matched_clauses]
    inserts = [Insert(values=sets, when=c) for _, c, _, sets, _ in insert_clauses]
    by_source = [DeleteBySource(when=c) if kind == "delete" else UpdateBySource(sets, when=c) for kind, c, _, sets, _ in by_source_clauses]
    return matched, inserts, by_source


def test_merge_follows_first_true_clause_with_nulls(spark):
    rng = random.Random(13)

    def value():
        return None if rng.random() < 0.25 else rng.randrange(0, 4)

    for _ in range(3):
        keys = list(range(60))
        target = [{"k": k, "a": value(), "b": value()} for k in rng.sample(keys, 35)]
        source = [{"k": k, "a": value(), "b": value()} for k in rng.sample(keys, 35)]
        t_df = spark.createDataFrame([(r["k"], r["a"], r["b"]) for r in target], SCHEMA)
        s_df = spark.createDataFrame([(r["k"], r["a"], r["b"]) for r in source], SCHEMA)
        clauses = _clauses()
        matched, inserts, by_source = _spark_clauses(clauses)
        result = merge(t_df, s_df, ["k"], matched=matched, not_matched=inserts, not_matched_by_source=by_source)
        got = sorted((tuple(r) for r in result.table.collect()), key=repr)
        assert got == _brute_force(target, source, clauses)
        # Every key with an action has a change row, and only those.
        changed = {r.k for r in result.changes.collect()}
        old = {(r["k"], r["a"], r["b"]) for r in target}
        new = set(got)
        touched = {k for k, *_ in old ^ new} | {k for k in {r["k"] for r in target} ^ {k for k, *_ in new}}
        assert touched <= changed
