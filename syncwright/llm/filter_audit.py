"""What each quality filter removes by itself, after others, and in every order.

Filters overlap: a document that one filter removes may fail another too, so a filter's count
depends on its place in the chain. Documents are counted once per combination of failed filters.
All orders then follow from those counts: what a chain leaves depends only on the set of its
filters, not on their order, so 32 sets answer all 120 orders of five filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEW_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
COUNTED = ["words", "different", "capitals", "symbols"]


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTED]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    """Words (runs of anything but ASCII white space), different words, capitals and symbols of texts in UTF-8."""
    rows = []
    for text in texts:
        words = text.split()
        rows.append((len(words), len(set(words)), *(len(text) - len(text.translate(None, found)) for found in (CAPITALS, SYMBOLS))))
    return pd.DataFrame(rows, columns=COUNTED)


def _removals(cells: pd.DataFrame, counts: list[str], filters: int) -> list[list[int]]:
    """What remains of ``counts`` under each set of filters (sets and failures are bit masks).

    The walk turns one filter on or off at a time, in Gray-code order. Each combination of failures
    counts how many of its filters are on and is out while that number isn't zero.
    """
    masks, sizes = cells["failed"].tolist(), cells[counts].to_numpy().tolist()
    active = [0] * len(masks)
    left = [sum(column) for column in zip(*sizes)]
    states = [left] * (1 << filters)
    on = 0
    for step in range(1, 1 << filters):
        toggled = step & -step
        on ^= toggled
        change = 1 if on & toggled else -1
        for cell, mask in enumerate(masks):
            if mask & toggled:
                active[cell] += change
                if active[cell] == (change + 1) // 2:  # just failed for the first filter, or for none any more
                    left = [a - change * b for a, b in zip(left, sizes[cell])]
        states[on] = left
    return states


def _orders(part: object, cells: pd.DataFrame, filters: list[str], labels: list[str]) -> Iterator[tuple]:
    """One row per order of the filters and step, see ``interactions``."""
    states = _removals(cells, ["rows", *labels], len(filters))
    bit = {name: 1 << i for i, name in enumerate(filters)}
    failing = {f: int(cells["rows"][cells["failed"] & bit[f] != 0].sum()) for f in filters}
    alone = {f: int(cells["rows"][cells["failed"] == bit[f]].sum()) for f in filters}
    steps, total = [], dict.fromkeys(filters, 0)
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bit[name]
            removed, *lost = (a - b for a, b in zip(states[before], states[after]))
            total[name] += removed
            steps.append((part, "".join(order), step, name, states[after][0], removed, *lost))
            before = after
    for part, order, step, name, kept, removed, *lost in steps:
        yield (part, order, step, kept, removed, failing[name] - removed, alone[name], *lost, total[name])


def interactions(rows: DataFrame, part: str, filters: list[str], labels: list[str]) -> DataFrame:
    """How the filters interact, per value of ``part``, order of all filters, and step.

    ``rows`` holds a boolean column per filter (true: the row fails it) and per label; nulls count
    as false. Filters have names of one letter, and ``filter_order`` spells an order. Columns, all
    within the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (rows that fail its
    filter but were removed earlier), ``unique_fails`` (rows that fail only this filter),
    ``<label>_lost`` (removed rows with the label) and ``shapley`` (what the filter removes, summed
    over all orders). An empty table gives no rows.

    Rows are counted per part and combination before any exchange, so a large part is no burden,
    and each task gets at most 2^filters counts of a part.
    """
    bits = [F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)]
    ones = [F.sum(F.when(F.col(name), 1).otherwise(0)).alias(name) for name in labels]
    cells = rows.groupBy(F.col(part).alias("part"), reduce(lambda a, b: a + b, bits).alias("failed")).agg(F.count("*").alias("rows"), *ones)
    counted = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in labels], "shapley"]
    columns = ["part", "filter_order", "step", *counted]
    kind = rows.schema[part].dataType.simpleString()
    schema = f"part {kind}, filter_order string, step int, " + ", ".join(f"{c} long" for c in counted)

    def every_order(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(_orders(key[0], group, filters, labels)), columns=columns)

    return cells.groupBy("part").applyInPandas(every_order, schema)


def quality_failures(docs: DataFrame) -> DataFrame:
    """Documents with the filters they fail: doc_id, part (the language) and columns A to E.

    A: fewer than 100 words. B: less than 80 % of the words are different ones. C: more than 10 %
    of the characters are capitals A-Z. D: any of # $ % & * |. E: a document with a smaller id has
    the same text; a null id counts as the largest. A null text is an empty one, a null language an
    empty string. Further columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("same"),
        F.char_length(text).cast("long").alias("chars"),
        _counts(text.cast("binary")).alias("n"),
    )
    # The first document of each text is found by its id, so a text with many copies fills no task.
    first = found.groupBy(F.col("same").alias("copied")).agg(F.min("doc_id").alias("first_id"))
    same_row = (F.col("same") == F.col("copied")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return found.join(first, same_row, "left").select(
        "doc_id",
        "part",
        (F.col("n.words") < FEW_WORDS).alias("A"),
        (100 * F.col("n.different") < MIN_DISTINCT_PERCENT * F.col("n.words")).alias("B"),
        (100 * F.col("n.capitals") > MAX_CAPITALS_PERCENT * F.col("chars")).alias("C"),
        (F.col("n.symbols") > 0).alias("D"),
        F.col("copied").isNull().alias("E"),
    )


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of five quality filters over ``documents``, with the good and toxic ones lost."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id")
    marked = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return interactions(quality_failures(docs).join(marked, "doc_id", "left"), "part", list("ABCDE"), ["good", "toxic"])
