"""Exact ranked search: the best documents for each of a set of query texts, by weighted terms.

Both sides form a hierarchy. A node holds, for each term, the largest value that any text below it
has. The product of two such nodes bounds the score of every pair below them, so a batch of
documents is skipped for a batch of queries when that bound is under the weakest score that still
counts for them. Nothing that could be among the results is skipped.

Each task keeps its best documents per query; these few rows are merged by Spark. Queries are taken
in blocks of bounded size, and each block reads all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

FAN = 8  # children of a node
BATCH = FAN**3  # documents under one tree
CELLS = 1 << 23  # values of one side held at a time: terms times texts
ROUNDING = 1 + 1e-9  # sums of rounded products may fall short of the exact bound by less

# Digits, letters (A-Z as a-z) and everything beyond ASCII belong to terms; other bytes part them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(TERM_BYTES).split() if text else []


def _levels(rows: np.ndarray) -> list[np.ndarray]:
    """The rows, then the maxima of every eight rows of the level before, up to a single row."""
    levels = [rows]
    while len(levels[-1]) > 1:
        below = levels[-1]
        below = levels[-1] = np.pad(below, ((0, -len(below) % FAN), (0, 0)))
        levels.append(below.reshape(-1, FAN, below.shape[1]).max(axis=1))
    return levels


class _Search:
    """The best ``top`` documents for each query among those offered so far."""

    def __init__(self, weights: list[dict[int, int]], size: int, top: int):
        self.weights = [(np.fromiter(w.keys(), int), np.fromiter(w.values(), np.int64)) for w in weights]
        self.top = top
        self.best: list[list[tuple]] = [[] for _ in weights]
        rows = np.zeros((len(weights), size))
        for row, (columns, values) in zip(rows, self.weights):
            row[columns] = values
        self.queries = _levels(rows)
        self.weakest = np.full(FAN ** (len(self.queries) - 1), np.inf)  # of the places without a query
        self.weakest[: len(weights)] = 1  # a document without a common term is no result

    def offer(self, ids: list, rows: np.ndarray) -> None:
        """Compare documents, given as term values, with all queries; the most promising come first."""
        order = np.argsort(-(rows @ self.queries[-1][0]), kind="stable")
        self.ids, self.documents = [ids[i] for i in order], _levels(rows[order])
        self._visit(len(self.documents) - 1, 0, 1, len(self.queries) - 1, 0, 1)

    def _visit(self, level: int, start: int, end: int, q_level: int, q_start: int, q_end: int) -> None:
        """Compare nodes of one level of either tree, then the children of the pairs that may hold a result."""
        bounds = self.documents[level][start:end] @ self.queries[q_level][q_start:q_end].T * ROUNDING
        width = FAN**q_level
        weakest = self.weakest[q_start * width : q_end * width].reshape(-1, width).min(axis=1)
        for row, column in zip(*np.nonzero(bounds >= weakest)):
            node, query = start + int(row), q_start + int(column)
            if level or q_level:
                below = (level - 1, node * FAN, node * FAN + FAN) if level else (0, node, node + 1)
                q_below = (q_level - 1, query * FAN, query * FAN + FAN) if q_level else (0, query, query + 1)
                self._visit(*below, *q_below)
            elif bounds[row, column] >= self.weakest[query]:
                self._score(node, query)

    def _score(self, document: int, query: int) -> None:
        columns, values = self.weights[query]
        score = int(self.documents[0][document, columns].astype(np.int64) @ values)
        doc_id, best = self.ids[document], self.best[query]
        found = (score, -math.inf if doc_id is None else -doc_id, document, doc_id)
        if score and len(best) < self.top:
            heappush(best, found)
        elif score and found[:2] > best[0][:2]:
            heapreplace(best, found)
        if len(best) == self.top:
            self.weakest[query] = max(1, best[0][0])


def _statistics(docs: DataFrame, known: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, their terms in all, and how many documents hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                found = terms(text.as_py())
                filled, total = filled + bool(found), total + len(found)
                holding.update(known.intersection(found))
        sums = [(None, filled), (b"", total), *holding.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*sums), (pa.binary(), pa.int64()))], ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {None if r["term"] is None else bytes(r["term"]): r["n"] for r in sums}
    return found.pop(None, 0), found.pop(b"", 0), found


def _blocks(queries: Iterable[Row]) -> Iterator[list[tuple]]:
    """(place, id, terms) of the queries that have terms, in blocks of at most CELLS values."""
    block, known = [], set()
    for place, (query_id, text) in enumerate(queries):
        found = set(terms(text))
        if block and len(known | found) * (len(block) + 1) > CELLS:
            yield block
            block, known = [], set()
        if found:
            block.append((place, query_id, found))
            known |= found
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple], top: int, result: str) -> DataFrame:
    columns = {term: i for i, term in enumerate(sorted(set().union(*(found for _, _, found in block))))}
    filled, total, holding = _statistics(docs, frozenset(columns))
    weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding.get(t, 0) + 1))) for t in columns}
    # Queries that share their rarest terms become neighbours in the tree.
    block = sorted(block, key=lambda query: sorted(((holding.get(t, 0), t) for t in query[2])))
    weights = [{columns[t]: weight[t] for t in found} for _, _, found in block]
    height = max(1, min(BATCH, CELLS // len(columns)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Search(weights, len(columns), top)
        ids, rows = [], np.zeros((height, len(columns)))
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = terms(text.as_py())
                counts = Counter(filter(columns.__contains__, found))
                if counts:
                    times = np.fromiter(counts.values(), np.int64, len(counts))
                    length = 100 - 90 + 90 * len(found) * filled // total
                    rows[len(ids), [columns[t] for t in counts]] = 1_000_000_000 * times // (1000 * times + 8 * length)
                    ids.append(doc_id)
                if len(ids) == height:
                    state.offer(ids, rows)
                    ids, rows = [], np.zeros((height, len(columns)))
        if ids:
            state.offer(ids, rows[: len(ids)])
        found = [(place, query_id, doc_id, score) for (place, query_id, _), best in zip(block, state.best) for score, _, _, doc_id in best]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], t) for i, t in enumerate(types)], ["place", "item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, result)


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query text.

    ``docs`` has columns doc_id and text, ``queries`` item_id and text; further columns are ignored.
    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case. Let N be the
    documents that have a term, L their terms with repeats, n those of one document, and df the
    documents that hold a term. The score sums, over the different terms of the query,
    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8m)) with m = 10 + (90 n N div L).

    Returns item_id, rank from 1, doc_id and score. Equal scores rank by doc_id, a null id last.
    Null texts and texts without terms find nothing and aren't found. Each row of ``queries`` is a
    query of its own, also if its id repeats.
    """
    spark = docs.sparkSession
    result = "place long, item_id long, doc_id long, score long"
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = queries.select("item_id", F.col("text").cast("binary")).toLocalIterator()
    found = [_search_block(docs, block, top, result) for block in _blocks(rows)]
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    merged = reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], result)
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest in wording to each item of ``benchmark``."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
