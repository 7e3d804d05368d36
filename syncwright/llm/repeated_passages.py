"""Removes passages of 50 bytes or more that an earlier document holds too.

Sorting the suffixes of all texts brings equal strings together. Not every suffix is needed: each
50-byte string has an anchor, the position in it whose next 12 bytes have the smallest hash. Equal
strings have equal anchors, so it is enough to sort the suffixes that start at anchors, about one
position in 20, and to keep the bytes before them.

1. Tasks turn their documents into sorted runs of suffixes. A run stores, per suffix, only what
   differs from the one before it, and each different suffix once. Runs are cut by the hash of the
   first 12 bytes and exchanged. Different texts around a very frequent 12-byte string share a part.
2. Each part is merged by a loser tree that remembers how many bytes each suffix shares with the
   last one it gave out, and compares only what follows them.
3. Along the merged order, shared lengths show which strings are equal, so the first document of
   each string and the bytes that others must drop.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH = 50  # bytes of a string that counts as repeated
GRAM = 12  # bytes that choose an anchor
BEFORE = LENGTH - GRAM  # the furthest that a string starts before its anchor
RUN_BYTES = 1 << 23  # text in a run, and on average in a part
SLICE = 1 << 18  # text whose anchors are found at a time
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, with evenly spread bits
FACTOR = np.uint64(0x100000001B3)  # odd, and larger than a byte
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which counts as the largest


def _hashes(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the 12 bytes from each position on, for all positions that have them."""
    grams = np.zeros(len(text) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = (grams * FACTOR) ^ text[i : len(grams) + i]
    grams = (grams ^ (grams >> np.uint64(31))) * MULTIPLIER
    return (grams ^ (grams >> np.uint64(29))) * MULTIPLIER >> np.uint64(32)


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of each 50-byte string: the first place of the smallest hash in it."""
    width = BEFORE + 1
    places = (hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.pad(places, (0, -len(places) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    strings = len(hashes) - BEFORE
    return (np.minimum(to_end[:strings], from_start[BEFORE : BEFORE + strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _shared(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the row before it; 0 for the first."""
    different = np.ones((len(rows), rows.shape[1] + 1), bool)
    different[1:, :-1] = rows[1:] != rows[:-1]
    shared = different.argmax(axis=1)
    shared[:1] = 0
    return shared


def _most_shared(shared: np.ndarray) -> np.ndarray:
    """The most that each row shares with either neighbour, and so with any row."""
    return np.maximum(shared, np.append(shared[1:], 0))


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays), 7)


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The first bytes of all numbers, then the second ones, and so on: the high ones hardly differ."""
    return np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T)


def _numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _order(rows: np.ndarray) -> np.ndarray:
    """The order of byte rows."""
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def _rows(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors in some joined texts: (place, hash, document, nearest and furthest start before it).

    Neighbouring strings of a document with one anchor form a row. The text is searched in slices, which
    may cut a row in two.
    """
    found = []
    for begin in range(0, len(text) - LENGTH, SLICE):
        hashes = _hashes(text[begin : begin + SLICE + LENGTH - 1])
        anchors = _anchors(hashes)
        starts = np.arange(begin, begin + len(anchors))
        owner = np.searchsorted(ends, starts, "right")
        inside = starts + LENGTH <= np.append(ends, 0)[owner]
        starts, anchors, owner = starts[inside], anchors[inside], owner[inside]
        new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))[: len(starts)])
        last = np.append(new[1:], len(starts)) - 1
        at = anchors[new] + begin
        found.append((at, hashes[anchors[new]], owner[new], at - starts[last[: len(new)]], at - starts[new]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _run(documents: list[tuple[int, int, bytes]], parts: int) -> Iterator[tuple[int, bytes]]:
    """The sorted anchor suffixes of some documents (id, text hash, text) as one packed run per part."""
    text = np.frombuffer(b"".join([t for _, _, t in documents]) + bytes(LENGTH), np.uint8)
    ends = np.cumsum([len(t) for _, _, t in documents])
    at, hashes, owner, nearest, furthest = _rows(text, ends)
    after = sliding_window_view(text, LENGTH)[at] * (np.arange(LENGTH) < LENGTH - nearest[:, None])
    before = sliding_window_view(np.append(np.zeros(BEFORE, np.uint8), text), BEFORE)[at][:, ::-1] * (np.arange(BEFORE) < furthest[:, None])
    part = (hashes % np.uint64(parts)).astype(">u4").view(np.uint8).reshape(-1, 4)
    rows = np.concatenate([part, after, before, nearest[:, None], furthest[:, None]], axis=1, dtype=np.uint8, casting="unsafe")
    order = _order(rows)
    rows, at, owner = rows[order], at[order], owner[order]
    at = at - np.append(0, ends)[owner]
    fresh = np.append(True, _as_strings(rows)[1:] != _as_strings(rows)[:-1])
    row_of = np.cumsum(fresh) - 1
    rows = rows[fresh]
    cuts = np.flatnonzero(np.append(True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)))
    ids, texts = np.array([d[0] for d in documents]), np.array([d[1] for d in documents])
    for start, end in zip(cuts, np.append(cuts[1:], len(rows))):
        number = int.from_bytes(rows[start, :4].tobytes())
        here = rows[start:end, 4:]
        after, before, nearest, furthest = np.split(here, [LENGTH, LENGTH + BEFORE, LENGTH + BEFORE + 1], axis=1)
        shared = _shared(after)
        tails = after[np.arange(LENGTH) >= shared[:, None]]
        lead = before[np.arange(BEFORE) < furthest]
        span = slice(*np.searchsorted(row_of, [start, end]))
        used, local = np.unique(owner[span], return_inverse=True)
        copies = np.bincount(row_of[span] - start)
        places = map(_planes, (copies, local, at[span]))
        yield number, _packed(shared.astype(np.uint8), tails, lead, nearest.ravel(), furthest.ravel(), ids[used], texts[used], *places)


def _unpacked(run: bytes) -> tuple[np.ndarray, ...]:
    """(shared, after, before, nearest, furthest, ids, texts, row, document, at) of a packed run."""
    shared, tails, lead, nearest, furthest, ids, texts, *planes = pickle.loads(zstandard.decompress(run))
    copies, document, at = map(_numbers, planes)
    after = np.zeros((len(shared), LENGTH), np.uint8)
    after[np.arange(LENGTH) >= shared[:, None]] = tails
    for column in range(LENGTH):  # shared bytes are those of the last row that has its own
        own = np.maximum.accumulate(np.where(shared <= column, np.arange(len(shared)), 0))
        after[:, column] = after[own, column]
    before = np.zeros((len(shared), BEFORE), np.uint8)
    before[np.arange(BEFORE) < furthest[:, None]] = lead
    return shared, after, before, nearest, furthest, ids, texts, np.repeat(np.arange(len(shared)), copies), document, at


def merged(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of equally long strings by a loser tree.

    Each run holds its strings and how many bytes each shares with the one before it. Returns the
    run that each string of the merged order comes from, and what it shares with its predecessor.
    Two strings that share different lengths with the last one given out are ordered by these
    lengths alone; otherwise only the bytes behind the shared ones are compared.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    unset = 1 << 30  # shared by places of the tree that no run has reached; beats every string
    loser, length = [size] * size, [unset] * size  # per inner node: the run that lost there, and what it shares
    heads = [b""] * (size + 1)
    steps = [zip(*run) for run in runs] + [iter(())] * (size - len(runs))
    sources, lengths = [], []
    waiting = list(range(size))
    run = waiting.pop()
    while True:
        heads[run], shared = next(steps[run], (b"", -1))  # -1: the run has ended, every string beats it
        node = (size + run) >> 1
        while node:
            known = length[node]
            if known > shared:
                loser[node], run = run, loser[node]
                length[node], shared = shared, known
            elif known == shared:
                other = loser[node]
                mine, theirs = heads[run][shared:], heads[other][shared:]
                length[node] = shared + len(mine) - ((int.from_bytes(mine) ^ int.from_bytes(theirs)).bit_length() + 7) // 8
                if theirs < mine:
                    loser[node], run = run, other
            node >>= 1
        if shared == unset:
            run = waiting.pop()
        elif shared < 0:
            return sources, lengths
        else:
            sources.append(run)
            lengths.append(shared)


def _earliest(after: np.ndarray, before: np.ndarray, nearest: np.ndarray, furthest: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """For each distance from string to anchor, the smallest id that holds each row's string there.

    ``after`` says what each row, in sorted order, shares with the one before it; the other arguments
    are the bytes before the anchors, the distances that each row covers, and its own smallest id.
    """
    rank = _order(before)
    lead = _shared(before[rank])
    left = np.empty(len(rank), np.int64)
    for distance in range(BEFORE + 1):
        # Strings are equal if both sides of the anchor are.
        left[rank] = np.cumsum(lead < distance)
        here = np.flatnonzero((nearest <= distance) & (distance <= furthest))
        key = (np.cumsum(after < LENGTH - distance) * (len(rank) + 1) + left)[here]
        order = np.argsort(key)
        begins = np.flatnonzero(np.diff(key[order], prepend=-1))
        earliest = np.full(len(rank), NO_ID)
        if len(here):
            earliest[here[order]] = np.repeat(np.minimum.reduceat(first[here[order]], begins), np.diff(begins, append=len(here)))
        yield earliest


def _repeats(runs: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(id, text hash, start, end) of what documents repeat, from all runs of a part."""
    sources, after = (np.array(x, np.int64) for x in merged([(_as_strings(r[1]).tolist(), r[0].tolist()) for r in runs]))
    sorted_rows = np.argsort(np.argsort(sources, kind="stable"))  # a run's rows keep their order
    rows_before, documents_before = (np.cumsum([0, *(len(r[i]) for r in runs)]) for i in (0, 5))
    before, nearest, furthest, ids, texts, at = (np.concatenate([r[i] for r in runs]) for i in (2, 3, 4, 5, 6, 9))
    row = np.concatenate([r[7] + offset for r, offset in zip(runs, rows_before)])
    owner = np.concatenate([r[8] + offset for r, offset in zip(runs, documents_before)])
    first = np.full(len(sources), NO_ID)
    np.minimum.at(first, row, ids[owner])

    # Only rows that share enough bytes on both sides with any others, or have several documents, can repeat.
    rank = _order(before)
    lead = np.empty(len(rank), np.int64)
    lead[rank] = _most_shared(_shared(before[rank]))
    candidates = np.flatnonzero((_most_shared(after) + lead[sorted_rows] >= LENGTH) | (np.bincount(row, minlength=len(rank)) > 1)[sorted_rows])
    kept = sorted_rows[candidates]
    new_row = np.full(len(rank), -1)
    new_row[kept] = np.arange(len(kept))
    found = np.flatnonzero(new_row[row] >= 0)
    row, owner, at = new_row[row[found]], owner[found], at[found]
    if not len(kept):
        return ids[:0], texts[:0], at, at
    between = np.append(0, candidates[:-1] + 1)
    after = np.minimum.reduceat(after[: candidates[-1] + 1], between)

    low, high = np.full(len(row), LENGTH), np.full(len(row), -1)
    for distance, earliest in enumerate(_earliest(after, before[kept], nearest[kept], furthest[kept], first[kept])):
        seen = earliest[row] < ids[owner]
        low[seen & (low == LENGTH)] = distance
        high[seen] = distance
    found = np.flatnonzero(high >= 0)
    return ids[owner[found]], texts[owner[found]], at[found] - high[found], at[found] - low[found] + LENGTH


def _group(ids: np.ndarray, texts: np.ndarray, groups: int) -> np.ndarray:
    """The group that a document belongs to; ``_group_column`` states the same for Spark."""
    return (ids ^ texts) % groups


def _group_column(groups: int) -> Column:
    return F.pmod(F.col("id").bitwiseXOR(F.col("text_hash")), F.lit(groups))


def _repeated_spans(docs: DataFrame, parts: int) -> DataFrame:
    """Which bytes lie in a string that an earlier document holds: packed arrays (id, text hash, start, end) by group."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for values in zip(*(batch.column(c) for c in ("id", "text_hash", "text"))):
                waiting.append(tuple(v.as_py() for v in values))
                size += len(waiting[-1][2])
                if size >= RUN_BYTES:
                    yield from rows(waiting)
                    waiting, size = [], 0
        if waiting:
            yield from rows(waiting)

    def rows(documents: list[tuple]) -> Iterator[pa.RecordBatch]:
        for part, run in _run(documents, parts):
            yield pa.RecordBatch.from_pydict({"part": [part], "run": [run]}, pa.schema([("part", pa.int64()), ("run", pa.binary())]))

    def merge(part: pa.Table) -> pa.Table:
        ids, texts, starts, ends = _repeats([_unpacked(run.as_py()) for run in part.column("run")])
        group = _group(ids, texts, parts)
        order = np.lexsort((starts, texts, ids, group))
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
        spans = [_packed(*(_planes(x[rows]) for x in (ids, texts, starts, ends - starts))) for rows in np.split(order, cuts[1:]) if len(rows)]
        return pa.table({"group": pa.array(group[order][cuts], pa.int64()), "spans": pa.array(spans, pa.binary())})

    long_enough = docs.where(F.octet_length("text") >= LENGTH).select("id", "text_hash", "text")
    runs = long_enough.mapInArrow(sort, "part long, run binary").repartition(parts, "part")
    return runs.groupBy("part").applyInArrow(merge, "group long, spans binary")


def _kept(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What remains of a text without the spans (start, length), and how many runs of bytes were removed."""
    kept, end, removed = [], 0, 0
    for start, length in sorted(spans):
        if start > end or not removed:
            removed += 1
            kept.append(text[end:start])
        end = max(end, start + length)
    return b"".join([*kept, text[end:]]), removed


@F.pandas_udf(T.BinaryType())
def _compressed(texts: pd.Series) -> pd.Series:
    return texts.map(zstandard.ZstdCompressor(level=3).compress)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents as doc_id, n_bytes, n_spans and ``kept``: the text in UTF-8 without repeated passages.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller
    doc_id. All strings are judged on the texts as given, and none crosses documents; ``n_spans``
    counts the removed runs of bytes. ``kept`` is binary, since a passage can start within a
    character. A null text is an empty one. A null doc_id counts as larger than all others; rows with
    equal ids don't affect one another. Further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    given = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text")
    )
    parts = 1 + (given.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RUN_BYTES

    def remove(documents: pa.Table, found: pa.Table) -> pa.Table:
        spans = defaultdict(list)
        for packed in found.column("spans"):
            for doc_id, text_hash, *span in zip(*(_numbers(p).tolist() for p in pickle.loads(zstandard.decompress(packed.as_py())))):
                spans[doc_id, text_hash].append(span)
        rows = []
        for doc_id, key, text_hash, text in zip(*(documents.column(c) for c in ("doc_id", "id", "text_hash", "text"))):
            text = zstandard.decompress(text.as_py())
            kept, removed = _kept(text, spans.get((key.as_py(), text_hash.as_py()), []))
            rows.append((doc_id.as_py(), len(text), removed, kept))
        names, types = ("doc_id", "n_bytes", "n_spans", "kept"), (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, zip(*rows), types)})

    texts = given.select("doc_id", "id", "text_hash", _compressed("text").alias("text"), _group_column(parts).alias("group"))
    grouped = texts.groupBy("group").cogroup(_repeated_spans(given, parts).groupBy("group"))
    return grouped.applyInArrow(remove, "doc_id long, n_bytes long, n_spans long, kept binary")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each text in ``documents`` repeats an earlier one, and a digest of what remains."""
    kept = without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
