"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed hashes the words at some positions of a window and ignores the others, so that
passages with a few replaced words still share hashes. Where a document and a benchmark item
share one, the words around the hit are compared position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.frames import documents, free_name, stored
from syncwright.llm.words import hashing, window_hashes, word_hashes

# Positions that count in a window; a replaced word spoils only the masks that use its position.
MASKS = ((0, 1, 2, 4, 5, 8), (0, 2, 3, 6, 7, 8), (0, 1, 3, 5, 7, 8))
SPAN = 9
WINDOW = 16  # words compared around a hit, fewer for shorter items
AGREEMENT = 0.8  # share of them that must be equal
FILTER_BITS = 1 << 25

SEEDS = "item_id long, position int, seed long"


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for number, mask in enumerate(MASKS):
        found = window_hashes(words, mask) + np.uint64(number)
        yield np.arange(len(found)), found


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of the benchmark (item_id, text) with its item and position."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                for at, found in _seeds(word_hashes(text.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(at), pa.int64()), pa.array(at, pa.int32()), pa.array(found.view(np.int64))], ["item_id", "position", "seed"])

    return benchmark.select("item_id", "text").mapInArrow(hashing(seeds), SEEDS)


def _filter_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits per seed."""
    return seeds & np.uint64(FILTER_BITS - 1), (seeds >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds: 4 MB, however many seeds there are."""
    low, high = F.col("seed").bitwiseAND(FILTER_BITS - 1), F.shiftrightunsigned("seed", 32).bitwiseAND(FILTER_BITS - 1)
    bits = seeds.select(F.explode(F.array(low, high)).alias("bit"))
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint8)


def _may_contain(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    a, b = _filter_bits(seeds)
    hit = np.flatnonzero(table[a >> np.uint64(3)] >> (a & np.uint64(7)).astype(np.uint8) & 1)
    b = b[hit]
    return hit[(table[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]


REGIONS = "doc_id long, first_word long, words array<long>, hits array<struct<position:long,seed:long>>"


def seeded_regions(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Stretches of ``docs`` (doc_id, text) that hold possible benchmark seeds, with their surroundings."""

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text.as_py())
                hits = [(int(i), int(found[i].view(np.int64))) for _, found in _seeds(words) for i in _may_contain(table, found)]
                hits.sort()
                begin = 0
                for end in range(1, len(hits) + 1):
                    if end == len(hits) or hits[end][0] - hits[end - 1][0] > WINDOW:
                        start, stop = max(0, hits[begin][0] - WINDOW), hits[end - 1][0] + SPAN + WINDOW
                        rows.append((doc.as_py(), start, words[start:stop].view(np.int64), [{"position": p, "seed": s} for p, s in hits[begin:end]]))
                        begin = end
            columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([("position", pa.int64()), ("seed", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "first_word", "words", "hits"])

    return docs.select("doc_id", "text").mapInArrow(hashing(regions), REGIONS)


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best window of an item laid over a region: its place in the region, its length and equal words.

    ``shift`` is the place in the region of the item's first word; it may lie before the region.
    """
    begin, end = max(0, shift), min(len(words), shift + len(item))
    equal = words[begin:end] == item[begin - shift : end - shift]
    length = min(WINDOW, len(item))
    if len(equal) < length:
        return begin, length, int(equal.sum())
    sums = np.convolve(equal, np.ones(length, int), "valid")
    best = int(sums.argmax())
    return begin + best, length, int(sums[best])


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that ``docs`` (doc_id, text) share with ``benchmark`` (item_id, text).

    Returns one row per document and item: doc_id, item_id, first_word (its position in the
    document), compared and equal (numbers of words). At least 80 % of 16 words in a row must be
    equal and in place, or of the whole item where it is shorter. Case and white space don't count.
    Items of fewer than 9 words are too short to be told from ordinary phrases and match nothing;
    nor do null or empty texts. Rows without an id take part and keep their null.
    """
    seeds = stored(benchmark_seeds(benchmark).distinct(), "benchmark-seeds")
    regions = stored(seeded_regions(docs, seed_filter(seeds)).withColumn("region", F.monotonically_increasing_id()), "seeded-regions")
    hits = regions.select("region", "first_word", F.explode("hits").alias("hit")).select("region", "first_word", "hit.*")
    shift = (F.col("hits.position") - F.col("first_word") - F.col("seeds.position")).cast("int").alias("shift")
    laid = hits.alias("hits").join(seeds.alias("seeds"), "seed").select("region", "item_id", shift).distinct()

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            items = {text: word_hashes(text).view(np.int64) for text in rows["text"].unique()}
            found = [best_overlap(w, items[t], s) for w, t, s in zip(rows["words"], rows["text"], rows["shift"], strict=True)]
            at, compared, equal = np.array(found, np.int64).reshape(-1, 3).T
            result = rows[["doc_id", "item_id"]].assign(first_word=rows["first_word"] + at, compared=compared, equal=equal)
            yield result[equal >= AGREEMENT * compared]

    both = laid.join(benchmark.select("item_id", "text"), "item_id").join(regions.select("region", "doc_id", "first_word", "words"), "region")
    found = both.select("doc_id", "item_id", "first_word", "words", "text", "shift").mapInPandas(hashing(verify), "doc_id long, item_id long, first_word long, compared long, equal long")
    best = F.max(F.struct(F.col("equal") / F.col("compared"), "compared", -F.col("first_word"), "equal")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best")["col3"]).alias("first_word"), "best.compared", "best.equal")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a passage with the benchmark, columns unchanged.

    Texts decide, not ids, so rows without an id or with a repeated one are judged on their own.
    """
    key = free_name(docs, "text_hash")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    found = overlaps(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return overlaps(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
