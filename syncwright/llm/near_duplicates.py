"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles. Its sketch deals the shingles' hashes into
buckets and keeps, of each bucket's smallest hash, the number of leading zeros and the first
bits after them. Documents that agree on all registers of some band become candidates, an
estimate of their similarity from the registers discards most chance hits, and the full
shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.components import connected
from syncwright.llm.frames import documents, stored
from syncwright.llm.words import hashing, shingles

WORDS = 5
SIMILARITY = 75  # per cent of the union that two documents must share
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BLOCK = 512  # documents in a block of a large bucket
BLOCK_SHINGLES = 1_000_000  # that they hold together, about
COLUMNS = 4096  # shingles that are counted at once
BAND = 4  # registers of 16 bits in a band: together one 64-bit key
HASH_BITS = 64 - BUCKET_BITS
BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(HASH_BITS)
# The order in which an empty bucket looks at the others for a value to borrow.
PROBES = np.argsort(np.random.default_rng(11).random((BUCKETS, BUCKETS)), axis=1)

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set of hashes: a 16-bit register per bucket.

    Borrowing fills the buckets of small sets, always from the same ones for equal values, so
    that two registers agree with the probability of the sets' similarity at any size.
    """
    first = np.searchsorted(hashes, BUCKET_STARTS)
    smallest = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (smallest >> np.uint64(HASH_BITS) == np.arange(BUCKETS, dtype=np.uint64))
    fraction, exponent = np.frexp((smallest & np.uint64((1 << HASH_BITS) - 1)).astype(np.float64))
    mantissa = np.maximum((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    values = ((HASH_BITS - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa
    if not filled.all():
        values = values[np.where(filled, np.arange(BUCKETS), PROBES[np.arange(BUCKETS), filled[PROBES].argmax(axis=1)])]
    return values


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated similarity of pairs of sketches (rows), less the expected chance agreement.

    Registers of different hashes agree now and then, as they keep only a few bits. The
    correction is the usual approximation of that share for sets of the given sizes.
    """
    agreeing = (a == b).mean(axis=1)
    ratio = size_a / size_b
    chance = 0.17 * 2.0**-MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return (agreeing - chance) / (1 - chance)


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, set fingerprint (two numbers) and sketch of each row of ``docs`` (doc_id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, bands = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), WORDS)
                sizes.append(len(found))
                a.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                b.append(int(np.bitwise_xor.reduce(found * (found | np.uint64(1))).view(np.int64)) if len(found) else 0)
                bands.append(registers(found).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(hashing(sketch), SKETCH)


def _sizes_fit(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def promising(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs (a, b) whose set sizes and estimated similarity allow a link.

    The estimate may fall short by 4.5 standard errors of a pair that is just similar enough, so
    true links are kept.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = [batch[c].to_numpy() for c in ("size_a", "size_b")]
            rows = [batch[c].flatten().to_numpy().view(np.uint16).reshape(-1, BUCKETS) for c in ("bands_a", "bands_b")]
            error = np.sqrt(SIMILARITY / 100 * (1 - SIMILARITY / 100) / np.minimum(BUCKETS, np.minimum(*size)))
            kept = estimate(*rows, *size) >= SIMILARITY / 100 - 4.5 * error
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    def side(name: str) -> DataFrame:
        return sketched.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("bands").alias(f"bands_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(_sizes_fit(F.col("size_a"), F.col("size_b"))).mapInArrow(near, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            kept = []
            for a, text_a, text_b in zip(*(batch[c] for c in ("a", "text_a", "text_b")), strict=True):
                if a != last:  # rows come in the order of a
                    last, left = a, shingles(text_a.as_py(), WORDS)
                right = shingles(text_b.as_py(), WORDS)
                common = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(100 * common >= SIMILARITY * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def side(name: str) -> DataFrame:
        return docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(hashing(similar), "a long, b long")


def joining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join the rows (doc_id, component, text) wherever similar ones are in different components.

    All rows are compared by their full shingle sets, but each yields one link at most.
    """
    rows = pa.Table.from_batches(batches)
    sets = [shingles(text.as_py(), WORDS) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), holders > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds @ holds.T
    similar = (common > 0) & (100 * common >= SIMILARITY * (sizes[:, None] + sizes - common))
    np.fill_diagonal(similar, True)

    first, before = np.arange(len(sets)), None
    while not np.array_equal(first, before):
        before, first = first, np.where(similar, first, len(sets)).min(axis=1)
    doc_id, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
    kept = component != component[first]
    yield pa.RecordBatch.from_arrays([pa.array(doc_id[first[kept]]), pa.array(doc_id[kept])], ["a", "b"])


def remaining(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between components that share a bucket: ``placed`` has band, key, doc_id, component and n_shingles.

    Buckets of up to three documents are left out, as their smallest and largest ids were
    compared with all others. A large bucket is dealt into blocks, and each two of its blocks are
    compared in a group of their own, so memory is bounded and no pair becomes a row. The
    comparisons still grow with the square of such a bucket.
    """
    members = F.struct(F.count("doc_id"), F.min("doc_id"), F.max("doc_id"), F.bit_xor(F.xxhash64("doc_id"))).alias("members")
    blocks = F.ceil(F.greatest(F.count("doc_id") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    blocks = F.least(blocks, F.count("doc_id")).cast("int").alias("blocks")
    ends = [F.min("component").alias("low"), F.max("component").alias("high"), F.count("doc_id").alias("n")]
    apart = placed.groupBy("band", "key").agg(members, blocks, *ends).where("low < high AND n > 3")
    apart = apart.groupBy("members").agg(F.min(F.struct("band", "key", "blocks")).alias("bucket")).select("bucket.*")  # bands often share buckets
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = placed.join(apart, ["band", "key"]).select("band", "key", "doc_id", "component", "blocks", block.alias("block"))
    others = F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE array_remove(sequence(0, blocks - 1), block) END")
    dealt = dealt.withColumn("other", F.explode(others)).withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
    dealt = stored(dealt.select("band", "key", "x", "y", "doc_id", "component"), "apart").join(texts, "doc_id")
    return dealt.groupBy("band", "key", "x", "y").applyInArrow(lambda rows: pa.Table.from_batches(hashing(joining)(rows.to_batches())), "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicates of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when they share 75 % of their different shingles of five words; a
    shorter text is one shingle. The component is the smallest doc_id reachable by links.
    Texts that are null or hold no words are linked with nothing. Rows with the same doc_id
    count as one document and stay or go together; rows without an id stay on their own.

    Equal sets are grouped first and only one document stands for them. In each bucket of a
    band, all documents are compared with the smallest and the largest id; buckets that these
    links leave apart are then compared in whole blocks, so no link that could join two groups is
    lost, and a large group never yields all its pairs.
    """
    sketched = stored(sketches(docs), "sketches")
    with_words = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = with_words.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("same"))
    member = stored(with_words.select("doc_id", "set_a", "set_b").join(first, ["set_a", "set_b"]).select("doc_id", "same").distinct(), "equal-sets")
    single = with_words.join(member.where("doc_id = same").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    single = stored(single.select("doc_id", "n_shingles", "bands"), "set-sketches")
    texts = docs.select("doc_id", "text").join(single.select("doc_id"), "doc_id", "left_semi")

    banded = single.select("doc_id", F.posexplode("bands").alias("band", "key"))
    ends = banded.groupBy("band", "key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = stored(banded.join(ends, ["band", "key"]), "shared-bands")
    to_ends = shared.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("doc_id").alias("b")), F.struct(F.col("doc_id").alias("a"), F.col("high").alias("b")))).alias("p")).select("p.*")
    tried = stored(promising(to_ends.where("a < b").distinct(), single), "candidates")
    links = stored(confirmed(tried, texts), "links")
    groups = connected(links)

    placed = shared.select("band", "key", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    more = stored(remaining(placed.join(single.select("doc_id", "n_shingles"), "doc_id"), texts), "links")
    if not more.isEmpty():
        groups = connected(links.union(more))

    found = member.join(groups.withColumnRenamed("node", "same"), "same", "left").select("doc_id", F.coalesce("component", "same").alias("component_id"))
    component = F.coalesce(F.col("component_id"), F.col("doc_id"))
    result = sketched.select("doc_id", "n_shingles").join(found.groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "doc_id", "left")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near-duplicates alone, columns unchanged."""
    others = near_duplicates(docs.select("doc_id", "text")).where("NOT kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, root))
