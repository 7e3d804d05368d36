"""Approximate nearest neighbours by navigable small-world graphs, one per shard.

Each shard holds a bounded number of vectors in layers: every layer links its vectors to near but
diverse neighbours, and each higher layer holds a random fraction of the one below. A search
walks from the top layer down. Vectors are ordered so that a layer is the first so many of
them, and its links are one flat array. The shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.frames import stored

LINKS = 16  # per vector in the upper layers, twice as many in the lowest
SHARD = 4096  # vectors in a shard, on average
BEAM = 64  # candidates that a search keeps
BATCH = 256  # vectors inserted, or queries searched, at a time
QUERIES = 4096  # at most so many, on average, meet a shard in one task

INDEX = "dims int, shard int, sizes array<int>, links binary, vectors binary, ids array<array<long>>"


def diverse(near: np.ndarray, similar: np.ndarray, vectors: np.ndarray, links: int) -> np.ndarray:
    """Choose links from candidates (rows of ids, best first, -1 for none).

    A candidate is taken when it is nearer to the vector itself than to all taken before, which
    keeps links in several directions. Free places go to the nearest of the others.
    """
    rows, width = near.shape
    if rows > BATCH:
        return np.concatenate([diverse(near[i : i + BATCH], similar[i : i + BATCH], vectors, links) for i in range(0, rows, BATCH)])
    among = np.einsum("rid,rjd->rij", vectors[near], vectors[near])
    taken, closest = np.zeros(near.shape, bool), np.full(near.shape, -np.inf)
    for j in range(width):
        taken[:, j] = (near[:, j] >= 0) & (similar[:, j] > closest[:, j]) & (taken.sum(axis=1) < links)
        closest = np.where(taken[:, j : j + 1], np.maximum(closest, among[:, j]), closest)
    order = np.argsort(np.where(near < 0, 2, ~taken), axis=1, kind="stable")[:, :links]
    chosen = np.take_along_axis(near, order, 1)
    return np.pad(chosen, ((0, 0), (0, links - chosen.shape[1])), constant_values=-1)


def walk(queries: np.ndarray, start: np.ndarray, links: np.ndarray, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Search one layer for all queries at once: ids and similarities of the nearest found, best first."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column is for -1
    seen[:, -1] = True
    near = np.full((len(queries), beam), -1)
    similar = np.full(near.shape, -np.inf)
    open_ = np.zeros(near.shape, bool)
    new = start
    while True:
        fresh = ~seen[rows, new]
        seen[rows, new] = True
        scores = np.where(fresh, np.einsum("qmd,qd->qm", vectors[new], queries), -np.inf)
        near, similar, open_ = (np.concatenate(x, axis=1) for x in ((near, np.where(fresh, new, -1)), (similar, scores), (open_, fresh)))
        order = np.argsort(-similar, axis=1, kind="stable")[:, :beam]
        near, similar, open_ = (np.take_along_axis(x, order, 1) for x in (near, similar, open_))
        if not open_.any():
            return near, similar
        next_ = np.argsort(~open_, axis=1, kind="stable")[:, :4]  # the four nearest that are still open
        going = np.take_along_axis(open_, next_, 1)
        open_[rows, next_] = False
        new = np.where(going[:, :, None], links[np.take_along_axis(near, next_, 1)], -1).reshape(len(queries), -1)
        new = np.sort(new, axis=1)  # a vector reached twice in one step counts once
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1


def build(vectors: np.ndarray, seed: int = 5) -> tuple[list[int], list[np.ndarray]]:
    """Layers over unit vectors, from the lowest up: the size and the links of each."""
    count = len(vectors)
    levels = np.sort((-np.log(np.random.default_rng(seed).random(count)) / np.log(LINKS)).astype(int))[::-1]
    sizes = [int((levels >= level).sum()) for level in range(int(levels[0]) + 1)]
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        width = LINKS if len(layers) < len(sizes) - 1 else 2 * LINKS
        links = np.full((size, width), -1)
        for begin in range(0, size, BATCH):
            new = np.arange(begin, min(size, begin + BATCH))
            batch = vectors[new]
            inside = batch @ batch.T
            np.fill_diagonal(inside, -np.inf)
            order = np.argsort(-inside, axis=1, kind="stable")[:, : min(BEAM, len(new) - 1)]
            near, similar = new[order], np.take_along_axis(inside, order, 1)
            if begin:
                start = _enter(batch, layers, vectors)
                found = walk(batch, np.where(start < begin, start, 0), links[:begin], vectors, BEAM)
                near, similar = np.concatenate([near, found[0]], axis=1), np.concatenate([similar, found[1]], axis=1)
                order = np.argsort(-similar, axis=1, kind="stable")[:, :BEAM]
                near, similar = np.take_along_axis(near, order, 1), np.take_along_axis(similar, order, 1)
            if not near.shape[1]:
                continue
            links[new] = diverse(near, similar, vectors, width)
            _link_back(links, new, vectors)
        layers.append(links)
    return sizes, layers[::-1]


def _link_back(links: np.ndarray, new: np.ndarray, vectors: np.ndarray) -> None:
    """Make the links of new vectors mutual, choosing anew where a vector has too many."""
    source, target = np.repeat(new, links.shape[1]), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("id,id->i", vectors[source], vectors[target]), target))
    source, target = source[order], target[order]
    ends, first, number = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, number)
    width = links.shape[1]
    nearest = place < width
    incoming = np.full((len(ends), width), -1)
    incoming[np.repeat(np.arange(len(ends)), number)[nearest], place[nearest]] = source[nearest]
    near = np.sort(np.concatenate([links[ends], incoming], axis=1), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    similar = np.where(near >= 0, np.einsum("emd,ed->em", vectors[near], vectors[ends]), -np.inf)
    order = np.argsort(-similar, axis=1, kind="stable")
    links[ends] = diverse(np.take_along_axis(near, order, 1), np.take_along_axis(similar, order, 1), vectors, width)


def _enter(queries: np.ndarray, upper: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """Where to enter a layer: the nearest found in the layers above it, given from the top down."""
    start = np.zeros((len(queries), 1), int)
    for links in upper:
        start = walk(queries, start, links, vectors, 4)[0]
    return start


def search(queries: np.ndarray, layers: list[np.ndarray], vectors: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Positions of the nearest vectors found for each unit query, best first, -1 for none."""
    found = []
    for begin in range(0, len(queries), BATCH):
        batch = queries[begin : begin + BATCH]
        found.append(walk(batch, _enter(batch, layers[:0:-1], vectors), layers[0], vectors, beam)[0])
    return np.concatenate(found)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with their largest components near 1, by powers of two: squares of tiny ones would vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) that have a direction, in double precision, with their length."""
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return typed.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0)).withColumn("dims", F.size("embedding"))


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard over all usable ``vectors``.

    Equal vectors are indexed once, with the ``copies`` smallest of their ids: more could never be
    among the nearest, and a vector with many copies would fill the graph.
    """
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("rank", rank).where(F.col("rank") <= copies)
    different = stored(few.groupBy("dims", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "different-vectors")
    shards = max(1, -(-different.count() // SHARD))

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        original = np.stack(rows["embedding"].to_numpy())
        order = np.argsort([i[0] for i in rows["ids"]], kind="stable")
        order = order[np.random.default_rng(3).permutation(len(order))]
        original = original[order]
        sizes, layers = build(_unit(_scaled(original)))
        links = b"".join(layer.astype(np.int32).tobytes() for layer in layers)
        return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "sizes": [sizes], "links": [links], "vectors": [original.tobytes()], "ids": [[list(i) for i in rows["ids"].iloc[order]]]})

    placed = different.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    return stored(placed.groupBy("dims", "shard").applyInPandas(index, INDEX), "vector-index")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest of ``vectors`` to each of ``queries`` (both vec_id, embedding), by cosine.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; equal scores
    go to the smaller vec_id. A query never finds its own id. Vectors that are null or zero, or hold
    null or non-finite components, take no part, and only vectors of the same length are compared.
    """
    index = build_index(usable(vectors), count + 1)
    asked = usable(queries).distinct()
    parts = max(1, -(-asked.count() // QUERIES))
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    split = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def find(shard: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        result = []
        if len(shard) and len(wanted):
            row = shard.iloc[0]
            original = _scaled(np.frombuffer(row["vectors"]).reshape(-1, row["dims"]))
            links, layers = np.frombuffer(row["links"], np.int32), []
            for level, size in enumerate(row["sizes"]):
                width = LINKS if level else 2 * LINKS
                layers.append(links[: size * width].reshape(size, width))
                links = links[size * width :]
            asked_for = _scaled(np.stack(wanted["embedding"].to_numpy()))
            norms = np.linalg.norm(original, axis=1)
            for query, own, found in zip(asked_for, wanted["vec_id"], search(_unit(asked_for), layers, _unit(original)), strict=True):
                found = found[found >= 0][: count + 4]
                cosines = original[found] @ query / (norms[found] * np.linalg.norm(query))
                result += [(own, vec, score) for at, score in zip(found, cosines, strict=True) for vec in row["ids"][at] if vec != own]
        return pd.DataFrame(result, columns=["query_id", "vec_id", "score"])

    keys = ("dims", "shard", "part")
    found = spread.groupBy(*keys).cogroup(split.groupBy(*keys)).applyInPandas(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
