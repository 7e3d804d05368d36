"""A class-based bigram model of text: scores how likely a corpus makes each document.

Exchange clustering assigns words to classes so that classes predict each other well. A text's
probability is that of its sequence of classes, times that of each word within its class. The most
frequent words are exchanged one by one. Every other word then joins the class that fits the classes
of its own neighbours best, in sweeps over the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.frames import documents, in_fold, stored

ADDED = 0.1  # added to each word's count, so that unseen words have a probability
CLASSES = 32  # class 0 is the end of a text
SINGLE_WORDS = 511  # words that are exchanged one by one, which starts the classes
SWEEPS = 2  # over all other words
LOOKED_UP = 200_000  # frequent words that every task holds; others are joined
UNPLACED = CLASSES  # stands for the class of a neighbour that has none yet
SIDE = CLASSES + 1
SLICE = 2_000  # texts whose words are counted at once


def _words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(texts: DataFrame, flush: int = 500_000) -> DataFrame:
    """How often each word occurs in ``texts`` (text): word, n. A task holds ``flush`` words at most, and one text's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(_words(text.as_py()))
                if len(counts) > flush:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Codes(dict):
    """Numbers of the frequent words; other words get -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


@lru_cache(maxsize=1)
def _codes(frequent: bytes) -> _Codes:
    return _Codes((word, i) for i, word in enumerate(frequent.split()))


def encoded(docs: DataFrame, frequent: bytes) -> DataFrame:
    """``docs`` (doc_id, text) as ``codes`` of their words, -1 for each of the ``rare`` ones, with a unique ``row``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _codes(frequent)
        for whole in batches:
            for batch in _slices(whole):
                texts = [_words(text.as_py()) for text in batch["text"]]
                ends = np.cumsum([0, *map(len, texts)])
                words = list(chain.from_iterable(texts))
                found = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                rare = np.flatnonzero(found < 0)
                rare_words = pa.array([words[i] for i in rare], pa.binary())
                columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found)), pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends), pa.int32()), rare_words)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], ["doc_id", "codes", "rare"])

    rows = docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, codes array<int>, rare array<binary>")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")


def with_rare(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``encoded`` rows with ``found``: what ``known`` (word, class, n) holds about each rare word, in order.

    Words that are unknown have class -1 and n 0. Each of the joined words is rare, so none makes a hot key.
    """
    rare = rows.select("row", F.posexplode("rare").alias("i", "word")).join(known, "word", "left")
    item = F.struct("i", F.coalesce("class", F.lit(-1)).alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    return rows.join(rare.groupBy("row").agg(F.sort_array(F.collect_list(item)).alias("found")), "row", "left")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, SLICE) for i in range(0, batch.num_rows, SLICE))


def _sequence(batch: pa.RecordBatch, classes: np.ndarray, unknown: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of a batch's words, its classes with an end before and after each text, and the words' places there."""
    codes = batch["codes"].flatten().to_numpy()
    sizes = batch["codes"].value_lengths().to_numpy()
    own = np.append(classes, unknown)[codes]
    if "found" in batch.schema.names:
        rare = batch["found"].flatten().field("class").to_numpy()
        own[codes < 0] = np.where(rare < 0, unknown, rare)
    places = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes) + 1
    sequence = np.zeros(len(codes) + len(sizes) + 1, np.int64)
    sequence[places] = own
    return codes, sequence, places


def pair_counts(rows: DataFrame, classes: np.ndarray, unknown: int, size: int) -> np.ndarray:
    """How often each class follows each other one in ``rows``: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for whole in batches:
            for batch in _slices(whole):
                _, sequence, _ = _sequence(batch, classes, unknown)
                total += np.bincount(sequence[:-1] * size + sequence[1:], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(total[pairs])], ["pair", "n"])

    columns = [c for c in ("codes", "found") if c in rows.columns]
    found = rows.select(*columns).mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def neighbour_classes(rows: DataFrame, frequent: bytes, classes: np.ndarray) -> DataFrame:
    """How often each word has a neighbour of each class: word, code, and ``around``, a list of n * 2 * SIDE + place.

    Places below SIDE are classes of the word before, others those of the word after.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(list(_codes(frequent)), pa.binary())
        for whole in batches:
            for batch in _slices(whole):
                codes, sequence, places = _sequence(batch, classes, UNPLACED)
                rare = batch["rare"].flatten().dictionary_encode()
                words = codes.astype(np.int64)
                words[codes < 0] = rare.indices.to_numpy() + len(names)
                keys, n = np.unique(np.concatenate([words * 2 * SIDE + sequence[places - 1], words * 2 * SIDE + SIDE + sequence[places + 1]]), return_counts=True)
                owners, starts = np.unique(keys // (2 * SIDE), return_index=True)
                few = np.searchsorted(owners, len(names))
                word = pa.concat_arrays([names.take(pa.array(owners[:few])), rare.dictionary.take(pa.array(owners[few:] - len(names)))])
                around = pa.ListArray.from_arrays(pa.array(np.append(starts, len(keys)), pa.int32()), pa.array(n * 2 * SIDE + keys % (2 * SIDE)))
                yield pa.RecordBatch.from_arrays([word, pa.array(np.where(owners < len(names), owners, -1), pa.int32()), around], ["word", "code", "around"])

    columns = [c for c in ("codes", "rare", "found") if c in rows.columns]
    return rows.select(*columns).mapInArrow(count, "word binary, code int, around array<long>")


def best_classes(around: DataFrame, between: np.ndarray, single: np.ndarray) -> DataFrame:
    """The class of each word that makes its neighbours' classes most likely: word, code, class.

    ``between`` counts how often classes follow each other. Words with a class in ``single`` keep it.
    """
    moves = np.log(_moves(between))
    fits = np.zeros((2 * SIDE, CLASSES))
    fits[:CLASSES], fits[SIDE : SIDE + CLASSES] = moves, moves.T
    fits[:SIDE] -= np.log(between.sum(axis=0) + 1)  # each word has one before it, and shares its class with others

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, sizes = batch["around"].flatten().to_numpy(), batch["around"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            counts = np.bincount(row * 2 * SIDE + packed % (2 * SIDE), packed // (2 * SIDE), len(sizes) * 2 * SIDE).reshape(-1, 2 * SIDE)
            best = (counts @ fits[:, 1:]).argmax(axis=1) + 1
            codes = batch["code"].to_numpy()
            kept = (codes >= 0) & (codes < len(single))
            best[kept] = single[codes[kept]]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["code"], pa.array(best, pa.int32())], ["word", "code", "class"])

    lists = around.repartition("word").groupBy("word", "code").agg(F.flatten(F.collect_list("around")).alias("around"))
    return lists.mapInArrow(choose, "word binary, code int, class int")


def _moves(between: np.ndarray) -> np.ndarray:
    """The probability of each class after each other one."""
    share = (between.sum(axis=0) + 1) / (between.sum() + CLASSES)
    return (between + share) / (between.sum(axis=1, keepdims=True) + 1)


def _information(pairs: np.ndarray) -> float:
    """The part of the classes' log-likelihood that depends on the assignment."""

    def total(counts: np.ndarray) -> float:
        return float((counts * np.log(np.maximum(counts, 1))).sum())

    return total(pairs) - total(pairs.sum(axis=0)) - total(pairs.sum(axis=1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """The class of each unit: units move to the class that raises the likelihood most, until none moves.

    Unit 0 keeps class 0 to itself. Units start dealt out by frequency.
    """
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    order = order[order != 0]
    assigned = np.zeros(len(pairs), np.int64)
    assigned[order] = np.arange(len(order)) % (classes - 1) + 1
    member = np.eye(classes)[assigned]
    between = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            if not pairs[unit].any() and not pairs[:, unit].any():
                continue
            own = assigned[unit]
            member[unit] = 0
            after, before, itself = pairs[unit] @ member, pairs[:, unit] @ member, pairs[unit, unit]

            def place(c: int, sign: int, after=after, before=before, itself=itself) -> None:
                between[c] += sign * after
                between[:, c] += sign * before
                between[c, c] += sign * itself

            place(own, -1)
            gains = np.full(classes, -np.inf)
            for c in range(1, classes):
                place(c, 1)
                gains[c] = _information(between)
                place(c, -1)
            best = int(gains.argmax())
            best = best if gains[best] > gains[own] + 1e-6 else own
            place(best, 1)
            member[unit, best], assigned[unit] = 1, best
            moved += best != own
        if not moved:
            break
    return assigned


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs besides the words' counts. Only ``words`` grows with the corpus, and it stays in storage."""

    frequent: bytes  # words, most frequent first
    counts: np.ndarray  # of these words
    classes: np.ndarray  # of these words
    words: DataFrame = field(repr=False)  # all words with their class
    texts: int  # learned from
    tokens: int  # in them, with one end each
    different: int  # different tokens
    open_class: int  # the class with the most different words, to which unseen ones count
    moves: np.ndarray = field(repr=False)  # log10 probability of each class after each other one
    within: np.ndarray = field(repr=False)  # log10 of what a word's raised count is divided by, per class


def train(texts: DataFrame, counts: DataFrame) -> ClassModel:
    """A model of ``texts`` (text), given their ``word_counts``."""
    top = counts.orderBy(F.desc("n"), "word").limit(LOOKED_UP).toArrow()
    frequent, n = b" ".join(top["word"].to_pylist()), top["n"].to_numpy().astype(np.int64)
    rows = encoded(texts.select(F.lit(0).alias("doc_id"), "text"), frequent)

    # Units are the end of a text, the single words, and all other words, which have no class yet.
    singles = min(SINGLE_WORDS, len(n))
    units = np.minimum(np.arange(len(n)), singles) + 1
    pairs = pair_counts(rows.select("codes"), units, singles + 1, singles + 2)[:-1, :-1]
    assigned = exchange(pairs)
    member = np.eye(CLASSES)[assigned]
    between = member.T @ pairs @ member
    single = assigned[1:]
    classes = np.append(single, np.full(len(n) - singles, UNPLACED))

    placed = rows
    for sweep in range(SWEEPS):
        words = stored(best_classes(neighbour_classes(placed, frequent, classes), between, single), "word-classes")
        found = words.where("code >= 0").select("code", "class").toArrow()
        classes[found["code"].to_numpy()] = found["class"].to_numpy()
        placed = with_rare(rows.drop("doc_id"), words.select("word", "class", F.lit(0).alias("n")))
        placed = stored(placed, "placed-texts") if sweep + 1 < SWEEPS else placed
        between = pair_counts(placed, classes, UNPLACED, SIDE)[:CLASSES, :CLASSES]

    number = texts.count()
    occurrences, vocabulary = np.zeros(CLASSES), np.zeros(CLASSES)
    for of, total, different in counts.join(words, "word").groupBy("class").agg(F.sum("n"), F.count("n")).collect():
        occurrences[of], vocabulary[of] = total, different
    open_class = int(vocabulary[1:].argmax()) + 1
    occurrences[0], vocabulary[0] = number, 1
    within = np.log10(occurrences + ADDED * (vocabulary + 1))
    return ClassModel(frequent, n, classes, words, number, int(occurrences.sum()), int(vocabulary[1:].sum()) + (number > 0), open_class, np.log10(_moves(between)), within)


def scores(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Log10 probabilities of ``docs`` (doc_id, text) by words alone and by the class model.

    Returns doc_id, n_tokens, n_known, base_score and score. A text ends with one end token, so a
    null or empty text has that alone; repeated rows are scored each. Words outside the model's
    frequent ones are joined with ``counts`` and their classes.
    """
    known_logs, classes, open_class, moves, within = np.log10(model.counts + ADDED), model.classes, model.open_class, model.moves, model.within
    one, end = float(np.log10(model.tokens + ADDED * (model.different + 1))), float(np.log10(model.texts + ADDED))
    no_end = int(model.texts == 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _slices(whole):
                codes, sequence, places = _sequence(batch, classes, open_class)
                n = batch["found"].flatten().field("n").to_numpy()
                logs = np.append(known_logs, 0.0)[codes]
                logs[codes < 0] = np.log10(n + ADDED)
                unseen = np.zeros(len(codes), np.int64)
                unseen[codes < 0] = n == 0
                sizes = batch["codes"].value_lengths().to_numpy()
                text, rows = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
                steps = moves[sequence[:-1], sequence[1:]]
                last = np.cumsum(sizes + 1) - 1  # the step from each text's last word to its end
                placed = np.bincount(text, steps[places - 1] - within[sequence[places]], rows) + steps[last]
                counted, tokens = np.bincount(text, logs, rows), sizes.astype(np.int64) + 1
                known = tokens - np.bincount(text, unseen, rows).astype(np.int64) - no_end
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(tokens), pa.array(known), pa.array(counted + end - tokens * one), pa.array(counted + placed)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    rows = with_rare(encoded(docs, model.frequent), counts.join(model.words.select("word", "class"), "word"))
    return rows.select("doc_id", "codes", "found").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; ``held_out`` marks the rest."""
    docs = documents(spark, root)
    held_out = in_fold(F.col("doc_id"), 10, 0)
    training = docs.where(~held_out).select("text")
    counts = stored(word_counts(training), "word-counts")
    model = train(training, counts)
    found = scores(docs, model, counts)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
