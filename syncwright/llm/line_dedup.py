"""Repeated lines across documents, exact and with one word changed.

Lines are sequences of words. Two lines within one edit (a word replaced, inserted or removed)
become equal once the right word is deleted from either or both. So every line emits a hashed key
for each such deletion, equal keys are joined, and the edit distance of the pairs is verified.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.frames import documents, free_name, stored

MIN_WORDS = 8  # shorter lines must be equal: one word is too much of them


def lines(docs: DataFrame) -> DataFrame:
    """The non-blank lines of ``docs`` (doc_id, text) with their place and comparison key.

    Lines are compared without case and outer white space. ``place`` orders lines by document and
    position; the text's hash in it tells apart documents that share an id.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    plain = split.withColumn("line", F.lower(F.trim("line"))).where("line != ''")
    place = F.struct("doc_id", "text_hash", "line_no").alias("place")
    return plain.select(place, "line", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def _halves(words: Column) -> Column:
    """Keys of a line's first and last words: one edit leaves at least one of them as it is.

    The number of words is a power of two of at most half the line, so that lines whose lengths
    differ by one agree on it; at a power of two the next smaller number is used as well.
    """
    half = F.pow(F.lit(2), F.floor(F.log2(words / 2))).cast("int")

    def ends(count: Column) -> list[Column]:
        first, last = (F.call_function("substring_index", F.col("line"), F.lit(" "), c) for c in (count, -count))
        return [F.xxhash64(F.lit("first"), count, first), F.xxhash64(F.lit("last"), count, last)]

    both = F.array(*ends(half))
    return F.when(words == 2 * half, F.concat(both, F.array(*ends((half / 2).cast("int"))))).otherwise(both)


def _comparable(found: DataFrame) -> DataFrame:
    """The different long lines that share their first or last words with another one."""
    words = F.size(F.split("line", " "))
    keys = found.withColumn("words", words).where(F.col("words") >= MIN_WORDS).select("h1", "h2", F.explode(_halves(F.col("words"))).alias("key"))
    several = keys.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low != high").select("key")
    return keys.join(several, "key", "left_semi").select("h1", "h2").distinct()


def _variants(distinct: DataFrame) -> DataFrame:
    """A key for every deletion of one word from each line, and one for the line as a whole.

    ``partner`` names the kind of key to pair with: a deletion that keeps its position pairs with
    the same one elsewhere (a replaced word), any other deletion with whole lines (an inserted word).
    Keys depend on the order of the words that are left, so all lines of a key are within one edit of
    those it is paired with, and the earliest of them can stand for all.
    """
    words, count = F.col("words"), F.size("words")

    def combined(hashes: Column | str) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))

    # A removed word moves the later ones up by one. From one removal to the next, only the word between them moves.
    own, moved = F.transform("words", lambda w, i: F.xxhash64(i, w)), F.transform(F.slice("words", 2, count), lambda w, i: F.xxhash64(i, w))
    steps = F.zip_with(F.slice("own", 1, count - 1), "moved", lambda a, b: a.bitwiseXOR(b))
    left = F.aggregate(steps, F.array(combined("moved")), lambda done, step: F.array_append(done, F.element_at(done, -1).bitwiseXOR(step)))
    sums = distinct.withColumn("words", F.split("line", " ")).withColumns({"own": own, "moved": moved}).withColumns({"placed": combined("own"), "left": left})

    def key(partner: str, own: str, hashed: Column) -> Column:
        return F.struct(F.lit(partner).alias("partner"), F.lit(own).alias("kind"), hashed.alias("key"))

    replaced = F.transform(words, lambda w, i: key("cut", "cut", F.xxhash64(F.lit("replaced"), count, i, F.col("placed").bitwiseXOR(F.xxhash64(i, w)))))
    removed = F.transform("left", lambda h: key("whole", "cut", F.xxhash64(F.lit("removed"), count - 1, h)))
    whole = F.array(key("cut", "whole", F.xxhash64(F.lit("removed"), count, F.col("placed"))))
    return sums.select("place", F.explode(F.concat(replaced, removed, whole)).alias("v")).select("place", "v.*")


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two different word arrays are one replaced, inserted or removed word apart."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")  # from 1

    def after(words: Column, skipped: Column) -> Column:
        return F.slice(words, differ + skipped, F.size(words) + 1)

    one, none = F.lit(1), F.lit(0)
    return (after(a, one) == after(b, one)) | (after(a, one) == after(b, none)) | (after(a, none) == after(b, one))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that repeat an earlier line, and that earlier line.

    Returns doc_id, text_hash, line_no, edits (0 or 1), first_doc_id and first_line_no. Earlier means
    a smaller doc_id, or a line further up in the same document; the earliest match is given, an
    equal line before one that differs. Lines of fewer than 8 words match only when equal. Null and
    empty texts and blank lines have no repeats, and equal rows get equal results.
    """
    found = lines(docs)
    first = stored(found.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("place").alias("copies")), "first-lines")
    near = stored(found.join(_comparable(found), ["h1", "h2"], "left_semi").groupBy("h1", "h2", "line").agg(F.min("place").alias("place")), "comparable-lines")

    variants = _variants(near)
    earliest = variants.groupBy("key", "kind").agg(F.min("place").alias("earlier"))
    pairs = variants.join(earliest.withColumnRenamed("kind", "partner"), ["key", "partner"]).where("earlier < place").select("place", "earlier").distinct()
    texts = near.select("place", "h1", "h2", F.split("line", " ").alias("words"))
    both = pairs.join(texts, "place").join(texts.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    edited = both.where(_within_one_edit(F.col("words"), F.col("earlier_words"))).groupBy("h1", "h2").agg(F.min("earlier").alias("earlier"))

    known = first.join(edited, ["h1", "h2"], "left").where("copies > 1 OR earlier IS NOT NULL")
    repeats = found.select("place", "h1", "h2").join(known, ["h1", "h2"]).where("place > first OR earlier IS NOT NULL")
    equal = F.col("place") > F.col("first")
    match = F.when(equal, F.col("first")).otherwise(F.col("earlier"))
    return repeats.select("place.*", F.when(equal, 0).otherwise(1).alias("edits"), match["doc_id"].alias("first_doc_id"), match["line_no"].alias("first_line_no"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, columns unchanged.

    Documents that had lines and keep none are removed; others stay, with null and empty texts as
    they are.
    """
    dropped, text_hash, repeated_id, repeated_hash = (free_name(docs, n) for n in ("dropped_lines", "text_hash", "repeated_id", "repeated_hash"))
    per_document = repeated_lines(docs.select("doc_id", "text")).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("line_nos"))
    per_document = per_document.select(F.col("doc_id").alias(repeated_id), F.col("text_hash").alias(repeated_hash), F.col("line_nos").alias(dropped))
    keyed = docs.withColumn(text_hash, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(repeated_id)) & (F.col(text_hash) == F.col(repeated_hash))
    joined = keyed.join(per_document, same, "left")
    # Both the set difference and the look-up by number take time in proportion to the lines.
    split = F.split("text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), dropped)
    kept = F.transform(F.array(split), lambda lines: F.array_join(F.transform(numbers, lambda no: F.get(lines, no)), "\n"))
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(kept[0])
    return joined.withColumn("text", text).where(F.col(dropped).isNull() | (F.trim("text") != "")).select(*docs.columns)


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, with the line it repeats."""
    return repeated_lines(documents(spark, root)).drop("text_hash")
