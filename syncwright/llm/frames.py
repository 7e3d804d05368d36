"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.session import checkpoint_root


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ids and texts of the ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    This cuts the lineage without keeping data on executors, so a lost executor costs
    no more than the tasks it was running.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or the first numbered variant of it that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in chain([base], (f"{base}_{i}" for i in count(1))) if n.lower() not in taken)


def text_sample(texts: DataFrame, by: str | None, size: int, excerpt: int) -> list[tuple]:
    """At most ``size`` different texts per value of ``by``, each cut to ``excerpt`` characters.

    Takes the texts with the smallest hashes, so the sample is the same on every run and
    copies of one text count once. ``texts`` has a column ``text`` and, unless it is None,
    the column ``by``. Returns (by, text) pairs; the driver receives no more than
    ``size * excerpt`` characters per value.
    """
    label = F.col(by) if by else F.lit("")
    rows = texts.select(label.alias("label"), F.xxhash64("text").alias("h"), "text").where("text IS NOT NULL AND label IS NOT NULL")
    spread = 1 << 20
    totals = rows.groupBy("label").agg(F.count_distinct("h").alias("texts")).collect()
    share = F.lit(0)
    for r in totals:
        share = F.when(F.col("label") == r["label"], F.lit(max(1, min(spread, 4 * size * spread // r["texts"])))).otherwise(share)
    few = rows.where(F.pmod("h", F.lit(spread)) < share).select("label", F.substring("text", 1, excerpt).alias("text"), "h").distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("h", "text"))
    kept = few.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("label", "rank").collect()
    return [(r["label"], r["text"]) for r in kept]


def span_text(spans: str) -> Column:
    """A column of (kind, start, end) spans as ``kind:start:end`` items, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: str, kind: str) -> Column:
    """How many spans of a kind a column of (kind, start, end) spans holds."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
