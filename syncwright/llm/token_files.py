"""Token ids in Parquet files made for selective reading.

Documents are written in the order of their ids, one list of token ids per row. Token ids are
dictionary-encoded and the sorted id and position columns delta-encoded. Row groups and pages
have a set size, and Parquet's page indexes tell a reader which pages hold which documents, so
that one document or one metadata column can be read without the rest.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from syncwright.llm.chunks import ChunkEncoder
from syncwright.llm.frames import documents
from syncwright.llm.memory import released
from syncwright.session import checkpoint_root

SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"


SLICE = 500  # documents whose ids a task holds at a time


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> ChunkEncoder:
    """Encoder of a byte-level BPE tokenizer given as JSON; a worker keeps it between tasks, without the pieces it remembers."""
    library, characters = Tokenizer.from_str(tokenizer), byte_characters()
    tokenize, space = library.model.tokenize, characters[ord(" ")]
    packed = {i: struct.pack("<I", i) for i in library.get_vocab().values()}

    def encode(word: str) -> bytes:
        if word.isascii() and word.isprintable():  # all but the space stand for themselves
            tokens = tokenize(word.replace(" ", space))
        else:
            tokens = tokenize(word.encode("utf-8", "replace").decode("latin-1").translate(characters))
        return b"".join([packed[t.id] for t in tokens])

    return ChunkEncoder(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer; ``end_id`` follows every document.
    A null or empty text gives the end id alone; a null doc_id comes first; rows with equal
    ids follow each other. Each range of ids is one file, or shard, and rows know how many ids
    precede them in their shard.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end, before = text_encoder(tokenizer), struct.pack("<I", end_id), 0
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            ids = [encode_text(t.as_py()) + end for t in batch["text"]]
            lengths = np.fromiter((len(i) // 4 for i in ids), np.int64, len(ids))
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["shard"], pa.array(before + offsets[:-1]), pa.array(lengths), tokens], ["doc_id", "shard", "shard_start", "n_tokens", "tokens"])
            before += int(offsets[-1])

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = in_order.withColumn("shard", F.spark_partition_id()).mapInArrow(lambda batches: released(encode(batches), text_encoder(tokenizer).forget), SCHEMA)
    sorted_columns = {f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "shard_start", "n_tokens")}
    rows.write.options(
        **{"parquet.writer.version": "v2", "parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes), "compression": "zstd"},
        **sorted_columns,
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the token files; selecting columns and filtering on doc_id reads only those parts."""
    return spark.read.schema(SCHEMA).parquet(path)


def positions(spark: SparkSession, path: str) -> DataFrame:
    """How many token ids precede each shard, read from the small columns alone."""
    totals = read_token_files(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return totals.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        values, offsets = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "shard", "shard_start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write every document's token ids and read position, count and checksum back from the files."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = path or f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, root), path, tokenizer, end_id=2)
    rows = read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    return rows.join(positions(spark, path), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
