"""Byte-level BPE from a file of ranked merges: encoding to ids and decoding back.

Each different word of a task's texts is split into bytes, and the neighbouring pair of the
lowest rank is merged until no pair has a rank. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.chunks import ChunkEncoder
from syncwright.llm.frames import documents, free_name
from syncwright.llm.memory import released

NO_RANK = 1 << 31
SHORT = 100  # bytes of a word


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64-coded piece and its rank."""
    with open(path, "rb") as file:
        return file.read()


class BytePairCodec:
    """Encodes and decodes by the ranks of a rank file's content."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())}
        self.pieces = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for piece, rank in self.ranks.items():
            self.pieces[rank] = piece
        self.encode = ChunkEncoder(self.merge)

    def merge(self, word: str) -> bytes:
        """The ids of one word, four little-endian bytes each."""
        data = word.encode("utf-8", "replace")
        ranks = self.ranks
        if data in ranks:
            return struct.pack("<I", ranks[data])
        ids = self._merge_short(data) if len(data) <= SHORT else self._merge_long(data)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge_short(self, data: bytes) -> list[int]:
        """Looks through all pairs for the lowest rank each time, which is fastest for few of them."""
        ranks = self.ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [ranks.get(data[i : i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < NO_RANK:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
        return [ranks[part] for part in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """Keeps the pairs in a heap, so that the time hardly grows faster than the word."""
        ranks = self.ranks
        size = len(data)
        following = list(range(1, size + 1))  # where each piece ends, by its start; -1: merged into another
        previous = list(range(-1, size - 1))
        pairs = [(ranks[data[i : i + 2]], i, i + 2) for i in range(size - 1) if data[i : i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, left, end = heappop(pairs)
            middle = following[left]
            if not 0 <= middle < end or following[middle] != end:
                continue  # one of the two has been merged since
            following[left], following[middle] = end, -1
            if end < size:
                previous[end] = left
            for start, stop in ((previous[left], end), (left, following[end] if end < size else 0)):
                if start >= 0 and (rank := ranks.get(data[start:stop])) is not None and stop > start:
                    heappush(pairs, (rank, start, stop))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[data[start : following[start]]])
            start = following[start]
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(content: bytes) -> BytePairCodec:
    """The codec of a rank file; a worker keeps it between tasks, without the words it remembers."""
    return BytePairCodec(content)


def round_trip(ranks: bytes) -> Column:
    """A function of a text column: its ids, as little-endian unsigned 32-bit integers, and the text they decode to.

    A null or empty text has no ids and decodes to an empty one.
    """

    @F.pandas_udf("ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(ranks)

        def rows(texts: pd.Series) -> pd.DataFrame:
            ids = [own.encode(t) for t in texts]
            return pd.DataFrame({"ids": ids, "decoded": [own.decode(i).decode("utf-8", "replace") for i in ids]})

        return released(map(rows, batches), own.encode.forget)

    return encode_and_decode


def with_round_trip(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the ids of each text and the text decoded from them.

    The new columns are called ``token_ids`` and ``decoded_text``, or free variants of these.
    """
    both, ids, decoded = (free_name(docs, name) for name in ("round_trip", "token_ids", "decoded_text"))
    found = docs.withColumn(both, round_trip(ranks)(F.col(text)))
    return found.withColumns({ids: F.col(both)["ids"], decoded: F.col(both)["decoded"]}).drop(both)


def digests(ranks: bytes) -> Column:
    """A function of a text column: token count, and digests of its ids and of the decoded bytes.

    The ids themselves stay in the task, which saves moving four bytes per token.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(ranks)

        def rows(texts: pd.Series) -> pd.DataFrame:
            found = []
            for text in texts:
                ids = own.encode(text)
                found.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return released(map(rows, batches), own.encode.forget)

    return digest


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return documents(spark, root).select("doc_id", digests(ranks)("text").alias("r")).select("doc_id", "r.*")
