"""Language identification by compression.

A text is compressed once per known language, each time with a zstandard dictionary that
holds raw text of that language. The language whose dictionary saves the most wins. When
the runner-up comes close, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.frames import free_name, in_fold, text_sample

UNDETERMINED = "und"
RESULT = "language string, score double, accepted boolean"
# Lower-case ASCII letters and bytes of other scripts stay; anything else separates words.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).islower() else 32 for b in range(256))


def train_dictionaries(labelled: DataFrame, texts: int = 100, excerpt: int = 320) -> dict[str, bytes]:
    """One dictionary per language from labelled rows (columns ``text`` and ``lang``).

    A dictionary holds at most ``texts`` different texts of ``excerpt`` characters, whatever
    the size of the input. Rows without text or language are ignored. No rows, no languages.
    """
    found: dict[str, list[bytes]] = {}
    for lang, text in text_sample(labelled, "lang", texts, excerpt):
        found.setdefault(lang, []).append(_letters(text))
    return {lang: b" ".join(parts) for lang, parts in sorted(found.items())}


def _letters(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY)


def classifier(dictionaries: dict[str, bytes], min_margin: float = 0.004, block: int = 1000, level: int = 5) -> Callable[[Column], Column]:
    """A function that maps a text column to (language, score, accepted).

    The whole text is compressed in blocks of ``block`` bytes, so that a long text is judged
    by the dictionaries all the way and not by its own repetitions. The score is the share of
    the runner-up's size that the best dictionary saves, from 0 to 1. Sizes are whole bytes,
    too coarse for a few words, so a close call is repeated with every dictionary in quarters
    and all sizes added. A text is accepted when its score reaches ``min_margin``. Texts that
    are null or hold no letter get the language ``und`` with score 0 and are never accepted;
    equal sizes go to the first language in alphabetical order.
    """

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_dict_id=False)

    def quarters(content: bytes) -> list[bytes]:
        step = max(8, -(-len(content) // 4))  # zstandard takes no shorter dictionary
        return [content[i : i + step].ljust(8) for i in range(0, len(content), step)]

    @F.pandas_udf(RESULT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        whole = {lang: [compressor(content.ljust(8))] for lang, content in dictionaries.items()}
        finer = {lang: [*whole[lang], *map(compressor, quarters(content))] for lang, content in dictionaries.items()}

        def best(blocks: list[bytes], by_language: dict) -> tuple[str, float]:
            sizes = sorted((sum(len(c.compress(b)) for b in blocks for c in cs), lang) for lang, cs in by_language.items())
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        def one(text: str | None) -> tuple[str, float, bool]:
            if text is None or not dictionaries or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            data = _letters(text)
            blocks = [data[i : i + block] for i in range(0, len(data), block)]
            lang, score = best(blocks, whole)
            if score < min_margin:
                lang, score = best(blocks, finer)
            return lang, score, score >= min_margin

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["language", "score", "accepted"])

    return classify


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", **options) -> DataFrame:
    """``docs`` with a struct column ``language_id`` (or a free variant of that name)."""
    return docs.withColumn(free_name(docs, "language_id"), classifier(dictionaries, **options)(F.col(text)))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose language is told with enough margin, columns unchanged."""
    name = free_name(docs, "language_id")
    return identify(docs, dictionaries, text, **options).where(F.col(name)["accepted"]).drop(name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    The dictionaries come from three quarters of the labelled documents; ``held_out`` marks
    the rest, on which accuracy can be measured.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    dictionaries = train_dictionaries(docs.where(~held_out).select("text", "lang"))
    found = identify(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language_id.language").alias("lang_pred"), "language_id.score", "language_id.accepted")
