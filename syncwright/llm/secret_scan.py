"""Secrets in texts: known formats, and strings that look random.

Known formats (assignments to a password or token, access keys, long hexadecimal strings)
are found by patterns. Other candidates are scored by two character Markov models, one
trained on random strings and one on ordinary identifiers and words. A candidate is a
secret when the log-likelihood ratio per character is high enough.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.frames import documents, span_count, span_text, text_sample

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
CODES = np.full(128, len(SYMBOLS), np.int64)
CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-", "0123456789abcdef", string.ascii_uppercase + "234567")

#: Log-likelihood ratio per character from which a string counts as random: nearly all random
#: strings score more, and identifiers in camel or snake case less.
MIN_RATIO = 1.0

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Secrets of known formats with their secret part, by position and then by kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def transition_logs(samples: list[str]) -> np.ndarray:
    """Log probabilities of each symbol after each other one, with add-one smoothing."""
    size = len(SYMBOLS) + 1  # the last row and column stand for a string's ends
    counts = np.ones((size, size))
    for s in samples:
        codes = CODES[np.frombuffer(f"\n{s}\n".encode(), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of random strings against ordinary ones, per character pair."""

    ratio: np.ndarray

    @staticmethod
    def train(secrets: list[str], ordinary: list[str]) -> SecretModel:
        """From labelled strings of the symbols A-Z, a-z, 0-9 and ``+/_=-``."""
        return SecretModel(transition_logs(secrets) - transition_logs(ordinary))

    def score(self, candidate: str) -> float:
        """Mean log-likelihood ratio per character: above 0 the string looks random."""
        codes = CODES[np.frombuffer(f"\n{candidate}\n".encode(), np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].sum()) / len(candidate)


def random_strings(number: int, seed: int = 7) -> list[str]:
    """Random strings over the alphabets that keys are commonly written in."""
    rng = random.Random(seed)
    return ["".join(rng.choices(ALPHABETS[i % len(ALPHABETS)], k=rng.randint(16, 64))) for i in range(number)]


def train_on(docs: DataFrame, texts: int = 2000, excerpt: int = 4000) -> SecretModel:
    """A model from at most ``texts`` different texts, each cut to ``excerpt`` characters.

    Strings that a known format marks as secret are samples of secrets, beside generated
    random strings; all other strings in the texts are samples of ordinary ones. An empty
    table leaves the generated strings alone.
    """
    secrets, ordinary = random_strings(5000), []
    for _, text in text_sample(docs.select("text"), None, texts, excerpt):
        for _, start, end, secret in reversed(pattern_spans(text)):
            secrets.append(re.sub(r"[^A-Za-z0-9+/_=-]", "", secret))
            text = f"{text[:start]} {text[end:]}"
        ordinary += WORD.findall(text)
    return SecretModel.train(secrets, ordinary)


def secret_spans(text: str | None, model: SecretModel, min_ratio: float) -> tuple[list[Span], list[Span]]:
    """Spans of known formats, and all spans with the random-looking strings added.

    A random-looking string that touches a known one is left out. A null text has no spans.
    """
    if not text:
        return [], []
    known = [s[:3] for s in pattern_spans(text)]
    added = [
        ("random", m.start(), m.end())
        for m in CANDIDATE.finditer(text)
        if model.score(m[0]) >= min_ratio and not any(k[1] < m.end() and m.start() < k[2] for k in known)
    ]
    return known, sorted({*known, *added}, key=lambda s: (s[1], KINDS.index(s[0])))


def scanner(model: SecretModel, min_ratio: float = MIN_RATIO) -> Column:
    """A function of a text column that gives the spans of known formats and all spans."""
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"known {spans}, found {spans}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [secret_spans(t, model, min_ratio) for t in texts]
            yield pd.DataFrame({name: [[{"kind": k, "start": a, "end": b} for k, a, b in r[i]] for r in rows] for i, name in enumerate(("known", "found"))})

    return scan


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of known formats, their digest, and all spans."""
    docs = documents(spark, root)
    found = docs.select("doc_id", scanner(train_on(docs))("text").alias("r")).select("doc_id", "r.*")
    counts = [span_count("known", kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(span_text("known"), 256).alias("base_sha256"), span_text("found").alias("spans"))
