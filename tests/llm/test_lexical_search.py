"""Ranked search against scores of every document for every query."""

from __future__ import annotations

import math
import random
import re

import pytest

from syncwright.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(docs, queries, top):
    def split(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = [(doc_id, split(text)) for doc_id, text in docs]
    filled, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    found = []
    for item_id, text in queries:
        scored = []
        for doc_id, words in texts:
            score = 0
            for term in set(split(text)) & set(words):
                df, tf = sum(term in t for _, t in texts), words.count(term)
                m = 100 - 90 + 90 * len(words) * filled // total
                score += math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 40])
def test_results_equal_scoring_every_pair(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)  # 40: one query per block, one document per tree
    pick = random.Random(3)
    words = ["the", "The", "of", "été", "Éa", "x1", "ſ", "K", "naïve", "rare"] + [f"w{i}" for i in range(30)]
    texts = [pick.choice([" ", "-", "_\n", "\x7f"]).join(pick.choices(words, k=pick.choice([1, 3, 8, 60]))) for _ in range(120)]
    docs = [(i, pick.choice(texts)) for i in range(400)] + [(900, None), (901, ""), (902, " .\t"), (None, texts[0]), (903, "the " * 5000)]
    queries = [(i, " ".join(pick.choices(words, k=pick.choice([1, 4, 12])))) for i in range(30)]
    queries += [(50, None), (51, "?!"), (52, "unseen"), (3, "repeated id"), (None, "the of")]
    docs_table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(3)
    result = lexical_search.best_documents(docs_table, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, result.collect()), key=str) == by_hand(docs, queries, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert lexical_search.best_documents(none, one).count() == lexical_search.best_documents(one, none).count() == 0
