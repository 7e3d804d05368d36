"""The filter audit against a version that applies every order of the filters to the documents one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from syncwright.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, `failed` int"


def by_hand(docs, labels):
    """Expected rows from (doc_id, text, lang) and {doc_id: (quality, toxic)}."""
    rows = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [d for d, t, _ in docs if (t or "") == text and d is not None and (doc_id is None or d < doc_id)]
        failures = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": bool(smaller),
        }
        quality, toxic = labels.get(doc_id, (0, 0))
        rows.append((lang or "", {f for f, failed in failures.items() if failed}, quality == 1, toxic == 1))
    found, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        here = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                redundant = sum(name in r[1] for r in here) - len(removed)
                alone = sum(r[1] == {name} for r in here)
                shapley[part, name] += len(removed)
                found[part, "".join(order), step] = (len(left), len(removed), redundant, alone, sum(r[2] for r in removed), sum(r[3] for r in removed))
    return {(p, o, s, *values, shapley[p, o[s - 1]]) for (p, o, s), values in found.items()}


def test_every_order_equals_applying_the_filters_one_by_one(spark):
    pick = random.Random(5)
    # Made-up texts: short and long, with repeated words, capitals, symbols, odd spaces and copies.
    texts = [None, "", " \t\r\n", " ", "A" * 9, "a\x0bb\x1cc", "x | y", "É" * 30 + "ABC"]
    for _ in range(40):
        words = [pick.choice("abcdefgh") * pick.randint(1, 40) for _ in range(pick.choice([5, 99, 100, 130]))]
        texts.append(pick.choice([" ", "\n", "  "]).join(words) + pick.choice(["", "", "$", " ABCDEFGHIJKLMNOP" * 30]))
    docs = [(i, pick.choice(texts), pick.choice(["en", "de", "", None])) for i in range(150)]
    docs += [(7, "repeated id", "en"), (7, "repeated id", "en"), (None, "no id", "de"), (None, "no id", "de"), (None, texts[-1], "de")]
    labels = {i: (pick.randint(0, 1), pick.randint(0, 1)) for i in range(0, 150, 2)}
    marked = spark.createDataFrame([(i, q == 1, t == 1) for i, (q, t) in labels.items()], "doc_id long, good boolean, toxic boolean")
    # Columns that clash with names used inside are ignored.
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA)
    rows = filter_audit.quality_failures(table).join(marked, "doc_id", "left")
    result = filter_audit.interactions(rows, "part", list("ABCDE"), ["good", "toxic"])
    actual = [tuple(r) for r in result.collect()]
    expected = by_hand(docs, labels)
    assert len(actual) == len(expected) == 3 * 120 * 5
    assert set(actual) == expected


def test_no_documents_give_no_rows(spark):
    empty = filter_audit.quality_failures(spark.createDataFrame([], SCHEMA))
    assert filter_audit.interactions(empty, "part", list("ABCDE"), []).count() == 0
