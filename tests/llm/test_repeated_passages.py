"""Removal of repeated passages against a comparison of all 50-byte strings."""

from __future__ import annotations

import random

import pytest

from syncwright.llm import repeated_passages


def by_hand(docs):
    """(doc_id, n_bytes, n_spans, kept) from (doc_id, text)."""
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, t in texts:
        for p in range(len(t) - 49):
            first[t[p : p + 50]] = min(i, first.get(t[p : p + 50], i))
    rows = []
    for (doc_id, _), (i, t) in zip(docs, texts):
        gone = [False] * len(t)
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < i:
                gone[p : p + 50] = [True] * 50
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        rows.append((doc_id, len(t), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(rows, key=str)


def removed(spark, docs):
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, spans string, id int").repartition(3)
    return sorted(((r[0], r[1], r[2], bytes(r[3])) for r in repeated_passages.without_repeated_passages(table).collect()), key=str)


@pytest.mark.parametrize("run_bytes", [repeated_passages.RUN_BYTES, 3000])
def test_removal_equals_comparing_all_strings(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(repeated_passages, "RUN_BYTES", run_bytes)  # 3000: many runs and parts
    monkeypatch.setattr(repeated_passages, "SLICE", run_bytes // 30)
    pick = random.Random(11)

    def letters(alphabet, size):
        return "".join(pick.choices(alphabet, k=size))

    # Made-up texts that share passages around the limit of 50 bytes, some with one letter changed.
    passages = [letters("abc dé", size) for size in (30, 49, 50, 51, 52, 90, 300)] + ["a" * 70, "\x00" * 60, "ab" * 40]
    docs = []
    for i in range(150):
        text = "".join(letters("abcdefgh \n", pick.choice([0, 1, 7, 60])) + pick.choice(passages) for _ in range(pick.randint(0, 5)))
        if text and pick.random() < 0.3:
            place = pick.randrange(len(text))
            text = text[:place] + "#" + text[place + 1 :]
        docs.append((i * 7 % 151, text))
    docs += [(1000, docs[3][1]), (1001, None), (1002, ""), (None, passages[6]), (None, passages[6]), (1003, passages[6] * 20), (-5, passages[5]), (-5, passages[5])]
    assert removed(spark, docs) == by_hand(docs)


def test_empty_and_short_tables(spark):
    assert removed(spark, [(1, None), (2, "short")]) == [(1, 0, 0, b""), (2, 5, 0, b"short")]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeated_passages(none).count() == 0


def test_merge_keeps_order_and_shared_lengths():
    pick = random.Random(2)
    runs = [sorted(bytes(pick.choices(b"ab", k=12)) for _ in range(pick.randint(0, 40))) for _ in range(11)]

    def shared(strings):
        return [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), 12) for a, b in zip([None, *strings], strings) if a is not None]

    sources, lengths = repeated_passages.merged([(run, [0, *shared(run)][: len(run)]) for run in runs])
    heads = [iter(run) for run in runs]
    order = [next(heads[source]) for source in sources]
    assert order == sorted(sum(runs, []))
    assert lengths[1:] == shared(order)
