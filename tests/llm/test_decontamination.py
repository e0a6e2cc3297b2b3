"""Benchmark items in texts, and the index's search against plain scores."""

from __future__ import annotations

import random

import pytest

from chainsmith.llm import decontamination
from chainsmith.llm.decontamination import BenchmarkIndex, benchmark_leaks

rnd = random.Random(10)
COMMON = ["the", "of", "and", "to", "in"]
RARE = [f"{a}{b}{c}" for a in ("kal", "mor", "ti", "ush") for b in ("ben", "dra", "lo") for c in ("x", "nd", "rit", "o")]


def sentence(n: int) -> str:
    return " ".join(rnd.choice(COMMON if rnd.random() < 0.5 else RARE) for _ in range(n)).capitalize() + "."


ITEMS = [(i, f"{sentence(rnd.randint(8, 30))} {sentence(rnd.randint(2, 6))}") for i in range(60)]


def test_copies_are_found_and_clean_texts_are_not(spark):
    texts = [(k, f"{sentence(200)} {ITEMS[k][1].upper().replace(' ', chr(10))} {sentence(k * 9)}") for k in range(20)]
    texts += [(k, sentence(400)) for k in range(20, 40)] + [(40, None), (41, ""), (42, sentence(40_000) + ITEMS[3][1]), (1, ITEMS[1][1])]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([*ITEMS, (70, None), (71, ""), (72, "..."), (None, "mor")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).where("item_id is not null").collect())
    assert got == sorted([(k, k) for k in range(20)] + [(42, 3), (1, 1)])
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_a_long_item_does_not_change_the_verdict_on_a_short_one(spark):
    short = "What is the capital of France? Paris."
    filler = " ".join(f"{w} of" for w in RARE)
    scattered = f"{filler} what is {filler} is the {filler} the capital {filler} capital of France {filler} Paris {filler}"
    docs = spark.createDataFrame([(1, scattered), (2, f"{scattered} {short} {scattered}")], "doc_id long, text string")
    long = " ".join(f"word{k}" for k in range(3000))
    for items in ([(1, short), *ITEMS[2:]], [(1, short), *ITEMS[2:], (99, long)]):
        found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
        assert [(r.doc_id, r.item_id) for r in found.where("item_id = 1").collect()] == [(2, 1)]


def test_verdicts_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    # Every other copy lacks some words, so that several stand near the threshold.
    texts = [(k, " ".join(w for n, w in enumerate(f"{sentence(60)} {t} {sentence(60)}".split()) if k % 2 or n % 7)) for k, t in ITEMS]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([*ITEMS, (70, None), (71, "")], "item_id long, text string")

    def found() -> dict:
        return {(r.doc_id, r.item_id): pytest.approx(tuple(r)[2:]) for r in benchmark_leaks(docs, items).collect()}

    one = found()
    monkeypatch.setattr(decontamination, "INDEX_BYTES", sum(len(t) for _, t in ITEMS) // 6)
    assert len(one) >= 30
    many = {(r.doc_id, r.item_id): tuple(r)[2:] for r in benchmark_leaks(docs, items).collect()}
    assert many == one


def test_block_max_search_returns_every_item_above_the_threshold():
    index = BenchmarkIndex(ITEMS, threshold=0.35)
    for _ in range(300):
        words = set(rnd.sample(sorted(index.postings), 25))
        scores: dict[int, float] = {}
        for w in words:
            for item, share in zip(index.postings[w].items, index.postings[w].shares):
                scores[item] = scores.get(item, 0) + share
        want = {i: pytest.approx(s) for i, s in scores.items() if s >= 0.35}
        assert dict(index.search(words)) == want
