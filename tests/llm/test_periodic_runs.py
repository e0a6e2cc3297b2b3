"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random
import re

from chainsmith.llm.periodic_runs import periodic_runs, strongest_run

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def invented_texts() -> list[str | None]:
    rnd = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "a b " * 12, "A a " * 40, "x y " * 30, "é\t" * 5000, "tick tock\r\n" * 4000]
    for _ in range(250):
        words: list[str] = []
        for _ in range(rnd.randint(1, 5)):
            letters = rnd.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
            unit = ["".join(rnd.choices(letters, k=rnd.randint(1, 2))) for _ in range(rnd.choice([2, 7, 16, 17, 18, 22, 23, 40, 90, 150]))]
            whole = unit * rnd.choice([1, 2, 3, 3, 4, 9])
            words += whole[: max(1, len(whole) - rnd.choice([0, 0, 1, len(unit) // 2]))]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_and_shortened_texts(spark):
    texts = invented_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash")]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).withColumn("top", strongest_run()).collect()
    assert len(got) == len(rows)
    with_runs = 0
    for r in got:
        words = WORD.findall(texts[r.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        assert r.collapsed == plain_collapsed(words, runs), r.doc_id
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (r.top and tuple(r.top)) == best
        with_runs += bool(runs)
    assert with_runs > 100


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
