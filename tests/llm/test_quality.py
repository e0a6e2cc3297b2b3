"""Quality scores on invented texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from chainsmith.llm.quality import QualityModel, score_quality, train_quality_model

SYLLABLES = "an ber con del er for ing lo mar nen ost per qui ron sta ter und ver wa zen".split()


def invented_rows(seed: int, n: int) -> list[tuple[int, str, int]]:
    """Prose made of syllables; bad texts have their words between bars or with runs of signs."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 3))) for _ in range(rnd.randint(8, 200))]
        good = rnd.random() < 0.8
        text = " ".join(words) + "." if good else rnd.choice([" | ", "$$$ ", "!! "]).join(words)
        rows.append((seed * 100_000 + i, text, int(good)))
    return rows


def learn(labelled) -> QualityModel:
    return train_quality_model(labelled.drop("quality"), labelled.drop("text"))


def test_unseen_texts_are_told_apart(spark):
    schema = "doc_id long, text string, quality int"
    odd = [(1, None, 1), (2, "", 0), (3, "no label", None), (None, "no id", 1)]
    model = learn(spark.createDataFrame(invented_rows(1, 800) + odd, schema))
    unseen = invented_rows(2, 400)
    rows = [(i, t, "clash") for i, t, _ in unseen] + [(1, None, None), (2, "", "x"), (3, "an ber con. " * 50_000, "x"), (4, "a", "x"), unseen[0][:2] + ("x",)]
    got = [(r.doc_id, r.quality_score) for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string, quality_score string"), model).collect()]
    scores = dict(got)
    assert len(got) == len(rows) and len(set(got)) == len(rows) - 1 and all(0 <= s <= 1 for _, s in got)
    assert sum((scores[i] >= 0.5) == bool(good) for i, _, good in unseen) > 0.97 * len(unseen)
    assert scores[1] == scores[2]


def test_labels_that_tell_nothing(spark):
    schema = "doc_id long, text string, quality int"
    nothing = spark.createDataFrame([], schema)
    texts = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert {r.quality_score for r in score_quality(texts, learn(nothing)).collect()} == {0.5}
    all_good = spark.createDataFrame([(i, "fine words", 1) for i in range(8)], schema)
    assert {round(r.quality_score, 6) for r in score_quality(texts, learn(all_good)).collect()} == {0.9}
    few = spark.createDataFrame([(i, f"words {i}", i % 2) for i in range(12)], schema)
    assert score_quality(texts, learn(few)).count() == 2
    assert score_quality(texts.limit(0), learn(few)).count() == 0
