"""Language identification and text scores on small invented texts."""

from __future__ import annotations

import math
import random

from chainsmith.llm.language import predict_language, train_language_model

WORDS = {"en": "the of and with water house street nothing", "de": "der und nicht wasser straße haus über", "fr": "le de et avec maison rue été rien"}


def texts(seed: int, n: int) -> list[tuple[int, str, str]]:
    rnd = random.Random(seed)
    return [(i, " ".join(rnd.choices(WORDS[lang].split(), k=rnd.randint(3, 30))), lang) for i in range(n) for lang in [rnd.choice(list(WORDS))]]


def test_language_of_unseen_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = train_language_model(spark.createDataFrame([*texts(1, 200), (900, None, "en"), (901, "x", None)], schema))
    unseen = texts(2, 100)
    odd = [(500, None), (501, ""), (502, "12 !"), (503, "the water " * 60_000), (504, "Ü"), (505, "日本")]
    frame = spark.createDataFrame([(i, t, "clash") for i, t, _ in unseen] + [(i, t, "clash") for i, t in odd], "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(frame, model).collect()}
    assert sum(got[i][0] == lang for i, _, lang in unseen) > 97
    assert got[500] == got[501] == got[502] == ("und", 0.0)
    assert got[503][0] == "en" and got[504][0] in WORDS and got[505][0] in WORDS
    assert all(0 <= s <= 1 for _, s in got.values())
