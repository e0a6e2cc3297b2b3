"""Ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from chainsmith.llm.bpe import VOCABULARY_FILE, WordEncoder, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
TEXTS = [
    None, "", " \n ", "Hello, World's 42nd <|endoftext|> day <|startoftext|>", "ΣΑΣ straße İstanbul é x\x1cy\x85z",
    "a" * 30_000, "ab1!?" * 10_000, "日本語 текст 🙂🙂 \x00\x01", "don't we'll they'd", "don't we'll they'd",
]


def test_texts_encode_and_decode_like_the_library(spark):
    library = Tokenizer.from_file(PATH)
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    for r in encode_texts(frame, PATH).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(frame.limit(0), PATH).count() == 0


def test_random_words_and_token_pairs():
    library, encoder, rnd = Tokenizer.from_file(PATH), WordEncoder(open(PATH, encoding="utf-8").read()), random.Random(6)
    for _ in range(3000):
        text = "".join(rnd.choices("aaeeinnrsttthhoélg'1. ", k=40))
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
    tokens = [t for t in encoder.ids if t.isalpha()]
    for _ in range(3000):
        a, b = rnd.choices(tokens, k=2)
        if encoder.merged(a) == [a] and encoder.merged(b) == [b]:
            assert encoder.stay_apart(a, b) == (encoder.merged(a + b) == [a, b])
