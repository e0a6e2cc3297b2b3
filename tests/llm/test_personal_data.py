"""Personal data in texts; all addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from chainsmith.llm.personal_data import KINDS, is_card, is_ip, masked_text, pattern_spans, personal_data, train_field

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)
CARD = "4111 1111 1111 1111"
PHONE = "+1 (202) 555-0143"


def plain(text: str) -> list[tuple[int, int, int]]:
    checks = (lambda m: True, is_ip, is_card, lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if checks[k](m[0]))


def test_pattern_spans_equal_the_plain_patterns():
    rnd = random.Random(8)
    parts = ["a", "x.y", "@", ".", "-", "+", " ", "1", "25", "300", "10.0.0.1", CARD, PHONE, "me@site.example", "(", "é"]
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=12))
        assert pattern_spans(text) == plain(text), text


def test_field_adds_what_runs_together_and_masks_it(spark):
    rnd = random.Random(9)

    def number() -> str:
        while not is_card(n := str(rnd.randrange(4 * 10**15, 5 * 10**15))):
            pass
        return n

    def filler() -> str:
        return " ".join(rnd.choices(["word", "text", "7", "1999", "12:30", "v2.1"], k=6))

    def phone() -> str:
        return f"+1 ({rnd.randrange(200, 999)}) 555-{rnd.randrange(1000, 9999)}"

    known = [(i, f"{filler()} {rnd.choice([number, phone, lambda: 'a.b@c.example', lambda: '10.1.2.3'])()} {filler()}") for i in range(400)]
    field = train_field(spark.createDataFrame(known, "doc_id long, text string"))
    together = f"call {PHONE} 4111111111111111 now"
    repeated = "call +1 202-555-0143 today, or write; later 202-555-0143 again, not 303-555-0188"
    rows = [(1, together), (7, repeated), (2, None), (3, ""), (4, "plain words only"), (5, "7 " * 60_000), (6, "in 1999 at 12:30"), (6, "in 1999 at 12:30")]
    found = personal_data(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int"), field)
    got = {r.doc_id: r for r in found.withColumn("masked", masked_text()).collect()}
    assert got[1].pattern_spans == [] and [KINDS[s.kind] for s in got[1].spans] == ["phone", "card"]
    assert got[1].masked == "call <phone> <card> now"
    assert got[7].masked == "call <phone> today, or write; later <phone> again, not 303-555-0188"
    assert got[2].masked is None and all(got[i].spans == [] and got[i].masked == dict(rows)[i] for i in (3, 4, 5, 6))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data(empty, train_field(empty)).count() == 0
