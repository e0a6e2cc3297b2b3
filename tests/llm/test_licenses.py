"""Licence matches against a plain search over the words of each text."""

from __future__ import annotations

import re

import pytest

from chainsmith.llm.licenses import STATEMENTS, license_matches, license_report

TEXTS = [
    (1, "Work under CC BY-NC 4.0, cc\nby cc by. All rights reserved! General Public License"),
    (2, None),
    (3, ""),
    (4, "all rights, reserved all right reserved ALL RIGHTS RESERVED"),
    (4, "all rights, reserved all right reserved ALL RIGHTS RESERVED"),
    (5, "éall rights reserved | the general public licenses"),
    (6, "x " * 50_000 + "Licensed under the Apache Licence v2; licensed under the apache license, version 2.0 " + "cc by " * 20),
    (None, "cc by"),
    (8, "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files"),
    (9, "Permission was never granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    (10, "cc"),
    (11, "by the way cc"),
]


def plain(text: str | None) -> tuple[int, list[tuple[str, int]]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for t in STATEMENTS:
        wanted = t.text.split()
        places += [(t.label, i) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    return len(words), sorted(places)


def test_statements_stand_where_a_plain_search_finds_them(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id long, text string, n_words string, matches int")
    short = {t.label for t in STATEMENTS}
    got = [(r.doc_id, r.n_words, sorted((m.label, m.start) for m in r.matches if m.label in short)) for r in license_matches(docs).collect()]
    assert sorted(got, key=repr) == sorted(((i, *plain(t)) for i, t in TEXTS), key=repr)


def test_wordings_need_their_words_and_key_phrases(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    labels = {r.doc_id: {m.label for m in r.matches} for r in license_matches(docs).collect()}
    assert labels[1] == {"cc-by", "cc-by-nc", "gpl", "reserved"}
    assert "apache-2.0" in labels[6]
    assert labels[8] == {"mit"}  # one word differs
    assert labels[9] == set()  # a key phrase is missing
    assert labels[10] == labels[11] == set()


def test_report_columns(spark, tmp_path):
    spark.createDataFrame(TEXTS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in license_report(spark, str(tmp_path)).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (5, 2, 14, "cc-by,gpl,reserved")
    assert rows[1].labels == "cc-by,cc-by-nc,gpl,reserved" and rows[1].score == 1.0
    assert (rows[2].n_words, rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, 0, None, "", 0.0)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert license_report(spark, str(tmp_path)).count() == 0


def test_key_phrase_must_be_part_of_its_template():
    from chainsmith.llm.licenses import LicenseIndex, Template

    with pytest.raises(ValueError):
        LicenseIndex([Template("x", "one two three", ("two four",))])
