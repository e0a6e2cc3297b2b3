"""Find licence statements in texts with a positional index of rare licence words.

The index holds, for the rarest words of every licence template, the templates
and positions where they stand.  A task looks up these words in its texts; each
hit proposes a place where the whole template would start.  The words at that
place are then compared with the template, and its mandatory key phrases must
stand at their positions.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with
A-Z lower-cased.  Null and empty texts have no words and no matches; very long
texts are scanned whole; repeated rows give repeated results.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.llm.tables import read_table
from chainsmith.llm.words import ALPHANUMERIC, hash_words, pieces, span_hashes


@dataclass(frozen=True)
class Template:
    """A licence wording: ``share`` of its words must stand in place, and each key phrase in full."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    share: float = 0.8


# Short statements that count wherever their words stand one after the other.
STATEMENTS = (
    Template("cc-by", "cc by", share=1.0),
    Template("gpl", "general public license", share=1.0),
    Template("reserved", "all rights reserved", share=1.0),
)

# Public wordings by which licences are granted or named.
WORDINGS = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license",)),
    Template("cc-by-nc", "CC BY-NC", share=1.0),
    Template("cc-by-sa", "CC BY-SA", share=1.0),
    Template("cc-by-nd", "CC BY-ND", share=1.0),
    Template("cc0", "CC0 1.0 Universal", share=1.0),
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("redistribution and use", "source and binary forms"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee",),
    ),
    Template("lgpl", "GNU Lesser General Public License", share=1.0),
    Template("agpl", "GNU Affero General Public License", share=1.0),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    Template("epl", "Eclipse Public License", share=1.0),
    Template("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software",)),
)


@dataclass
class LicenseIndex:
    """Postings (template, position) of the ``rare_words`` words of highest inverse document frequency per template."""

    templates: Sequence[Template]
    rare_words: int = 4
    hashes: list[np.ndarray] = field(init=False)
    phrases: list[list[tuple[int, int]]] = field(init=False)
    vocabulary: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)
    postings: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.hashes = [hash_words(t.text, ALPHANUMERIC) for t in self.templates]
        self.phrases = [[self._place(words, p) for p in t.key_phrases] for t, words in zip(self.templates, self.hashes)]
        in_templates = Counter(int(h) for words in self.hashes for h in set(words.tolist()))
        entries: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (template, words) in enumerate(zip(self.templates, self.hashes)):
            idf = {h: math.log(len(self.templates) / in_templates[h]) for h in words.tolist()}
            # A template that must match whole is found by its rarest word alone.
            looked_up = sorted(idf, key=lambda h: (-idf[h], h))[: 1 if template.share == 1 else self.rare_words]
            for position, h in enumerate(words.tolist()):
                if h in looked_up:
                    entries[h].append((number, position))
        self.vocabulary = np.array(sorted(entries), np.uint64)
        self.first = np.cumsum([0, *(len(entries[h]) for h in sorted(entries))])
        self.postings = np.array([p for h in sorted(entries) for p in entries[h]], np.int64).reshape(-1, 2)

    @staticmethod
    def _place(words: np.ndarray, phrase: str) -> tuple[int, int]:
        wanted = hash_words(phrase, ALPHANUMERIC)
        for at in range(len(words) - len(wanted) + 1):
            if np.array_equal(words[at : at + len(wanted)], wanted):
                return at, at + len(wanted)
        raise ValueError(f"key phrase {phrase!r} isn't part of its template")

    def find(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """Matches (text, start word, words, template, share) in texts whose words start at ``first``."""
        if not len(words) or not len(self.vocabulary):
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        hits = np.flatnonzero(self.vocabulary[at] == words)
        count = (self.first[1:] - self.first[:-1])[at[hits]]
        place = np.repeat(self.first[at[hits]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        template, position = self.postings[place].T
        hit = np.repeat(hits, count)
        text = np.searchsorted(first, hit, side="right") - 1
        proposed = np.unique(np.stack([template, hit - position, text], 1), axis=0)
        found = []
        for number in np.unique(proposed[:, 0]).tolist():
            wanted = self.hashes[number]
            _, start, text = proposed[proposed[:, 0] == number].T
            places = start[:, None] + np.arange(len(wanted))
            inside = (places >= first[text][:, None]) & (places < first[text + 1][:, None])
            equal = inside & (words[np.clip(places, 0, len(words) - 1)] == wanted)
            good = equal.mean(1) >= self.templates[number].share
            for a, b in self.phrases[number]:
                good &= equal[:, a:b].all(1)
            for k in np.flatnonzero(good).tolist():
                begin = max(int(start[k]), int(first[text[k]]))
                found.append((int(text[k]), begin - int(first[text[k]]), len(wanted), number, float(equal[k].mean())))
        return sorted(found)


_MATCHES = "array<struct<label:string,start:bigint,words:bigint,score:double>>"


def license_matches(docs: DataFrame, templates: Sequence[Template] = STATEMENTS + WORDINGS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its number of words, and every place where a template matches.

    A match has the template's label, its first word (counted from 0), the template's length in words and the
    share of them that stand in place.
    """
    index = LicenseIndex(templates)
    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            starts, ends, first = texts.words(ALPHANUMERIC)
            found = index.find(span_hashes(texts.data, starts, ends), first)
            offsets = np.searchsorted([f[0] for f in found], np.arange(len(rows) + 1))
            values = [{"label": templates[t].label, "start": s, "words": n, "score": score} for _, s, n, t, score in found]
            matches = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, match))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first), pa.int64()), matches], ["doc_id", "n_words", "matches"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id bigint, n_words bigint, matches {_MATCHES}"
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document: places of the short statements, and the labels of all wordings found."""
    short = [t.label for t in STATEMENTS]

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    found = license_matches(read_table(spark, root, "documents")).withColumn(
        "statements", F.filter("matches", lambda m: m["label"].isin(short))
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("statements").cast("bigint").alias("n_base"),
        F.array_min(F.transform("statements", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("statements", lambda m: m["start"])).alias("last_word"),
        labels("statements").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )
