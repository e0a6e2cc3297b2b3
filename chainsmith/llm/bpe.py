"""Exact byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding.

The encoding of a word's prefix ends with one certain token.  For each prefix an
automaton over the vocabulary names the tokens that end there; the right one is
that which can follow the stored last token of the remaining prefix, meaning that
merging the characters of both gives the two tokens back.  Following the stored
tokens from the end gives the ids, in time linear in the word's length.

The vocabulary comes from a ``tokenizers`` JSON file of the kind with word ends:
NFC, lower case, a split pattern, bytes shown as characters, and a suffix on the
last symbol of each word.  The file is read by the driver and broadcast, so its
path need not exist on the executors.  A null text counts as empty.  Characters
that are newer than the Unicode tables of either library may be split otherwise.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from chainsmith.llm.tables import read_table
from chainsmith.llm.words import pieces

VOCABULARY_FILE = "word_bpe_49k.json"
# Words and token pairs that a task remembers; beyond that it forgets them all and goes on.
REMEMBERED = 200_000
# Marks the end of a word inside this module; no byte is shown as this character.
_END = "\n"


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else one of those from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class _Memory(dict):
    """Results of ``compute`` by key, emptied when it holds ``REMEMBERED`` of them."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class WordEncoder:
    """Encodes and decodes texts with the vocabulary of one ``tokenizers`` file (given as its JSON text)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")").split if added else None
        self.token_of = {i: t for t, i in (model["vocab"] | added).items()}
        self.characters = _byte_characters()

        def inner(token: str) -> str:
            return token.removesuffix(suffix) + _END if token.endswith(suffix) else token

        self.ranks = {(inner(a), inner(b)): k for k, (a, b) in enumerate(model["merges"])}
        self.ids = {inner(t): i for t, i in model["vocab"].items()}
        # Each token that merging makes, with the rank of its last merge and the two parts.
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if self.merged(token) == [token]:  # others never come out of an encoding
                self.automaton.add_word(token, (token, len(token)))
        self.automaton.make_automaton()
        self.fits = _Memory(lambda pair: self.stay_apart(*pair))
        self.chunk_ids = _Memory(self._encode_chunk)

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging the pair of lowest rank again and again."""
        symbols = list(text)
        if text.endswith(_END) and len(symbols) > 1:
            symbols[-2:] = [symbols[-2] + _END]
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the symbols of two tokens that stand side by side gives just these two.

        Their own merges are undone from the latest to the first.  At each step the symbols at the border must not
        have had a merge that was due earlier; of equal merges the one further left comes first.
        """
        due = len(self.ranks)
        symbol = (-1, "", "")
        while True:
            if self.ranks.get((left, right), due) < due:
                return False
            of_left, of_right = self.made.get(left, symbol), self.made.get(right, symbol)
            if of_left[0] > of_right[0]:
                due, _, left = of_left
            elif of_right[0] >= 0:
                due, right = of_right[0] + 1, of_right[1]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word as the split pattern finds it."""
        shown = (word if word.isascii() and word.isprintable() else "".join(map(self.characters.__getitem__, word.encode()))) + _END
        # Tokens of which all neighbours stay apart are the encoding, so the longest matches often give it at once.
        ids, end, before = [], 0, ""
        for at, (token, length) in self.automaton.iter_long(shown):
            if at + 1 - length != end or (before and not self.fits[before, token]):
                break
            ids.append(self.ids[token])
            end, before = at + 1, token
        return ids if end == len(shown) else self._encode_by_prefixes(shown)

    def _encode_by_prefixes(self, shown: str) -> list[int]:
        """Ids of a word by the last token of each of its prefixes."""
        last: list[str | None] = ["", *[None] * len(shown)]
        for end, (token, length) in self.automaton.iter(shown):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if before is not None and (before == "" or self.fits[before, token]):
                    last[end] = token
        ids, end = [], len(shown)
        while end:
            ids.append(self.ids[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the vocabulary's added tokens are recognised where their strings stand."""
        if self.split_added is None:
            return self._encode_plain(text)
        ids: list[int] = []
        for k, part in enumerate(self.split_added(text)):
            ids += [self.added[part]] if k % 2 else self._encode_plain(part)
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        # A capital sigma has one lower-case form here, also at the end of a word.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return list(chain.from_iterable(map(self.chunk_ids.__getitem__, lowered.replace("\n", " ").split(" "))))

    def _encode_chunk(self, chunk: str) -> array:
        """Ids of text between spaces; the split pattern never matches across a space."""
        return array("i", chain.from_iterable(map(self.encode_word, self.find_words(chunk))))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' strings joined by a space, since these files name no decoder."""
        return " ".join(map(self.token_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``ids`` (token ids of the whole text) and ``decoded`` (the text made from these ids).

    Columns of these names that ``docs`` already has are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop("ids", "decoded")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for rows, _ in pieces(batches):
            encoded = [encoder.encode(t or "") for t in rows.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, encoded)])
            ids = np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
            decoded = pa.array(map(encoder.decode, encoded), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), decoded],
                [*rows.schema.names, "ids", "decoded"],
            )

    added = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, its number of tokens, and SHA-256 digests of its ids and of its decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_digests(encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
