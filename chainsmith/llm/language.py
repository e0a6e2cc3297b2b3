"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of the labelled texts per language.  The resulting
matrix of log-probabilities has a fixed number of buckets per language, so it is
small enough to broadcast; tasks then score whole batches of texts with numpy.

A text that is null or has no letter is ``und`` (undetermined) with score 0, as
is every text when there is nothing to learn from.  Repeated rows are judged
alike, and ties go to the language that comes first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chainsmith.llm.tables import read_table
from chainsmith.llm.words import Texts, pieces

BUCKETS = 1 << 16
LENGTHS = (2, 3)
UNDETERMINED = "und"
# About this many labelled rows are drawn for training; more would hardly move the probabilities.
TRAINING_ROWS = 20_000

_codes = np.arange(256)
# ASCII characters other than letters count as a space.
_LETTERS = np.where((_codes < 128) & ~((_codes >= 97) & (_codes <= 122)), 32, _codes).astype(np.uint8)


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram starting at each character, a row per length, and the first character of each text.

    Where no n-gram fits before the end of its text, the bucket is ``BUCKETS``.
    """
    characters = np.frombuffer(_LETTERS[texts.data].tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = (texts.data & 0xC0) != 0x80
    first = np.concatenate(([0], np.cumsum(begins)))[texts.bounds]
    out = np.full((len(LENGTHS), len(characters)), BUCKETS, np.int32)
    for row, n in zip(out, LENGTHS):
        count = len(characters) - n + 1
        if count <= 0:
            continue
        value = np.full(count, n, np.uint32)
        for k in range(n):
            value = (value ^ characters[k : k + count]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        row[:count] = value & np.uint32(BUCKETS - 1)
        for k in range(1, n):  # n-grams don't reach into the next text
            row[np.maximum(first[1:] - k, first[:-1])] = BUCKETS
    return out, first


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each bucket (a last row of zeros stands for no n-gram) and prior, by language."""

    languages: list[str]
    bucket_logs: np.ndarray
    prior_logs: np.ndarray

    def judge(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's number and its posterior probability for each text."""
        buckets, first = ngram_buckets(texts)
        total = np.repeat(self.prior_logs[None, :], len(first) - 1, 0)
        for row in buckets:
            for k in range(len(self.languages)):
                total[:, k] += np.add.reduceat(self.bucket_logs[k][row], first[:-1], dtype=np.float64)
        shares = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        return best, shares[np.arange(len(best)), best] / shares.sum(1)


def _bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a task: counts of all buckets, and at bucket -1 the number of texts."""
    counts: dict[str, np.ndarray] = {}
    texts_seen: dict[str, int] = {}
    for rows, texts in pieces(batches):
        buckets, first = ngram_buckets(texts)
        languages = rows.column("lang").to_pylist()
        for language in set(languages):
            own = np.array([x == language for x in languages])
            of_text = np.repeat(own, np.diff(first))
            counted = np.bincount(buckets[:, of_text].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
            counts[language] = counts.get(language, 0) + counted
            texts_seen[language] = texts_seen.get(language, 0) + int(own.sum())
    for language, counted in counts.items():
        used = np.flatnonzero(counted)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([language] * (len(used) + 1)),
                pa.array(np.concatenate(([-1], used)), pa.int32()),
                pa.array(np.concatenate(([texts_seen[language]], counted[used])), pa.int64()),
            ],
            ["lang", "bucket", "n"],
        )


def train_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) that have a text and a language.

    ``rows`` bounds the training sample: where there are more, rows are taken by a hash of their doc_id, about that
    many in all.
    """
    usable = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text is not null and lang is not null"
    )
    share = min(1.0, rows / max(1, usable.count()))
    drawn = usable if share == 1 else usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = (
        drawn.select("text", "lang")
        .mapInArrow(_bucket_counts, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most BUCKETS + 1 rows for each language
    )
    languages = sorted(set(counts["lang"].to_pylist()))
    number = np.array([languages.index(x) for x in counts["lang"].to_pylist()], np.int64)
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    matrix = np.full((len(languages), BUCKETS + 1), smoothing)
    of_bucket = bucket >= 0
    matrix[number[of_bucket], bucket[of_bucket]] += n[of_bucket]
    matrix[:, BUCKETS] = 0
    logs = np.zeros(matrix.shape, np.float32)
    logs[:, :BUCKETS] = np.log(matrix[:, :BUCKETS] / matrix.sum(1, keepdims=True))
    texts = np.zeros(len(languages))
    texts[number[~of_bucket]] = n[~of_bucket]
    return LanguageModel(languages, logs, np.log(texts / max(1, texts.sum())))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (posterior probability) put in place of any such columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def has_letter(rows: pa.RecordBatch, texts: Texts) -> np.ndarray:
        letters = np.add.reduceat((texts.data >= 97) & (texts.data <= 122), texts.bounds[:-1], dtype=np.int64) > 0
        for k in np.flatnonzero(~letters).tolist():
            letters[k] = any(map(str.isalpha, rows.column("text")[k].as_py() or ""))
        return letters

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for rows, texts in pieces(batches):
            known = has_letter(rows, texts) & (len(model.languages) > 0)
            best, score = np.full(len(rows), len(names) - 1), np.zeros(len(rows))
            if known.any():
                best, score = model.judge(texts)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(names[np.where(known, best, len(names) - 1)], pa.string()), pa.array(np.where(known, score, 0.0))],
                [*rows.schema.names, "lang_pred", "score"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def held_out_third(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that language models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out third."""
    docs = read_table(spark, root, "documents")
    model = train_language_model(docs.where(~held_out_third()))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out_third().alias("held_out"), "lang_pred", "score"
    )
