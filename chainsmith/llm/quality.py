"""Text quality by compression: a text is good if it compresses better with what good texts have in common.

A zstandard dictionary is built from texts labelled good and another from texts labelled bad.  A text is cut into
blocks, since a long text would soon be compressed by its own history, and all blocks are compressed with both
dictionaries.  The difference of the sizes, divided by their sum, is turned into the probability of a good text by a
rising curve (isotonic regression), which is fitted on labelled texts that are in neither dictionary.

Dictionaries and curve are learned from bounded samples, so the model is small enough to broadcast.  Texts are scored
whole.  Empty texts and nulls get the score of a text that compresses alike with both dictionaries.  With labels of a
single kind, or none, every text gets the smoothed share of good labels.  Repeated rows are scored alike, and a column
named like the result is replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chainsmith.llm.tables import read_table, settle, stage
from chainsmith.operators.joins import sized_broadcast

BLOCK_BYTES = 256
DICTIONARY_BYTES = 1 << 17
LEVEL = 1
# The model is learned from about this many texts of each quality, and a dictionary from about this many blocks.
TRAINING_TEXTS = 10_000
DICTIONARY_BLOCKS = 16_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good texts (none if there was nothing to tell apart), and points of the rising curve."""

    dictionaries: tuple[bytes, ...]
    advantages: tuple[float, ...]
    shares: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return out


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def advantage(text: bytes | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """How much smaller a text gets with the second dictionary than with the first, from -1 to 1."""
    if not text or not compressors:
        return 0.0
    blocks = _blocks(text)
    bad, good = (sum(len(compressor.compress(block)) for block in blocks) for compressor in compressors)
    return (bad - good) / (bad + good)


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or for samples too small or uniform to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _drawn_blocks(texts: DataFrame, wanted: int) -> dict[int, list[bytes]]:
    """About ``wanted`` blocks of each quality, spread over all texts."""
    sizes = texts.groupBy("quality").agg(F.sum(F.ceil(F.octet_length("text") / BLOCK_BYTES)).alias("n")).collect()
    shares = {r["quality"]: min(1.0, wanted / r["n"]) for r in sizes}

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("doc_id", "quality"))
            for doc_id, quality, text in zip(*columns, batch.column("text").cast(pa.binary())):
                blocks = _blocks(text.as_py())
                taken = np.random.default_rng(zlib.crc32(str(doc_id).encode())).random(len(blocks)) < shares[quality]
                own = [blocks[i] for i in np.flatnonzero(taken)]
                if own:
                    yield pa.RecordBatch.from_arrays([pa.array([quality] * len(own), pa.int32()), pa.array(own, pa.binary())], ["quality", "block"])

    samples: dict[int, list[bytes]] = {0: [], 1: []}
    rows = texts.select("doc_id", "quality", "text").mapInArrow(draw, "quality int, block binary").toArrow()
    for quality, block in sorted(zip(rows["quality"].to_pylist(), rows["block"].to_pylist())):
        samples[quality].append(block)
    return samples


def _drawn_texts(docs: DataFrame, labels: DataFrame, wanted: int) -> DataFrame:
    """About ``wanted`` texts of each quality, each with the number of labels it stands for as ``weight``.

    Labels are drawn before texts are looked up, so no text is moved between tasks but for the drawn ones.
    """
    known = labels.select("doc_id", F.col("quality").cast("int")).where("doc_id is not null and quality in (0, 1)")
    weight = F.lit(1.0)
    for r in known.groupBy("quality").count().collect():
        weight = F.when(F.col("quality") == r["quality"], max(1.0, r["count"] / wanted)).otherwise(weight)
    drawn = known.withColumn("weight", weight).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("weight") < (1 << 30))
    texts = docs.select("doc_id", F.col("text").cast("string")).where("text != ''")
    return stage(texts.join(sized_broadcast(drawn), "doc_id"), "labelled-texts")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, dictionary_blocks: int = DICTIONARY_BLOCKS
) -> QualityModel:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``) that have a quality, 0 or 1, in ``labels``.

    ``texts`` bounds how many are drawn of each quality.  Half of them fill the dictionaries with ``dictionary_blocks``
    blocks each, the other half fits the curve.
    """
    drawn = _drawn_texts(docs, labels, texts)
    counts = {r["quality"]: r["n"] for r in drawn.groupBy("quality").agg(F.sum("weight").alias("n")).collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    fits_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(2)) == 0
    samples = _drawn_blocks(drawn.where(~fits_curve), dictionary_blocks)
    if not (samples[0] and samples[1]):
        return QualityModel((), (0.0,), (share,))
    model = QualityModel((_dictionary(samples[0]), _dictionary(samples[1])), (0.0,), (share,))
    curve = drawn.where(fits_curve).select("text", F.col("quality").cast("double").alias("label"), "weight")
    points = settle(_with_number(curve, model, "advantage", on_curve=False).select("advantage", "label", "weight"))
    if points.isEmpty():
        return model
    fitted = IsotonicRegression(featuresCol="advantage", labelCol="label", weightCol="weight").fit(points)
    return QualityModel(model.dictionaries, tuple(fitted.boundaries.toArray().tolist()), tuple(fitted.predictions.toArray().tolist()))


def _with_number(docs: DataFrame, model: QualityModel, name: str, on_curve: bool) -> DataFrame:
    """``docs`` with a column for each text's advantage, or for the curve's value there."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        compressors = model.compressors()
        for batch in batches:
            texts = batch.column("text").cast(pa.string()).cast(pa.binary())
            found = np.array([advantage(text.as_py(), compressors) for text in texts])
            numbers = np.interp(found, model.advantages, model.shares) if on_curve else found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.float64())], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, DoubleType())]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a text is good, from 0 to 1."""
    return _with_number(docs.drop("quality_score"), model, "quality_score", on_curve=True)


def held_out_fifth(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that quality models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def scored_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    model = train_quality_model(docs, labels.where(~held_out_fifth()))
    score = F.col("quality_score")
    return score_quality(docs, model).select(
        "doc_id", held_out_fifth().alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )
