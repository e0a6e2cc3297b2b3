"""Turn raw documents into token ids for training, in stages.

Each stage takes the documents its predecessor kept and returns a DataFrame with
the columns of ``documents``; the last one adds the token ids.  Stages cover all
rows.  Rows are told apart by a key of their own, so repeated, shared and missing
doc_ids don't matter: of equal rows one stays, and only the rejected row goes.
Further columns of any name pass through as they are.  Where documents already
have a column ``ids``, the token ids are called ``ids_2``, or the next free number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.llm.bpe import VOCABULARY_FILE, encode_texts
from chainsmith.llm.decontamination import benchmark_leaks
from chainsmith.llm.language import held_out_third, predict_language, train_language_model
from chainsmith.llm.personal_data import masked_text, personal_data, train_field
from chainsmith.llm.simhash import simhash_groups
from chainsmith.llm.tables import read_table, settle, stage
from chainsmith.operators.joins import sized_broadcast


ROW = "_row_key"


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but those ``used`` under numbered names, so that none clashes with a column of the stage."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in used else f"_own_{k}") for k, c in enumerate(docs.columns)])


def _given_back(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` under their own names, from rows that had them set aside."""
    return rows.select(*[F.col(c if c in used else f"_own_{k}").alias(c) for k, c in enumerate(docs.columns)])


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, stored so that every later read sees the same keys."""
    return stage(_set_aside(docs, "doc_id", "text").withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")


def _by_key(keyed: DataFrame) -> DataFrame:
    """The texts with their row keys in place of doc_ids."""
    return keyed.select(F.col(ROW).alias("doc_id"), "text")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key is not among the doc_ids of ``rejected``, without their keys."""
    keys = settle(rejected.select(F.col("doc_id").alias(ROW)).distinct())
    return keyed.join(sized_broadcast(keys), ROW, "left_anti").drop(ROW)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, if there are labels to learn from; texts without any letter go."""
    model = train_language_model(docs.where(~held_out_third()))
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return written
    predicted = predict_language(_set_aside(written, "text", "lang"), model).withColumn("lang", F.col("lang_pred"))
    return _given_back(predicted, docs, "text", "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the first with the smallest doc_id, or without any if none has one."""
    keyed = _with_keys(docs)
    groups = simhash_groups(_by_key(keyed)).select(F.col("doc_id").alias(ROW), "component_id")
    members = settle(groups.join(keyed.select(ROW, "doc_id"), ROW))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = members.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW)).select(ROW)
    kept = _without(keyed, members.join(first, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))
    return _given_back(kept, docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item stands."""
    keyed = _with_keys(docs)
    kept = _without(keyed, benchmark_leaks(_by_key(keyed), read_table(spark, sf_dir, "benchmark")))
    return _given_back(kept, docs, "doc_id", "text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and set ``n_chars``, if there is one, to the new length."""
    used = ("text", "n_chars")
    found = personal_data(_set_aside(docs, *used), train_field(docs)).withColumn("text", masked_text())
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _given_back(found, docs, *used)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, the token ids of each text."""
    encoded = encode_texts(_set_aside(docs, "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    taken = {c.lower() for c in docs.columns}
    free = next(n for n in ("ids", *(f"ids_{k}" for k in range(2, len(taken) + 3))) if n not in taken)
    own = [F.col(c if c == "text" else f"_own_{k}").alias(c) for k, c in enumerate(docs.columns)]
    return encoded.select(*own, F.col("ids").alias(free))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data masking", mask_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
