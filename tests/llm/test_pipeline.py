"""The corpus pipeline on a few invented documents."""

from __future__ import annotations

from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_near_duplicates, identify_language, run

PROSE = "Every morning the baker walked along the river and counted the boats that had arrived during the night. "
ITEM = "Which metal is liquid at room temperature and was used in old thermometers? It is mercury."


def test_each_stage_takes_effect(spark, tmp_path):
    # The address and the documents are made up for the test.
    docs = [
        (1, PROSE * 3, "en", "a", 0), (2, PROSE * 3, "en", "b", 0), (3, "12345 !!", "en", "a", 0), (4, None, None, None, None),
        (5, f"A quiz for the evening. {ITEM} Good luck to all players.", "en", "a", 0),
        (6, "Please write to jane.doe@mail.example about the garden plots behind the old school.", "en", "a", 0),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, PROSE[::-1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        frame = spark.createDataFrame(stage(spark, frame, str(tmp_path)).collect(), schema)
    kept = {r.doc_id: r for r in frame.collect()}
    assert set(kept) == {1, 6}
    assert "<email>" in kept[6].text and kept[6].n_chars == len(kept[6].text)
    encoded = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in encoded} == {1, 6} and all(r.ids for r in encoded)


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(1, PROSE, None), (2, "Привет", None), (3, "12345 !!", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in identify_language(spark, docs, str(tmp_path)).collect()) == rows[:2]


def test_further_columns_of_any_name_stay(spark, tmp_path):
    # The address is made up for the test.
    text = f"{PROSE} Please write to jane.doe@mail.example about it."
    own = {"score": 0.25, "Spans": "s", "pattern_spans": "p", "lang_pred": "l", "ids": "i", "decoded": "d", "_row_key": 7, "a.b": 1}
    columns = ", ".join(f"`{c}` {'double' if c == 'score' else 'long' if isinstance(v, int) else 'string'}" for c, v in own.items())
    docs = spark.createDataFrame([(1, text, "en", *own.values())], f"doc_id long, text string, lang string, {columns}")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[: len(docs.columns)] == docs.columns
        row = out.first().asDict()
        assert {c: row[c] for c in own} == own
    assert out.columns[len(docs.columns) :] == ["ids_2"] and row["ids_2"]


def test_rows_with_repeated_shared_or_missing_ids(spark, tmp_path):
    other = "Seven violins were tuned before noon while rain kept falling on the copper roof of the concert hall. "
    third = "Engineers replaced the old bridge bearings because salt had eaten through most of the steel plates. "
    schema = "doc_id long, text string"
    copies = [(1, PROSE), (1, PROSE), (None, PROSE), (1, other), (None, third), (None, third)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(copies, schema), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, PROSE), (1, other), (None, third)], key=repr)
    spark.createDataFrame([(1, ITEM), (2, PROSE[::-1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = [(None, f"{other} {ITEM}"), (1, f"{third} {ITEM}"), (1, other), (None, third)]
    kept = drop_benchmark_leaks(spark, spark.createDataFrame(leaked, schema), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(leaked[2:], key=repr)
