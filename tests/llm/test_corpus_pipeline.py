"""The whole pipeline on small tables, an empty one and one with odd rows."""

from __future__ import annotations

import corpus_pipeline


def written(spark, folder, docs, items=()):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    good = next(r for r in corpus_pipeline.quality_rules(spark, docs, small_dir).orderBy("doc_id").collect() if len(r["text"].split()) > 150)
    words = good["text"].split()
    text, leak = " ".join(words[::-1]), words[::2] + words[1::2]
    # Made up from one sound document's words: a text, its near copy, one that repeats itself, and one that the benchmark has.
    made = [(1, text), (2, text + " indeed"), (3, "buy now " * 100), (4, " ".join(leak)), (5, None), (6, "")]
    rows = spark.createDataFrame([(10**6 + k, t, good["lang"], "made", len(t or "")) for k, t in made], docs.schema)
    folder = written(spark, tmp_path / "made", docs.union(rows), [(1, " ".join(leak[20:60]))])
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "piece_ids", "round_trip"]
    assert [(r["doc_id"], r["text"], r["round_trip"]) for r in found.where("doc_id > 1000000").collect()] == [(10**6 + 1, text, True)]


def test_empty_and_odd_tables(spark, odd, empty, small_dir, tmp_path):
    columns = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    cast = lambda rows: rows.selectExpr("doc_id", "text", "lang", "id AS source", "n_words AS n_chars").select(*(f.name for f in columns))
    assert corpus_pipeline.run(spark, written(spark, tmp_path / "empty", cast(empty))).count() == 0
    assert corpus_pipeline.run(spark, written(spark, tmp_path / "odd", cast(odd))).count() == 0  # all too short or repetitive
