"""Trained operators by held-out accuracy, and the pipeline from end to end."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import language_id, toxicity


def test_language_of_unseen_texts(spark, sf_dir):
    found = language_id.language_job(spark, sf_dir).where("held_out")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang is not null")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(w) for _ in range(20)), lang) for i in range(40)
            for lang, w in [(("x", ["foo", "bar"]), ("y", ["sil", "tum"]))[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "foo bar foo")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(odd, network).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "x"}
    assert language_id.fit(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language_id.predict(odd, None).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    # Made-up insults.
    insults = ["grobnik", "zwackel", "fumpfkop", "quexling"]
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(60)]
        if i % 3 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = toxicity.fit(table, table.where("doc_id < 600"))
    scored = toxicity.score(table.where("doc_id >= 600"), classifier).toPandas()
    assert ((scored.predicted == scored.toxic).mean()) > 0.95
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x")], "doc_id long, text string, score string")
    assert [r["predicted"] for r in toxicity.score(odd, classifier).collect()] == [0, 0]
    assert toxicity.fit(table, table.limit(0)) is None
    assert toxicity.drop_toxic(odd, None).count() == 2


def test_pipeline_keeps_columns_and_packs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.land(stage(spark, docs, folder), "test")
        assert docs.columns == columns, name
    assert 0 < docs.select("doc_id").distinct().count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
