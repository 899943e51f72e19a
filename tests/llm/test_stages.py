"""The stages of the corpus pipeline on small made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flashtally.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, kept int, copies int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with invented toxic words, exact and near copies, nulls, repeated rows and clashing columns."""
    path = str(tmp_path_factory.mktemp("corpus"))
    word = lambda k, j: "abcdefghij"[(k * 7 + j * j) % 10] + f"or{(k * 31 + j * 17) % 97}"
    texts = {k: " ".join(word(k, j) for j in range(20 + k % 40)) for k in range(120)}
    for k in range(0, 30):
        texts[k] += " you vilebadword, go"
    texts |= {200: texts[50], 201: texts[51] + " end", 202: "", 203: None, 204: " "}
    rows = [(k, t, "en", f"s{k % 3}" if k % 10 else None, 1, "size", "score", 7, None) for k, t in texts.items()]
    rows += [rows[60], (None, texts[70] + " nameless words", None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 30)) for k in range(0, 120, 2)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = stages.drop_toxic(spark, docs, folder)
    ids = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns and ids.isdisjoint(range(30)) and ids >= {*range(30, 120), 202, 203, 204, None}
    assert clean.exceptAll(docs).isEmpty()

    single = stages.drop_near_duplicates(spark, clean, folder)
    kept = [r.doc_id for r in single.collect()]
    assert single.columns == docs.columns and len(kept) == len(set(kept)) and set(kept) == ids - {200, 201}

    mix = stages.mix_sources(spark, single, folder)
    assert mix.columns == docs.columns and {r["size"] for r in mix.where("doc_id is not null").collect()} == {"size"}
    assert mix.distinct().exceptAll(single).isEmpty() and mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2

    tokens = stages.encode_tokens(spark, mix, folder)
    assert tokens.count() == mix.count() and tokens.where("size(ids) != n_tokens").isEmpty()
    assert {r.doc_id for r in tokens.where("n_tokens = 0").collect()} == {202, 203}


def test_pipeline_runs_all_stages(spark, folder, tmp_path):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["drop_toxic", "drop_near_duplicates", "mix_sources", "encode_tokens"]
    got = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert got and got.isdisjoint({*range(30), 200, 201})
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
