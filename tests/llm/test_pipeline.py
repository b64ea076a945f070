"""The corpus pipeline on made-up documents: each stage's decision takes effect and clean documents stay."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from petroframe.llm import mixing
from petroframe.llm.tables import stored
from tests.llm.corpus import DOCS, edited, odd_texts, prose

PASSAGE = prose(77, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with two near copies (100, 101), a benchmark passage (102) and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(k, 80) for k in range(20, 40)}
    texts |= {100: prose(5, 300), 101: edited(prose(5, 300), 1, 0.01), 102: f"{prose(6, 100)} {PASSAGE}"}
    texts |= dict(enumerate(odd_texts()))
    rows = [(k, text, "en", f"s{k % 2}", len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows + rows[:1], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(k, 1, 0) for k in range(20, 40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def kept(name):
        out = stages[name](spark, docs, folder)
        assert out.columns == docs.columns
        return {r["doc_id"] for r in out.select("doc_id").collect()}

    everything = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept("toxicity") == everything
    assert everything - kept("near duplicates") == {101, 5}  # 5 is 4 in capitals
    assert everything - kept("benchmark decontamination") == {102}


def test_tokens_follow_the_training_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id > 20").withColumn("position", F.lit("x"))
    stages = dict(corpus_pipeline.STAGES)
    mixed = stored(stages["source mixing"](spark, docs, folder), "mixed")
    assert mixed.columns == docs.columns
    copies = mixing.curriculum(docs).select("doc_id", "size", F.explode("copies").alias("c")).where("2 * c.words >= size")
    planned = [r["doc_id"] for r in copies.orderBy("c.position", "doc_id").collect()]
    written = [r["doc_id"] for r in stages["token output"](spark, mixed, folder).orderBy("start").collect()]
    assert written == planned != sorted(planned)


def test_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert found.where(F.col("doc_id").isin(101, 102)).isEmpty()
    assert found.where("doc_id = 100").count() >= 1


def test_run_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
