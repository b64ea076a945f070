"""Turn raw documents into token shards for training.

Toxic documents go, one of each group of near copies stays, documents with benchmark
passages go, sources are mixed along a curriculum, and the result is written as token
ids. Every stage is a function (spark, docs, data_dir) -> DataFrame that works on what
the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petroframe.llm import contamination, mixing, ngrams, tokens, toxicity
from petroframe.llm.labelled import held_out
from petroframe.llm.queries import tokenizer_file
from petroframe.llm.tables import stored, stored_order, table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Documents whose doc_id is not listed. The list is written first, so Spark knows its size for the join."""
    listed = stored(ids.select(F.col("doc_id").alias("_listed")).where("_listed is not null").distinct(), name)
    return docs.join(listed, docs["doc_id"] == listed["_listed"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Null and empty texts are scored too."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels"), ~held_out(F.col("doc_id"), 3, 1))
    return docs.where(toxicity.scorer(model)(docs["text"]) < toxicity.TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once.

    Texts without words have no copies. Of rows that share a doc_id, one with a text stays.
    """
    groups = stored(ngrams.similar_documents(docs), "near-copies")
    kept = _without(docs, groups.where("component_id != doc_id"), "copies")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc_nulls_last("text")))
    again = kept.join(repeated, "doc_id", "left_semi").select("*", first.alias("_turn")).where("_turn = 1")
    return _without(kept, repeated, "repeated").unionByName(again.drop("_turn"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no more than a trace of benchmark passages. Null texts and ids stay."""
    found = contamination.find_contamination(docs, table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated"), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, leave out and order documents as the curriculum asks. A null source is one of its own."""
    return mixing.training_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token shards in the order in which `docs` is stored, and return where each document lies in them.

    Null texts are empty documents.
    """
    return tokens.token_index(tokens.write_tokens(docs, tokenizer_file(), order=stored_order()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
