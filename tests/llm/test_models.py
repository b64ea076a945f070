"""Accuracy of the text classifiers on documents that they did not learn from, and their behaviour on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from petroframe.llm import language, quality, toxicity
from petroframe.llm.boosting import Additive, Isotonic, Trees
from petroframe.llm.tables import table
from tests.llm.corpus import odd_texts


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    odd = spark.createDataFrame([(-1 - k, text) for k, text in enumerate(odd_texts())], "doc_id long, text string")
    return table(spark, folder, "documents").unionByName(odd, allowMissingColumns=True), table(spark, folder, "labels")


@pytest.mark.parametrize("score, label, least", [
    (toxicity.score_documents, "toxic", 0.9), (quality.score_documents, "quality", 0.93)])
def test_held_out_labels(corpus, score, label, least):
    docs, labels = corpus
    scored = score(docs, labels)
    assert scored.count() == docs.count()
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    known = scored.join(labels, "doc_id").where("held_out")
    assert known.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_held_out_languages(corpus):
    docs, _ = corpus
    found = language.identify_documents(docs)
    right = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert right.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] >= 0.97
    without_letters = {-1, -2, -3, -9}
    assert {r["doc_id"] for r in found.where("lang_pred = 'und'").collect()} == without_letters


@pytest.mark.parametrize("score", [toxicity.score_documents, quality.score_documents])
def test_no_labels(corpus, score):
    docs, labels = corpus
    few = docs.where("doc_id < 5")
    assert score(few, labels.where("false")).where("score between 0 and 1").count() == few.count()


def test_models_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((Trees().fit(x, y).margin(x) > 0) == y).mean() > 0.95
    assert ((Additive().fit(x, y).score(x) > 0.5) == y).mean() > 0.8


def test_calibration_pools_disorder():
    fitted = Isotonic.fit(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert fitted(np.array([0.0, 0.1, 0.2, 0.3, 0.4, 1.0])).tolist() == [0, 0, 0.5, 0.5, 1, 1]
