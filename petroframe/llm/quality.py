"""Quality of a text, from an additive model over its style.

A generalised additive model with pairwise interactions learns one lookup table
per style feature and per chosen pair. Its score is a sum of table entries, so each
part of a decision can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroframe.llm import features
from petroframe.llm.boosting import Additive
from petroframe.llm.labelled import held_out, training_texts

#: Texts from this score on count as good.
GOOD = 0.3

_SAMPLE = "y double, " + ", ".join(f"{name} double" for name in features.STYLE)


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = features.style_rows(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("y"), *map(pa.array, rows.T)], ["y", *features.STYLE])


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Additive:
    """Fit on a bounded sample of labelled texts.

    Only features and labels reach the driver, `FIT_ROWS` short rows. Without any
    labelled text the model scores everything alike.
    """
    sample = training_texts(docs, labels, "quality", learn_from).mapInArrow(_sample_rows, _SAMPLE)
    rows = np.array([tuple(r) for r in sample.orderBy(*sample.columns).collect()]).reshape(-1, 1 + len(features.STYLE))
    if not len(rows):
        rows = np.repeat([[0.0], [1.0]], 1 + len(features.STYLE), 1) * [1.0, *[0.0] * len(features.STYLE)]
    return Additive().fit(rows[:, 1:], rows[:, 0])


def scorer(model: Additive) -> Callable[[Column], Column]:
    """A column function from text to the chance that its quality is good; null counts as empty."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features.style_rows(texts)))

    return quality


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw a fifth of them."""
    left_out = held_out(F.col("doc_id"), 5, 0)
    quality = scorer(fit(docs, labels, ~left_out))
    scored = docs.select("doc_id", left_out.alias("held_out"), quality(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
