"""Splits of labelled documents, and bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows a model is fitted on, about. More than this does not improve models of a few dozen bins.
FIT_ROWS = 20_000


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def fit_sample(rows: DataFrame, key: str = "doc_id", most: int = FIT_ROWS) -> DataFrame:
    """All of `rows`, or a repeatable sample of about `most` of them chosen by the hash of `key`."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("fit")), F.lit(1_000_000)) < int(1_000_000 * most / total))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column) -> DataFrame:
    """Texts with a 0/1 label, as (doc_id, text, y): a bounded sample of the rows in `learn_from`.

    Rows without a text or label are left out. Labels are sampled before they meet
    the texts, so only the sampled documents move.
    """
    known = labels.where(F.col(label).isin(0, 1) & learn_from).select("doc_id", F.col(label).cast("double").alias("y"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(fit_sample(known), "doc_id")
