"""Language of a text, from hyperdimensional profiles of letter triples.

Every letter has a random vector of +1 and -1. Shifting a letter's vector by its
place in a triple and multiplying the three binds them into a vector for the triple;
adding these up bundles a text into one vector. Texts in the same language point the
same way, so the cosine with each language's prototype tells the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroframe.llm.labelled import fit_sample, held_out

SIZE = 1024
#: Kinds of letters told apart: a to z, and the rest of Unicode dealt over the others. 0 is no letter.
KINDS = 128
#: Characters read at a time, and triples bundled at a time.
CHUNK = 1 << 20
TRIPLES = 1 << 14
UNKNOWN = "und"
#: How sharply scores separate the best language from the others.
SHARPNESS = 12.0

_LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (KINDS, SIZE))
_PLACES = [np.roll(_LETTERS, place, 1) for place in range(3)]


def _kinds() -> np.ndarray:
    """Kind of each character of Unicode's first plane; upper case goes with lower case."""
    out = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low % (KINDS - 27)
    return out


_KIND = _kinds()


def _bundles(texts: list[str]) -> np.ndarray:
    """A unit vector per text, zero if it has no letters."""
    codes = np.frombuffer("\0".join(texts).encode("utf-32-le", "replace"), np.uint32)
    kinds = np.where(codes < len(_KIND), _KIND[np.minimum(codes, len(_KIND) - 1)], 27).astype(np.int64)
    keep = np.ones(len(kinds), bool)  # any run of other characters is one gap between words
    keep[1:] = (kinds[1:] > 0) | (kinds[:-1] > 0) | (codes[1:] == 0)
    text = np.cumsum(codes == 0)[keep]
    kinds = kinds[keep]
    triple = (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:]
    inside = (text[:-2] == text[2:]) & (kinds[1:-1] > 0)
    triple, text = triple[inside], text[:-2][inside]
    present = np.zeros(KINDS**3, bool)
    present[triple] = True
    used = np.flatnonzero(present)
    number = np.zeros(KINDS**3, np.int32)
    number[used] = np.arange(len(used))
    which = number[triple]
    sums = np.zeros((len(texts), SIZE), np.float32)
    for at in range(0, len(used), TRIPLES):  # scripts with many letters have many triples
        part = used[at : at + TRIPLES]
        bound = _PLACES[0][part // KINDS**2] * _PLACES[1][part // KINDS % KINDS] * _PLACES[2][part % KINDS]
        own = slice(None) if len(part) == len(used) else (which >= at) & (which < at + len(part))
        counts = np.bincount(text[own] * len(part) + which[own] - at, minlength=len(texts) * len(part))
        sums += np.sqrt(counts.reshape(len(texts), len(part)).astype(np.float32)) @ bound.astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _batches(texts: pa.Array) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts.to_pylist():
        batch.append((text or "").replace("\0", " "))
        size += len(batch[-1])
        if size >= CHUNK or len(batch) >= 512:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@dataclass
class Profiles:
    """Prototype vectors of the languages, around the mean of all texts."""

    names: list[str]
    centre: np.ndarray
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Best language and its score for each text; `UNKNOWN` with score 0 without letters."""
        names, scores = [], []
        for batch in _batches(texts):
            known = np.array([any(map(str.isalpha, t)) for t in batch])
            if not self.names:
                names += [UNKNOWN] * len(batch)
                scores.append(np.zeros(len(batch)))
                continue
            away = _bundles(batch) - self.centre
            cosine = away @ self.prototypes.T / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
            odds = np.exp(SHARPNESS * (cosine - cosine.max(1, keepdims=True)))
            best = cosine.argmax(1)
            names += [self.names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, 1 / odds.sum(1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def _sum_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summed vector per language and batch."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        if not len(langs):
            continue
        vectors = np.concatenate([_bundles(b) for b in _batches(batch.column("text"))])
        names = sorted(set(langs))
        sums = [vectors[langs == name].sum(0).astype(float).tolist() for name in names]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([int((langs == n).sum()) for n in names]), pa.array(sums, pa.list_(pa.float64()))],
            ["lang", "n", "total"],
        )


def fit(docs: DataFrame, learn_from: Column) -> Profiles:
    """Bundle a bounded sample of texts with a known language into one prototype for each.

    Vectors are summed by Spark, number by number, and the driver gets one for each language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & learn_from).select("doc_id", "lang", "text")
    bundled = fit_sample(known).mapInArrow(_sum_bundles, "lang string, n long, total array<double>")
    numbers = bundled.select("lang", "n", F.posexplode("total").alias("place", "part")).groupBy("lang", "place").agg(
        F.sum("n").alias("n"), F.sum("part").alias("part"))
    means = F.transform(F.array_sort(F.collect_list(F.struct("place", (F.col("part") / F.col("n")).alias("mean")))), lambda x: x["mean"])
    rows = numbers.groupBy("lang").agg(means.alias("means")).orderBy("lang").collect()
    names = [row["lang"] for row in rows]
    if not names:
        return Profiles([], np.zeros(SIZE, np.float32), np.zeros((0, SIZE), np.float32))
    means = np.array([row["means"] for row in rows])
    centre = means.mean(0) if len(names) > 1 else np.zeros(SIZE)
    away = means - centre
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    return Profiles(names, centre.astype(np.float32), away.astype(np.float32))


def predictor(profiles: Profiles) -> Callable[[Column], Column]:
    """A column function from text to (lang, score)."""

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = profiles.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return language


def identify_documents(docs: DataFrame) -> DataFrame:
    """Predict every document's language with profiles that never saw a fifth of them.

    Returns one row per input row: doc_id, held_out, lang_pred and score. Null texts and texts
    without letters are `UNKNOWN` with score 0. Rows with a null lang are not learnt from.
    """
    left_out = held_out(F.col("doc_id"), 5, 0)
    language = predictor(fit(docs, ~left_out))
    found = docs.select("doc_id", left_out.alias("held_out"), language(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
