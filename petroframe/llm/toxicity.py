"""Toxicity of a text, from boosted trees over dense features with isotonic calibration.

The features are densities of abusive words, how close these stand to a second
person, and rates of capitals, punctuation and obfuscated spelling. The lexicon of
abusive words is learned: beginnings of words that occur in many more toxic than
harmless training texts, which also covers inflected forms and compounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroframe.llm import features, words
from petroframe.llm.boosting import Isotonic, Trees, sigmoid
from petroframe.llm.labelled import held_out, training_texts
from petroframe.llm.tables import stored

#: Texts from this score on count as toxic.
TOXIC = 0.7
#: Lengths in bytes of the word beginnings that can be in the lexicon; 64 takes words whole.
STEM_BYTES = (4, 5, 6, 7, 64)
#: Entries in the lexicon at most: those with the strongest evidence.
LEXICON_SIZE = 4096
#: How many times as likely in toxic as in harmless texts an entry must be, as a logarithm.
LEAST_ODDS = 1.5
LEAST_TEXTS = 3
#: Words between an abusive word and the person it is aimed at.
NEAR = 5
FOLDS = 3

SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
)

_ALL = "lexicon_density", "strong_density", "lexicon_weight", "near_person", "lexicon_words"
NAMES = (*_ALL, *features.STYLE)
_STEMS = "stem long, fold int, toxic long, harmless long"
_SAMPLE = "y double, fold int, x array<double>"

Lexicon = tuple[np.ndarray, np.ndarray]


def _word_hashes(text: str) -> np.ndarray:
    (_, chunk), = words.chunks(pa.array([text]), words.ALPHANUMERIC)
    return np.unique(chunk.hashes)


_PERSONS = _word_hashes(SECOND_PERSON)


def _stem_keys(chunk: words.Chunk) -> Iterator[np.ndarray]:
    """For each length in `STEM_BYTES`, a 52-bit key of every word's beginning."""
    for size in STEM_BYTES:
        yield (chunk.stems(size) ^ words.mix(np.array([size], np.uint64))) >> np.uint64(12)


def _fold(doc_ids: pa.Array) -> np.ndarray:
    ids = doc_ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
    return (words.mix(ids) % np.uint64(FOLDS)).astype(np.int64)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and harmless texts that hold each stem, summed over a batch."""
    for batch in batches:
        y = batch.column("y").to_numpy() == 1
        group = (2 * _fold(batch.column("doc_id")) + y).astype(np.uint64)
        found = [np.zeros(0, np.uint64)]
        for at, chunk in words.chunks(batch.column("text"), words.ALPHANUMERIC):
            text = np.repeat(np.arange(len(chunk.counts), dtype=np.uint64), chunk.counts)
            for stems in _stem_keys(chunk):
                once = np.unique((text << np.uint64(52)) | stems)
                owner = (once >> np.uint64(52)).astype(np.int64) + at
                found.append((once << np.uint64(12) >> np.uint64(9)) | group[owner])
        both, count = np.unique(np.concatenate(found), return_counts=True)
        group = (both & np.uint64(7)).astype(np.int64)
        toxic = group % 2
        yield pa.RecordBatch.from_arrays(
            [pa.array((both >> np.uint64(3)).astype(np.int64)), pa.array((group // 2).astype(np.int32)),
             pa.array(count * toxic), pa.array(count * (1 - toxic))],
            ["stem", "fold", "toxic", "harmless"],
        )


def _lexicons(texts: DataFrame) -> list[Lexicon]:
    """For each fold a lexicon from the other folds' texts, then one from all texts.

    Stems are counted on the executors; only entries that pass as abusive in all
    texts come back, `LEXICON_SIZE` at most.
    """
    totals = {(r["fold"], r["y"]): r["n"] for r in
              texts.mapInArrow(_folds, "fold int, y double").groupBy("fold", "y").agg(F.count("*").alias("n")).collect()}
    size = {label: sum(n for (_, y), n in totals.items() if y == label) for label in (0.0, 1.0)}
    odds = F.log((F.col("toxic") + 0.1) / (size[1.0] + 1)) - F.log((F.col("harmless") + 1) / (size[0.0] + 1))
    per_fold = [F.sum(F.when(F.col("fold") == f, F.col(c)).otherwise(0)).alias(f"{c}{f}")
                for f in range(FOLDS) for c in ("toxic", "harmless")]
    counts = texts.mapInArrow(_count_stems, _STEMS).groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"), *per_fold)
    strong = counts.where((F.col("toxic") >= LEAST_TEXTS) & (odds >= LEAST_ODDS))
    rows = strong.orderBy((odds * F.col("toxic")).desc(), "stem").limit(LEXICON_SIZE).collect()
    keys = np.array([r["stem"] for r in rows], np.uint64)
    order = np.argsort(keys)

    def lexicon(without: int | None) -> Lexicon:
        left = {}
        for label, column in ((1.0, "toxic"), (0.0, "harmless")):
            seen = np.array([r[column] - (0 if without is None else r[f"{column}{without}"]) for r in rows], float)
            left[label] = seen, size[label] - (0 if without is None else totals.get((without, label), 0))
        (bad, all_bad), (good, all_good) = left[1.0], left[0.0]
        weight = np.log((bad + 0.1) / (all_bad + 1)) - np.log((good + 1) / (all_good + 1))
        weight[(bad < LEAST_TEXTS - (without is not None)) | (weight < LEAST_ODDS)] = 0
        return keys[order], weight[order]

    return [lexicon(f) for f in range(FOLDS)] + [lexicon(None)]


def _folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_fold(batch.column("doc_id")).astype(np.int32)), batch.column("y")], ["fold", "y"])


def _word_weights(chunk: words.Chunk, lexicon: Lexicon) -> np.ndarray:
    keys, weights = lexicon
    out = np.zeros(len(chunk.starts))
    if len(keys):
        possible = np.zeros(1 << 16, bool)  # tells most words apart from the lexicon by 16 bits
        possible[keys & np.uint64(0xFFFF)] = True
        for stems in _stem_keys(chunk):
            some = np.flatnonzero(possible[stems & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(keys, stems[some]), len(keys) - 1)
            out[some] = np.maximum(out[some], np.where(keys[at] == stems[some], weights[at], 0))
    return out


def _near_person(chunk: words.Chunk, abusive: np.ndarray) -> np.ndarray:
    """Abusive words with a second person at most `NEAR` words away in the same text."""
    hashes = chunk.hashes
    at = np.minimum(np.searchsorted(_PERSONS, hashes), len(_PERSONS) - 1)
    persons = np.concatenate([[0], np.cumsum(_PERSONS[at] == hashes)])
    text = np.repeat(np.arange(len(chunk.counts)), chunk.counts)
    here = np.flatnonzero(abusive)
    out = np.zeros(len(hashes), bool)
    low = np.maximum(here - NEAR, chunk.first[text[here]])
    high = np.minimum(here + NEAR + 1, chunk.first[text[here] + 1])
    out[here] = persons[high] > persons[low]
    return out


def _rows(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """`NAMES` features of each text."""
    out = [np.zeros((0, len(NAMES)))]
    for _, chunk in words.chunks(texts, words.ALPHANUMERIC):
        weight = _word_weights(chunk, lexicon)
        n, abusive = np.maximum(chunk.counts, 1), weight > 0
        hits = chunk.per_text_words(abusive)
        own = np.column_stack([
            hits / n, chunk.per_text_words(weight > 2 * LEAST_ODDS) / n, chunk.per_text_words(weight) / n,
            chunk.per_text_words(_near_person(chunk, abusive)) / n, np.log1p(hits),
        ])
        out.append(np.column_stack([own, features.style(chunk)]))
    return np.concatenate(out)


class Model:
    """Trees over features of a text, calibrated to the share of toxic texts."""

    def __init__(self, lexicon: Lexicon, trees: Trees, calibration: Isotonic):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(sigmoid(self.trees.margin(_rows(texts, self.lexicon))))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Model:
    """Fit on a bounded sample of labelled texts.

    Each text's features use a lexicon from other texts, and the calibration uses
    trees that did not see the text, so neither takes memory for evidence. Only
    short feature rows reach the driver. Without labelled texts all scores are 0.5.
    """
    texts = stored(training_texts(docs, labels, "toxic", learn_from), "toxicity-sample")
    lexicons = _lexicons(texts)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = _fold(batch.column("doc_id"))
            x = np.zeros((len(fold), len(NAMES)))
            for f in range(FOLDS):
                own = np.flatnonzero(fold == f)
                x[own] = _rows(batch.column("text").take(pa.array(own)), lexicons[f])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), len(NAMES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(fold.astype(np.int32)), lists], ["y", "fold", "x"])

    rows = texts.mapInArrow(sample, _SAMPLE).orderBy("fold", "y", "x").collect()
    y, fold = (np.array([r[c] for r in rows], float) for c in ("y", "fold"))
    x = np.array([r["x"] for r in rows], float).reshape(-1, len(NAMES))
    if not len(y):
        x, y, fold = np.zeros((2, len(NAMES))), np.array([0.0, 1.0]), np.array([0.0, 0.0])
    unseen = np.full(len(y), 0.5)
    for f in range(FOLDS):
        if (fold != f).any() and (fold == f).any():
            unseen[fold == f] = sigmoid(Trees().fit(x[fold != f], y[fold != f]).margin(x[fold == f]))
    return Model(lexicons[-1], Trees().fit(x, y), Isotonic.fit(unseen, y))


def scorer(model: Model) -> Callable[[Column], Column]:
    """A column function from text to the chance that it is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return toxicity


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw a third of them."""
    left_out = held_out(F.col("doc_id"), 3, 1)
    toxicity = scorer(fit(docs, labels, ~left_out))
    scored = docs.select("doc_id", left_out.alias("held_out"), toxicity(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
