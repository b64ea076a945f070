"""Delete passages that repeat text from earlier in the corpus.

Copied passages rarely start or end with a line, so running text is compared: every
stretch of `SPAN` words is hashed, and of every `WINDOW` neighbouring hashes the lowest
is a fingerprint. Two texts that share `SPAN + WINDOW - 1` words in a row are therefore
sure to share a fingerprint. Around fingerprints that occur more than once, every
passage of that length is hashed. Each one that an earlier document has is deleted, and so
is one that starts after the end of the same passage in its own text. Longer repeats thus
go as a whole, and first occurrences stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.llm import words
from petroframe.llm.row_filter import partner_test, possible_partner
from petroframe.llm.tables import stored

SPAN = 26
WINDOW = 25
#: Words in a row that must repeat before they are deleted.
LEAST_WORDS = SPAN + WINDOW - 1

_MARKS = "row long, at int, mark long"
#: A passage begins at word `at` of one of the texts that share a doc_id, told apart by `copy`, whose lower half is 0.
_PASSAGES = "doc long, copy long, at int, passage long, again boolean"
_TEXT_BITS = -1 << 32


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every `width` neighbours, in steps that double."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = best(out[:-step], out[step:])
        covered += step
    return out


def fingerprints(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and hash of the chunk's fingerprints."""
    spans = words.runs(chunk.hashes, SPAN)
    text = np.repeat(np.arange(len(chunk.counts)), chunk.counts)
    inside = np.flatnonzero(text[: len(spans)] == text[SPAN - 1 :]) if len(spans) else np.zeros(0, np.int64)
    if not len(inside):
        return inside, inside, np.zeros(0, np.uint64)
    text = text[inside]
    # Texts lie apart, so that no window holds spans of two.
    place = np.arange(len(inside)) + (text + 1) * (WINDOW - 1)
    high = np.iinfo(np.uint64).max
    row = np.full(place[-1] + WINDOW, high)
    row[place] = spans[inside]
    lows = _sliding(row, WINDOW, np.minimum)
    lowest_somewhere = _sliding(np.where(lows == high, np.uint64(0), lows), WINDOW, np.maximum)
    chosen = lowest_somewhere[place - WINDOW + 1] == spans[inside]
    return text[chosen], inside[chosen] - chunk.first[text[chosen]], spans[inside][chosen]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, chunk in words.chunks(batch.column("text"), words.SPACED):
            text, place, mark = fingerprints(chunk)
            who = pa.array(at + text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(who), pa.array(place.astype(np.int32)), pa.array(mark.view(np.int64))], ["row", "at", "mark"])


def _hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of all passages of `LEAST_WORDS` words that hold a fingerprint listed in `places`.

    Fingerprints that no other text has are listed as -1 - place. Of passages with only
    such ones, those that repeat their own text are enough.
    """
    for batch in batches:
        places = batch.column("places")
        for first, chunk in words.chunks(batch.column("text"), words.SPACED):
            hashes = words.runs(chunk.hashes, LEAST_WORDS)
            wanted, elsewhere = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
            for k, (a, b) in enumerate(zip(chunk.first[:-1], chunk.first[1:], strict=True)):
                listed = places[first + k].values.to_numpy()
                for flags, at in ((wanted, np.where(listed < 0, -1 - listed, listed)), (elsewhere, listed[listed >= 0])):
                    begins = (a + at[:, None] - np.arange(WINDOW)).ravel()
                    flags[begins[(begins >= a) & (begins <= b - LEAST_WORDS)]] = True
            found = np.flatnonzero(wanted)
            text = np.searchsorted(chunk.first, found, "right") - 1
            at, again = found - chunk.first[text], _own_repeats(text, hashes[found], found)
            keep = again | elsewhere[found]
            who = pa.array(first + text[keep])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(who), batch.column("copy").take(who), pa.array(at[keep].astype(np.int32)),
                 pa.array(hashes[found][keep].view(np.int64)), pa.array(again[keep])],
                ["doc", "copy", "at", "passage", "again"])


def _own_repeats(text: np.ndarray, passage: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which passages start after the end of the first equal one in their text."""
    order = np.lexsort((at, passage, text))
    first = np.ones(len(order), bool)
    first[1:] = (text[order[1:]] != text[order[:-1]]) | (passage[order[1:]] != passage[order[:-1]])
    run = np.cumsum(first) - 1
    out = np.zeros(len(order), bool)
    out[order] = at[order] >= at[order[first]][run] + LEAST_WORDS
    return out


def _cut(text: str, begins: list[int]) -> tuple[str, int]:
    """A text without the passages of `LEAST_WORDS` words that begin at the words `begins`."""
    merged: list[list[int]] = []
    for begin in sorted(begins):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = begin + LEAST_WORDS
        else:
            merged.append([begin, begin + LEAST_WORDS])
    (_, chunk), = words.chunks(pa.array([text]), words.SPACED)
    raw, kept, at = text.encode(), [], 0
    for begin, end in merged:
        kept.append(raw[at : chunk.starts[begin]])
        at = chunk.starts[end] if end < len(chunk.starts) else len(raw)
    return b"".join([*kept, raw[at:]]).decode(), sum(end - begin for begin, end in merged)


def _word_counts(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *[chunk.counts for _, chunk in words.chunks(texts, words.SPACED)]])


def _repeats(docs: DataFrame) -> DataFrame:
    """For each text with repeated passages, the words where these begin."""
    marks = stored(docs.select("row", "text").mapInArrow(_mark, _MARKS), "passage-marks")
    counts = marks.groupBy("mark").agg(F.count("*").alias("times"), (F.min("row") < F.max("row")).alias("elsewhere"))
    common = stored(counts.where("times > 1").select("mark", "elsewhere"), "passage-common")
    listed = F.when(F.col("elsewhere"), F.col("at")).otherwise(-1 - F.col("at"))
    places = marks.join(common, "mark").groupBy("row").agg(F.collect_set(listed).alias("places"))
    places = stored(places, "passage-places")
    texts = docs.where(possible_partner(places, "row")(F.col("row"))).join(places, "row").select("doc", "copy", "text", "places")
    passages = stored(texts.mapInArrow(_hash_passages, _PASSAGES), "passages")
    placed = passages.select("doc", F.col("copy").bitwiseOR(F.col("at")).alias("place"), "passage", "again")
    own, compared = placed.where("again"), placed.where("not again").drop("again")
    ends = compared.groupBy("passage").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    # Written first, so that Spark can split the join where one passage is very common.
    shared = stored(ends.where("first < last").select("passage", "first"), "passage-origins")
    later = compared.join(shared, "passage").where("doc > first").select("doc", "place")
    begins = F.collect_set(F.col("place").bitwiseAND(~_TEXT_BITS).cast("int")).alias("begins")
    both = later.union(own.select("doc", "place"))
    return stored(both.groupBy("doc", F.col("place").bitwiseAND(_TEXT_BITS).alias("copy")).agg(begins), "passage-repeats")


def delete_repeats(docs: DataFrame) -> DataFrame:
    """Delete passages of `LEAST_WORDS` words or more that an earlier place already has.

    Takes doc_id and text; documents come in the order of their ids, null first. Returns one
    row per input row: doc_id, the text that is left, n_words of the original and n_removed.
    Null texts stay null. Rows that share a doc_id are no earlier documents to each other.
    """
    row = F.xxhash64("doc_id", "text")
    docs = docs.select("doc_id", "text", row.alias("row"), row.bitwiseAND(_TEXT_BITS).alias("copy"),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("doc"))

    repeats = _repeats(docs)
    test = partner_test(repeats, "copy")

    @F.arrow_udf("boolean")
    def may_repeat(copies: pa.Array) -> pa.Array:
        return pa.array(test(copies))

    @F.arrow_udf("long")
    def words_if_whole(texts: pa.Array, copies: pa.Array) -> pa.Array:
        repeats = test(copies)
        counts = np.zeros(len(texts), np.int64)
        counts[~repeats] = _word_counts(texts.filter(pa.array(~repeats)))
        return pa.array(counts, mask=repeats)

    @F.arrow_udf("text string, n_words long, n_removed long")
    def left_over(texts: pa.Array, begins: pa.Array) -> pa.Array:
        removed, cut = np.zeros(len(texts), np.int64), []
        shorter = begins.is_valid()
        for k in np.flatnonzero(shorter.to_numpy(zero_copy_only=False)):
            text, removed[k] = _cut(texts[k].as_py(), begins[k].as_py())
            cut.append(text)
        left = pc.replace_with_mask(texts, shorter, pa.array(cut, texts.type))
        return pa.StructArray.from_arrays([left, pa.array(_word_counts(texts)), pa.array(removed)], ["text", "n_words", "n_removed"])

    # Only texts that may lose something are shuffled. The others are told apart and counted in one
    # call, so that a task needs one Python worker; Spark would repeat a deterministic call for the filter.
    whole = docs.select("doc_id", "text", words_if_whole.asNondeterministic()("text", "copy").alias("n_words"))
    whole = whole.where("n_words is not null").withColumn("n_removed", F.lit(0).cast("long"))
    joined = docs.where(may_repeat("copy")).join(repeats, ["doc", "copy"], "left").select("doc_id", left_over("text", "begins").alias("left"))
    return joined.select("doc_id", "left.text", "left.n_words", "left.n_removed").union(whole)
