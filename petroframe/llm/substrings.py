"""Delete text that an earlier document already has, if it is at least 50 words long.

Repeats are found level by level. The first level compares windows of 25 words. One that
a single document has cannot lie in a longer repeat, so only windows that several
documents have are extended to twice the length and compared again, and so on up to the
asked length or until no window is left. Each level looks at less text than the one
before it, and on the last one every window knows the first document that has it.

The first level need not compare every window: of all those inside a repeat of the asked
length, both copies are sure to have the one with the lowest hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.llm import words
from petroframe.llm.tables import stored

#: Words in a row that must repeat before they are deleted.
LEAST_WORDS = 50
#: The first level has windows of about so many words.
FIRST_WORDS = 25

_STEP = 0x9E3779B97F4A7C15
#: A window starts at a word (lower half of `place`) of one of the texts that share a doc_id (upper half).
_WINDOWS = "doc long, place long, window long"
_TEXT_BITS = -1 << 32


def _levels(least: int) -> list[int]:
    """Window lengths that double up to `least`."""
    levels = [least]
    while levels[0] >= 2 * FIRST_WORDS:
        levels.insert(0, -(-levels[0] // 2))
    return levels


def _joined_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of `length` words from each word on, joined from two windows of half the length."""
    if length == 1 or len(hashes) < length:
        return hashes[: max(0, len(hashes) - length + 1)]
    half = length // 2
    part = _joined_hashes(hashes, half)
    n = len(hashes) - length + 1
    out = part[:n] * np.uint64(pow(_STEP, half, 1 << 64)) + part[half : half + n]
    return out * np.uint64(_STEP) + hashes[length - 1 :] if length % 2 else out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _owners(chunk: words.Chunk) -> np.ndarray:
    return np.repeat(np.arange(len(chunk.counts)), chunk.counts)


def _first_windows(length: int, least: int) -> Callable[[words.Chunk, pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Of all windows of `length` words inside any `least` words, the one with the lowest hash."""

    def pick(chunk: words.Chunk, _: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.mix(_joined_hashes(chunk.hashes, length))
        owner = _owners(chunk)
        if len(owner) < least:
            return np.zeros(0, np.int64), hashes[:0]
        # Places in the low bits tell which window it is; the leftmost one wins a tie in every copy.
        place = np.uint64((1 << len(hashes).bit_length()) - 1)
        lowest = _lowest((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), least - length + 1)
        inside = owner[: len(lowest)] == owner[least - 1 :]
        at = np.unique(lowest[inside] & place).astype(np.int64)
        return at, hashes[at]

    return pick


def _longer_windows(length: int, half: int) -> Callable[[words.Chunk, pa.Array], tuple[np.ndarray, np.ndarray]]:
    """All windows of `length` words that hold a window of `half` words listed in `places`."""

    def extend(chunk: words.Chunk, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes = _joined_hashes(chunk.hashes, length)
        text = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy())
        at = places.flatten().to_numpy() + chunk.first[text]
        begin = np.maximum(at - (length - half), chunk.first[text])
        end = np.minimum(at, chunk.first[text + 1] - length) + 1
        fits = begin < end
        edges = np.zeros(len(chunk.starts) + 1, np.int64)
        np.add.at(edges, begin[fits], 1)
        np.add.at(edges, end[fits], -1)
        found = np.flatnonzero(np.cumsum(edges) > 0)
        return found, words.mix(hashes[found])

    return extend


def _windows(docs: DataFrame, choose: Callable[[words.Chunk, pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, chunk in words.chunks(batch.column("text"), words.SPACED, fold=False):
                found, hashes = choose(chunk, batch.column("places").slice(first, len(chunk.counts)))
                text = np.searchsorted(chunk.first, found, "right") - 1
                doc, copy = (batch.column(c).slice(first, len(chunk.counts)).to_numpy()[text] for c in ("doc", "copy"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(copy | (found - chunk.first[text])), pa.array(hashes.view(np.int64))],
                    ["doc", "place", "window"])

    return stored(docs.select("doc", "copy", "text", "places").mapInArrow(hash_texts, _WINDOWS), "windows")


def _repeats(docs: DataFrame, least: int) -> DataFrame:
    """For each text the words where windows of `least` words begin that an earlier document has."""
    levels = _levels(least)
    texts, choose = docs.withColumn("places", F.array().cast("array<int>")), _first_windows(levels[0], least)
    for length, longer in zip(levels, [*levels[1:], None], strict=True):
        windows = _windows(texts, choose)
        ends = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        # Written first, so that Spark can split the join where one window is very common.
        shared = stored(ends.where("first < last").select("window", "first"), "shared-windows")
        # The first document's windows are extended too, as the others are compared with them.
        found = windows.join(shared, "window").where("true" if longer else "doc > first")
        at = F.col("place").bitwiseAND(~_TEXT_BITS).cast("int")
        by_text = found.groupBy("doc", F.col("place").bitwiseAND(_TEXT_BITS).alias("copy"))
        places = stored(by_text.agg(F.collect_set(at).alias("places")), "window-places")
        if not longer or places.isEmpty():
            return places
        texts, choose = docs.join(places, ["doc", "copy"]), _longer_windows(longer, length)


def _cut(raw: bytes, starts: np.ndarray, gone: np.ndarray) -> str:
    """A text without the words marked as gone, and without the white space after them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    bounds = np.append(starts, len(raw))[edges]
    kept, at = [], 0
    for begin, end in bounds.reshape(-1, 2).tolist():
        kept.append(raw[at:begin])
        at = end
    return b"".join([*kept, raw[at:]]).decode()


def delete_repeated_text(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Delete every word inside `least` words in a row that a document with a smaller id has too.

    Takes doc_id and text; words are separated by ASCII white space and compared as they
    are written. Repeats are judged on the input, not on what is left of it. Returns one
    row per input row: doc_id, the text that is left, n_words of the original and
    n_removed. Null and empty texts stay as they are. A null doc_id counts as the smallest.
    Rows that share a doc_id are no earlier documents to each other.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("doc"),
                       F.xxhash64("text").bitwiseAND(_TEXT_BITS).alias("copy"))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def left_over(texts: pa.Array, places: pa.Array) -> pa.Array:
        out, n_words, n_removed = texts.to_pylist(), [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
        for first, chunk in words.chunks(texts, words.SPACED):
            n_words.append(chunk.counts)
            for k in np.flatnonzero(places.slice(first, len(chunk.counts)).is_valid().to_numpy(zero_copy_only=False)).tolist():
                a, b = chunk.first[k], chunk.first[k + 1]
                edges = np.zeros(b - a + 1, np.int64)
                begins = places[first + k].values.to_numpy()
                np.add.at(edges, begins, 1)
                np.add.at(edges, begins + least, -1)
                gone = np.cumsum(edges)[:-1] > 0
                begin, end = chunk.ends[k], chunk.ends[k + 1]
                out[first + k] = _cut(chunk.data[begin:end].tobytes(), chunk.starts[a:b] - begin, gone)
                n_removed[first + k] = gone.sum()
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(np.concatenate(n_words)), pa.array(n_removed)], ["text", "n_words", "n_removed"])

    known = docs.join(_repeats(docs, least), ["doc", "copy"], "left")
    return known.select("doc_id", left_over("text", "places").alias("left")).select("doc_id", "left.*")
