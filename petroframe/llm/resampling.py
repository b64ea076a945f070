"""Draw documents that read like a target corpus, by importance resampling on hashed n-grams.

Every run of up to `n` words is a feature, and its CRC-32 puts it into one of a fixed number
of buckets. A document is worth more the more of its features lie in buckets that the
target fills better than the corpus does. Adding Gumbel noise to these weights and keeping
the highest sums draws documents in proportion to their weights, without replacement.

CRCs are read off by an automaton: the distinct words of some megabytes of text, each
between two delimiters, form its dictionary and carry their CRC and length. One scan finds
them all. The CRC of several words follows from the CRCs and lengths of neighbours, so no
n-gram is ever written out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroframe.llm import words
from petroframe.llm.tables import stored, stored_order

BUCKETS = 10_000
#: Share of the documents that are drawn, in percent, and the words that one of them needs.
DRAWN_PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
#: Bytes of text that share a dictionary.
SCANNED = 4 << 20

_POLYNOMIAL = 0xEDB88320
#: A-Z in lower case; whatever is no letter, digit or part of a wider character becomes a space.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if words.ALPHANUMERIC[b] else 0x20 for b in range(256))


@lru_cache(64)
def _zeros(power: int) -> np.ndarray:
    """What 2**power zero bytes do to a CRC, as one table for each of its four bytes."""
    if power:
        half = _zeros(power - 1)
        return _moved(half, _moved(half, _zeros_of_bytes()))
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    single = _zeros_of_bytes()
    return (single >> np.uint32(8)) ^ table[single & np.uint32(0xFF)]


def _zeros_of_bytes() -> np.ndarray:
    return np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]


def _moved(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (tables[0][crc & np.uint32(0xFF)] ^ tables[1][(crc >> np.uint32(8)) & np.uint32(0xFF)]
            ^ tables[2][(crc >> np.uint32(16)) & np.uint32(0xFF)] ^ tables[3][crc >> np.uint32(24)])


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row, from the CRC of each and the length of the second."""
    out = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        longer = (length >> power) & 1 == 1
        out[longer] = _moved(_zeros(power), out[longer])
    return out ^ second


def _scan(piece: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word of a text between two spaces, and the place behind it."""
    dictionary = list(set(piece.split(b" ")) - {b""})
    if not dictionary:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(dictionary):
        automaton.add_word(f" {word.decode('latin-1')} ", number)
    automaton.make_automaton()
    found = np.fromiter(automaton.iter(piece.decode("latin-1")), np.dtype([("end", np.int32), ("word", np.int32)]))
    crc = np.fromiter(map(zlib.crc32, dictionary), np.uint32, len(dictionary))
    length = np.fromiter(map(len, dictionary), np.int64, len(dictionary))
    return crc[found["word"]], length[found["word"]], found["end"].astype(np.int64)


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of all words of some texts in a row, and the words of each text."""
    raw = [(text or "").encode() for text in texts]
    line = b" ".join([b"", *raw, b""]).translate(_PLAIN)
    stops, found, at = np.cumsum([len(r) + 1 for r in raw]), [], 0
    while at < len(line) - 1:  # more than one piece only for very long texts
        end = line.rfind(b" ", at + 1, at + SCANNED)
        end = end if end > 0 else line.index(b" ", at + 1)
        crc, length, places = _scan(line[at : end + 1])
        found.append((crc, length, places + at))
        at = end
    crc, length, places = (np.concatenate(x) for x in zip(*found, strict=True))
    return crc, length, np.bincount(np.searchsorted(stops, places), minlength=len(texts))


def features(texts: list[str | None], n: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to n words, text by text; how many each text has; and its words."""
    crc, length, counts = _words(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    space = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    spaced = joined_crc(space, crc, length) if n > 1 else crc
    run, owners, found = crc, [text], [crc]
    for k in range(2, n + 1):
        run = joined_crc(run[:-1], spaced[k - 1 :], length[k - 1 :] + 1)
        inside = text[: len(run)] == text[k - 1 :]
        found.append(run[inside])
        owners.append(text[: len(run)][inside])
    owner, crc = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable") if n > 1 else slice(None)
    return (crc[order] % np.uint32(buckets)).astype(np.min_scalar_type(buckets - 1)), np.bincount(owner, minlength=len(texts)), counts


def bucketed(rows: DataFrame, key: str, n: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """The features of each text: `key`, n_words, n_features and their buckets in binary form."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(words.slices(b, size=SCANNED - (1 << 16)) for b in batches):
            found, n_features, n_words = features(batch.column("text").to_pylist(), n, buckets)
            ends = np.concatenate([[0], np.cumsum(n_features)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").cast(pa.int64()), pa.array(n_words), pa.array(n_features), words.packed(found, ends)],
                ["key", "n_words", "n_features", "buckets"])

    out = rows.select(F.col(key).alias("key"), "text").mapInArrow(scan, "key long, n_words long, n_features long, buckets binary")
    return stored(out.withColumnRenamed("key", key), "feature-buckets")


def _numbers(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All bucket numbers of a column in a row, and where each text's begin and end."""
    kind = np.min_scalar_type(buckets - 1)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, kind, ends[-1] // kind.itemsize) if data and len(column) else np.zeros(0, kind), ends // kind.itemsize


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a whole table lie in each bucket. Tasks send one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            numbers, ends = _numbers(batch.column("buckets"), buckets)
            total += np.bincount(numbers[ends[0] :], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a weight: a thousand times the log of target over corpus share."""
    size, target_size = (float(x.sum() + len(x)) for x in (corpus, target))
    ratios = ((t + 1.0) * size / ((s + 1.0) * target_size) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the id alone; a null id counts as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, n: int = 1, percent: int = DRAWN_PERCENT, seed: int = SEED,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Weigh all documents by how much they read like the target's texts, and draw `percent` of them.

    Takes doc_id and text of `docs` and text of `target`. Returns one row per input row: doc_id,
    n_features, weight, score (weight and noise) and rank, from 1, which is null for documents
    that are not drawn. Documents with fewer than `least_words` words are never drawn. Null
    texts have no words. Equal scores rank by doc_id, null first.
    """
    own = bucketed(docs, "doc_id", n, buckets)
    wanted = bucketed(target.select(F.lit(0).alias("item"), "text"), "item", n, buckets)
    gain = gains(bucket_counts(own, buckets), bucket_counts(wanted, buckets))

    @F.arrow_udf("long")
    def weight(column: pa.Array) -> pa.Array:
        numbers, ends = _numbers(column, buckets)
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(gain[numbers])])[ends]))

    scored = own.select("doc_id", "n_words", "n_features", weight("buckets").alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("short", F.col("n_words") < least_words)
    order = ["short", F.desc("score"), "doc_id"]
    # Ranks are places in the stored order: one row per file tells where the file begins.
    ranked = stored(stored(scored, "scores").repartitionByRange(*order).sortWithinPartitions(*order), "ranked")
    placed = ranked.select("*", *stored_order())
    files = placed.groupBy("stored_part").agg(F.count("*").alias("rows"), F.count_if(~F.col("short")).alias("able"))
    earlier = Window.orderBy("stored_part").rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(percent * F.sum("able").over(Window.partitionBy()) / 100)
    files = files.select("stored_part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), drawn.alias("drawn"))
    rank = F.col("before") + F.col("stored_row") + 1
    return placed.join(files, "stored_part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
