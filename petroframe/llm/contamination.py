"""Find benchmark passages in documents with a prefix-filtered join of word shingles.

A benchmark item counts as windows of 13 consecutive words; a shorter item is one
window. A window occurs in a document only if all its shingles do, so it is enough
to look for its rarest one. Every document is scanned for those prefix shingles
alone. Each find is joined with the windows that own the shingle, bounded by the
window's length and place in the document, and verified word by word.

What the scan carries is of fixed size: a bit set that tells which shingles may
matter. More benchmark items make it let more through, and the join drops the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroframe.llm import words
from petroframe.llm.tables import stored

WINDOW = 13
#: Words in a shingle; windows with fewer words use shorter ones.
SHINGLE = 3
#: Bits of the set that a scan carries: 2 to this power, which is 2 MB.
FILTER_BITS = 24
#: A document is contaminated if at least one in so many words lies in a benchmark window.
HIT_SHARE = 20

_WINDOWS = "item_id string, length int, words array<long>, shingles array<struct<token: long, offset: int>>"
_FINDS = "doc_id long, row long, n_words long, token long, at int, around array<long>, skipped int"


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item with its words and its shingles."""
    for batch in batches:
        ids, rows = batch.column("item_id").to_pylist(), []
        for at, chunk in words.chunks(batch.column("text"), words.ALPHANUMERIC):
            hashes = chunk.hashes
            for k, (a, b) in enumerate(zip(chunk.first[:-1], chunk.first[1:], strict=True)):
                own = hashes[a:b]
                length = min(WINDOW, len(own))
                for start in range(len(own) - length + 1 if length else 0):
                    window = own[start : start + length]
                    shingles = words.runs(window, min(SHINGLE, length)).view(np.int64).tolist()
                    rows.append((ids[at + k], length, window.view(np.int64).tolist(),
                                 [{"token": t, "offset": o} for o, t in enumerate(shingles)]))
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([
            pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.list_(pa.int64())),
            pa.array(columns[3], pa.list_(pa.struct([("token", pa.int64()), ("offset", pa.int32())]))),
        ], ["item_id", "length", "words", "shingles"])


def _bit_set(tokens: DataFrame) -> np.ndarray:
    """A set of `FILTER_BITS` hash bits for a column `token`; its size does not depend on the data."""
    bit = F.shiftrightunsigned("token", 64 - FILTER_BITS)
    rows = (
        tokens.select(F.shiftright(bit, 5).alias("part"), (bit % 32).alias("bit")).groupBy("part")
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits")).collect()
    )
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for row in rows:
        out[row["part"]] = row["bits"]
    return out


def _may_hold(bits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    at = tokens >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) != 0


def _matches(chunk: words.Chunk, hashes: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shingle width, the shingles that may be in the set and the words they start at."""
    text = np.repeat(np.arange(len(chunk.counts)), chunk.counts)
    for width in range(1, SHINGLE + 1):
        tokens = words.runs(hashes, width)
        found = np.flatnonzero(_may_hold(bits, tokens))
        found = found[text[found] == text[found + width - 1]]
        yield tokens[found], found


def _document_counts(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """How often documents hold each shingle of the benchmark, as (token, n)."""
    tokens = windows.select(F.explode("shingles.token").alias("token")).distinct()
    bits = docs.sparkSession.sparkContext.broadcast(_bit_set(tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, chunk in words.chunks(batch.column("text"), words.ALPHANUMERIC):
                found += [tokens for tokens, _ in _matches(chunk, chunk.hashes, bits.value)]
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(token), pa.array(n)], ["token", "n"])

    counted = docs.select("text").mapInArrow(count, "token long, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("n")).join(tokens, "token", "left_semi")


def benchmark_windows(benchmark: DataFrame, docs: DataFrame) -> DataFrame:
    """The benchmark's windows, each with its rarest shingle in the documents: token and offset.

    Windows that share no shingle with the documents are left out.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = stored(items.mapInArrow(_cut_windows, _WINDOWS), "benchmark-windows")
    counts = stored(_document_counts(docs, windows), "benchmark-shingles")
    each = windows.select("item_id", "length", "words", F.xxhash64("words").alias("window"), F.explode("shingles").alias("s"))
    rare = each.join(counts, each["s.token"] == counts["token"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    first = F.min(F.struct("n", "s.token", "s.offset")).alias("first")
    picked = rare.groupBy("window", "length", "words", "item_id").agg(first).where("first.n > 0")
    return picked.select("item_id", "length", "words", F.col("first.token").alias("token"), F.col("first.offset").alias("offset"))


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """A row per document, and a row per prefix shingle found in it with the words around it."""
    bits = docs.sparkSession.sparkContext.broadcast(_bit_set(windows.select("token").distinct()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, chunk in words.chunks(batch.column("text"), words.ALPHANUMERIC):
                hashes, n = chunk.hashes, len(chunk.counts)
                found = list(_matches(chunk, hashes, bits.value))
                tokens, places = (np.concatenate(x) for x in zip(*found, strict=True))
                text = np.searchsorted(chunk.first, places, "right") - 1
                low = np.maximum(places - WINDOW + 1, chunk.first[text])
                high = np.minimum(places + WINDOW, chunk.first[text + 1])
                sizes = high - low
                offsets = np.concatenate([np.zeros(n + 1, np.int64), np.cumsum(sizes)])
                begin = np.cumsum(sizes) - sizes
                around = hashes[np.repeat(low - begin, sizes) + np.arange(sizes.sum())]
                rows = np.concatenate([np.arange(n), text])
                none = np.zeros(n, np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(at + rows)),
                    batch.column("row").take(pa.array(at + rows)),
                    pa.array(chunk.counts[rows].astype(np.int64)),
                    pa.array(np.concatenate([none, tokens.view(np.int64)]), mask=np.arange(len(rows)) < n),
                    pa.array(np.concatenate([none, places - chunk.first[text]]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), _signed(around)),
                    pa.array(np.concatenate([none, places - low]).astype(np.int32)),
                ], ["doc_id", "row", "n_words", "token", "at", "around", "skipped"])

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.mapInArrow(scan, _FINDS)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document, the benchmark items that occur in it and the words they cover.

    Returns one row per input row: doc_id, n_words, n_hit, n_items, items_sha256 and
    contaminated. Null texts have no words. Items without an id cover words but are
    not listed; repeated items are listed once.
    """
    windows = stored(benchmark_windows(benchmark, docs), "benchmark-prefixes")
    finds = _scan(docs, windows).withColumn("key", F.coalesce("token", F.xxhash64("row")))
    start = F.col("skipped") - F.col("offset")
    joined = finds.join(
        windows.withColumnRenamed("token", "prefix"),
        (F.col("key") == F.col("prefix")) & F.col("token").isNotNull()
        & (start >= 0) & (start + F.col("length") <= F.size("around")),  # it fits between the document's ends
        "left",
    )
    same = F.slice("around", start + 1, F.col("length")) == F.col("words")
    begin = F.when(same, F.col("at") - F.col("offset"))
    hits = joined.select("doc_id", "row", "n_words", begin.alias("begin"), (begin + F.col("length")).alias("end"),
                         F.when(same, F.col("item_id")).alias("item_id"))
    in_order = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        hits.groupBy("row", "begin", "end")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.collect_set("item_id").alias("items"))
        .withColumn("new", F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(in_order), F.lit(0))))
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    per_document = spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.greatest("new", F.lit(0))), F.lit(0)).cast("long").alias("n_hit"), items.alias("items"))
    return per_document.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * HIT_SHARE >= n_words)
