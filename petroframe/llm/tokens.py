"""Token ids of a corpus in binary shards with compact document boundaries.

Documents are put in order, by id unless asked otherwise, and cut into shards. A shard is one binary value:

| bytes | content |
| --- | --- |
| 4 | `TOK1` |
| 1 | bytes per token id: 2 if the vocabulary fits, otherwise 4 |
| 3 | zero |
| 8 | number of token ids |
| rest | the ids, little-endian, then the boundaries |

The boundaries are where documents start and end in the ids. They are an
Elias-Fano code: low bits are stored as they are, high bits as the gaps of a bit
set, and a select index of every 256th set bit finds any boundary without reading
the others. That takes about 2 bits more per document than the logarithm of its
length, against 64 bits in a plain table.

Shards are rows of a Parquet table, so Spark commits each one whole, wherever the
table lies, also when an executor is lost while writing.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petroframe.llm.tables import stored
from petroframe.llm.words import CHUNK_BYTES, slices, text_bytes

END = 2
#: A shard is closed once it has so many ids.
SHARD_IDS = 4_000_000
_HEAD = struct.Struct("<4sB3xQ")
_SAMPLED = 256
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"
#: A piece that is one space and no other white space.
_WORD = r"^ [^\s\v\pZ\x{85}]+$"
#: Words encoded as one text.
JOINED_WORDS = 256
#: First bytes of white space beyond ASCII in UTF-8.
_WIDE_BLANKS = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)
_SHARD = "shard long, doc_ids array<long>, n_tokens long, data binary"


class Boundaries:
    """Non-decreasing positions in Elias-Fano code."""

    _head = struct.Struct("<QQB7x")

    def __init__(self, raw: bytes | memoryview):
        self.n, self.top, self.low_bits = self._head.unpack_from(raw)
        at = self._head.size
        low = (self.n * self.low_bits + 7) // 8
        high = (self.n + (self.top >> self.low_bits) + 8) // 8
        self._low = np.frombuffer(raw, np.uint8, low, at)
        self._high = np.frombuffer(raw, np.uint8, high, at + low)
        self._marks = np.frombuffer(raw, "<u4", (self.n + _SAMPLED - 1) // _SAMPLED, at + low + high)

    @classmethod
    def encode(cls, positions: np.ndarray) -> bytes:
        n, top = len(positions), int(positions[-1]) if len(positions) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits(((positions[:, None] >> shifts) & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (positions >> low_bits) + np.arange(n)
        high = np.zeros((n + (top >> low_bits) + 8) // 8 * 8, np.uint8)
        high[ones] = 1
        packed = np.packbits(high, bitorder="little")
        return cls._head.pack(n, top, low_bits) + low.tobytes() + packed.tobytes() + ones[::_SAMPLED].astype("<u4").tobytes()

    def _low_part(self, first: int, count: int) -> np.ndarray:
        begin, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self._low[begin // 8 : (end + 7) // 8], bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th position, read from a few bytes behind the nearest mark."""
        mark, left = int(self._marks[i // _SAMPLED]), i % _SAMPLED
        byte, skip = mark // 8, mark % 8
        while True:
            bits = np.unpackbits(self._high[byte : byte + 64], bitorder="little")
            ones = np.flatnonzero(bits[skip:]) + skip
            if left < len(ones):
                high = byte * 8 + int(ones[left]) - i
                return (high << self.low_bits) + int(self._low_part(i, 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) + self._low_part(0, self.n)


def write_shard(ids: np.ndarray, bounds: np.ndarray) -> bytes:
    return _HEAD.pack(b"TOK1", ids.dtype.itemsize, len(ids)) + ids.tobytes() + Boundaries.encode(bounds)


def read_shard(raw: bytes | memoryview) -> tuple[np.ndarray, Boundaries]:
    """A shard's ids, not copied, and its document boundaries."""
    magic, width, n = _HEAD.unpack_from(raw)
    if magic != b"TOK1":
        raise ValueError("not a token shard")
    return np.frombuffer(raw, f"<u{width}", n, _HEAD.size), Boundaries(memoryview(raw)[_HEAD.size + n * width :])


@lru_cache(1)
def _tokenizer(spec: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and which of its ids start with a space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    tokenizer = Tokenizer.from_str(spec)
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
    return tokenizer, spaced


def _pieces(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their byte-level tokens.

    Byte-level vocabularies are applied to words that own the one space in front of
    them, so a single space between two other characters always starts a new word.
    White space beyond ASCII may lie on both sides of one; such places are not cut.
    """
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    cut = np.zeros(len(data) + 1, bool)
    sure = (data[:-2] < 0x80) | ~np.isin(data[2:], _WIDE_BLANKS)
    cut[1:-2] = (data[1:-1] == 0x20) & ~blank[:-2] & ~blank[2:] & sure
    cut[ends] = True
    return np.flatnonzero(cut)


def _encode_all(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the number of ids of each."""
    flat, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(texts), 8192):
        found = [e.ids for e in tokenizer.encode_batch_fast(texts.slice(at, 8192).to_pylist(), add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        flat.append(np.fromiter(chain.from_iterable(found), np.uint32, sizes[-1].sum()))
    return np.concatenate(flat), np.concatenate(sizes)


def _encode_words(spec: str, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The same for words that have one space in front and none inside.

    Many are encoded as one text, which spares most of the cost of a call. An id that
    starts with a space then begins a word; should the ids not add up to the words (a
    special token may take the space), every word is encoded alone.
    """
    tokenizer, spaced = _tokenizer(spec)
    data, ends = text_bytes(words)
    cuts = np.append(ends[:-1:JOINED_WORDS], ends[-1:])
    joined = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    ids, _ = _encode_all(tokenizer, joined)
    begins = np.flatnonzero(spaced[ids])
    if len(begins) != len(words) or (len(words) and begins[0] != 0):
        return _encode_all(tokenizer, words)
    return ids, np.diff(np.append(begins, len(ids)))


def encode(texts: pa.Array, spec: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token ids of whole texts and the number of ids of each, some texts at a time.

    Every distinct piece of the column is encoded once, which is many times faster
    than encoding running text and gives the same ids.
    """
    data, ends = text_bytes(texts)
    data, ends = data[ends[0] : ends[-1]], ends - ends[0]
    cuts = _pieces(data, ends)
    column = pa.LargeStringArray.from_buffers(max(len(cuts) - 1, 0), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    coded = column.dictionary_encode()
    which, distinct = coded.indices.to_numpy(), coded.dictionary
    is_word = pc.match_substring_regex(distinct, _WORD).to_numpy(zero_copy_only=False)
    words, others = _encode_words(spec, distinct.filter(pa.array(is_word))), _encode_all(_tokenizer(spec)[0], distinct.filter(pa.array(~is_word)))
    flat = np.concatenate([words[0], others[0]])
    sizes = np.concatenate([words[1], others[1]])
    place = np.empty(len(distinct), np.int64)  # words first, then the other pieces
    place[np.concatenate([np.flatnonzero(is_word), np.flatnonzero(~is_word)])] = np.arange(len(distinct))
    which = place[which]
    begins = np.cumsum(sizes) - sizes
    owners = np.searchsorted(cuts, ends)
    text = 0
    while text < len(texts):
        to = int(np.searchsorted(ends, ends[text] + CHUNK_BYTES, "right")) - 1
        to = min(max(to, text + 1), len(texts))
        used = which[owners[text] : owners[to]]
        n = sizes[used]
        before = np.cumsum(n) - n
        ids = flat[np.repeat(begins[used] - before, n) + np.arange(n.sum())]
        total = np.concatenate([[0], np.cumsum(n)])
        yield ids, np.diff(total[owners[text : to + 1] - owners[text]])
        text = to


def write_tokens(docs: DataFrame, tokenizer_file: str, end: int = END, order: Sequence[Column] = ()) -> DataFrame:
    """Encode doc_id and text into shards in ascending order of `order`, or else of doc_id, and read the table back.

    Null texts are empty; each document ends with the id `end`. Nulls come first in the
    order and repeated rows stay. Returns shard, doc_ids, n_tokens and data, one
    row per shard; shard numbers follow the order of the documents.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    width = np.uint16 if max(Tokenizer.from_str(spec).get_vocab_size(), end + 1) <= 1 << 16 else np.uint32
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[int | None] = []
        ids, lengths, size = [], [], 0
        number = TaskContext.get().partitionId() << 32  # ranges of the order are numbered upwards

        def close() -> pa.RecordBatch:
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)
            data = write_shard(np.concatenate(ids), bounds)
            row = [pa.array([number]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([size]), pa.array([data])]
            return pa.RecordBatch.from_arrays(row, ["shard", "doc_ids", "n_tokens", "data"])

        for batch in chain.from_iterable(map(slices, batches)):
            at, keys = 0, batch.column("doc_id").to_pylist()
            for found, counts in encode(batch.column("text"), shared.value):
                stops = np.cumsum(counts)
                ids.append(np.insert(found, stops, end).astype(width))
                lengths.append(counts + 1)
                doc_ids += keys[at : at + len(counts)]
                at, size = at + len(counts), size + len(ids[-1])
                if size >= SHARD_IDS:
                    yield close()
                    doc_ids, ids, lengths, size, number = [], [], [], 0, number + 1
        if doc_ids:
            yield close()

    keyed = docs.select("doc_id", "text", F.struct(*(order or [F.col("doc_id")])).alias("place"))
    ordered = keyed.repartitionByRange("place").sortWithinPartitions("place")
    return stored(ordered.select("doc_id", "text").mapInArrow(shards, _SHARD), "tokens")


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, first, raw in zip(batch.column("doc_ids"), batch.column("start").to_pylist(), batch.column("data"), strict=True):
            ids, boundaries = read_shard(raw.as_buffer())
            bounds = boundaries.all()
            plain = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(plain[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(first + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_index(shards: DataFrame) -> DataFrame:
    """Read shards back: where each document starts in the corpus, its number of ids and their checksum.

    Only the sizes of whole shards are summed in one place, a row for every few
    million ids.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    placed = shards.join(stored(starts, "token-starts"), "shard")
    return placed.select("doc_ids", "start", "data").mapInArrow(
        _read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
