"""Words of whole texts as 64-bit hashes, computed for a column at a time.

Documents, benchmark items and n-gram sets are compared word by word. Hashing
every word once and working on integer arrays keeps that cheap: a batch of texts
is one byte buffer, and word starts, ends and hashes come from a handful of
vectorised passes over it. Two different words share a hash with a chance of
about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 20
#: Texts in a chunk at most, so that a text's number fits in 12 bits.
CHUNK_TEXTS = 1 << 12

_LETTER_SEED = 0x5EED
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _byte_class(inside: range | list[int]) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(inside)] = True
    return out


#: Runs of anything but white space: `[^\x20\x09-\x0D]+`.
SPACED = ~_byte_class([0x20, *range(0x09, 0x0E)])
#: Runs of letters, digits and non-ASCII characters, once A-Z is lower case.
ALPHANUMERIC = _byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_AS_WRITTEN = np.random.default_rng(_LETTER_SEED).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_LETTERS = _AS_WRITTEN[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, as many as asked for so far."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
            for name, base in (("up", _STEP), ("down", inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down


class Chunk:
    """Some consecutive texts of a column, their words and where they lie.

    `data` holds the texts' bytes and `ends` where each text begins and ends in
    them. `starts` and `lasts` are the first and last byte of every word, and
    text `i` owns the words from `first[i]` up to `first[i + 1]`. Hashes take A-Z as
    lower case unless `fold` is off.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, inside: np.ndarray, fold: bool = True):
        self._letters = _LETTERS if fold else _AS_WRITTEN
        self.data, self.ends = data[ends[0] : ends[-1]], ends - ends[0]
        self._word = word = inside[_LOWER][self.data]
        self._split = split = np.zeros(len(self.data) + 1, bool)  # a text never continues the previous one's last word
        split[self.ends] = True
        begins = word.copy()
        begins[1:] &= ~word[:-1] | split[1:-1]
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, self.ends)

    @cached_property
    def lasts(self) -> np.ndarray:
        """Last byte of every word. Found once asked for; counting words takes only their starts."""
        finishes = self._word.copy()
        finishes[:-1] &= ~self._word[1:] | self._split[1:-1]
        return np.flatnonzero(finishes)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Running sum of the weighted bytes, and what undoes the weights. Made once hashes are asked for."""
        up, down = _Powers.of(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self._letters[self.data] * up, out=sums[1:])
        return sums, down

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @property
    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return self._between(self.lasts + 1)

    def stems(self, size: int) -> np.ndarray:
        """A hash of each word's first `size` bytes, or of the word if it is shorter."""
        return self._between(np.minimum(self.lasts + 1, self.starts + size))

    def _between(self, stops: np.ndarray) -> np.ndarray:
        if len(self.data) > CHUNK_BYTES:
            return mix(_in_pieces(self._letters, self.data, self.starts, stops))
        sums, down = self._rolling
        return mix((sums[stops] - sums[self.starts]) * down[self.starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return _between_bounds(flags, self.ends)

    def per_text_words(self, values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text."""
        return _between_bounds(values, self.first)


def _in_pieces(letters: np.ndarray, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Weighted byte sums of the words of a long text, a piece of it at a time.

    What a piece needs takes 16 times its size, so that is never held for a whole text.
    A word that begins in one piece and ends in another is summed up over both.
    """
    out = np.zeros(len(starts), np.uint64)
    up, down = _Powers.of(CHUNK_BYTES)
    for at in range(0, len(data), CHUNK_BYTES):
        part = data[at : at + CHUNK_BYTES]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(letters[part] * up[: len(part)], out=sums[1:])
        a, b = np.searchsorted(stops, at, "right"), np.searchsorted(starts, at + len(part))
        begin, end = starts[a:b] - at, np.minimum(stops[a:b] - at, len(part))
        inside = np.maximum(begin, 0)
        found = (sums[end] - sums[inside]) * down[inside]
        if b > a and begin[0] < 0:
            found[:1] *= np.uint64(pow(int(_STEP), -int(begin[0]), 1 << 64))
        out[a:b] += found
    return out


def _between_bounds(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    if len(bounds) == 2:  # one text, perhaps a long one
        return np.array([values[bounds[0] : bounds[1]].sum()])
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string array's bytes and its texts' offsets in them; nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The raw bytes of `values` between neighbouring `ends`, as one binary value each."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * (values.nbytes // max(len(values), 1))).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, some at a time: as many as have `size` bytes of text, at least one.

    What is computed for a text can take many times its size, so steps that need several
    texts together work on slices and not on whole batches.
    """
    ends = text_bytes(batch.column(column))[1]
    at = 0
    while at < len(batch):
        to = max(int(np.searchsorted(ends, ends[at] + size, "right")) - 1, at + 1)
        yield batch.slice(at, to - at)
        at = to


def chunks(texts: pa.Array, inside: np.ndarray, fold: bool = True) -> Iterator[tuple[int, Chunk]]:
    """A column's texts, some at a time, with the number of the first one."""
    data, ends = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + CHUNK_TEXTS, len(texts))
        yield at, Chunk(data, ends[at : to + 1], inside, fold)
        at = to


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` consecutive words that start at each word, while there are so many.

    Sums over many words are put together from two sums over half as many.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    sums, covered = hashes, 1
    for digit in f"{width:b}"[1:]:
        sums = sums[:-covered] * np.uint64(pow(int(_STEP), covered, 1 << 64)) + sums[covered:]
        covered *= 2
        if digit == "1":
            sums = sums[:-1] * _STEP + hashes[covered:]
            covered += 1
    return mix(sums + np.uint64(width))
