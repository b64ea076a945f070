"""Dense features of whole texts: shares of letters, marks, repeated words and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from petroframe.llm import words


#: Kinds of bytes, by the characters that belong to each; the last ones are the rest of ASCII and non-ASCII.
_KINDS = (
    " \t\r\n\x0b\x0c", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "!?",
    "|<>{}[]\\/=_~^", "#$%&*@+", ".,;:'\"()-",
)
_SPACE, _UPPER, _LOWER, _DIGIT, _EXCLAIM, _BAR, _SYMBOL, _STOP, _OTHER, _NON_ASCII = range(10)
_KIND = np.full(256, _OTHER, np.uint8)
for _number, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _number
_KIND[0x80:] = _NON_ASCII
_IS_LETTER = np.isin(np.arange(16), [_UPPER, _LOWER, _NON_ASCII])
_IS_ODD = np.isin(np.arange(16), [_DIGIT, _SYMBOL, _EXCLAIM])
_LINES = np.ones(256, bool)
_LINES[[10, 13]] = False

STYLE = (
    "log_words", "word_length", "capitals", "digits", "exclamations", "bars", "symbols", "stops", "non_ascii",
    "obfuscated", "repeated_next", "distinct_words", "distinct_pairs", "distinct_lines", "words_per_line",
)


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct hashes of each text."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((text << np.uint64(52)) | (hashes >> np.uint64(12)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(52)).astype(np.int64), minlength=len(first) - 1)


def style(chunk: words.Chunk) -> np.ndarray:
    """One row of `STYLE` features per text; an empty text has zeros and full distinct shares."""
    data, counts, lengths = chunk.data, chunk.counts, np.diff(chunk.ends)
    kinds = _KIND[data]
    of_text = np.repeat(np.arange(len(counts)) * 16, lengths)
    of_kind = np.bincount(of_text + kinds, minlength=16 * len(counts)).reshape(-1, 16).T
    n_bytes = np.maximum(lengths, 1)
    letters = np.maximum(of_kind[_UPPER] + of_kind[_LOWER] + of_kind[_NON_ASCII], 1)
    n_words = np.maximum(counts, 1)
    hashes = chunk.hashes
    owner = np.repeat(np.arange(len(counts)), counts)
    same_text = owner[1:] == owner[:-1]
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = same_text & (hashes[1:] == hashes[:-1])
    pairs = words.mix(hashes[:-1] + (hashes[1:] << np.uint64(1)))[same_text] if len(hashes) else hashes
    n_pairs = np.maximum(counts - 1, 0)
    lines = words.Chunk(data, chunk.ends, _LINES)
    n_lines = np.maximum(lines.counts, 1)
    letter, odd = _IS_LETTER[kinds], _IS_ODD[kinds]
    hidden = np.zeros(len(data), bool)
    if len(data) > 2:
        hidden[1:-1] = letter[:-2] & odd[1:-1] & letter[2:]
    distinct_pairs = _distinct(pairs, np.concatenate([[0], np.cumsum(n_pairs)]))
    return np.column_stack([
        np.log1p(counts),
        (lengths - of_kind[_SPACE]) / n_words,
        of_kind[_UPPER] / letters,
        of_kind[_DIGIT] / n_bytes,
        of_kind[_EXCLAIM] / n_words,
        of_kind[_BAR] / n_words,
        of_kind[_SYMBOL] / n_words,
        of_kind[_STOP] / n_words,
        of_kind[_NON_ASCII] / n_bytes,
        chunk.per_text(hidden) / n_words,
        chunk.per_text_words(repeats) / n_words,
        np.where(counts > 0, _distinct(hashes, chunk.first) / n_words, 1.0),
        np.where(n_pairs > 0, distinct_pairs / np.maximum(n_pairs, 1), 1.0),
        np.where(lines.counts > 0, _distinct(lines.hashes, lines.first) / n_lines, 1.0),
        np.log1p(counts / n_lines),
    ])


def style_rows(texts: pa.Array) -> np.ndarray:
    """`STYLE` features of a whole column."""
    rows = [style(chunk) for _, chunk in words.chunks(texts, words.SPACED)]
    return np.concatenate(rows) if rows else np.zeros((0, len(STYLE)))
