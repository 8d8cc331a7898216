"""Hashed words and word shingles of whole batches of texts, with numpy.

A word (``TERMS``) is a run of digits, lower-cased A-Z and non-ASCII characters;
all other ASCII characters separate words. ``SPACED_WORDS`` are separated by
ASCII white space alone and keep their case. In UTF-8 both rules hold byte by
byte, so the words of an Arrow string column are found on its raw buffer
without making a Python object for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def _codes(separators: str, fold_case: bool) -> np.ndarray:
    """What each byte adds to a word's hash: 0 for separators."""
    codes = np.arange(1, 257, dtype=np.uint16)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] += 32
    codes[[ord(c) for c in separators]] = 0
    return codes


TERMS = _codes("".join(c for c in map(chr, range(0x80)) if not c.isalnum()), fold_case=True)
SPACED_WORDS = _codes(" \t\n\r\x0b\x0c", fold_case=False)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSES = _powers(_BASE_INVERSE, BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``starts:ends`` of letter codes (above 0) of one piece."""
    n = len(letters)
    powers, inverses = (_POWERS, _INVERSES) if n < len(_POWERS) else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(letters * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def _hash_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of ``data``; no word crosses one of the ``bounds``."""
    hashes, firsts, at = [], [], 0
    while at < len(data):
        to = min(at + BLOCK_BYTES, len(data))
        while to < len(data) and codes[data[to]]:  # a piece ends where a word does
            to += 1
        letters = codes[data[at:to]]
        inside = np.zeros(len(letters) + 1, bool)
        np.not_equal(letters, 0, out=inside[:-1])
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        cuts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, to)] - at
        begins[cuts] = inside[cuts]
        stops = inside[:-1] & ~inside[1:]
        cuts = cuts[cuts > 0]
        stops[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes.append(hash_runs(letters, starts, ends))
        firsts.append(starts + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: index of the first text, the UTF-8 bytes, and where
    each text begins in them (one entry more than texts). A block holds about
    ``BLOCK_BYTES`` bytes, or one longer text. Nulls count as empty texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def word_blocks(texts: pa.Array, codes: np.ndarray = TERMS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The words of each of the ``text_blocks``: index of the first text, word
    hashes, and where each text's words begin (one entry more than texts)."""
    for row, data, bounds in text_blocks(texts):
        hashes, firsts = _hash_words(data, bounds[:-1][bounds[:-1] < bounds[-1]], codes)
        yield row, hashes, np.searchsorted(firsts, bounds)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, by its first word; runs may cross texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += words[k : n + k]
    return mix(out)


def text_shingles(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle that lies within one text.

    ``starts`` are the word positions where texts begin, as given by
    ``word_blocks``. A text with fewer than ``width`` words, but not none, is
    one shingle of all its words.
    """
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(counts)), counts)
    every = shingle_hashes(words, width)
    whole = owner[: len(every)] == owner[width - 1 :] if len(every) else np.zeros(0, bool)
    hashes, owners = [every[whole]], [owner[: len(every)][whole]]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        hashes.append(shingle_hashes(words[starts[row] : starts[row + 1]], int(counts[row])))
        owners.append(np.array([row]))
    hashes, owner = np.concatenate(hashes), np.concatenate(owners)
    if len(owners) > 1:
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner
