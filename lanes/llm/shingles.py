"""Hashes of words and word shingles for whole batches of texts, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Everything works on UTF-8 bytes, so no text is cut or copied
word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTERS = _SPACE.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = True
# First two bytes of characters of scripts without spaces, all of three bytes: Thai and Lao, Myanmar, Khmer, Chinese and Japanese.
_SPACELESS = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF)):
    _SPACELESS[_first : _last + 1] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word; a bijection."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(n, _BASE, np.uint64), dtype=np.uint64)


@dataclass
class Words:
    """Words of a batch: hash, first and end byte in `data`; text i has words offsets[i]:offsets[i+1]."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(texts: list[bytes], letters_only: bool = False) -> Words:
    """Splits texts into words and hashes each of them.

    `letters_only` also parts words at ASCII punctuation, and takes each character of scripts without spaces as a word.
    """
    data = b" ".join(texts) + b" "
    raw = np.frombuffer(data, np.uint8)
    space = (_LETTERS if letters_only else _SPACE)[raw]
    if letters_only:
        starts = ~space & np.append(True, space[:-1])
        lead = np.flatnonzero(_SPACELESS[raw.astype(np.uint16) << 8 | np.append(raw[1:], 0)])
        starts[lead] = True
        after = np.minimum(lead + 3, len(raw) - 1)
        starts[after] |= ~space[after]
        ends = np.flatnonzero(~space & np.append(starts[1:] | space[1:], True)) + 1
        starts = np.flatnonzero(starts)
    else:
        edge = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edge[::2], edge[1::2]
    first = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    offsets = np.searchsorted(starts, first)
    if not len(starts):
        return Words(data, np.zeros(0, np.uint64), starts, ends, offsets)
    lengths = ends - starts
    inside = ~space
    position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes = _BYTE_CODE[raw[inside]] * _powers(int(lengths.max()))[position]
    hashes = mix(np.add.reduceat(codes, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))
    return Words(data, hashes, starts, ends, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; positions near the end are left out."""
    count = max(len(hashes) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for k, power in enumerate(_powers(n)):
        total += hashes[k : k + count] * power
    return mix(total)


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after the other, and their offsets.

    A text with fewer than n words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    w = words(texts)
    every = ngrams(w.hashes, n)
    sets = [np.zeros(0, np.uint64)]
    for a, b in zip(w.offsets[:-1], w.offsets[1:], strict=True):
        if b - a >= n:
            sets.append(np.unique(every[a : b - n + 1]))
        else:
            sets.append(ngrams(w.hashes[a:b], b - a) if b > a else sets[0])
    return np.concatenate(sets), np.cumsum([len(s) for s in sets], dtype=np.int64)
