"""Words of many texts at once, as numpy arrays over the Arrow text buffer.

A word is a run of characters other than space, tab and the line and page
breaks U+000A to U+000D.  Those separators are single bytes in UTF-8, so words are found
on the encoded bytes and no Python string is made.  Every word gets a 64-bit
hash; equal words have equal hashes, different ones differ but for about one
pair in 2^60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"

_IN_WORD = np.ones(256, np.uint8)
_IN_WORD[list(SPACES)] = 0
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[list(SPACES)] = 0
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
#: Closing punctuation counts for nothing: "word", "word." and "word)," hash alike.
_PLAIN = _FOLDED.copy()
_PLAIN[list(b".,;:!?\"')]}")] = 0
_BASE = 0x9E3779B97F4A7C1B
_UNBASE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, 1 << 16), _powers(_UNBASE, 1 << 16)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """The words of ``rows`` texts, in text order.

    ``data`` holds the texts' bytes; word ``i`` is ``data[starts[i]:ends[i]]``.
    ``first`` has ``rows + 1`` entries: text ``r`` owns words ``first[r]`` to
    ``first[r + 1]``; ``offsets`` bounds the texts themselves in ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.rows), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and its row bounds; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def find_words(texts: pa.Array, fold_case: bool = False, plain: bool = False) -> Words:
    """Split every text into words.

    ``fold_case`` hashes A-Z as a-z; ``plain`` does so too and ignores punctuation
    at the end of a word.
    """
    global _up, _down
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(texts) + 1, np.int64), none.astype(np.uint64))
    inside = _IN_WORD[data]
    edge = offsets[offsets < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] & 1
    begins[edge] = inside[edge]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] & 1
    last = edge[edge > 0] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(data) > len(_up):
        _up, _down = _powers(_BASE, len(data) * 5 // 4), _powers(_UNBASE, len(data) * 5 // 4)
    values = (_PLAIN if plain else _FOLDED if fold_case else _VALUES)[data]
    values *= _up[: len(data)]
    hashes = np.add.reduceat(values, starts) * _down[starts] if len(starts) else np.zeros(0, np.uint64)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), mix(hashes))


def beginnings(words: Words, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of each word's first bytes, for several lengths; 0 where the word is not longer."""
    out, total = [], np.zeros(len(words.starts), np.uint64)
    for k in range(max(lengths)):
        at = words.starts + k
        total = total * np.uint64(_BASE) + _PLAIN[words.data[np.minimum(at, len(words.data) - 1)]]
        if k + 1 in lengths:
            out.append(np.where(words.ends > at + 1, mix(total + np.uint64(k)), np.uint64(0)))
    return out


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words inside one text.

    Returns the runs' hashes and the index of the word each begins with.
    """
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(words.first[1:], words.counts)[:n] - np.arange(n)
    total = words.hashes[:n].copy()
    for k in range(1, length):
        total *= np.uint64(_BASE)
        total += words.hashes[k : k + n]
    at = np.flatnonzero(left >= length)
    return mix(total[at]), at


def spans(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash the word runs ``starts[i]:stops[i]`` of any length, by their words and the words' order."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(7)) * _powers(_BASE, len(hashes)), dtype=np.uint64, out=total[1:])
    return mix((total[stops] - total[starts]) * _powers(_UNBASE, len(hashes) + 1)[starts] + (stops - starts).astype(np.uint64))


def pieces(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into slices of about ``most_bytes``; a longer text stands alone."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to
