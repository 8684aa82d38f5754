"""Vectorised word hashing inside Arrow tasks.

The functions here take a column of texts as Arrow hands it to a task and work
on its bytes with numpy, so no Python object is made per word. Hashes are
64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; temporary arrays take eight times as much each.
SEGMENT_BYTES = 1 << 20

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def byte_table(separators: bytes) -> np.ndarray:
    """True at each byte value that separates words."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = byte_table(b" \t\n\v\f\r")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, end to end, and the offset of each text; a null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    positions = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8)
    return whole[positions[0] : positions[-1]], positions - positions[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, every other byte as it is."""
    return _LOWER[data]


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> Words:
    """Find the words of each text: the longest runs of bytes that are not separators."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


#: Bytes that, after a space, begin a word for sure: all but white space and the first bytes of
#: characters that may be white space.
WORD_START = ~byte_table(bytes([*range(9, 14), 32, 0xC2, 0xE1, 0xE2, 0xE3]))


def spaced_pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut each text before every space that a word follows, where no token of byte-level BPE crosses."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[: max(0, len(data) - 1)] = (data[:-1] == 32) & WORD_START[data[1:]]
    cut[offsets] = True
    borders = np.flatnonzero(cut)
    return Words(data, borders[:-1], borders[1:], np.searchsorted(borders, offsets))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, BASE_INVERSE):
        factors = np.full(length, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    begin = 0
    while begin < len(out):
        low = words.starts[begin]
        end = max(begin + 1, int(np.searchsorted(words.ends, low + SEGMENT_BYTES, side="right")))
        size = int(words.ends[end - 1] - low)
        powers, inverses = _powers(max(SEGMENT_BYTES, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((words.data[low : low + size].astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
        starts = words.starts[begin:end] - low
        out[begin:end] = (sums[words.ends[begin:end] - low] - sums[starts]) * inverses[starts]
        begin = end
    return mix(out)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes, one for each start that has room."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k : k + n]
    return mix(total)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and each text's offset among them.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes = hash_words(words)
    counts = words.counts()
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    runs = hash_windows(hashes, width)
    whole = counts >= width
    out = np.empty(offsets[-1], dtype=np.uint64)
    places = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - words.offsets[:-1], sizes)
    in_long = np.repeat(whole, sizes)
    out[in_long] = runs[places[in_long]]
    for i in np.flatnonzero(~whole & (counts > 0)):
        part = hashes[words.offsets[i] : words.offsets[i + 1]]
        out[offsets[i]] = hash_windows(part, len(part))[0] ^ np.uint64(len(part))
    return out, offsets


def chunks(column: pa.Array, limit: int = 2 * SEGMENT_BYTES) -> Iterator[slice]:
    """Cut a column of texts into runs of whole rows with about ``limit`` bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(begin, end)
        begin = end
