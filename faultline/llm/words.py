"""Vectorised words and word hashes of whole texts, shared by the operators on words.

Texts arrive in Arrow batches. They are handled in slices of a few megabytes, so that memory
follows the slice and not the batch; a text longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _lower(byte: int) -> int:
    return byte + 32 if 0x41 <= byte <= 0x5A else byte


LOWER = np.array([_lower(b) for b in range(256)], np.uint8)
#: Bytes that are no white space (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([0x30 <= _lower(b) <= 0x39 or 0x61 <= _lower(b) <= 0x7A or b >= 0x80 for b in range(256)])
# Random 64-bit codes, equal for both cases of a letter.
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` turned into these."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x ^= (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x *= np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    x ^= (x >> np.uint64(30)) ^ (x >> np.uint64(60))
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. n-1 modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size == SLICE_BYTES + 1:  # longer ones are for a single long text
            _powers[base] = have
    return have[:n]


@dataclass
class Slice:
    """Consecutive texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts (null: empty) in slices of at most ``limit`` bytes, or one longer text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Slice(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """Words of a slice: byte range and hash of each, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]

    def text_of(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(part: Slice, kind: np.ndarray) -> Words:
    """Runs of bytes of a ``kind``, never across texts; hashes ignore the case of A-Z."""
    n = len(part.data)
    inside = kind[part.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = part.offsets[:-1][np.diff(part.offsets) > 0]
    first[edges] = inside[edges]
    before = edges[edges > 0] - 1
    last[before] = inside[before]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[part.data] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, n + 1)[start])
    return Words(start, end, hashes, np.searchsorted(start, part.offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's begin.

    A text with fewer words, but not none, has its whole sequence as its only shingle.
    """
    counts = np.diff(words.bounds)
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], per_text)
    short = np.repeat(np.where(counts < size, counts, size), per_text)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = padded[at + k]
        if (counts < size).any():
            word = np.where(k < short, word, np.uint64(0))
        out = mix(out + word + np.uint64(k + 1))
    return out, bounds


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))
    return values[first], np.diff(np.concatenate([first, [len(values)]]))


def distinct_with_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and the place of each given value among them."""
    order = np.argsort(values)
    ordered = values[order]
    first = np.ones(len(values), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(first) - 1
    return ordered[first], places


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, .. (size[0] numbers), start[1], .."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


def joined_words(text: np.ndarray, words: Words, chosen: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen words of ``text``, each followed by a space; and where each begins, and the end."""
    size = words.end[chosen] - words.start[chosen] + 1
    joined = np.append(text, np.uint8(0x20))[ranges(words.start[chosen], size)]
    ends = np.cumsum(size)
    joined[ends - 1] = 0x20
    return joined.tobytes(), np.append(0, ends)
