"""Words of a batch of texts as numpy arrays.

A word is a run of characters other than ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). Texts arrive as an Arrow string array; its UTF-8 bytes are
split and hashed in place, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]

_SPAN = 1 << 16
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        size = max(size, _SPAN + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that every bit of the result depends on every bit of the input."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one running sum."""
    up, down = _power_tables(len(values) + 1)
    total = np.empty(len(values) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets of the texts in them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """Words of a batch: byte range, hash and text number of each, and the first word of each text.

    ``first`` has one entry more than there are texts, so text ``i`` holds the words
    ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.offsets = string_buffers(texts)
        word = ~_SPACE[self.data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edge = self.offsets[1:-1]
        edge = edge[(edge > 0) & (edge < len(word))]
        begins[edge] = word[edge]
        ends[edge - 1] = word[edge - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.hashes = self._hash(_FOLDED if fold_case else _BYTES)

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, table: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            base = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, base + _SPAN, "right")))
            starts, ends = self.starts[i:j] - base, self.ends[i:j] - base
            out[i:j] = segment_hashes(table[self.data[base: base + ends[-1]]], starts, ends)
            out[i:j] += (ends - starts).astype(np.uint64)
            i = j
        return mix(out)

    def folded_hashes(self) -> np.ndarray:
        """Hashes of the present byte ranges, equal for words that differ in ASCII case only."""
        return self._hash(_FOLDED)

    def text_numbers(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int64), self.counts)

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        hashes = np.empty(n, np.uint64)
        source = mix(self.hashes, seed) if seed else self.hashes
        for at in range(0, n, _SPAN):
            until = min(n, at + _SPAN)
            begin = np.arange(until - at)
            hashes[at:until] = segment_hashes(source[at: until + size - 1], begin, begin + size)
        text = self.text_numbers()
        return mix(hashes, size), text[:n] == text[size - 1:]


def parts(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """Cuts an array of texts into runs of about ``limit`` bytes, one text at least."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = string_buffers(texts)
    at = 0
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield texts.slice(at, until - at)
        at = until


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between each pair of neighbouring offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
