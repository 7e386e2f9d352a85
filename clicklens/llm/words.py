"""Words of whole Arrow text columns as arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All functions work on a whole column of texts at once with numpy, so
that a task spends no Python step per word or per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_SEEDS = np.random.Generator(np.random.PCG64(20240301))
_BYTE_CODES = _SEEDS.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts, with the end last.

    A null is an empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, places, data = column.buffers()
    starts = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(data: np.ndarray, starts: np.ndarray, most: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first, end, bytes and starts of each.

    Working arrays are several times as large as the bytes they describe; slices keep them
    small. A text longer than ``most`` is a slice of its own.
    """
    first, n = 0, len(starts) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, end, data[starts[first]:starts[end]], starts[first:end + 1] - starts[first]
        first = end


class Words:
    """The words of some texts: ``hashes``, byte ``begins`` and ``ends``, and ``offsets``:
    text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lower: bool = False,
                 space: np.ndarray = _SPACE):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~space[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[starts] = True
        self.begins = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.offsets = np.searchsorted(self.begins, starts)
        letters = data[inside[1:-1]]
        self.hashes = _hash_runs(_LOWER[letters] if lower else letters, self.ends - self.begins)

    def __len__(self) -> int:
        return len(self.begins)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Per word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def _hash_runs(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[letters] * powers[place], first))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, text by text, and each text's offsets.

    A text of fewer words, but at least one, has a single run of all its words.
    """
    n = len(words)
    counts = words.counts
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - words.offsets[:-1], runs)
    left = np.repeat(words.offsets[1:], runs) - first
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        nxt = padded[np.minimum(first + k, n)]
        out = mix(out * _STEP + np.where(left > k, nxt, np.uint64(0)) + np.uint64(k + 1))
    return out, offsets


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in rising order, and each text's offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(offsets)))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
