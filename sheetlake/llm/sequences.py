"""Texts as numpy arrays: words, rolling hashes and sliding minima over whole batches.

All functions work on the bytes of many texts at once: ``data`` holds their
bytes back to back and ``offsets`` (one more than texts) says where each begins.
Hashes have 64 bits and depend on content alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RADIX = np.uint64(0x9E3779B97F4A7C17)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C17, -1, 1 << 64))
WORDS_A_BLOCK = 1 << 17

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

#: Words are runs of anything but space and the controls from tab to carriage return.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the radix and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", RADIX), ("down", INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    if not len(column) or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more than texts)."""
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    begins, ends = offsets[:-1][full], offsets[1:][full] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash a word, computed from running sums a block of words at a time."""
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), WORDS_A_BLOCK):
        b = min(a + WORDS_A_BLOCK, len(starts))
        low, high = starts[a], ends[b - 1]
        up, down = powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:high]] * up[:-1], out=sums[1:])
        out[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * down[starts[a:b] - low]
    return mix(out)


def hash_runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, by the start of the run."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:len(values) - length + 1])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by the start of the run."""
    if len(values) < width:
        return values[:0]
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Which starts of runs of ``length`` items stay inside one text; ``bounds`` are the texts' first items."""
    total = int(bounds[-1])
    if total < length:
        return np.zeros(0, bool)
    inside = np.ones(total - length + 1, bool)
    marks = np.zeros(total + 1, np.int32)
    np.add.at(marks, np.maximum(bounds[1:] - length + 1, bounds[:-1]), 1)
    np.add.at(marks, bounds[1:], -1)
    inside &= np.cumsum(marks)[:total - length + 1] == 0
    return inside


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a run of ``length`` items from one of the given starts."""
    marks = np.zeros(total + 1, np.int32)
    marks[starts] += 1
    np.subtract.at(marks, starts + length, 1)
    return np.cumsum(marks[:-1]) > 0


def sketch_of(members: np.ndarray, bits: int = 2048) -> np.ndarray:
    """For each bit, whether an odd number of a set's hashes falls on it.

    Two sets differ in at least as many members as their sketches do in bits.
    """
    odd = np.bincount((mix(members) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def sketches_differ(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bits the sketches of each row differ."""
    return np.bitwise_count(x ^ y).sum(axis=-1, dtype=np.int64)


class Sketches:
    """Sketches whose numbers of bits (powers of two) suit their sets; of two, the longer one is folded to compare them."""

    def __init__(self, packed: list[bytes]):
        words = np.array([len(p) // 8 for p in packed], np.int64)
        self.words, self.levels = words, {}
        rows, own, size = np.zeros(0, np.int64), np.zeros((0, 0), np.uint64), int(words.max(initial=0))
        while size and size >= words.min():
            if own.shape[1]:
                own = own[:, :size] ^ own[:, size:]
            new = np.flatnonzero(words == size)
            rows = np.append(rows, new)
            own = np.concatenate([own.reshape(-1, size), np.frombuffer(b"".join(packed[i] for i in new), np.uint64).reshape(-1, size)])
            place = np.zeros(len(packed), np.int64)
            place[rows] = np.arange(len(rows))
            self.levels[size] = place, own
            size //= 2

    def differ(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """In how many bits the sketches of each pair of rows differ."""
        shorter = np.minimum(self.words[x], self.words[y])
        out = np.zeros(len(x), np.int64)
        for size in np.unique(shorter):
            place, own = self.levels[int(size)]
            now = shorter == size
            out[now] = sketches_differ(own[place[x[now]]], own[place[y[now]]])
        return out
