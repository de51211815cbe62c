"""Words of whole texts as arrays of 64-bit hashes, straight from Arrow buffers.

A rule says which bytes separate words and which upper-case bytes count as
lower case.  All texts of a batch are hashed together with a few array
operations, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a block ends between two words, so a longer word makes a longer block.
BLOCK = 1 << 18
# Texts handled together, in bytes; one longer text is handled alone.
CHUNK = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK + 4096), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = have = np.cumprod(steps)
    return have[:n]


class WordRule:
    """Which bytes of UTF-8 text separate words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, lower: bool = False):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
        if lower:
            values[65:91] = values[97:123]
            self.is_word[65:91] = self.is_word[97:123]
        values[~self.is_word] = 0
        self.values = values


WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACED = WordRule(WHITE_SPACE)
SPACED_LOWER = WordRule(WHITE_SPACE, lower=True)
# letters, digits and everything beyond ASCII make words; other ASCII characters separate them
ALPHANUMERIC_LOWER = WordRule(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)


@dataclass
class Words:
    """The words of consecutive texts: text i has words offsets[i] .. offsets[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray  # byte position of each word's first byte in the data
    ends: np.ndarray
    offsets: np.ndarray


def hash_words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> Words:
    """Hash the words of the texts data[bounds[i]:bounds[i+1]]."""
    at, last = int(bounds[0]), int(bounds[-1])
    parts = []
    while at < last:
        to = min(last, at + BLOCK)
        while to < last and rule.is_word[data[to]] and rule.is_word[data[to - 1]]:
            gap = np.flatnonzero(~rule.is_word[data[to:min(last, to + 4096)]])
            to = to + int(gap[0]) if len(gap) else min(last, to + 4096)
        block = data[at:to]
        word = rule.is_word[block]
        edge = np.zeros(len(block) + 1, dtype=bool)
        edge[[0, -1]] = True
        edge[bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, to, "right")] - at] = True
        before = np.concatenate(([False], word[:-1]))
        after = np.concatenate((word[1:], [False]))
        first = np.flatnonzero(word & (~before | edge[:-1]))
        final = np.flatnonzero(word & (~after | edge[1:]))
        values = rule.values[block] * _powers(_BASE, len(block))
        sums = np.cumsum(values)
        hashes = (sums[final] - sums[first] + values[first]) * _powers(_BASE_INVERSE, len(block))[first]
        parts.append((mix(hashes + (final - first).astype(np.uint64)), first + at, final + 1 + at))
        at = to
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)), bounds.astype(np.int64)


def word_chunks(column: pa.Array, rule: WordRule) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """Hash a batch's texts in runs of rows of bounded size: (first row, end row, data, words)."""
    data, bounds = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data, hash_words(data, bounds[row:end + 1], rule)
        row = end


def windows(hashes: np.ndarray, k: int) -> np.ndarray:
    """One hash per run of k consecutive words (len - k + 1 of them), in order."""
    if len(hashes) < k:
        return hashes[:0]
    done, width, power, size = None, 0, hashes, 1
    while True:
        if k & size:
            n = len(hashes) - width - size + 1
            done = power[:n] if done is None else mix(done[:n] * _BASE + power[width:width + n])
            width += size
        if width == k:
            return mix(done + np.uint64(k))
        n = len(power) - size
        power = mix(power[:n] * _BASE + power[size:size + n])
        size *= 2


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group of equal keys is split."""
    held: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = np.ones(held.num_rows, dtype=bool)
        for key in keys:
            values = held.column(key).to_numpy()
            last &= values == values[-1]
        cut = int(np.argmax(last))
        if cut:
            yield held.slice(0, cut).combine_chunks()
            held = held.slice(cut)
    if held is not None:
        yield held.combine_chunks()
