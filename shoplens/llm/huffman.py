"""Canonical Huffman codes of limited length, encoded and decoded with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 16
# Symbols between two bit-offset checkpoints of a block.
STRIDE = 64


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The optimal code length of every symbol, none above ``max_bits``; 0 where the count is 0.

    Package-merge: a level's list holds the symbols' weights and the pairs of the level
    below.  Taking the cheapest ``2n - 2`` of the top list, and what these packages hold in
    the lists below, adds one bit to a symbol each time it is taken.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit into codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, is_package = np.empty(0), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        is_package.append(order >= len(weights))
        merged = merged[order][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    taken = 2 * len(used) - 2
    for level in reversed(is_package):
        pairs = int(level[:taken].sum())
        lengths[used[: taken - pairs]] += 1
        taken = 2 * pairs
    return lengths


@dataclass(frozen=True)
class Code:
    """A canonical code: codes of equal length follow each other in order of their symbols."""

    lengths: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        """Every symbol's code, in its lowest bits."""
        starts, _ = self._ordered()
        codes = np.zeros(len(self.lengths), np.uint32)
        order = self._order()
        codes[order] = starts >> (MAX_BITS - self.lengths[order].astype(np.int64))
        return codes

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """For every pattern of the next ``MAX_BITS`` bits: its first symbol and that one's length."""
        order = self._order()
        _, spans = self._ordered()
        symbols = np.zeros(1 << MAX_BITS, np.int32)
        filled = np.repeat(order, spans)
        symbols[: len(filled)] = filled
        return symbols, self.lengths[symbols].astype(np.int64)

    def _order(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]

    def _ordered(self) -> tuple[np.ndarray, np.ndarray]:
        spans = 1 << (MAX_BITS - self.lengths[self._order()].astype(np.int64))
        return np.cumsum(spans) - spans, spans


def encode(symbols: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed bits of the symbols, and the bit offset of every ``STRIDE``-th symbol."""
    if not len(symbols):
        return b"", np.empty(0, np.int64)
    widths = lengths[symbols]
    ends = np.cumsum(widths, dtype=np.int64)
    starts = ends - widths
    # A code of up to 16 bits touches at most two 16-bit words, and one starts in every word.
    placed = codes[symbols] << (32 - widths - (starts & 15).astype(np.uint8))
    first = np.flatnonzero(np.diff(starts >> 4, prepend=-1))
    # Codes don't overlap, so the sum of those that start in a word is their union.
    united = np.add.reduceat(placed, first, dtype=np.uint32)
    words = np.append(united >> 16, np.uint32(0))
    words[1:] += united & 0xFFFF
    return words.astype(">u2").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::STRIDE]


def decode(bits: bytes, checkpoints: np.ndarray, n: int, symbols: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The ``n`` symbols of one block, read from all checkpoints side by side."""
    # The last row may read on past the end, by ``STRIDE`` codes at most.
    data = np.frombuffer(bits + bytes(STRIDE * MAX_BITS // 8 + 3), np.uint8).astype(np.uint32)
    windows = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    at = np.array(checkpoints, np.int64)
    patterns = np.empty((STRIDE, len(at)), np.uint16)
    for step in range(STRIDE):
        patterns[step] = windows[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        at += widths[patterns[step]]
    return symbols[patterns.T.ravel()[:n]]
