"""A trie of word n-grams in compact levels that can be memory-mapped.

Every level lists the n-grams of one length, grouped by their context, the
n-gram without its last word.  Two monotone sequences are stored as Elias-Fano
codes: where each context's words begin, and the words' numbers, made monotone
by adding a constant for each context.  Smoothed probabilities and back-off
weights take two bytes each.  A word is found by successor search among the
codes of its context's range.
"""

from __future__ import annotations

import io
import os
import tempfile

import numpy as np

#: Stored steps per factor of e; two bytes then reach down to e to the power -32.
STEPS = 2000.0


class EliasFano:
    """A non-decreasing sequence: low bits as they are, high bits as gaps in a bit vector."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, shift: int) -> None:
        self.low, self.high, self.ones, self.shift = low, high, ones, shift

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, last = max(1, len(values)), int(values[-1]) if len(values) else 0
        shift = min(16, max(0, int(last / n).bit_length() - 1))
        low = (values & ((1 << shift) - 1)).astype(np.uint8 if shift <= 8 else np.uint16)
        bits = np.zeros((last >> shift) + len(values) + 65 & ~63, np.uint8)
        bits[(values >> shift) + np.arange(len(values))] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        return cls(low, high, np.append(0, np.cumsum(np.bitwise_count(high))).astype(np.int64), shift)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places: the high part is the place of the at-th one, less at."""
        word = np.searchsorted(self.ones, at, "right") - 1
        left, bits, place = at - self.ones[word], self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            skip = left >= count
            left = left - np.where(skip, count, 0)
            bits = np.where(skip, bits >> np.uint64(width), bits)
            place = place + np.where(skip, width, 0)
        return (place - at) << self.shift | self.low[at].astype(np.int64)


class Trie:
    """Levels of n-grams over words numbered below 2 ** ``bits``, with log probabilities and back-off weights."""

    def __init__(self, data: bytes) -> None:
        """Open a trie from its file's bytes, through a memory-mapped file of this process."""
        handle, path = tempfile.mkstemp(suffix=".trie")
        with os.fdopen(handle, "wb") as f:
            f.write(data)
        mapped = np.memmap(path, np.uint8, "r")
        os.unlink(path)  # the mapping keeps the data for as long as it is used
        self.bits, head = (int(x) for x in mapped[:16].view("<i8"))
        at, parts, self.levels = 16 + head, [], []
        for kind, size in np.load(io.BytesIO(mapped[16:16 + head].tobytes())):
            parts.append(mapped[at:at + size].view((np.uint8, np.uint16, np.uint64, np.int64)[kind]))
            at += -(-int(size) // 8) * 8
        for i in range(0, len(parts), 9):
            shifts = parts[i + 8]
            self.levels.append((EliasFano(*parts[i:i + 3], int(shifts[0])), EliasFano(*parts[i + 3:i + 6], int(shifts[1])),
                                parts[i + 6], parts[i + 7]))

    @staticmethod
    def build(grams: list[np.ndarray], chance: list[np.ndarray], weight: list[np.ndarray], bits: int) -> bytes:
        """File bytes from each length's sorted n-grams (first word most significant) and natural logs."""
        parts, before = [], np.zeros(1, np.int64)
        for codes, p, w in zip(grams, chance, weight):
            parent = np.searchsorted(before, codes >> bits)
            pointers = EliasFano.encode(np.searchsorted(parent, np.arange(len(before) + 1)).astype(np.int64))
            symbols = EliasFano.encode((parent << bits) + (codes & ((1 << bits) - 1)))
            for code in (pointers, symbols):
                parts += [code.low, code.high, code.ones]
            parts += [np.clip(np.ceil(-x * STEPS), 0, 65535).astype(np.uint16) for x in (p, w)]
            parts.append(np.array([pointers.shift, symbols.shift], np.int64))
            before = codes
        blobs = [np.ascontiguousarray(p).tobytes() for p in parts]
        table = [(("uint8", "uint16", "uint64", "int64").index(p.dtype.name), len(b)) for p, b in zip(parts, blobs)]
        head = io.BytesIO()
        np.save(head, np.array(table, np.int64))
        padded = [b.ljust(-(-len(b) // 8) * 8, b"\0") for b in (head.getvalue(), *blobs)]
        return bits.to_bytes(8, "little") + len(padded[0]).to_bytes(8, "little") + b"".join(padded)

    def child(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The n-gram that adds ``word`` to each context of the level above, or -1."""
        pointers, symbols, *_ = self.levels[level]
        low, end = pointers.get(context), pointers.get(context + 1)
        high, wanted = end.copy(), (context << self.bits) + word
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = symbols.get(middle) < wanted[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        found = low < end
        found[found] = symbols.get(low[found]) == wanted[found]
        return np.where(found, low, -1)

    def pair_logs(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For word pairs: whether each is stored, and its log probability or else its context's weight."""
        at = self.child(1, context, word)
        return at >= 0, np.where(at >= 0, self.levels[1][2][at], self.levels[0][3][context]) / -STEPS


def fit_pairs(pairs: np.ndarray, counts: np.ndarray, seen: np.ndarray, single: np.ndarray, bits: int, discount: float = 0.75,
              spare: np.ndarray | None = None) -> bytes:
    """Build the trie of single words and pairs.

    ``pairs`` holds context << bits | word and ``counts`` how often each occurs;
    ``seen`` and ``single`` are each word's count and probability by itself.  A
    fixed discount is taken from every pair.  It goes, with the pairs that are
    not stored, to the context's words by their own probability.  ``spare`` is
    that share of each context, if not all of its pairs are here.
    """
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    context, word = pairs >> bits, pairs & ((1 << bits) - 1)
    share = (counts - discount) / seen[context]
    if spare is None:
        spare = np.maximum(1 - np.bincount(context, share, len(seen)), 1e-7)
    return Trie.build([np.arange(len(seen)), pairs], [np.log(single), np.log(share + spare[context] * single[word])],
                      [np.log(spare), np.zeros(len(pairs))], bits)
