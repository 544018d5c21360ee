"""Storage for one n-gram model shard: a trie of Elias-Fano sequences that is read in place.

Each level sorts its n-grams by context, then by last word. Offsetting each word id by the previous
context's last value makes the level a single monotone sequence. The pointers from contexts to
their first children form another. An n-gram lookup is a successor search relative to its context
(based on Pibiri and Venturini, "Handling massive n-gram datasets efficiently", TOIS 2019).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Probabilities are quantised to one byte on a log scale, with this many steps per power of ten.
STEPS_PER_DECADE = 20
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10.0 ** (-np.arange(IMPOSSIBLE) / STEPS_PER_DECADE), 0.0)

_MAX_LOW_BITS = 56


class NGrams(NamedTuple):
    """N-grams stored as 64-bit first-word hashes and a row of 32-bit hashes per subsequent word.

    The short hashes only need to distinguish words that follow the same context.
    """

    heads: np.ndarray
    tails: np.ndarray

    def take(self, indices: np.ndarray) -> NGrams:
        return NGrams(self.heads[indices], self.tails[:, indices])

    def to_bytes(self) -> bytes:
        return self.heads.tobytes() + self.tails.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, order: int) -> NGrams:
        n = len(data) // (4 * order + 4)
        tails = np.frombuffer(data, np.uint32, offset=8 * n).reshape(order - 1, n)
        return cls(np.frombuffer(data, np.uint64, n), tails)

    @classmethod
    def joined(cls, parts: Sequence[NGrams]) -> NGrams:
        return cls(*(np.concatenate(columns, axis=-1) for columns in zip(*parts)))

    def prefixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the sorted distinct prefixes and each n-gram's index into them.

        A multi-word prefix packs its context index in the high 32 bits and a hash in the low 32.
        """
        keys, inverse = np.unique(self.heads, return_inverse=True)
        yield keys, inverse
        for words in self.tails:
            keys, inverse = np.unique(inverse << 32 | words, return_inverse=True)
            yield keys, inverse

    def tallied(self, counts: np.ndarray | None = None) -> tuple[NGrams, np.ndarray]:
        """Return the distinct n-grams in trie order and their summed counts."""
        for keys, inverse in self.prefixes():
            rows = np.empty(len(keys), np.intp)
        rows[inverse] = np.arange(len(inverse))
        return self.take(rows), np.bincount(inverse, counts).astype(np.int64)


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(max_value / length)`` bits per value.

    The low bits of each value are bit-packed, and the high bits are unary-coded.
    """

    def __init__(self, sections: Iterator[np.ndarray]):
        self._length, self._width = next(sections).view(np.int64).tolist()
        lows, self._highs = next(sections), next(sections)
        self._windows = np.ndarray(len(lows) - 7, "<u8", lows, strides=1)
        self._mask = np.uint64((1 << self._width) - 1)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode ``values`` into the sections that the constructor reads."""
        values = values.astype("<u8")
        n = len(values)
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(n, 1)).bit_length() - 1, 1), _MAX_LOW_BITS)
        value_bytes = values.view(np.uint8).reshape(n, 8)
        lows = np.packbits(
            np.unpackbits(value_bytes, 1, width, "little"), bitorder="little"
        )
        highs = np.zeros(n + (max_value >> width) + 2, bool)
        highs[(values >> width).astype(np.intp) + np.arange(n)] = True
        return [
            np.array([n, width], np.int64),
            np.pad(lows, (0, 8)),
            np.packbits(highs),
        ]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high_parts[indices].astype(
            np.uint64
        ) << self._width | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._width, len(self._buckets) - 2).astype(
            np.intp
        )
        start = self._buckets[bucket]
        stop = self._buckets[bucket + 1]
        target_lows = targets & self._mask
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < stop)
        while len(active):
            left = start[active]
            right = stop[active]
            target_low = target_lows[active]
            mid = (left + right) >> 1
            mid_low = self._low_parts(mid)
            is_match[active[mid_low == target_low]] = True
            start[active] = left = np.where(mid_low < target_low, mid + 1, left)
            stop[active] = right = np.where(mid_low < target_low, right, mid)
            active = active[left < right]
        return start, is_match

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
            & self._mask
        )

    @cached_property
    def _high_parts(self) -> np.ndarray:
        """The select-1 index: the number of zeros before each set bit."""
        ones = np.flatnonzero(np.unpackbits(self._highs).view(bool))
        return (ones - np.arange(len(ones))).astype(np.uint32)

    @cached_property
    def _buckets(self) -> np.ndarray:
        """The select-0 index: the start offset of each bucket of values sharing their high bits."""
        zeros = np.flatnonzero(np.unpackbits(~self._highs).view(bool))
        return np.append(0, zeros - np.arange(len(zeros)))


class Trie:
    """A model shard backed by any buffer, usually a memory-mapped file."""

    def __init__(self, buffer, order: int):
        sections = _iter_sections(np.frombuffer(buffer, np.uint8))
        self._vocabulary = EliasFano(sections)
        self._heads = EliasFano(sections)
        self._totals = EliasFano(sections)
        self._levels = [
            (next(sections), EliasFano(sections), EliasFano(sections), next(sections))
            for _ in range(order - 1)
        ]

    @staticmethod
    def build(
        ngrams: NGrams, counts: np.ndarray, get_corpus_counts, concentration: float
    ) -> bytes:
        """Encode n-gram counts. ``get_corpus_counts`` maps per-shard word counts to corpus totals.

        A context with count ``c`` has a Dirichlet prior of ``concentration * sqrt(c)`` pseudocounts
        on the next lower order. Its backoff ``weight`` is the prior's fraction of the total, and a
        child's ``share`` is its count's fraction, so ``P = share + weight * P_lower`` sums to 1.
        """
        vocabulary = np.unique_counts(ngrams.tails).values
        prefixes = ngrams.prefixes()
        heads, inverse = next(prefixes)
        prefix_counts = get_corpus_counts(
            heads, np.bincount(inverse, counts).astype(np.int64)
        )
        monotone_sequences = [vocabulary, heads, np.append(0, np.cumsum(prefix_counts))]
        sections = [
            section
            for values in monotone_sequences
            for section in EliasFano.encode(values)
        ]
        vocab_index = EliasFano(iter(sections))
        for keys, inverse in prefixes:
            parents = keys >> 32
            ids = vocab_index.successor(keys.astype(np.uint32))[0] + 1
            pointers = np.append(0, np.cumsum(np.bincount(parents)))
            bases = np.append(0, np.cumsum(ids[pointers[1:] - 1]))
            weights = context_weights(prefix_counts, concentration)
            mass_per_count = (1 - weights) / prefix_counts
            prefix_counts = np.bincount(inverse, counts)
            sections += [
                quantise_probabilities(weights),
                *EliasFano.encode(pointers),
                *EliasFano.encode(bases[parents] + ids),
                quantise_probabilities(prefix_counts * mass_per_count[parents]),
            ]
        return b"".join(
            part.nbytes.to_bytes(8, "little") + part.tobytes() for part in sections
        )

    def look_up(self, ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return first-word counts and the quantised ``weight`` and ``share`` of each later word.

        An unseen context has a backoff weight of 1, and an unseen n-gram has a share of 0.
        """
        counts = np.zeros(len(ngrams.heads), np.int64)
        codes = np.empty((len(self._levels), 2, len(counts)), np.uint8)
        codes[:, 0], codes[:, 1] = CERTAIN, IMPOSSIBLE
        nodes, found = self._heads.successor(ngrams.heads)
        rows, nodes = np.flatnonzero(found), nodes[found]
        counts[rows] = self._totals[nodes + 1] - self._totals[nodes]
        for words, level_codes, level in zip(ngrams.tails, codes, self._levels):
            weights, pointers, values, shares = level
            level_codes[0, rows] = weights[nodes]
            ranks, in_vocabulary = self._vocabulary.successor(words[rows])
            start = pointers[nodes].view(np.int64)
            stop = pointers[nodes + 1].view(np.int64)
            bases = np.where(start > 0, values[np.maximum(start - 1, 0)], 0)
            nodes, found = values.successor(bases + ranks.view(np.uint64) + 1)
            found &= in_vocabulary & (nodes < stop)
            rows, nodes = rows[found], nodes[found]
            level_codes[1, rows] = shares[nodes]
        return counts, codes


def context_weights(context_counts: np.ndarray, concentration: float) -> np.ndarray:
    """Return each context's backoff weight: the probability mass reserved for lower orders."""
    return concentration / (concentration + np.sqrt(context_counts))


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Return the one-byte codes of the nearest non-zero entries in ``PROBABILITIES``."""
    steps = np.rint(-np.log10(probabilities) * STEPS_PER_DECADE)
    return steps.clip(CERTAIN, IMPOSSIBLE - 1).astype(np.uint8)


def _iter_sections(data: np.ndarray) -> Iterator[np.ndarray]:
    while len(data):
        size = int.from_bytes(data[:8].tobytes(), "little")
        yield data[8 : 8 + size]
        data = data[8 + size :]
