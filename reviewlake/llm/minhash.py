"""MinHash sketches of word shingles, and pairwise comparison within bounded tiles of documents.

LSH band keys generate candidate pairs. A separate one-byte-per-hash signature is then compared in
batches, and a pair is pruned once the posterior probability that it meets the threshold is
negligible (following Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", VLDB 2012). The remaining pairs are verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from reviewlake.llm import tasks

BATCH_HASHES = 32
N_BATCHES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 1 << 21
_SHINGLES_PER_CHUNK = 256


class MinHash:
    """MinHash LSH with a false negative rate of about ``miss_probability`` at ``threshold``.

    The error budget is split evenly between banding and pruning. Pairs with higher similarity are
    missed far less often.
    """

    def __init__(self, shingle_words: int, threshold: float, miss_probability: float):
        if not (0 < threshold < 1 and 0 < miss_probability < 1 and shingle_words > 0):
            raise ValueError(
                "Shingles need words, and the two fractions must lie between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        # Size the bands so that a pair at the threshold collides in about a third of them.
        hashes_per_band = max(1, round(math.log(1 / 3) / math.log(threshold)))
        n_bands = math.ceil(
            math.log(miss_probability / 2, 1 - threshold**hashes_per_band)
        )
        self.min_matches = [
            min_matches(
                batch * BATCH_HASHES, threshold, miss_probability / 2 / N_BATCHES
            )
            for batch in range(1, N_BATCHES + 1)
        ]
        rng = np.random.default_rng(0)
        self._band_factors = rng.integers(
            2**64, size=(n_bands, hashes_per_band), dtype=np.uint64
        )
        n_hashes = self._band_factors.size + BATCH_HASHES * N_BATCHES
        self._permutations = rng.integers(2**32, size=n_hashes, dtype=np.uint32) | 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        word_hashes, word_counts = tasks.hash_words(texts)
        for doc_words in np.split(word_hashes, np.cumsum(word_counts)[:-1]):
            n_shingles = max(len(doc_words) - self.shingle_words + 1, 1)
            shingles = doc_words[:n_shingles].copy()
            for shift in range(1, min(self.shingle_words, len(doc_words))):
                shingles *= _HASH_MULTIPLIER
                shingles += doc_words[shift : shift + n_shingles]
            shingles.sort()
            yield shingles[tasks.run_start_mask(shingles)]

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each row's ids, shingle count, shingle set digest, band keys and signature."""
        for block in tasks.text_blocks(batches, _BLOCK_BYTES):
            row_keys = zip(block["doc_id"].to_pylist(), block["row_hash"].to_pylist())
            for key, shingles in zip(row_keys, self.shingle_sets(block["text"])):
                band_mins, sig_mins = np.split(
                    self._minima(shingles), [self._band_factors.size]
                )
                bands = (
                    band_mins.reshape(self._band_factors.shape) * self._band_factors
                ).sum(axis=1)
                signature = sig_mins.astype(np.uint8).tobytes()
                yield *key, len(shingles), _digest(shingles), bands.view(
                    np.int64
                ), signature

    def full_sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the digest and raw bytes of each row's shingle set."""
        for block in tasks.text_blocks(batches, _BLOCK_BYTES):
            for shingles in self.shingle_sets(block["text"]):
                yield _digest(shingles), shingles.tobytes()

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full_like(self._permutations, 2**32 - 1)
        high_bits = (shingles >> 32).astype(np.uint32)[:, None]
        for start in range(0, len(high_bits), _SHINGLES_PER_CHUNK):
            permuted = (
                high_bits[start : start + _SHINGLES_PER_CHUNK] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Prune each tile's candidate pairs and yield the nodes of the remaining pairs.

        Each node lists the earlier nodes it is paired with, highest estimated similarity first.
        A candidate pair must share a band and differ in both ``side`` and ``label``.
        """
        for tile, members in tasks.groups(batches, "tile"):
            members = list(members)
            sides, labels, nodes, bands = (
                np.array([member[name] for member in members])
                for name in ("side", "label", "node", "bands")
            )
            eligible = (sides[:, None] != sides) & (labels[:, None] != labels)
            later, earlier = np.nonzero(
                np.tril(eligible & (bands[:, None] == bands).any(axis=2))
            )
            signatures = np.frombuffer(
                b"".join(m["signature"] for m in members), np.uint8
            )
            later, earlier = self._survivors(
                later, earlier, signatures.reshape(len(nodes), -1)
            )
            bounds = np.searchsorted(later, np.arange(len(nodes) + 1))
            for index in sorted({*later.tolist(), *earlier.tolist()}):
                candidates = nodes[earlier[bounds[index] : bounds[index + 1]]]
                yield tile, members[index]["node"], members[index][
                    "label"
                ], candidates.tobytes()

    def _survivors(
        self, later: np.ndarray, earlier: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(later), int)
        for batch, required_matches in zip(
            np.hsplit(signatures, N_BATCHES), self.min_matches
        ):
            matches += (batch[later] == batch[earlier]).sum(axis=1)
            keep_mask = matches >= required_matches
            later = later[keep_mask]
            earlier = earlier[keep_mask]
            matches = matches[keep_mask]
        order = np.lexsort((-matches, later))
        return later[order], earlier[order]

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Verify each tile's candidate pairs by exact Jaccard similarity.

        Yields an edge from each label to the smallest label connected to it. Pairs that are already
        connected are skipped, so a group of duplicates costs one comparison per member.
        """
        for _, members in tasks.groups(batches, "tile"):
            members = list(members)
            nodes, labels = (
                np.array([m[name] for m in members]) for name in ("node", "label")
            )
            sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
            roots = labels.copy()
            for index, member in enumerate(members):
                pending = np.searchsorted(
                    nodes, np.frombuffer(member["partners"], np.int64)
                )
                limit = 1
                while len(pending := pending[roots[pending] != roots[index]]):
                    chunk, pending, limit = pending[:limit], pending[limit:], limit * 8
                    similar = chunk[
                        self._are_similar(sets[index], [sets[i] for i in chunk])
                    ]
                    merged_roots = roots[[index, *similar]]
                    roots[(roots[:, None] == merged_roots).any(axis=1)] = (
                        merged_roots.min()
                    )
            yield from {
                (a, b) for a, b in zip(labels.tolist(), roots.tolist()) if a != b
            }

    def _are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array(list(map(len, candidates)))
        shingles = np.concatenate(candidates)
        is_shared = query[np.searchsorted(query[:-1], shingles)] == shingles
        intersection = np.add.reduceat(is_shared, tasks.start_offsets(sizes))
        union = len(query) + sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def min_matches(n_hashes: int, threshold: float, epsilon: float) -> int:
    """Return the fewest matching bytes for which ``P(similarity >= threshold) >= epsilon``.

    Accounts for random byte collisions. Under a uniform prior, the posterior match rate after ``m``
    matches is ``Beta(m + 1, n - m + 1)``, whose mass above a rate is
    ``P(Binomial(n + 1, rate) <= m)``.
    """
    rate = threshold + (1 - threshold) / 256
    n = n_hashes + 1
    pmf = (math.comb(n, m) * rate**m * (1 - rate) ** (n - m) for m in range(n_hashes))
    return sum(tail < epsilon for tail in accumulate(pmf))


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)
