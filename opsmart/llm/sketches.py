"""MinHash samples of shingle sets, cut into bands and folded into odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014) flips one bit for every sample. Equal samples cancel in the XOR of two sketches, so all
its bits are spent on the few samples in which similar sets differ.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opsmart.llm.words import ngram_hashes, sorted_distinct, split_words, word_hashes

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Finds sets of `shingle_words`-word shingles with a Jaccard similarity of `threshold` or more.

    A pair exactly at the threshold shares no band with probability `miss_rate`, and fails the sketch test
    with the same probability. More similar pairs are missed far less often. The number of bands and the
    sketch test's limit follow from that.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    band_samples: int = 6
    sketch_samples: int = 512
    sketch_bits: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Need a threshold in (0, 1], a miss rate in (0, 1) and sketches of whole 64-bit words."
            )

    @cached_property
    def bands(self) -> int:
        """The number of bands."""
        agree = self.threshold**self.band_samples
        return (
            1
            if agree == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-agree))
        )

    @cached_property
    def max_distance(self) -> int:
        """The most bits in which two sketches may differ for their sets to be worth comparing."""
        return int(np.count_nonzero(self._chance_beyond > self.miss_rate))

    @cached_property
    def median_distance(self) -> int:
        """The bits in which the sketches of a pair exactly at the threshold typically differ."""
        return int(np.count_nonzero(self._chance_beyond > 0.5))

    def is_similar(self, shared, size, other_size):
        """The exact test, in whole numbers, for arrays and for columns alike."""
        least = Fraction(str(self.threshold)).limit_denominator(10**6)
        return (
            shared * least.denominator >= (size + other_size - shared) * least.numerator
        )

    def estimate(self, distance: np.ndarray) -> np.ndarray:
        """The similarity that a number of differing sketch bits stands for."""
        even = np.maximum(1 - 2 * distance / self.sketch_bits, 1 / self.sketch_bits)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.sketch_samples) * np.log(even), 0
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        hashed = word_hashes(split_words(pc.ascii_lower(texts)))
        return [
            sorted_distinct(
                ngram_hashes(words, min(self.shingle_words, len(words) or 1))
            )
            for words in hashed
        ]

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set, one 64-bit bucket per band."""
        samples = _minhash_samples(sets, self.bands * self.band_samples)
        return (
            samples.reshape(len(sets), self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set, its parity bitmap in 64-bit words."""
        bits = _minhash_samples(sets, self.sketch_samples) % np.uint64(self.sketch_bits)
        sketches = np.zeros((len(sets), self.sketch_bits // 64), np.uint64)
        np.bitwise_xor.at(
            sketches,
            (np.arange(len(sets))[:, None], bits >> 6),
            np.uint64(1) << (bits & 63),
        )
        return sketches.view(np.int64)

    @property
    def _chance_beyond(self) -> np.ndarray:
        """For each distance, the probability that a pair exactly at the threshold has a greater one."""
        ones = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip(chances: np.ndarray) -> np.ndarray:
            return np.roll(chances * (1 - ones), 1) + np.roll(chances * ones, -1)

        chances = (ones == 0).astype(float)
        for _ in range(self.sketch_samples):
            chances = self.threshold * chances + (1 - self.threshold) * flip(
                flip(chances)
            )
        return np.cumsum(chances[::-1])[::-1][1:]


def _minhash_samples(sets: list[np.ndarray], count: int) -> np.ndarray:
    """The first `count` MinHash samples of each set, each hashed together with its number."""
    numbers = np.arange(1, count + 1, dtype=np.uint64)
    factors = _mix64(numbers).astype(np.uint32) | 1
    least = np.full((len(sets), count), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(least, sets):
        # An odd factor permutes the odd 32-bit numbers, and the shingles are uniformly random already.
        odd = (shingles >> 32).astype(np.uint32)[:, None] | 1
        for first in range(0, len(odd), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (odd[first : first + _SHINGLE_BATCH_SIZE] * factors).min(axis=0),
                out=row,
            )
    return _mix64(least | (numbers << 32))


def _mix64(values: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
