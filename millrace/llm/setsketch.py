"""SetSketch: fixed-size, mergeable, locality-sensitive summaries of sets.

Based on O. Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import GOLDEN_RATIO_64, mix64, row_indices

_MAX_REGISTER_VALUE = (1 << 16) - 1
_TERNARY_SEARCH_STEPS = 24


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares set sketches.

    Each register holds floor(1 - log_base x) in 16 bits, where x is the minimum of the
    exponential variates (with the given rate) sampled for that register over the set's elements.
    """

    registers: int = 256
    base: float = 1.001
    rate: float = 20.0

    def sketch(self, hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Return one row of registers per set of 64-bit hashes. An empty set yields zeros.

        Each element's variates are sampled in ascending order, as exponentially spaced points
        assigned to random registers. Sampling stops once no register minimum can decrease, so a
        set costs about one sample per element rather than one per element and register.
        """
        minima = np.full((len(set_sizes), self.registers), np.inf)
        set_ids = row_indices(set_sizes)
        last_points = np.zeros(len(hashes))
        n_draws = 0
        while len(hashes):
            draw_ids = np.arange(
                n_draws + 1, n_draws + 2 + n_draws // 2, dtype=np.uint64
            )
            bits = mix64(hashes + draw_ids[:, None] * GOLDEN_RATIO_64)
            spacings = -np.log(
                ((bits >> np.uint64(16)).view(np.int64) + 0.5) * 2.0**-48
            )
            points = last_points + spacings.cumsum(axis=0)
            register_ids = (bits.view(np.int64) & 0xFFFF) * self.registers >> 16
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.registers + register_ids).ravel(),
                points.ravel(),
            )
            active = points[-1] < minima.max(axis=1)[set_ids]
            hashes = hashes[active]
            set_ids = set_ids[active]
            last_points = points[-1, active]
            n_draws += len(draw_ids)
        register_values = 1 - np.log(minima / (self.rate * self.registers)) / math.log(
            self.base
        )
        return np.clip(np.floor(register_values), 0, _MAX_REGISTER_VALUE).astype("<u2")

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def bands(self, threshold: float, miss_rate: float) -> tuple[int, int]:
        """Return the LSH band count and width, choosing the widest bands whose false negative rate
        at Jaccard similarity ``threshold`` is at most ``miss_rate``."""
        for width in range(self.registers, 1, -1):
            if (1 - threshold**width) ** (self.registers // width) <= miss_rate:
                return self.registers // width, width
        return self.registers, 1

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> JointLikelihood:
        """Compare two register matrices row by row and return each pair's Jaccard likelihood."""
        greater = (left > right).sum(axis=1)
        less = (left < right).sum(axis=1)
        share = left_sizes / (left_sizes + right_sizes)
        return JointLikelihood(
            self.base, greater, less, self.registers - greater - less, share
        )


@dataclass(frozen=True)
class JointLikelihood:
    """The likelihood of Jaccard similarities, given the number of registers where the left sketch
    is ``greater``, ``less`` or ``equal``, and the left set's ``share`` of the summed set sizes.
    """

    base: float
    greater: np.ndarray
    less: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    def log(self, jaccard: np.ndarray | float) -> np.ndarray:
        def prob_greater(share: np.ndarray) -> np.ndarray:
            exclusive_fraction = share - (1 - share) * jaccard
            return -np.log1p(-exclusive_fraction * (1 - 1 / self.base)) / math.log(
                self.base
            )

        p_greater = prob_greater(self.share)
        p_less = prob_greater(1 - self.share)
        log_probs = np.log(
            np.maximum([p_greater, p_less, 1 - p_greater - p_less], 1e-300)
        )
        return (
            self.greater * log_probs[0]
            + self.less * log_probs[1]
            + self.equal * log_probs[2]
        )

    @property
    def ceiling(self) -> np.ndarray:
        """The upper bound on similarity, reached when one set is a subset of the other."""
        return np.minimum(self.share / (1 - self.share), (1 - self.share) / self.share)

    def estimate(self) -> np.ndarray:
        """Estimate the similarity by maximising the concave log-likelihood with ternary search."""
        low = np.zeros(len(self.share))
        high = self.ceiling
        for _ in range(_TERNARY_SEARCH_STEPS):
            third = (high - low) / 3
            left_loglik, right_loglik = self.log(np.stack([low + third, high - third]))
            increasing = left_loglik < right_loglik
            low = low + third * increasing
            high = high - third * ~increasing
        return (low + high) / 2

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Flag candidate pairs with a likelihood-ratio test.

        The false negative rate for pairs at ``threshold`` is at most ``miss_rate``.
        """
        similarity = self.estimate()
        plausible = self.log(threshold) - self.log(similarity) >= math.log(miss_rate)
        return (self.ceiling > threshold - 1e-9) & (
            (similarity >= threshold) | plausible
        )
